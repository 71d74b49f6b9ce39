"""Schemas for the stored tables and their JSON payloads."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TIMESTAMP = TimestampType()
_VARIANT = VariantType()


def _struct(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CATALOG = _struct(
    {
        "id": _STRING,
        "full_name": _STRING,
        "neo": _STRING,  # 'Y' for a near-Earth object
        "pha": _STRING,  # 'Y' for a potentially hazardous asteroid
        "h": _DOUBLE,  # absolute magnitude; lower is brighter
        "diameter": _DOUBLE,  # kilometres
        "diameter_sigma": _DOUBLE,
        "albedo": _DOUBLE,
        "orbit_id": _STRING,  # orbit solution ID
        "epoch": _DOUBLE,  # Julian day
        "epoch_mjd": _INT,  # modified Julian day
        "e": _DOUBLE,  # eccentricity
        "q": _DOUBLE,  # perihelion distance, au
        "per": _DOUBLE,  # period, days
        "moid": _DOUBLE,  # Earth minimum orbit intersection distance, au
        "class": _STRING,  # orbit class code
        "a": _DOUBLE,  # semi-major axis, au
        "i": _DOUBLE,  # inclination, degrees
    }
)

CATALOG_LINES = _struct(
    {
        "line_id": _LONG,
        "file_name": _STRING,
        "line_no": _INT,
        "downloaded_at": _TIMESTAMP,
        "line_text": _STRING,
    }
)

FEED_DOCUMENTS = _struct(
    {
        "fetch_id": _LONG,
        "request_date": DateType(),
        "fetched_at": _TIMESTAMP,
        "response": _STRING,
    }
)

MESSAGE_LOG = _struct(
    {
        "message_id": _LONG,
        "partition_no": _INT,
        "offset_no": _LONG,
        "sent_ts": _TIMESTAMP,
        "arrival_ts": _TIMESTAMP,
        "payload": _STRING,
    }
)

DELIMITED_LOG = _struct(
    {"message_id": _LONG, "arrival_ts": _TIMESTAMP, "payload": _STRING}
)

# The JSON schemas read numbers as strings because they may be quoted or unquoted. Names and
# flags are read as variants so that values of the wrong JSON type are not coerced.
MESSAGE = _struct(
    {
        "asteroid_name": _VARIANT,
        "estimated_diameter": _STRING,  # metres
        "close_approach_date_time": _STRING,
        "velocity_km_h": _STRING,
        "distance_to_earth_km": _STRING,
        "is_potentially_hazardous_asteroid": _VARIANT,
    }
)

_APPROACH = _struct(
    {
        "close_approach_date_full": _STRING,
        "relative_velocity": _struct({"kilometers_per_hour": _STRING}),
        "miss_distance": _struct({"kilometers": _STRING}),
    }
)

_DIAMETER_BOUNDS = _struct(
    {"estimated_diameter_min": _STRING, "estimated_diameter_max": _STRING}
)

_LISTED_OBJECT = _struct(
    {
        "name": _VARIANT,
        "estimated_diameter": _struct({"meters": _DIAMETER_BOUNDS}),
        "is_potentially_hazardous_asteroid": _VARIANT,
        "close_approach_data": ArrayType(_APPROACH),
    }
)

FEED_RESPONSE = _struct(
    {
        "element_count": _STRING,
        "near_earth_objects": MapType(_STRING, ArrayType(_LISTED_OBJECT)),
    }
)

# Minimal schema for validating the top-level structure of a feed response.
FEED_ENVELOPE = _struct({"near_earth_objects": _struct({})})
