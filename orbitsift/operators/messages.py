"""Encode, decode and validate approach messages, and compute topic log health metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    shiftright,
    split,
    struct,
    to_json,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from orbitsift.functions.text import (
    decimal_number,
    delimited_field,
    json_boolean,
    json_string,
)
from orbitsift.functions.times import (
    SECONDS_PER_MINUTE,
    approach_time,
    exceeds_time_gap,
    time_bucket,
)
from orbitsift.operators.parsing import (
    quote_numbers,
    with_column_no_inline,
    with_json_object,
)
from orbitsift.schemas import MESSAGE

HAZARD_FLAG = "is_potentially_hazardous_asteroid"

# The key that identifies an approach in both the feed and the topic.
APPROACH_KEY = ("asteroid_name", "approach_ts")


class _FieldSpec(NamedTuple):
    name: str
    read: Callable[[Column], Column]
    fault: str


# The source field, parser and error code of each typed column, in validation order.
_FIELD_SPECS = {
    "asteroid_name": _FieldSpec("asteroid_name", json_string, "bad_name"),
    "estimated_diameter": _FieldSpec(
        "estimated_diameter", decimal_number, "bad_diameter"
    ),
    "approach_ts": _FieldSpec("close_approach_date_time", approach_time, "bad_time"),
    "velocity_km_h": _FieldSpec("velocity_km_h", decimal_number, "bad_velocity"),
    "distance_to_earth_km": _FieldSpec(
        "distance_to_earth_km", decimal_number, "bad_distance"
    ),
    HAZARD_FLAG: _FieldSpec(HAZARD_FLAG, json_boolean, "bad_flag"),
}

TYPED_COLUMNS = tuple(_FIELD_SPECS)

_NUMERIC_STRING_FIELDS = ("velocity_km_h", "distance_to_earth_km")


def encode_messages(records_df: DataFrame) -> DataFrame:
    """Replace the six message fields with an ASCII JSON ``payload`` that includes null fields."""
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    payload = to_json(struct(*MESSAGE.names), options)
    return records_df.withColumn("payload", payload).drop(*MESSAGE.names)


def extract_message_fields(log_df: DataFrame) -> DataFrame:
    """Reverse ``encode_messages``, leaving time, velocity and distance as strings."""
    quoted_json = quote_numbers("payload", _NUMERIC_STRING_FIELDS)
    parsed_df = with_json_object(log_df, "_message", quoted_json, MESSAGE).select(
        "*", "_message.*"
    )
    typed_columns = ("asteroid_name", "estimated_diameter", HAZARD_FLAG)
    fields_df = parsed_df.withColumns(
        {name: _FIELD_SPECS[name].read(col(name)) for name in typed_columns}
    )
    return fields_df.drop("payload", "_message")


def _with_typed_struct(log_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Add ``_typed``, a struct of ``columns`` that is null unless the payload is a JSON object."""
    specs = {column: _FIELD_SPECS[column] for column in columns}
    schema = StructType([MESSAGE[spec.name] for spec in specs.values()])
    message = col("_message")
    typed_struct = struct(
        *[spec.read(message[spec.name]).alias(column) for column, spec in specs.items()]
    )
    parsed_df = with_json_object(log_df, "_message", "payload", schema)
    return with_column_no_inline(
        parsed_df, "_typed", when(message.isNotNull(), typed_struct)
    ).drop("_message")


def decode_messages(log_df: DataFrame, *columns: str) -> DataFrame:
    """Replace ``payload`` with the given typed columns, by default all six.

    Only the requested fields are parsed. Missing or invalid values are null; no rows are dropped.
    """
    decoded_df = _with_typed_struct(log_df, columns or TYPED_COLUMNS)
    return decoded_df.select("*", "_typed.*").drop("payload", "_typed")


def decode_delimited(log_df: DataFrame, diameter_field: int = 2) -> DataFrame:
    """Replace a comma-separated ``payload`` with the ``estimated_diameter`` in the given field."""
    diameter = delimited_field(col("payload"), diameter_field)
    return with_column_no_inline(log_df, "estimated_diameter", diameter).drop("payload")


def parse_legacy_messages(log_df: DataFrame) -> DataFrame:
    """Add the six message fields from comma-separated payloads, also accepting JSON payloads.

    The last five fields are time, diameter, velocity, distance and flag, so names may contain
    commas. Unparseable values are null. ``readable`` is false for a non-JSON payload with fewer
    than six fields.
    """
    parsed_df = with_json_object(
        log_df, "_json", quote_numbers("payload", _NUMERIC_STRING_FIELDS), MESSAGE
    )
    json_message = col("_json")
    csv_fields = col("_fields")
    time, diameter, velocity, distance, flag = (
        try_element_at(csv_fields, lit(index)) for index in range(-5, 0)
    )
    name = array_join(
        F.slice(csv_fields, 1, greatest(array_size(csv_fields) - 5, lit(0))), ","
    )
    is_hazardous = when(flag.isin("True", "False"), flag == "True")

    def resolve_field(field_name: str, csv_value: Column) -> Column:
        return when(json_message.isNotNull(), json_message[field_name]).otherwise(
            csv_value
        )

    def get_valid_text(column: str, csv_value: Column) -> Column:
        value = resolve_field(_FIELD_SPECS[column].name, csv_value)
        return when(_FIELD_SPECS[column].read(value).isNotNull(), trim(value))

    message_fields = (
        json_string(
            resolve_field("asteroid_name", when(name != "", name).cast("variant"))
        ),
        decimal_number(resolve_field("estimated_diameter", diameter)),
        get_valid_text("approach_ts", time),
        get_valid_text("velocity_km_h", velocity),
        get_valid_text("distance_to_earth_km", distance),
        json_boolean(resolve_field(HAZARD_FLAG, is_hazardous.cast("variant"))),
    )
    is_readable = json_message.isNotNull() | (
        array_size(csv_fields) >= len(message_fields)
    ).eqNullSafe(True)
    return (
        parsed_df.withColumn("_fields", split("payload", ","))
        .withColumns(
            {
                **dict(zip(MESSAGE.names, message_fields, strict=True)),
                "readable": is_readable,
            }
        )
        .drop("_json", "_fields")
    )


def validate_messages(log_df: DataFrame) -> DataFrame:
    """Add the typed columns and ``reason``: the first validation error, or null if valid."""
    typed_struct = col("_typed")
    reason = when(typed_struct.isNull(), "not_json")
    for column, spec in _FIELD_SPECS.items():
        reason = reason.when(typed_struct[column].isNull(), spec.fault)
    validated_df = _with_typed_struct(log_df, TYPED_COLUMNS).select(
        "*", "_typed.*", reason.alias("reason")
    )
    return validated_df.drop("_typed")


def audit_deliveries(
    log_df: DataFrame, late_after_seconds: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Report duplicate deliveries, missing offsets and late messages per topic partition."""
    is_late = exceeds_time_gap(col("arrival_ts"), col("sent_ts"), late_after_seconds)
    counts_df = (
        log_df.groupBy("partition_no", "message_id", "offset_no", is_late.alias("late"))
        .count()
        .groupBy("partition_no")
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("messages"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            count_if("late").alias("late_messages"),
        )
    )
    offset_span = col("last_offset") - col("first_offset")
    return counts_df.join(_count_offset_runs(log_df), "partition_no").select(
        *counts_df.drop("late_messages").columns,
        (offset_span - (col("offsets") - 1)).alias("missing_offsets"),
        (col("runs") - 1).alias("offset_gaps"),
        "late_messages",
    )


def _count_offset_runs(log_df: DataFrame) -> DataFrame:
    """Count distinct ``offsets`` and their contiguous ``runs`` per partition, without sorting.

    Offsets are packed into 64-bit masks, one for the offsets present and one for their successors.
    A run starts at each offset that is present but is not the successor of another.
    """
    offset = col("offset_no")
    offsets_df = log_df.select(
        "partition_no",
        posexplode(array(offset, offset + 1)).alias("is_successor", "offset"),
    )
    offset_bit = expr("shiftleft(1L, int(offset & 63))")
    present_mask = col("present")
    successor_mask = col("successors")
    return (
        offsets_df.groupBy("partition_no", shiftright("offset", 6))
        .agg(
            bit_or(when(col("is_successor") == 0, offset_bit).otherwise(0)).alias(
                "present"
            ),
            bit_or(when(col("is_successor") == 1, offset_bit).otherwise(0)).alias(
                "successors"
            ),
        )
        .groupBy("partition_no")
        .agg(
            F.sum(bit_count(present_mask)).alias("offsets"),
            F.sum(
                bit_count(present_mask.bitwiseAND(bitwise_not(successor_mask)))
            ).alias("runs"),
        )
    )


def aggregate_activity_slots(messages_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Compute first arrival, last arrival and message count per partition and time slot.

    Slots are ``gap_seconds`` long, so no gap within one can exceed the threshold and a burst
    always consists of whole slots.
    """
    slot = time_bucket(col("arrival_ts"), gap_seconds).alias("slot")
    return messages_df.groupBy("partition_no", slot).agg(
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
        count("*").alias("messages"),
    )


def bursts(slots_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize ``aggregate_activity_slots`` rows into bursts, split at gaps over ``gap_seconds``.

    The window processes one row per time slot, regardless of how many messages a partition holds.
    """
    slot_window = Window.partitionBy("partition_no").orderBy("slot")
    is_new_burst = exceeds_time_gap(
        col("first_ts"), lag("last_ts").over(slot_window), gap_seconds
    )
    return (
        slots_df.withColumn("after_silence", is_new_burst)
        .withColumn("burst_no", count_if("after_silence").over(slot_window))
        .groupBy("partition_no", "burst_no")
        .agg(
            F.min("first_ts").alias("burst_start"),
            F.max("last_ts").alias("burst_end"),
            F.sum("messages").alias("messages"),
        )
        .drop("burst_no")
    )
