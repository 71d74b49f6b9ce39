"""Flatten the approach feed's nested JSON responses into records.

A response is *usable* if it is a single JSON object whose ``near_earth_objects`` is an object. That
field maps dates to lists of objects, each with its own list of approaches. Malformed entries are
ignored, and missing or unparseable values become null.

A fetch may have been ingested more than once. Rows are deduplicated after flattening, so that only
the few columns a result needs are shuffled.
"""

import datetime
import os.path
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    array_size,
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    flatten,
    get,
    inline_outer,
    lit,
    map_entries,
    map_filter,
    map_values,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from orbitsift.functions.measures import midpoint_diameter
from orbitsift.functions.text import decimal_number, json_boolean, json_string
from orbitsift.functions.times import (
    SECONDS_PER_MINUTE,
    approach_time,
    iso_date,
    time_bucket,
    utc_date,
)
from orbitsift.operators.joins import lookup
from orbitsift.operators.messages import APPROACH_KEY, HAZARD_FLAG, encode_messages
from orbitsift.operators.ordering import get_latest_per_key, with_lag
from orbitsift.operators.parsing import quote_numbers, with_json_object
from orbitsift.schemas import FEED_ENVELOPE, FEED_RESPONSE, MESSAGE
from orbitsift.session import materialize, create_small_df

DAYS_AHEAD = 10

# The unique key of a listing, and the sort order from oldest to latest listing.
LISTING_KEY = ("fetch_id", "feed_date", "object_no")
RECENCY_ORDER = ("fetched_at", *LISTING_KEY)


def parse_responses(responses_df: DataFrame, verbatim: bool = False) -> DataFrame:
    """Parse each response into a ``feed`` column, unless that column already exists.

    With ``verbatim``, unquoted velocity and distance numbers keep their original text.
    """
    if "feed" in responses_df.columns:
        return responses_df
    quoted_json = quote_numbers("response", ["kilometers_per_hour", "kilometers"])
    return with_json_object(
        responses_df, "feed", quoted_json if verbatim else "response", FEED_RESPONSE
    )


def is_usable() -> Column:
    """Return whether a parsed response has a map of dates, even an empty one."""
    return col("feed.near_earth_objects").isNotNull()


def get_first_approach(approaches: Column) -> Column:
    """Return an object's first listed approach, which is not necessarily the earliest."""
    return get(approaches, 0)


def _get_valid_date_entries() -> Column:
    """Return the entries of a parsed response that map a valid date to a list."""
    return map_filter(
        "feed.near_earth_objects",
        lambda day, asteroids: iso_date(day).isNotNull() & asteroids.isNotNull(),
    )


def _explode_listed_objects(responses_df: DataFrame) -> DataFrame:
    """Return one row per listed ``object``, still nested, with the ``RECENCY_ORDER`` columns."""
    fetch_columns = ["fetched_at", "fetch_id"]
    return (
        parse_responses(responses_df)
        .select(
            *fetch_columns, explode(_get_valid_date_entries()).alias("day", "listed")
        )
        .select(*fetch_columns, iso_date(col("day")).alias("feed_date"), "listed")
        .select(
            *fetch_columns,
            "feed_date",
            posexplode("listed").alias("object_no", "object"),
        )
        .filter(col("object").isNotNull())
    )


def _extract_message_fields(asteroid: Column) -> list[Column]:
    """Extract the six message fields from a listed object."""
    diameter_m = asteroid.estimated_diameter.meters
    approach = get_first_approach(asteroid.close_approach_data)
    fields = (
        json_string(asteroid["name"]),
        midpoint_diameter(
            decimal_number(diameter_m.estimated_diameter_min),
            decimal_number(diameter_m.estimated_diameter_max),
        ),
        approach.close_approach_date_full,
        approach.relative_velocity.kilometers_per_hour,
        approach.miss_distance.kilometers,
        json_boolean(asteroid[HAZARD_FLAG]),
    )
    return [
        value.alias(name) for name, value in zip(MESSAGE.names, fields, strict=True)
    ]


def flatten_feed(responses_df: DataFrame) -> DataFrame:
    """Return one row per listed object of each ingested response, with the six message fields.

    Time, velocity and distance come from the first approach and keep their original text.
    """
    objects_df = _explode_listed_objects(parse_responses(responses_df, verbatim=True))
    return objects_df.select(*RECENCY_ORDER, *_extract_message_fields(col("object")))


def extract_typed_listings(responses_df: DataFrame) -> DataFrame:
    """Return ``flatten_feed`` rows with an ``approach_ts`` timestamp and numbers as doubles."""
    return flatten_feed(parse_responses(responses_df)).select(
        *RECENCY_ORDER,
        "asteroid_name",
        "estimated_diameter",
        approach_time(col("close_approach_date_time")).alias("approach_ts"),
        decimal_number(col("velocity_km_h")).alias("velocity_km_h"),
        decimal_number(col("distance_to_earth_km")).alias("distance_to_earth_km"),
        HAZARD_FLAG,
    )


def build_approach_records(responses_df: DataFrame) -> DataFrame:
    """Return one typed, deduplicated record per listed object of each fetch."""
    return extract_typed_listings(responses_df).drop("fetched_at").distinct()


def filter_upcoming_listings(
    listings_df: DataFrame, today: datetime.date | None = None, days: int = DAYS_AHEAD
) -> DataFrame:
    """Keep listings for the ``days`` days after ``today`` (default: each row's fetch date)."""
    return listings_df.filter(_is_upcoming(col("feed_date"), today, days))


def _is_upcoming(date: Column, today: datetime.date | None, days: int) -> Column:
    reference_date = utc_date(col("fetched_at")) if today is None else lit(today)
    return date.between(date_add(reference_date, 1), date_add(reference_date, days))


def get_upcoming_by_fetch(responses_df: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """Reduce each response to its listings for the ``days`` days after its fetch date.

    Output rows are much smaller than the responses. They hold ``fetch_id``, ``fetched_at``, a
    ``usable`` flag and ``upcoming``, an array with the message fields of each listing.
    """

    def build_listings(date_entry: Column) -> Column:
        def build_listing(asteroid: Column, index: Column) -> Column:
            key_columns = [
                iso_date(date_entry.key).alias("feed_date"),
                index.alias("object_no"),
            ]
            return when(
                asteroid.isNotNull(),
                struct(*key_columns, *_extract_message_fields(asteroid)),
            )

        return array_compact(transform(date_entry.value, build_listing))

    upcoming_by_date = map_filter(
        _get_valid_date_entries(),
        lambda day, _: _is_upcoming(iso_date(day), None, days),
    )
    upcoming = flatten(transform(map_entries(upcoming_by_date), build_listings))
    return parse_responses(responses_df, verbatim=True).select(
        "fetch_id",
        "fetched_at",
        is_usable().alias("usable"),
        upcoming.alias("upcoming"),
    )


def build_feed_messages(fetches_df: DataFrame) -> DataFrame:
    """Build one message per listing from ``get_upcoming_by_fetch``, stamped with its fetch time.

    The message id is derived from the listing key, so it is stable across reruns.
    """
    upcoming_df = fetches_df.select("fetch_id", "fetched_at", inline_outer("upcoming"))
    # With a plain inline, Spark would evaluate each array twice more to check that it is non-empty.
    upcoming_df = upcoming_df.filter(col("object_no").isNotNull())
    return encode_messages(upcoming_df).select(
        concat_ws("/", *LISTING_KEY).alias("message_id"),
        col("fetched_at").alias("sent_ts"),
        "payload",
    )


def explode_approaches(responses_df: DataFrame) -> DataFrame:
    """Return one row per approach of each listed object, flagging the object's closest one."""

    def parse_approach(entry: Column) -> Column:
        return struct(
            approach_time(entry.close_approach_date_full).alias("approach_ts"),
            decimal_number(entry.relative_velocity.kilometers_per_hour).alias(
                "velocity_km_h"
            ),
            decimal_number(entry.miss_distance.kilometers).alias(
                "distance_to_earth_km"
            ),
        )

    distances = col("approaches.distance_to_earth_km")
    return (
        _explode_listed_objects(responses_df)
        .withColumn("asteroid_name", json_string(col("object.name")))
        .withColumn(
            "approaches", transform("object.close_approach_data", parse_approach)
        )
        .withColumn("closest_no", array_position(distances, array_min(distances)) - 1)
        .select("*", posexplode_outer("approaches").alias("approach_no", "approach"))
        .filter(col("approach_no").isNotNull())
        .withColumn("is_closest", col("approach_no").eqNullSafe(col("closest_no")))
        .select(
            *LISTING_KEY, "approach_no", "asteroid_name", "approach.*", "is_closest"
        )
        .distinct()
    )


def audit_responses(responses_df: DataFrame) -> DataFrame:
    """Return each fetch's status and counts, checking its object count against ``element_count``.

    The raw text of an unusable response is kept in ``response``.
    """
    status = (
        when(col("response").isNull(), "no_response")
        .when(col("feed").isNull(), "not_json")
        .when(~is_usable(), "no_feed")
        .otherwise("usable")
    )
    object_count = array_size("listed")
    objects_with_approaches = F.filter(
        "listed", lambda entry: array_size(entry.close_approach_data) > 0
    )
    reported_count = decimal_number(col("feed.element_count"))
    return (
        parse_responses(responses_df)
        .withColumn("lists", map_values(_get_valid_date_entries()))
        .withColumn("listed", array_compact(flatten("lists")))
        .select(
            "fetch_id",
            "request_date",
            status.alias("status"),
            array_size("lists").alias("dates"),
            object_count.cast("bigint").alias("objects"),
            (object_count - array_size(objects_with_approaches))
            .cast("bigint")
            .alias("without_approach"),
            when(is_usable(), reported_count.eqNullSafe(object_count)).alias(
                "count_matches"
            ),
            when(~is_usable(), col("response")).alias("response"),
        )
        .distinct()
    )


def compute_daily_coverage(responses_df: DataFrame) -> DataFrame:
    """Count total and usable fetches for every day from the first to the last request date."""
    fetches_df = (
        with_json_object(responses_df, "feed", "response", FEED_ENVELOPE)
        .withColumn("usable_at", when(is_usable(), col("fetched_at")))
        .select("fetch_id", "request_date", "usable_at")
        .distinct()
    )
    daily_df = fetches_df.groupBy("request_date").agg(
        count("*").alias("fetches"),
        count("usable_at").alias("usable_fetches"),
        F.max("usable_at").alias("last_usable_at"),
    )
    date_range_df = responses_df.agg(
        F.min("request_date").alias("first"), F.max("request_date").alias("last")
    )
    calendar_df = date_range_df.select(
        explode(sequence("first", "last")).alias("request_date")
    )
    return calendar_df.join(daily_df, "request_date", "left").fillna(
        0, ["fetches", "usable_fetches"]
    )


def _may_contain_dates(dates: Sequence[datetime.date]) -> Column:
    """Return whether the raw response contains any of the dates, or an escape that may encode one.

    This prefilter is far cheaper than parsing, and most of a long history covers other dates.
    """
    date_strings = [date.isoformat() for date in dates]
    prefix = os.path.commonprefix(date_strings)
    suffix_pattern = "|".join(text.removeprefix(prefix) for text in date_strings)
    response = col("response")
    return response.rlike(f"{prefix}(?:{suffix_pattern})") | response.rlike(
        r"\\u00[23]"
    )


def build_outlook(
    responses_df: DataFrame, today: datetime.date, days: int = DAYS_AHEAD
) -> DataFrame:
    """Aggregate listings across all fetches for each of the ``days`` days after ``today``."""
    dates = [today + datetime.timedelta(days=n) for n in range(1, days + 1)]
    listings_df = filter_upcoming_listings(
        extract_typed_listings(responses_df.filter(_may_contain_dates(dates))),
        today,
        days,
    )
    daily_df = (
        listings_df.select(
            *LISTING_KEY, "asteroid_name", "distance_to_earth_km", HAZARD_FLAG
        )
        .distinct()
        .groupBy("feed_date", "asteroid_name")
        .agg(
            count("*").alias("listings"),
            bool_or(HAZARD_FLAG).alias("hazardous"),
            F.min("distance_to_earth_km").alias("distance"),
        )
        .groupBy("feed_date")
        .agg(
            F.sum("listings").alias("listings"),
            count("asteroid_name").alias("bodies"),
            count(when(col("hazardous"), col("asteroid_name"))).alias(
                "hazardous_bodies"
            ),
            F.min("distance").alias("min_distance_km"),
        )
    )
    calendar_df = create_small_df(
        responses_df.sparkSession, [(date,) for date in dates], "feed_date date"
    )
    count_columns = ["listings", "bodies", "hazardous_bodies"]
    return calendar_df.join(daily_df, "feed_date", "left").fillna(0, count_columns)


def get_latest_forecasts(responses_df: DataFrame) -> DataFrame:
    """Return the latest listing of each approach, regardless of duplicates or ingestion order."""
    latest_df = get_latest_per_key(
        extract_typed_listings(responses_df).dropna(subset=APPROACH_KEY),
        APPROACH_KEY,
        RECENCY_ORDER,
    )
    return latest_df.select(
        *[name for name in latest_df.columns if name not in RECENCY_ORDER], "fetch_id"
    )


def _get_distance_forecasts(responses_df: DataFrame) -> DataFrame:
    """Return the distinct listings that have an approach key and a predicted miss distance."""
    listings_df = extract_typed_listings(responses_df).select(
        *APPROACH_KEY, *RECENCY_ORDER, "distance_to_earth_km"
    )
    return listings_df.dropna().distinct()


def find_forecast_revisions(responses_df: DataFrame) -> DataFrame:
    """Find approaches whose predicted miss distance changed between listings, and by how much."""
    distance = col("distance_to_earth_km")
    fetch_minute = time_bucket(col("fetched_at"), SECONDS_PER_MINUTE)
    return (
        with_lag(
            _get_distance_forecasts(responses_df),
            APPROACH_KEY,
            RECENCY_ORDER,
            fetch_minute,
            distance,
        )
        .groupBy(*APPROACH_KEY)
        .agg(
            count("*").alias("forecasts"),
            count_if(distance != col("previous")).alias("revisions"),
            min_by(distance, struct(*RECENCY_ORDER)).alias("first_distance_km"),
            max_by(distance, struct(*RECENCY_ORDER)).alias("last_distance_km"),
            F.min(distance).alias("min_distance_km"),
            F.max(distance).alias("max_distance_km"),
        )
        .filter(col("revisions") > 0)
    )


def compute_forecast_errors(responses_df: DataFrame) -> DataFrame:
    """Compute miss distance error against each approach's latest forecast, by lead time in days.

    This shows how many days ahead the producer can look before its messages go stale.
    """
    distance = col("distance_to_earth_km")
    forecasts_df = materialize(
        _get_distance_forecasts(responses_df).select(
            struct(*APPROACH_KEY).alias("approach"),
            struct(*RECENCY_ORDER).alias("listing"),
            datediff(utc_date(col("approach_ts")), utc_date(col("fetched_at"))).alias(
                "days"
            ),
            distance,
        ),
        "forecasts",
    )
    latest_df = forecasts_df.groupBy("approach").agg(
        F.max(struct("listing", distance)).alias("newest")
    )
    error = F.abs(distance - col("newest.distance_to_earth_km"))
    return (
        lookup(forecasts_df, latest_df, "approach", spread_by="listing")
        .filter(col("listing") != col("newest.listing"))
        .groupBy(col("days").alias("days_ahead"))
        .agg(
            count("*").alias("forecasts"),
            count_if(error > 0).alias("revised"),
            avg(error).alias("mean_error_km"),
            F.max(error).alias("max_error_km"),
        )
    )
