"""Approach and body analytics over the message log, including joins with the catalog.

An *approach* is identified by asteroid name and approach time. Producers send the same approach
many times, so its values are taken from the latest message.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    trim,
    when,
    xxhash64,
)

from orbitsift.functions.categories import is_flagged, is_valid_flag
from orbitsift.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    time_bucket,
    utc_date,
)
from orbitsift.operators.catalog import bodies_by_name, drop_incomplete, filter_flag
from orbitsift.operators.feed import DAYS_AHEAD, extract_typed_listings
from orbitsift.operators.joins import lookup
from orbitsift.operators.messages import APPROACH_KEY, HAZARD_FLAG, decode_messages
from orbitsift.operators.ordering import (
    get_latest_per_key,
    get_top_k_per_group,
    with_running_aggregates,
)
from orbitsift.operators.windows import LARGE_DIAMETER_METRES
from orbitsift.session import materialize

# Sort key for message recency: greater values mean a later message.
RECENCY_COLUMNS = ("arrival_ts", "message_id")

_DIAMETER = "estimated_diameter"
_DISTANCE = "distance_to_earth_km"
_VELOCITY = "velocity_km_h"


def extract_announcements(log: DataFrame, *columns: str) -> DataFrame:
    """Decode the approach key and ``columns``, dropping messages with an incomplete key."""
    decoded = decode_messages(
        log.select(*RECENCY_COLUMNS, "payload"), *APPROACH_KEY, *columns
    )
    return drop_incomplete(decoded, APPROACH_KEY)


def named_messages(log: DataFrame, *columns: str) -> DataFrame:
    """Decode ``asteroid_name`` and ``columns``, dropping messages with a null name."""
    decoded = decode_messages(
        log.select(*RECENCY_COLUMNS, "payload"), "asteroid_name", *columns
    )
    return drop_incomplete(decoded, ["asteroid_name"])


def _get_latest_approaches(announcements: DataFrame) -> DataFrame:
    approaches = get_latest_per_key(announcements, APPROACH_KEY, RECENCY_COLUMNS).drop(
        *RECENCY_COLUMNS
    )
    return approaches.withColumn("approach_date", utc_date(col("approach_ts")))


def build_daily_summary(
    log: DataFrame, large_metres: float = LARGE_DIAMETER_METRES
) -> DataFrame:
    """Aggregate total, hazardous and large approach counts, size, distance and velocity by day."""
    approaches = _get_latest_approaches(
        extract_announcements(log, _DIAMETER, _VELOCITY, _DISTANCE, HAZARD_FLAG)
    )
    return approaches.groupBy("approach_date").agg(
        count("*").alias("approaches"),
        count_if(HAZARD_FLAG).alias("hazardous"),
        count_if(col(_DIAMETER) >= large_metres).alias("large"),
        avg(_DIAMETER).alias("avg_diameter"),
        F.min(_DISTANCE).alias("min_distance_km"),
        F.max(_VELOCITY).alias("max_velocity_km_h"),
    )


def get_closest_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` closest approaches for each day."""
    approaches = drop_incomplete(
        _get_latest_approaches(extract_announcements(log, _DISTANCE, _DIAMETER)),
        [_DISTANCE],
    )
    order_by = [_DISTANCE, "approach_ts", "asteroid_name"]
    ranked = get_top_k_per_group(
        approaches, ["approach_date"], order_by, k, "distance_rank"
    )
    return ranked.select(
        "approach_date", "distance_rank", *APPROACH_KEY, _DISTANCE, _DIAMETER
    )


def build_approach_history(log: DataFrame) -> DataFrame:
    """Number each body's approaches, adding minutes since the last and a closest-so-far flag."""
    minute = col("minute")
    distance = col(_DISTANCE)
    approaches = _get_latest_approaches(extract_announcements(log, _DISTANCE)).select(
        *APPROACH_KEY,
        distance,
        time_bucket(col("approach_ts"), SECONDS_PER_MINUTE).alias("minute"),
        lit(1).cast("bigint").alias("n"),
    )
    # A body has at most one approach per minute, which bounds the size of each weekly block.
    week = time_bucket(col("approach_ts"), 7 * SECONDS_PER_DAY)
    aggregations = {"n": F.sum, "minute": F.max, _DISTANCE: F.min}
    previous_min_distance = col(f"{_DISTANCE}_before")
    is_closer = previous_min_distance.isNull() | (distance < previous_min_distance)
    return with_running_aggregates(
        approaches, ["asteroid_name"], [minute], week, aggregations
    ).select(
        *APPROACH_KEY,
        (coalesce("n_before", lit(0)) + 1).alias("approach_no"),
        (minute - col("minute_before")).alias("minutes_since_previous"),
        distance,
        (distance.isNotNull() & is_closer).alias("is_record"),
    )


def compare_with_catalog(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the latest message per name to the catalog and compare diameter and hazard flag."""
    latest = get_latest_per_key(
        named_messages(log, _DIAMETER, HAZARD_FLAG), ["asteroid_name"], RECENCY_COLUMNS
    )
    bodies = bodies_by_name(catalog, ["class", "diameter", "pha"])
    diameter, pha = col("diameter"), col("pha")
    return latest.join(bodies, "asteroid_name", "left").select(
        "asteroid_name",
        _DIAMETER,
        coalesce("matches", lit(0)).alias("matches"),
        "id",
        "class",
        when(diameter > 0, col(_DIAMETER) / (1000 * diameter)).alias("diameter_ratio"),
        when(is_valid_flag(pha), col(HAZARD_FLAG) == is_flagged(pha)).alias(
            "hazard_agrees"
        ),
    )


def build_watchlist(
    catalog: DataFrame, log: DataFrame, since: datetime.datetime
) -> DataFrame:
    """Summarise the approaches at or after ``since`` for each potentially hazardous body."""
    announcements = extract_announcements(log, _DISTANCE).filter(
        col("approach_ts") >= since
    )
    upcoming = (
        _get_latest_approaches(announcements)
        .groupBy("asteroid_name")
        .agg(
            count("*").alias("upcoming"),
            F.min("approach_ts").alias("next_approach_ts"),
            min_by(_DISTANCE, "approach_ts").alias("next_distance_km"),
        )
    )
    hazardous = filter_flag(catalog, "pha").select(
        "id", "full_name", "moid", trim("full_name").alias("asteroid_name")
    )
    watchlist = lookup(hazardous, upcoming, "asteroid_name", spread_by="id")
    return watchlist.drop("asteroid_name").fillna(0, "upcoming")


def build_hazard_alerts(
    messages: DataFrame, catalog: DataFrame, typical: DataFrame | None = None
) -> DataFrame:
    """Return decoded messages flagged hazardous by the feed or catalog, enriched with orbit data.

    The catalog is eagerly materialized as a narrow lookup table, so a stream never rescans it.
    Streaming input requires ``typical``, a sample of messages used to detect hot keys for salting.
    """
    bodies = materialize(
        bodies_by_name(catalog, ["class", "moid", "pha"]).drop("matches"), "names"
    )
    feed_flag = col(HAZARD_FLAG)
    catalog_flag = is_flagged(col("pha"))
    source = (
        when(feed_flag & catalog_flag, "both")
        .when(feed_flag, "feed")
        .otherwise("catalog")
    )
    return (
        lookup(
            messages, bodies, "asteroid_name", spread_by="message_id", typical=typical
        )
        .filter(feed_flag | catalog_flag)
        .withColumn("flagged_by", source)
        .select(
            "message_id", *APPROACH_KEY, _DISTANCE, "flagged_by", "id", "class", "moid"
        )
    )


def join_catalog_as_of_arrival(
    log: DataFrame, stored: DataFrame, downloads: DataFrame
) -> DataFrame:
    """As-of join each message about a stored body to the catalog values valid at its arrival.

    Uses the body's latest row in ``downloads`` at or before arrival, falling back to the stored
    values with a null ``downloaded_at``. Messages and downloads are unioned into one timeline per
    body, so no message is joined to more than one version.
    """
    values = struct("pha", "moid")
    bodies = bodies_by_name(stored, ["pha", "moid"]).withColumn("stored", values)
    messages = materialize(named_messages(log).distinct(), "named-messages")
    arrivals = lookup(
        messages, bodies, "asteroid_name", spread_by="message_id", how="inner"
    )
    versions = downloads.groupBy("id", col("downloaded_at").alias("time")).agg(
        F.max(struct("downloaded_at", "line_id", values.alias("held"))).alias("version")
    )
    timeline = arrivals.select(
        "id", col("arrival_ts").alias("time"), "message_id", "stored"
    )
    timeline = timeline.unionByName(versions, allowMissingColumns=True)

    # Downloads have a null message id, so they sort before messages with the same timestamp.
    hour = time_bucket(col("time"), 60 * SECONDS_PER_MINUTE)
    return (
        with_running_aggregates(
            timeline, ["id"], ["time", "message_id"], hour, {"version": F.max}
        )
        .filter(col("message_id").isNotNull())
        .withColumn("held", coalesce("version_before.held", "stored"))
        .withColumnRenamed("time", "arrival_ts")
        .select(
            "message_id", "arrival_ts", "id", "version_before.downloaded_at", "held.*"
        )
    )


def aggregate_body_status(messages: DataFrame) -> DataFrame:
    """Aggregate latest values and running totals per name from decoded, deduplicated messages."""
    latest = max_by(struct(_DIAMETER, "approach_ts"), struct(*RECENCY_COLUMNS))
    return messages.groupBy("asteroid_name").agg(
        count("*").alias("messages"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
        latest[_DIAMETER].alias(_DIAMETER),
        latest["approach_ts"].alias("approach_ts"),
        F.min(_DISTANCE).alias("min_distance_km"),
        bool_or(col(HAZARD_FLAG).eqNullSafe(True)).alias("ever_hazardous"),
    )


def compute_daily_quantiles(messages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of each decoded measure per arrival day."""
    unpivoted = messages.withColumn(
        "arrival_date", utc_date(col("arrival_ts"))
    ).unpivot("arrival_date", [_DIAMETER, _VELOCITY, _DISTANCE], "measure", "value")
    quantiles = percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        drop_incomplete(unpivoted, ["value"])
        .groupBy("arrival_date", "measure")
        .agg(
            count("*").alias("value_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])],
        )
    )


def reconcile(documents: DataFrame, log: DataFrame) -> DataFrame:
    """Count approaches per day found in both sources, only in the feed, and only in the topic."""
    feed_approaches = drop_incomplete(extract_typed_listings(documents), APPROACH_KEY)
    combined = feed_approaches.select(
        *APPROACH_KEY, lit(True).alias("from_feed")
    ).unionByName(
        extract_announcements(log).select(*APPROACH_KEY, lit(False).alias("from_feed"))
    )
    in_feed, in_topic = col("feed"), col("topic")
    return (
        combined.groupBy(*APPROACH_KEY)
        .agg(
            bool_or("from_feed").alias("feed"),
            bool_or(~col("from_feed")).alias("topic"),
        )
        .groupBy(utc_date(col("approach_ts")).alias("approach_date"))
        .agg(
            count_if(in_feed & in_topic).alias("in_both"),
            count_if(~in_topic).alias("feed_only"),
            count_if(~in_feed).alias("topic_only"),
        )
    )


def estimate_distinct_bodies(log: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct names per approach day and over the ten-day window starting that day.

    Each day has one HyperLogLog sketch of ``2^precision`` buckets (a standard error of 0.8% at
    14). Each window is the union of its daily sketches, so messages are read only once.
    """
    day = col("approach_date")
    daily_sketches = (
        extract_announcements(log)
        .select(
            "message_id",
            utc_date(col("approach_ts")).alias("approach_date"),
            xxhash64("asteroid_name").alias("name"),
        )
        .distinct()
        .groupBy(day)
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("name", precision).alias("names"),
        )
    )
    is_window_start = col("days_in") == 0
    return (
        daily_sketches.withColumn("days_in", explode(lit(list(range(DAYS_AHEAD)))))
        .groupBy(date_sub(day, "days_in").alias("approach_date"))
        .agg(
            F.max(when(is_window_start, col("messages"))).alias("messages"),
            F.max(when(is_window_start, hll_sketch_estimate("names"))).alias("bodies"),
            hll_sketch_estimate(hll_union_agg("names")).alias("bodies_ten_days"),
        )
        .filter(col("messages").isNotNull())
    )


def find_frequent_bodies(log: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return exact counts for names in at least ``1 / share_denominator`` of named messages."""
    messages = named_messages(log).select("message_id", "asteroid_name").distinct()
    counts = messages.groupBy("asteroid_name").agg(count("*").alias("messages"))
    # The scalar subquery reuses the shuffles of the counts, so the log is scanned once.
    counts_with_total = counts.withColumn(
        "total_messages", counts.agg(F.sum("messages")).scalar()
    )
    return counts_with_total.filter(
        col("messages") * share_denominator >= col("total_messages")
    )
