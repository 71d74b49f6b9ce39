"""Streaming consumers that forward messages or maintain tables derived from them.

Each reads a topic log as a stream and deduplicates redelivered messages. By default, every id is
kept in state. Setting ``lateness``, such as ``"2 days"``, adds a watermark: only recent ids are
kept, and messages whose arrival time lags that far behind the latest one seen are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orbitsift.functions.times import SECONDS_PER_MINUTE
from orbitsift.operators import approaches, messages
from orbitsift.operators.messages import APPROACH_KEY, HAZARD_FLAG, decode_messages
from orbitsift.operators.windows import LARGE_DIAMETER_METRES, filter_large_approaches
from orbitsift.sources.topics import Topic
from orbitsift.streaming.repeats import deduplicate_stream
from orbitsift.streaming.sinks import (
    StreamRun,
    append_to,
    refresh_derived_table,
    upsert_into,
)

# Number of stored messages sampled to find frequent names. Used only to mitigate join skew.
TYPICAL_MESSAGES = 20_000


def _select_envelope(log: DataFrame) -> DataFrame:
    return log.select("message_id", "arrival_ts", "payload")


def _deduplicate_messages(df: DataFrame, lateness: str | None) -> DataFrame:
    return deduplicate_stream(
        df, ["message_id"], ("arrival_ts", lateness) if lateness else None
    )


def get_raw_messages(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Return deduplicated messages with their partition, offset and raw payload."""
    return _deduplicate_messages(log.drop("sent_ts"), lateness)


def archive_messages(
    log: DataFrame,
    target: str,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Append every raw message to a table."""
    return append_to(get_raw_messages(log, lateness), target, every)


def forward_large(
    log: DataFrame,
    target: str,
    min_metres: float = LARGE_DIAMETER_METRES,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Append every message about a large object to a typed table."""
    large_df = filter_large_approaches(
        decode_messages(_select_envelope(log)), min_metres
    )
    return append_to(_deduplicate_messages(large_df, lateness), target, every)


def announce_approaches(
    log: DataFrame,
    target: str,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Append each approach when first seen, dropping duplicates while its key remains in state."""
    value_cols = ["estimated_diameter", "distance_to_earth_km"]
    watermark = ("arrival_ts", lateness) if lateness else None
    first_seen_df = deduplicate_stream(
        approaches.extract_announcements(log, *value_cols), APPROACH_KEY, watermark
    )
    return append_to(
        first_seen_df.select(*APPROACH_KEY, "message_id", *value_cols), target, every
    )


def quarantine_messages(
    log: DataFrame,
    target: str,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Send each message to ``target/outcome=quarantine`` or, typed, to ``target/outcome=clean``.

    Both tables belong to one sink, so a micro-batch reaches both or neither. The run reads the
    quarantine, in which each message has its reason and its payload.
    """
    is_invalid = col("reason").isNotNull()
    validated_df = messages.validate_messages(_select_envelope(log)).withColumns(
        {
            "payload": when(is_invalid, col("payload")),
            "outcome": when(is_invalid, "quarantine").otherwise("clean"),
        }
    )
    run = append_to(
        _deduplicate_messages(validated_df, lateness),
        target,
        every,
        split_by=["outcome"],
    )

    def read_quarantine() -> DataFrame:
        return (
            run.read()
            .filter("outcome = 'quarantine'")
            .select("message_id", "reason", "payload")
        )

    return StreamRun(run.query, read_quarantine)


def raise_alerts(
    topic: Topic,
    catalog: DataFrame,
    target: str,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Append messages flagged as hazardous by the feed or by the catalog as of query start."""
    decoded_df = decode_messages(
        _select_envelope(topic.subscribe()),
        *APPROACH_KEY,
        "distance_to_earth_km",
        HAZARD_FLAG,
    )
    names_df = decode_messages(topic.read().select("payload"), "asteroid_name")
    # Collect the sample in a separate query so that the limit scans only a few files.
    sample_df = catalog.sparkSession.createDataFrame(
        names_df.limit(TYPICAL_MESSAGES).toArrow()
    )
    alerts_df = approaches.build_hazard_alerts(
        _deduplicate_messages(decoded_df, lateness), catalog, sample_df
    )
    return append_to(alerts_df, target, every)


def track_bodies(
    log: DataFrame,
    target: str,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Maintain a table of each body's latest announcement and running totals."""
    named_df = approaches.named_messages(
        log, "estimated_diameter", "approach_ts", "distance_to_earth_km", HAZARD_FLAG
    )
    status_df = approaches.aggregate_body_status(
        _deduplicate_messages(named_df, lateness)
    )
    return upsert_into(status_df, target, ["asteroid_name"], every)


def track_quantiles(
    log: DataFrame,
    target: str,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Maintain a table of diameter, velocity and distance quantiles per arrival date."""
    measure_cols = ["estimated_diameter", "velocity_km_h", "distance_to_earth_km"]
    decoded_df = _deduplicate_messages(
        decode_messages(_select_envelope(log), *measure_cols), lateness
    )
    quantiles_df = approaches.compute_daily_quantiles(decoded_df)
    return upsert_into(quantiles_df, target, ["arrival_date", "measure"], every)


def track_bursts(
    log: DataFrame,
    target: str,
    gap_seconds: int = 5 * SECONDS_PER_MINUTE,
    *,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamRun:
    """Maintain a table of activity bursts (sessions) for each topic partition.

    A session window would require a watermark, which drops late messages, and would process each
    topic partition in a single task. Aggregating by time slot avoids both, and a late message can
    still merge two bursts.
    """
    arrivals_df = _deduplicate_messages(
        log.select("message_id", "partition_no", "arrival_ts"), lateness
    )
    return refresh_derived_table(
        messages.aggregate_activity_slots(arrivals_df, gap_seconds),
        ["partition_no", "slot"],
        lambda slots_df: messages.bursts(slots_df, gap_seconds),
        target,
        every,
    )
