"""Batch queries over the message topic log."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from orbitsift.operators import approaches, messages
from orbitsift.operators.downloads import sound_rows
from orbitsift.sources.tables import (
    approach_messages,
    catalog_lines,
    feed_documents,
    legacy_messages,
    small_bodies,
)

WATCHLIST_START = datetime.datetime(2024, 2, 1, tzinfo=datetime.UTC)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into six typed fields and deduplicate them."""
    messages_df = approach_messages(spark, data_dir).select(
        "message_id", "arrival_ts", "payload"
    )
    return messages.decode_messages(messages_df).distinct()


def decode_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate comma-separated messages, reading the diameter from the third field."""
    return messages.decode_delimited(legacy_messages(spark, data_dir)).distinct()


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for duplicate deliveries, missing offsets and late messages."""
    return messages.audit_deliveries(approach_messages(spark, data_dir))


def daily_approach_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise approach counts (total, hazardous, large), distance and velocity per day."""
    return approaches.build_daily_summary(approach_messages(spark, data_dir))


def closest_approaches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest approaches per day, using the latest forecast for each."""
    return approaches.get_closest_per_day(approach_messages(spark, data_dir))


def body_approach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each body's approach history, with time gaps and a flag for new minimum distances."""
    return approaches.build_approach_history(approach_messages(spark, data_dir))


def approach_catalog_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check announced bodies for missing catalog records and diameter or hazard flag mismatches."""
    messages_df = approach_messages(spark, data_dir)
    return approaches.compare_with_catalog(messages_df, small_bodies(spark, data_dir))


def catalog_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to the catalog's hazard flag and MOID as of its arrival time."""
    messages_df = approach_messages(spark, data_dir)
    updates_df = sound_rows(catalog_lines(spark, data_dir))
    return approaches.join_catalog_as_of_arrival(
        messages_df, small_bodies(spark, data_dir), updates_df
    )


def hazard_watchlist(
    spark: SparkSession, data_dir: str, since: datetime.datetime = WATCHLIST_START
) -> DataFrame:
    """List potentially hazardous bodies with their next announced approach at or after ``since``."""
    messages_df = approach_messages(spark, data_dir)
    return approaches.build_watchlist(small_bodies(spark, data_dir), messages_df, since)


def feed_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approaches per day found in the feed only, the topic only, or both."""
    messages_df = approach_messages(spark, data_dir)
    return approaches.reconcile(feed_documents(spark, data_dir), messages_df)


def approx_distinct_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of approaching bodies per day and per ten-day period."""
    return approaches.estimate_distinct_bodies(approach_messages(spark, data_dir))


def frequent_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bodies that appear most frequently in the topic (heavy hitters)."""
    return approaches.find_frequent_bodies(approach_messages(spark, data_dir))
