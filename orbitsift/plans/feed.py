"""Queries on the raw responses of the approach feed."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from orbitsift.jobs.feed import audit_feed, store_records
from orbitsift.operators import feed
from orbitsift.session import make_scratch_path
from orbitsift.sources.tables import feed_documents

OUTLOOK_REFERENCE_DATE = datetime.date(2024, 1, 5)


def approach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with one typed record per listed object."""
    return store_records(
        feed_documents(spark, data_dir), make_scratch_path(spark, "records")
    )


def upcoming_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects listed for the ten days after each fetch, with their raw feed values."""
    return feed.filter_upcoming_listings(
        feed.flatten_feed(feed_documents(spark, data_dir))
    ).distinct()


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON messages that the producer would publish, for a dry run or a backfill."""
    return feed.build_feed_messages(
        feed.get_upcoming_by_fetch(feed_documents(spark, data_dir))
    ).distinct()


def all_listed_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all approaches for each listed object, not just the first, and flag the closest."""
    return feed.explode_approaches(feed_documents(spark, data_dir))


def feed_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response's structure and declared object count, and quarantine failures."""
    return audit_feed(
        feed_documents(spark, data_dir), make_scratch_path(spark, "feed-audit")
    )


def feed_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and usable fetches per day to find the dates that need a backfill."""
    return feed.compute_daily_coverage(feed_documents(spark, data_dir))


def ten_day_outlook(
    spark: SparkSession, data_dir: str, today: datetime.date = OUTLOOK_REFERENCE_DATE
) -> DataFrame:
    """Summarise the feed listings for each of the ten days after ``today``."""
    return feed.build_outlook(feed_documents(spark, data_dir), today)


def approach_forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revisions to each approach's predicted miss distance across fetches."""
    return feed.find_forecast_revisions(feed_documents(spark, data_dir))


def forecast_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute miss distance error relative to the latest forecast, by lead time in days."""
    return feed.compute_forecast_errors(feed_documents(spark, data_dir))
