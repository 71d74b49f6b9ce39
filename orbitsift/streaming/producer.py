"""Streaming jobs that consume landed feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from orbitsift.operators import feed
from orbitsift.operators.messages import APPROACH_KEY
from orbitsift.sources.topics import Topic
from orbitsift.streaming.repeats import deduplicate_stream
from orbitsift.streaming.sinks import StreamRun, start, upsert_into


def publish_feed(
    documents: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    days_ahead: int = feed.DAYS_AHEAD,
    every: str | None = None,
) -> StreamRun:
    """Deduplicate fetches and publish their messages to ``topic``.

    Responses are parsed before deduplication, so only the extracted messages are shuffled.
    Unusable responses are skipped and counted in the observed metric ``responses``.
    """
    fetches = deduplicate_stream(
        feed.get_upcoming_by_fetch(documents, days_ahead), ["fetch_id"]
    )
    observed_df = fetches.observe(
        "responses", count_if(~col("usable")).alias("unusable")
    )
    writer = topic.publisher(feed.build_feed_messages(observed_df))
    return StreamRun(
        start(documents.sparkSession, writer, checkpoint_dir, every), topic.read
    )


def track_forecasts(
    documents: DataFrame, target: str, every: str | None = None
) -> StreamRun:
    """Upsert the latest forecast for each approach, ignoring older forecasts that arrive late."""
    return upsert_into(
        feed.get_latest_forecasts(documents), target, APPROACH_KEY, every
    )
