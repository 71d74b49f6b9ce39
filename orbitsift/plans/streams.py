"""Streaming queries that process an entire table and return the final contents of the sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orbitsift.jobs.studies import load_or_fit_visibility_tree
from orbitsift.operators.messages import decode_messages, extract_message_fields
from orbitsift.session import make_scratch_path
from orbitsift.sources import tables
from orbitsift.sources.topics import FolderTopic
from orbitsift.streaming import consumers, downloads, producer
from orbitsift.streaming.migration import migrate_legacy
from orbitsift.streaming.monitor import Monitor
from orbitsift.streaming.sinks import await_with_progress


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.approach_messages(spark, data_dir, streaming=True)


def _run_monitor(monitor: Monitor, messages_df: DataFrame) -> DataFrame:
    return monitor.start(
        messages_df, make_scratch_path(messages_df.sparkSession, "monitor")
    ).result()


def _publish_to_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    scratch_dir = make_scratch_path(spark, "producer")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    documents_df = tables.feed_documents(spark, data_dir, streaming=True)
    await_with_progress(producer.publish_feed(documents_df, topic, scratch_dir).query)
    return topic


def feed_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per object listed for the next ten days, and read them back."""
    return extract_message_fields(
        _publish_to_topic(spark, data_dir).read().select("payload")
    )


def feed_to_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and monitor end to end, from feed responses to five-minute mean diameters."""
    return _run_monitor(Monitor(), _publish_to_topic(spark, data_dir).subscribe())


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecast for each approach as feed responses arrive."""
    documents_df = tables.feed_documents(spark, data_dir, streaming=True)
    return producer.track_forecasts(
        documents_df, make_scratch_path(spark, "forecasts")
    ).result()


def message_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the topic's raw messages."""
    messages_df = _read_message_stream(spark, data_dir)
    return consumers.archive_messages(
        messages_df, make_scratch_path(spark, "archive")
    ).result()


def large_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed messages for objects at least 1000 metres in diameter."""
    output_dir = make_scratch_path(spark, "large")
    return consumers.forward_large(
        _read_message_stream(spark, data_dir), output_dir
    ).result()


def large_approach_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean diameter of large objects in five-minute tumbling windows by arrival time."""
    return _run_monitor(Monitor(), _read_message_stream(spark, data_dir))


def sliding_mean_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean diameter of large objects in five-minute windows sliding every minute."""
    return _run_monitor(
        Monitor(slide="1 minute"), _read_message_stream(spark, data_dir)
    )


def approach_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean diameter of large objects in five-minute tumbling windows by approach time."""
    return _run_monitor(
        Monitor(clock="approach"), _read_message_stream(spark, data_dir)
    )


def watermarked_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute means by send time with a ten-minute watermark, emitting each once."""
    messages_df = tables.approach_messages(spark, data_dir)
    return _run_monitor(Monitor(clock="sent", lateness="10 minutes"), messages_df)


def wall_clock_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute means by processing time, for topics with unreliable timestamps."""
    return _run_monitor(
        Monitor(clock="consumer"), _read_message_stream(spark, data_dir)
    )


def legacy_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the large-object monitor on legacy comma-separated messages."""
    legacy_df = tables.legacy_messages(spark, data_dir, streaming=True)
    return _run_monitor(Monitor(delimited=True), legacy_df)


def legacy_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish comma-separated messages as JSON, then read them back and parse them."""
    scratch_dir = make_scratch_path(spark, "migration")
    legacy_df = tables.legacy_messages(spark, data_dir, streaming=True)
    migration = migrate_legacy(
        legacy_df, FolderTopic(spark, f"{scratch_dir}/topic"), scratch_dir
    )
    await_with_progress(migration.quarantined.query)
    original_id = col("message_id").cast("bigint").alias("message_id")
    republished_df = migration.republished.result()
    return decode_messages(republished_df.select(original_id, "arrival_ts", "payload"))


def stream_distinct_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate approaches, keeping the first message for each."""
    output_dir = make_scratch_path(spark, "announced")
    return consumers.announce_approaches(
        _read_message_stream(spark, data_dir), output_dir
    ).result()


def stream_body_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest message and running totals for each body."""
    output_dir = make_scratch_path(spark, "bodies")
    return consumers.track_bodies(
        _read_message_stream(spark, data_dir), output_dir
    ).result()


def stream_hazard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with orbit data for each message flagged as hazardous by the feed or catalog."""
    catalog_df = tables.small_bodies(spark, data_dir)
    output_dir = make_scratch_path(spark, "alerts")
    topic = FolderTopic(spark, f"{data_dir}/approach_messages.parquet")
    return consumers.raise_alerts(topic, catalog_df, output_dir).result()


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined messages with their failure reasons; write valid ones to a clean table."""
    output_dir = make_scratch_path(spark, "validation")
    return consumers.quarantine_messages(
        _read_message_stream(spark, data_dir), output_dir
    ).result()


def stream_arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group arrivals in each topic partition into sessions, split by gaps of over five minutes."""
    messages_df = _read_message_stream(spark, data_dir)
    return consumers.track_bursts(
        messages_df, make_scratch_path(spark, "bursts")
    ).result()


def stream_approach_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diameter, velocity and distance quantiles per arrival day."""
    output_dir = make_scratch_path(spark, "quantiles")
    return consumers.track_quantiles(
        _read_message_stream(spark, data_dir), output_dir
    ).result()


def stream_class_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog summary per orbit class after applying all downloaded updates."""
    catalog_df = tables.small_bodies(spark, data_dir)
    output_dir = make_scratch_path(spark, "classes")
    lines_df = tables.catalog_lines(spark, data_dir, streaming=True)
    return downloads.track_class_summary(catalog_df, lines_df, output_dir).result()


def stream_score_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score downloaded records with a saved visibility decision tree trained on the catalog."""
    scratch_dir = make_scratch_path(spark, "scoring")
    model = load_or_fit_visibility_tree(
        tables.small_bodies(spark, data_dir), f"{scratch_dir}/model"
    )
    lines_df = tables.catalog_lines(spark, data_dir, streaming=True)
    return downloads.score_downloads(model, lines_df, f"{scratch_dir}/scores").result()
