"""Streaming results are consistent across micro-batch boundaries, restarts and replays."""

import datetime
import json
import logging
import random
import re
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from orbitsift.jobs.studies import load_or_fit_visibility_tree
from orbitsift.operators import approaches
from orbitsift.plans import feed, messages_sql, streams, streams_sql
from orbitsift.plans.shared_sql import LINES_CTES
from orbitsift.schemas import MESSAGE, MESSAGE_LOG
from orbitsift.session import create_small_df
from orbitsift.sources import tables, topics
from orbitsift.sources.folder_table import FolderTable
from orbitsift.streaming import consumers, downloads, producer
from orbitsift.streaming.migration import migrate_legacy
from orbitsift.streaming.monitor import Monitor
from tests.support import (
    TABLE_SCHEMAS,
    assert_frames_equal,
    make_timestamp,
    bodies,
    create_df,
    land,
    make_message_row,
    payload,
    read_records,
    collect_sorted_rows,
    run_sql,
)


class FileStreamSource:
    """A landing directory and the streaming DataFrame that reads from it."""

    def __init__(self, spark, folder, table="approach_messages"):
        self.folder = folder / "inbox"
        self.schema = TABLE_SCHEMAS[table]
        self.folder.mkdir()
        self.stream = tables.read_raw_table(
            spark, str(self.folder), self.schema, streaming=True
        )

    def land(self, records):
        land(self.folder, records, self.schema)


def delete_last_commit(target):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(target).glob("**/_checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def count_nonempty_batches(run):
    return sum(progress.numInputRows > 0 for progress in run.query.recentProgress)


def get_last_plan(run):
    return run.query._jsq.explainInternal(False)


def run_with_replay(source, records, start_job, target):
    """Run a job on shuffled, overlapping halves of the input, replaying the last batch on restart."""
    records = random.Random(1).sample(records, len(records))
    midpoint = len(records) // 2
    source.land(records[:midpoint])
    start_job(source.stream, target).result()
    delete_last_commit(target)
    overlap = 0 if "line_id" in records[0] else midpoint // 3
    source.land(records[midpoint - overlap :])
    return start_job(source.stream, target).result()


RESUMABLE_JOBS = {
    "MESSAGE_CONSUME_JOB": ("approach_messages", consumers.archive_messages),
    "LARGE_APPROACHES": ("approach_messages", consumers.forward_large),
    "LARGE_APPROACH_MONITOR_JOB": ("approach_messages", Monitor().start),
    "SLIDING_MEAN_DIAMETER": ("approach_messages", Monitor(slide="1 minute").start),
    "APPROACH_TIME_WINDOWS": ("approach_messages", Monitor(clock="approach").start),
    "LEGACY_WINDOW_MEAN": ("legacy_messages", Monitor(delimited=True).start),
    "STREAM_BODY_STATUS": ("approach_messages", consumers.track_bodies),
    "STREAM_MESSAGE_QUARANTINE": ("approach_messages", consumers.quarantine_messages),
    "STREAM_ARRIVAL_BURSTS": ("approach_messages", consumers.track_bursts),
    "STREAM_FEED_UPSERT": ("feed_documents", producer.track_forecasts),
}


@pytest.fixture
def in_pieces(spark, tmp_path, target, sample_dir):
    def run_job(table, start_job):
        source = FileStreamSource(spark, tmp_path, table)
        return run_with_replay(
            source, read_records(sample_dir, table), start_job, target
        )

    return run_job


@pytest.mark.parametrize("name", RESUMABLE_JOBS, ids=str.lower)
def test_restart_causes_no_data_loss_or_duplicates(in_pieces, sample_dir, name):
    assert_frames_equal(
        in_pieces(*RESUMABLE_JOBS[name]),
        run_sql(sample_dir, getattr(streams_sql, name)),
    )


def test_alerts_resume_and_build_catalog_lookup_once_per_run(
    spark, in_pieces, tmp_path, sample_dir, monkeypatch
):
    catalog_df = tables.small_bodies(spark, sample_dir)
    topic_dir = f"{tmp_path}/inbox"
    bodies_by_name_spy = Mock(wraps=approaches.bodies_by_name)
    monkeypatch.setattr(approaches, "bodies_by_name", bodies_by_name_spy)
    runs = []

    def start_alerts(_, folder):
        runs.append(
            consumers.raise_alerts(
                topics.FolderTopic(spark, topic_dir), catalog_df, folder
            )
        )
        return runs[-1]

    alerts_df = in_pieces("approach_messages", start_alerts)
    assert_frames_equal(
        alerts_df, run_sql(sample_dir, streams_sql.STREAM_HAZARD_ALERTS)
    )
    assert (
        bodies_by_name_spy.call_count
        == len(runs)
        < sum(len(r.query.recentProgress) for r in runs)
    )
    assert "small_bodies" not in get_last_plan(runs[-1])


def test_each_legacy_message_is_republished_or_quarantined(
    spark, in_pieces, target, sample_dir
):
    def start_migration(log_df, folder):
        migration = migrate_legacy(
            log_df, topics.FolderTopic(spark, f"{folder}/topic"), folder
        )
        migration.quarantined.result()
        return migration.republished

    republished_df = in_pieces("legacy_messages", start_migration)
    quarantined_df = spark.read.parquet(f"{target}/quarantine")
    republished_ids = collect_sorted_rows(
        republished_df, col("message_id").cast("bigint")
    )
    expected_ids = run_sql(sample_dir, streams_sql.LEGACY_MIGRATION_JOB)[
        "message_id"
    ].to_pylist()
    assert [n for (n,) in republished_ids] == sorted(expected_ids)
    payload_by_id = {
        row["message_id"]: row["payload"]
        for row in read_records(sample_dir, "legacy_messages")
    }
    invalid_ids = sorted(payload_by_id.keys() - set(expected_ids))
    assert (
        collect_sorted_rows(quarantined_df, "message_id", "payload")
        == [(n, payload_by_id[n]) for n in invalid_ids]
        != []
    )
    payloads = [text for (text,) in collect_sorted_rows(republished_df, "payload")]
    assert all(
        text.isascii() and list(json.loads(text)) == MESSAGE.names for text in payloads
    )


def test_backlog_is_processed_in_multiple_batches(
    spark, tmp_path, target, sample_dir, settings
):
    settings({tables.BATCH_BYTES_SETTING: "150000"})
    source = FileStreamSource(spark, tmp_path)
    records = read_records(sample_dir, "approach_messages")
    for file_index in range(8):
        source.land(records[file_index::8])
    run = Monitor().start(source.stream, target)
    assert_frames_equal(
        run.result(), run_sql(sample_dir, streams_sql.LARGE_APPROACH_MONITOR_JOB)
    )
    assert 2 < count_nonempty_batches(run) < 8


def test_static_log_is_replayed_in_arrival_order(spark, target, settings):
    settings({tables.BATCH_BYTES_SETTING: "1", "spark.sql.adaptive.enabled": "false"})
    minutes = random.Random(2).sample(range(120), 120)
    log_df = create_df(
        spark,
        [make_message_row(minute, payload(), minute) for minute in minutes],
        MESSAGE_LOG,
    )
    run = Monitor(clock="sent", lateness="10 minutes").start(log_df, target)
    closed_windows = collect_sorted_rows(run.result(), "window_start", "messages")
    assert closed_windows == [(make_timestamp(start), 5) for start in range(0, 105, 5)]
    assert count_nonempty_batches(run) == 3


def test_processing_time_windows_advance_between_runs(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path)
    monitor = Monitor(clock="consumer", window="1 second")
    for batch in [{1: 1000, 2: 2000}, {2: 2000, 3: 7000}]:
        source.land(
            [make_message_row(n, payload(metres=metres)) for n, metres in batch.items()]
        )
        windows = collect_sorted_rows(monitor.start(source.stream, target).result())
        time.sleep(1)
    assert [window[2:] for window in windows] == [(2, 1500.0), (1, 7000.0)]


def test_processing_time_watermark_evicts_deduplication_state(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path)
    monitor = Monitor(
        clock="consumer", window="100 milliseconds", lateness="100 milliseconds"
    )
    for ids in [(1, 2), (3,)]:
        source.land([make_message_row(n, payload()) for n in ids])
        closed_windows = collect_sorted_rows(
            monitor.start(source.stream, target).result(), "messages"
        )
        time.sleep(0.5)
    assert closed_windows == [(2,)]
    ids = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{target}/_checkpoint")
    )
    assert collect_sorted_rows(ids, "key.message_id") == [(3,)]


def test_producer_excludes_responses_from_shuffles_and_python_udfs(
    spark, target, awkward_dir
):
    documents_df = tables.feed_documents(spark, awkward_dir, streaming=True)
    run = producer.publish_feed(
        documents_df, topics.FolderTopic(spark, f"{target}/topic"), target
    )
    run.result()
    node = run.query._jsq.streamingQuery().lastExecution().executedPlan()
    columns_by_node = {}
    while node.children().nonEmpty():
        columns_by_node[node.nodeName()] = list(node.schema().fieldNames())
        node = node.children().head()
    assert columns_by_node["Exchange"] == [
        "fetch_id",
        "fetched_at",
        "usable",
        "upcoming",
    ]
    assert "response" not in columns_by_node["ArrowEvalPython"]
    assert re.search(
        r"ArrowEvalPython \[first_in_batch\(fetch_id#\w+\)", get_last_plan(run)
    )


def test_class_summary_resumes(spark, in_pieces, sample_dir):
    catalog_df = tables.small_bodies(spark, sample_dir)
    summary_df = in_pieces(
        "catalog_lines",
        lambda lines_df, folder: downloads.track_class_summary(
            catalog_df, lines_df, folder
        ),
    )
    assert_frames_equal(
        summary_df, run_sql(sample_dir, streams_sql.STREAM_CLASS_SUMMARY_REFRESH)
    )


def test_producer_and_monitor_resume_together(spark, in_pieces, sample_dir):
    def start_pipeline(documents_df, folder):
        topic = topics.FolderTopic(spark, f"{folder}/topic")
        producer.publish_feed(documents_df, topic, folder).result()
        return Monitor().start(topic.subscribe(), f"{folder}/means")

    means_df = in_pieces("feed_documents", start_pipeline)
    assert_frames_equal(means_df, run_sql(sample_dir, streams_sql.FEED_TO_MONITOR_JOB))


def assert_each_approach_once(result_df, data_dir):
    decoded_rows = (
        run_sql(data_dir, messages_sql.DECODE_MESSAGES)
        .select(result_df.columns)
        .to_pylist()
    )
    input_rows = {
        (name, approach_ts.replace(tzinfo=datetime.UTC), *rest)
        for name, approach_ts, *rest in (row.values() for row in decoded_rows)
        if name is not None and approach_ts is not None
    }
    output_rows = collect_sorted_rows(result_df)
    assert set(output_rows) <= input_rows
    assert [row[:2] for row in output_rows] == sorted({row[:2] for row in input_rows})


def test_each_approach_is_emitted_once(spark, data_dir):
    assert_each_approach_once(
        streams.stream_distinct_approaches(spark, data_dir), data_dir
    )


def test_restart_emits_no_duplicate_approaches(in_pieces, sample_dir):
    result_df = in_pieces("approach_messages", consumers.announce_approaches)
    assert_each_approach_once(result_df, sample_dir)


def test_scoring_resumes_with_saved_model(spark, in_pieces, sample_dir):
    # A model fitted on the second catalog would predict 0 for every line.
    catalogs = iter([tables.small_bodies(spark, sample_dir), bodies(spark, [])])

    def start_scoring(lines_df, folder):
        model = load_or_fit_visibility_tree(next(catalogs), f"{folder}-model")
        return downloads.score_downloads(model, lines_df, folder)

    scores_df = in_pieces("catalog_lines", start_scoring)
    labels_sql = f"""WITH {LINES_CTES} SELECT line_id, id, if(albedo >= 0.25, 1, 0) AS can_be_seen
        FROM sound WHERE h + epoch + diameter + diameter_sigma IS NOT NULL"""
    assert_frames_equal(scores_df.drop("prediction"), run_sql(sample_dir, labels_sql))
    assert (
        scores_df.filter("prediction = can_be_seen").count() >= 0.93 * scores_df.count()
    )


def test_scoring_handles_empty_training_data(spark, empty_dir):
    assert streams.stream_score_downloads(spark, empty_dir).isEmpty()


def test_every_message_is_clean_or_quarantined(spark, target, awkward_dir):
    log_df = tables.approach_messages(spark, awkward_dir, streaming=True)
    quarantined_df = consumers.quarantine_messages(log_df, target).result()
    clean_df = spark.read.parquet(f"{target}/outcome=clean").drop("reason", "payload")
    decoded_table = run_sql(awkward_dir, messages_sql.DECODE_MESSAGES)
    assert_frames_equal(clean_df, decoded_table.drop_null())
    assert clean_df.count() + quarantined_df.count() == decoded_table.num_rows


def test_closed_window_is_finalized_and_evicted_from_state(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path)
    monitor = Monitor(clock="sent", lateness="10 minutes")

    def process_batch(*events):
        source.land(
            [
                make_message_row(n, payload(metres=metres), minute)
                for n, metres, minute in events
            ]
        )
        run = monitor.start(source.stream, target)
        return collect_sorted_rows(
            run.result(), "window_start", "messages", "avg_diameter"
        )

    assert (
        process_batch((1, 1000, 0), (2, 4000, 5), (3, 1000, 14.99), (4, 999, 60)) == []
    )
    # Message 5 is just under ten minutes behind message 3, so it is within the watermark delay.
    assert process_batch((1, 1000, 0), (5, 2000, 4.995), (6, 1000, 15)) == [
        (make_timestamp(0), 2, 1500.0)
    ]
    assert process_batch((7, 9000, 1), (8, 1000, 20)) == [
        (make_timestamp(0), 2, 1500.0),
        (make_timestamp(5), 1, 4000.0),
    ]
    for operator_id, expected_count in [(0, 3), (1, 3)]:
        state_reader = spark.read.format("statestore").option("operatorId", operator_id)
        assert state_reader.load(f"{target}/_checkpoint").count() == expected_count


def test_watermark_bounds_consumer_deduplication_state(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path)
    # Message 1 is retried a minute later, and message 3 exceeds the one-hour watermark delay.
    for batch in [[(1, 0)], [(1, 1), (2, 300)], [(3, 200), (4, 290)]]:
        source.land([make_message_row(n, payload(), minute) for n, minute in batch])
        status_df = consumers.track_bodies(
            source.stream, target, lateness="1 hour"
        ).result()
    assert collect_sorted_rows(status_df, "messages", "last_arrival_ts") == [
        (3, make_timestamp(300))
    ]
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{target}/_checkpoint")
    )
    assert collect_sorted_rows(state_df, "key.message_id") == [(2,), (4,)]


def test_most_duplicates_are_dropped_before_stateful_operator(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path)
    source.land([make_message_row(1, payload())] * 30_000 + [make_message_row(2, None)])
    run = consumers.archive_messages(source.stream, target)
    assert collect_sorted_rows(run.result(), "message_id") == [(1,), (2,)]
    assert (
        run.query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]
        < 10
    )


def test_processing_time_windows_ignore_topic_timestamps(spark, data_dir):
    started_at = datetime.datetime.now(datetime.UTC)
    windows = collect_sorted_rows(streams.wall_clock_window_mean(spark, data_dir))
    ended_at = datetime.datetime.now(datetime.UTC)
    large_diameters = run_sql(data_dir, streams_sql.LARGE_APPROACHES)[
        "estimated_diameter"
    ].to_pylist()
    assert all(start <= ended_at and end > started_at for start, end, _, _ in windows)
    assert sum(n for _, _, n, _ in windows) == len(large_diameters)
    assert sum(n * mean for _, _, n, mean in windows) == pytest.approx(
        sum(large_diameters)
    )


def test_running_monitor_updates_table_as_messages_arrive(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path)
    run = Monitor(min_metres=10, window="1 hour").start(
        source.stream, target, every="0 seconds"
    )
    try:
        for n, (metres, mean) in enumerate([(10, 10.0), (30, 20.0)]):
            source.land([make_message_row(n, payload(metres=metres), 59 - n)])
            run.query.processAllAvailable()
            assert collect_sorted_rows(FolderTable(spark, target).read()) == [
                (make_timestamp(0), make_timestamp(60), n + 1, mean)
            ]
    finally:
        run.query.stop()


def test_starting_stream_preserves_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.message_consume_job(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_published_messages_are_ascii_json_with_schema_fields(
    spark, target, awkward_dir, caplog
):
    caplog.set_level(logging.INFO, "orbitsift")
    documents_df = tables.feed_documents(spark, awkward_dir, streaming=True)
    topic = topics.FolderTopic(spark, f"{target}/topic")
    published_df = producer.publish_feed(documents_df, topic, target).result()
    payloads = [text for (text,) in collect_sorted_rows(published_df, "payload")]
    assert all(
        text.isascii() and list(json.loads(text)) == MESSAGE.names for text in payloads
    )
    assert "Böö 星 😀" in {json.loads(text)["asteroid_name"] for text in payloads}
    assert "'unusable': 13" in caplog.text
    expected_df = feed.encode_messages(spark, awkward_dir)
    assert_frames_equal(published_df.select(*expected_df.columns), expected_df)


def test_kafka_round_trip_preserves_message_id_and_sent_ts(spark):
    message_row = ("7/2024-01-06/0", make_timestamp(1.25), "{}")
    sent_df = create_small_df(
        spark, [message_row], "message_id string, sent_ts timestamp, payload string"
    )
    external_df = spark.sql("SELECT CAST('ping' AS BINARY) AS value")
    kafka_df = topics.to_kafka(sent_df).unionByName(
        external_df, allowMissingColumns=True
    )
    metadata = {
        "topic": "t",
        "partition": 3,
        "offset": 9,
        "timestamp": make_timestamp(2),
    }
    log_df = topics.from_kafka(
        kafka_df.withColumns({k: lit(v) for k, v in metadata.items()})
    )
    assert log_df.columns == MESSAGE_LOG.names
    assert collect_sorted_rows(log_df, *sent_df.columns) == [
        message_row,
        ("t:3:9", make_timestamp(2), "ping"),
    ]


def test_open_topic_parses_kafka_uri(spark):
    # The hostnames are placeholders.
    topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092/sky?maxOffsetsPerTrigger=5"
    )
    assert topic.name == "sky"
    assert topic.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "5",
    }
