"""Tests for the versioned Parquet table and the scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from orbitsift.session import CHECKPOINT_DIR_SETTING, get_scratch_root, create_small_df
from orbitsift.sources import folder_table
from orbitsift.sources.folder_table import FolderTable
from tests.support import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "k string, v int")


def test_append_and_replace(spark, target, pairs):
    table = FolderTable(spark, target)
    table.append(pairs(("a", 1)))
    table.append(pairs(("a", 1), ("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1), ("b", 2)]
    table.replace(pairs())
    assert FolderTable(spark, target).read().dtypes == [("k", "string"), ("v", "int")]
    assert table.read().isEmpty()
    assert len(table.superseded()) == 2


def test_reading_missing_table_requires_schema(spark, target, pairs):
    assert FolderTable(spark, target, pairs().schema).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, target).read()


def test_upserts_are_merged_on_read_and_compacted(spark, target, pairs, monkeypatch):
    monkeypatch.setattr(folder_table, "UPSERTS_PER_REWRITE", 2)
    expected = {}
    for changes in [{"a": 1, None: 1}, {"b": 2}, {"a": None}, {None: 4}, {}]:
        FolderTable(spark, target).upsert(pairs(*changes.items()), ["k"])
        expected |= changes
        rows = collect_sorted_rows(FolderTable(spark, target).read())
        assert len(rows) == len(expected) and dict(rows) == expected
    assert len(FolderTable(spark, target).superseded()) == 4


def test_append_is_idempotent_for_replayed_batch(spark, target, pairs):
    table = FolderTable(spark, target)
    assert table.append(pairs(("a", 1)), number=0)
    assert not table.append(pairs(("a", 1)), number=0)
    assert table.read().count() == 1


def test_existing_table_rejects_stream_with_reset_checkpoint(spark, target, pairs):
    table = FolderTable(spark, target)
    table.append(pairs(("a", 1)), number=5)
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(pairs(("b", 2)), number=0)


def test_failed_write_leaves_table_unchanged(spark, target, pairs):
    table = FolderTable(spark, target)
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(8).select(raise_error("lost").cast("string").alias("k"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, number=1)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.replace(pairs(("b", 2)), number=1)
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_scratch_root_requires_shared_checkpoint_dir():
    cluster_session = make_fake_cluster_session(
        {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}
    )
    assert get_scratch_root(cluster_session) == "hdfs:///shared/orbitsift"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_root(make_fake_cluster_session({}))
