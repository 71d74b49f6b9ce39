"""Streaming sinks and helpers for starting queries.

Each query stores its checkpoint in ``_checkpoint`` under its target, so the checkpoint and output
stay together. ``every`` is the trigger interval, such as ``"30 seconds"``; if it is omitted, the
query processes all available data and stops.
"""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orbitsift.session import is_local_mode
from orbitsift.sources.folder_table import FolderTable
from orbitsift.sources.folders import Folder

log = logging.getLogger(__name__)

LOG_INTERVAL_SECONDS = 10

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State may hold every id ever seen, so store it on disk and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A plain rename is atomic on a mounted disk; the default manager spawns processes for each rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        await_with_progress(self.query)
        return self.read()


def await_with_progress(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging each micro-batch's row count and observed metrics."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(LOG_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                metrics = {
                    name: row.asDict() for name, row in progress.observedMetrics.items()
                }
                log.info(
                    "Batch %d read %d rows. %s",
                    last_batch_id,
                    progress.numInputRows,
                    metrics or "",
                )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    with _start_lock:
        unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def start(
    spark: SparkSession, writer: DataStreamWriter, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in ``target``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    settings = dict(_STATE_STORE_DEFAULTS)
    if Folder(spark, target).is_mounted():
        settings |= _MOUNTED_DISK_DEFAULTS
    if is_local_mode(spark):
        # Each partition commits a state store in every batch; 200 are too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session config at startup, so the settings can be reverted afterwards.
    with _apply_default_settings(spark, settings):
        return writer.start()


def to_console(
    stream: DataFrame,
    checkpoint_dir: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Print every row of a stream as a line of JSON, fetching one partition at a time."""

    def print_batch(batch_df: DataFrame, _: int) -> None:
        json_lines = batch_df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        )
        for (line,) in json_lines.toLocalIterator():
            print(line, flush=True)

    return start_foreach_batch(stream, output_mode, print_batch, checkpoint_dir, every)


def append_to(
    stream: DataFrame,
    target: str,
    every: str | None = None,
    split_by: Sequence[str] = (),
) -> StreamRun:
    """Append each row exactly once to a Parquet directory partitioned by ``split_by``."""
    spark = stream.sparkSession
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*split_by)
        .option("path", target)
    )
    query = start(spark, writer, target, every)
    return StreamRun(query, lambda: spark.read.schema(stream.schema).parquet(target))


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its id. A restart may replay the last one."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return start(stream.sparkSession, writer, target, every)


def evaluate(batch_df: DataFrame) -> None:
    """Force full evaluation of a micro-batch so that the query can commit its state.

    A write normally does this, but is skipped for a replayed batch that is already in the table.
    """
    batch_df.write.format("noop").mode("append").save()


def _upsert(
    table: FolderTable, key: Sequence[str], changed: DataFrame, batch_id: int
) -> None:
    if not table.upsert(changed, key, batch_id):
        evaluate(changed)


def upsert_into(
    stream: DataFrame, target: str, key: Sequence[str], every: str | None = None
) -> StreamRun:
    """Upsert the changed rows of a streaming aggregate into a ``FolderTable``."""
    table = FolderTable(stream.sparkSession, target, stream.schema)
    query = start_foreach_batch(
        stream, "update", partial(_upsert, table, key), target, every
    )
    return StreamRun(query, table.read)


def refresh_derived_table(
    stream: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    every: str | None = None,
) -> StreamRun:
    """Refresh the ``FolderTable`` at ``target`` by applying ``transform`` to a streaming aggregate.

    Use this when result rows can be deleted or a maximum can decrease, which streaming state
    cannot express. The aggregate itself is upserted into ``target/state``.
    """
    spark = stream.sparkSession
    state_table = FolderTable(spark, f"{target}/state", stream.schema)
    derived_table = FolderTable(spark, target)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        _upsert(state_table, key, changed, batch_id)
        derived_table.replace(transform(state_table.read()), batch_id)

    def read_output() -> DataFrame:
        return (
            derived_table.read()
            if derived_table.exists()
            else transform(state_table.read())
        )

    return StreamRun(
        start_foreach_batch(stream, "update", write_batch, target, every), read_output
    )
