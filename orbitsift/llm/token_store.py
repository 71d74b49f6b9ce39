"""Sharded binary storage for a tokenised corpus, with random access to individual tokens.

A store is a directory containing ``shards/``, in the ``token_shards`` format, and the Parquet table
``index``, which lists each shard and its starting token offset in the corpus. Tasks write shards
under unique file names, and only indexed shards are read, so a failed or retried task can at
worst leave orphaned files.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from orbitsift.llm import arrays, tasks
from orbitsift.llm.checkpoints import checkpoint
from orbitsift.llm.token_shards import TokenShard, serialise_shard
from orbitsift.llm.tokenizing import encode
from orbitsift.operators.ordering import with_running_aggregates
from orbitsift.sources.folders import Folder

SHARD_TOKENS = 2**22

_INDEX_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_docs bigint, n_bytes bigint"
)


class TokenStore:
    """A token store at a path PyArrow can access from all executors: a mount, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shards = f"{self._folder.address()}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

        A shard is flushed once it reaches ``shard_tokens``, but never mid-document. Null or empty
        text is stored as just the end id. Every row is written: null ids sort first, and ties are
        broken by a hash of the text. Empty input creates a store with no shards, and an existing
        store raises ``FileExistsError``. ``tokenizer_file`` must be readable on the executors.

        Very long text produces a larger shard rather than being truncated. Columns other than
        ``doc_id`` and ``text`` are ignored, regardless of name.
        """
        if self._folder.has("index"):
            raise FileExistsError(
                f"There is a token store at {self._folder.path} already."
            )
        texts_df = docs.select(col("doc_id").cast("bigint"), "text").toDF(
            "doc_id", "text"
        )
        sort_keys = ["doc_id", xxhash64("text")]
        # Duplicate rows can be stored in any order, so salt by input partition id to avoid skew.
        partitioned_df = texts_df.repartitionByRange(*sort_keys, spark_partition_id())
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
        write_partition = partial(
            _write_shards,
            folder=self._shards,
            tokenise=partial(encode, tokenizer_file=tokenizer_file, end_id=end_id),
            shard_tokens=shard_tokens,
        )
        written_df = tasks.map_partitions(
            sorted_df, write_partition, _INDEX_SCHEMA.replace("start bigint, ", "")
        )
        ordering_cols = {
            "part": spark_partition_id(),
            "number": monotonically_increasing_id(),
        }
        shards_df = checkpoint(written_df.withColumns(ordering_cols), "shards")
        offsets_df = with_running_aggregates(
            shards_df, [], ["number"], col("part"), {"n_tokens": F.sum}
        )
        index_df = offsets_df.withColumn("start", coalesce("n_tokens_before", lit(0)))
        columns = ["file", "start", "n_tokens", "n_docs", "n_bytes"]
        index_df.select(*columns).write.parquet(f"{self._folder.path}/index")
        return self

    def index(self) -> DataFrame:
        """Return each shard's ``file``, ``start``, ``n_tokens``, ``n_docs`` and ``n_bytes``."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self._folder.path}/index"
        )

    def documents(self) -> DataFrame:
        """Read back ``doc_id``, the corpus offset ``start``, ``n_tokens`` and binary ``ids``."""
        # The index is tiny but each row expands to a whole shard, so set parallelism explicitly.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return tasks.map_partitions(
            self.index().select("file", "start").repartition(n_partitions, "file"),
            partial(_read_documents, folder=self._shards),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct ``position``, dropping any out of range."""

        def to_range_bin(position: Column) -> Column:
            return shiftright(position, SHARD_TOKENS.bit_length())

        position = col("position")
        last_position = col("start") + col("n_tokens") - 1
        requested_df = positions.select(
            position.cast("bigint").alias("position")
        ).distinct()
        shard_bins = explode(
            sequence(to_range_bin(col("start")), to_range_bin(last_position))
        )
        matched_df = (
            requested_df.withColumn("stretch", to_range_bin(position))
            .join(self.index().withColumn("stretch", shard_bins), "stretch")
            .filter(position.between(col("start"), last_position))
        )
        return tasks.map_partitions(
            matched_df.repartition("start").sortWithinPartitions("start"),
            partial(_read_tokens, folder=self._shards),
            "position bigint, token bigint",
        )


def open_shard(folder: str, file_name: str) -> TokenShard:
    """Open a shard by its indexed file name: memory-mapped if local, otherwise read in full."""
    filesystem, path = _resolve_filesystem(folder)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (pa.memory_map if is_local else filesystem.open_input_file)(
        f"{path}/{file_name}"
    ) as source:
        return TokenShard(source.read_buffer())


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to the form PyArrow expects.

    Hadoop uses its own S3 schemes (``s3a``, ``s3n``) and does not percent-encode local paths.
    """
    return re.sub("^s3[an]:", "s3:", hadoop_uri.removeprefix("file:"))


def _resolve_filesystem(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(to_arrow_uri(hadoop_uri))


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, tokenise: partial, shard_tokens: int
) -> Iterator[tasks.Columns]:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)

    def write_shard(buffer: list[tuple]) -> tasks.Columns:
        doc_ids, token_ids, lengths = zip(*buffer)
        file_name = f"{uuid.uuid4().hex}.dac"
        doc_offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            stream.writelines(
                serialise_shard(
                    pa.concat_arrays(doc_ids), np.concatenate(token_ids), doc_offsets
                )
            )
            return (
                [file_name],
                [doc_offsets[-1]],
                [len(doc_offsets) - 1],
                [stream.tell()],
            )

    buffer, n_tokens = [], 0
    for batch in tasks.rebatch(batches):
        token_ids, doc_offsets = tokenise(batch["text"])
        # Copy the document ids so they don't keep the whole batch's text in memory.
        buffer.append(
            (pa.concat_arrays([batch["doc_id"]]), token_ids, np.diff(doc_offsets))
        )
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield write_shard(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield write_shard(buffer)


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for entry in batch.to_pylist():
            shard = open_shard(folder, entry["file"])
            doc_offsets = shard.doc_bounds
            token_ids = arrays.to_binary(shard.decode(), doc_offsets)
            yield shard.doc_ids, entry["start"] + doc_offsets[:-1], np.diff(
                doc_offsets
            ), token_ids


def _read_tokens(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tasks.Columns]:
    for batch in batches:
        shard_starts = batch["start"].to_numpy()
        positions = batch["position"].to_numpy()
        for first_row, n_rows in zip(*arrays.runs(shard_starts)):
            requested_positions = positions[first_row : first_row + n_rows]
            shard = open_shard(folder, batch["file"][first_row].as_py())
            yield requested_positions, shard.take(
                requested_positions - shard_starts[first_row]
            )
