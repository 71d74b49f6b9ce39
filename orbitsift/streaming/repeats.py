"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Return the first row for each key.

    State is retained indefinitely unless ``watermark`` gives a time column and a delay, in which
    case rows behind the watermark are dropped. If the key includes the time column, its state is
    evicted once the watermark passes it. Otherwise it is retained for one extra delay, so the
    timestamps of duplicates may differ by up to that delay.
    """
    key = list(key)
    prefiltered_df = _deduplicate_within_batches(stream, key)
    if watermark is None:
        return prefiltered_df.dropDuplicates(key)
    watermarked_df = prefiltered_df.withWatermark(*watermark)
    if watermark[0] in key:
        return watermarked_df.dropDuplicates(key)
    return watermarked_df.dropDuplicatesWithinWatermark(key)


def _deduplicate_within_batches(stream: DataFrame, key: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side phase, so a burst of redeliveries would otherwise
    cause skew in the task that handles the key. Only the key columns are sent to Python.
    """

    # Nested so that it is serialised by value and executors do not need to import this package.
    def is_first_in_batch(*columns: pa.Array) -> pa.Array:
        indexed_keys = pa.table([*columns, np.arange(len(columns[0]))], [*key, "_row"])
        first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("_row", "min")]
        )
        is_first = np.zeros(len(indexed_keys), bool)
        is_first[first_rows["_row_min"].to_numpy()] = True
        return pa.array(is_first)

    return stream.filter(
        arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(*key)
    )
