"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orbitsift.llm.identity import make_temp_column_name
from orbitsift.session import ship_library

SLICE_BYTES = 2**20
SLICE_ROWS = 2_048

Columns = Sequence[pa.Array | np.ndarray | list]


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` of text each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS)) // SLICE_BYTES
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of bounded size."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_slices(batch[text_col]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches like ``rebatch``, but keep rows with the same key in one batch.

    Input must be sorted by ``key_col``, and the caller is responsible for bounding group size.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in rebatch(batches, text_col):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or buffer and buffer[-1][key_col][-1].as_py() != keys[0]:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    func_factory: Callable[[], Callable[..., Columns]],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in ``schema``, computed per row from ``inputs``.

    Each task calls ``func_factory`` once and applies the returned function to slices sized by the
    first input. Only the input columns leave the JVM.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func, columns = func or func_factory(), batch.flatten()
            for row_slice in iter_slices(columns[0]):
                result = func(*[column[row_slice] for column in columns])
                yield _to_record_batch(result, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and runs it twice.
    compute_udf = arrow_udf(compute, return_type).asNondeterministic()
    result_col = make_temp_column_name("result")
    output_cols = {field: col(result_col)[field] for field in return_type.names}
    return (
        df.withColumn(result_col, compute_udf(struct(*inputs)))
        .withColumns(output_cols)
        .drop(result_col)
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
