"""Exact window functions for window partitions that are too large for one task.

A standard window sends a whole group, or the whole table if unpartitioned, to a single task. These
functions split the data into *blocks* of consecutive rows that are sorted independently, and pass
only the minimal state each block needs across block boundaries.

A block number is any deterministic column that is non-decreasing in the sort order. Time buckets
make natural blocks; ``RangePartitioner`` computes balanced ones for any order. Sorting is ascending
with nulls first, so negate a numeric column to sort descending.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    first,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from orbitsift.functions.text import column_named
from orbitsift.session import materialize

Keys = Sequence[Column | str]
Aggregate = Callable[[Column | str], Column]

MAX_BLOCK_ROWS = 2_000_000
SAMPLES_PER_BLOCK = 50

_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class RangePartitioner:
    """Range-partition a DataFrame by a sort key into blocks of similar size.

    There is one block per core, plus one for every ``MAX_BLOCK_ROWS`` rows. Boundaries come from a
    sample that is sorted in parallel; it only affects block balance, never results. They are
    embedded in the plan as literals, so block assignment is deterministic across task retries.
    Equal keys share a block, so a potentially skewed key must be followed by a tie-breaker.
    """

    def __init__(self, df: DataFrame, keys: Keys, overlap: int = 0):
        columns = [col(key) if isinstance(key, str) else key for key in keys]
        self._key = struct(*[column.alias(f"k{n}") for n, column in enumerate(columns)])
        keys_df = df.select(self._key.alias("key"))
        self._type = ArrayType(keys_df.schema["key"].dataType)

        num_rows = keys_df.count()
        num_blocks = df.sparkSession.sparkContext.defaultParallelism + math.ceil(
            num_rows / MAX_BLOCK_ROWS
        )
        stride = max(SAMPLES_PER_BLOCK, 20 * overlap)
        sample_df = keys_df.sample(
            min(num_blocks * stride / max(num_rows, 1), 1.0), seed=1
        )
        # Rebalance first so that computing the sort's range boundaries does not rescan the input.
        sorted_df = sample_df.hint("rebalance").orderBy("key")
        indexed_df = sorted_df.select(
            monotonically_increasing_id().alias("place"), "key"
        )
        boundaries_df = indexed_df.filter(
            (col("place") % stride).isin(0, -overlap % stride)
        )
        key_by_index = dict(
            boundaries_df.select(
                "place", to_json("key", _LOSSLESS_JSON_OPTIONS)
            ).collect()
        )
        start_indices = [
            n
            for n in sorted(key_by_index)
            if n and n % stride == 0 and n - overlap in key_by_index
        ]

        self._starts = f"[{','.join(key_by_index[n] for n in start_indices)}]"
        self._early_starts = (
            f"[{','.join(key_by_index[n - overlap] for n in start_indices)}]"
        )
        self.count = len(start_indices) + 1

    def with_block(
        self, df: DataFrame, name: str = "_block", early: bool = False
    ) -> DataFrame:
        """Add each row's block number, using a binary search unrolled into the query plan.

        With ``early``, every block starts at least ``overlap`` rows earlier.
        """
        starts_json = lit(self._early_starts if early else self._starts)
        search_df = df.withColumns(
            {
                "_starts": from_json(starts_json, self._type, _LOSSLESS_JSON_OPTIONS),
                "_key": self._key,
                name: lit(0),
            }
        )
        for power in reversed(range(self.count.bit_length())):
            candidate_sql = f"{name} + {2**power}"
            step = expr(
                f"if(get(_starts, {candidate_sql} - 1) <= _key, {candidate_sql}, {name})"
            )
            search_df = search_df.withColumn(name, step)
        return search_df.drop("_starts", "_key")


def with_row_number(df: DataFrame, order: Keys, name: str = "row_no") -> DataFrame:
    """Sort by ``order`` and add a global, 1-based row number as the first column.

    The input is materialized so that it is computed only once. This also makes the tie-breaker
    stable, which lets even fully identical rows be distributed across blocks.
    """
    materialized_df = materialize(
        df.withColumn("_tie", monotonically_increasing_id()), "unnumbered"
    )
    order = [*order, "_tie"]
    partitioner = RangePartitioner(materialized_df, order)
    blocks_df = partitioner.with_block(materialized_df)
    block_sizes = dict(blocks_df.groupBy("_block").count().collect())
    offsets = list(
        accumulate((block_sizes.get(n, 0) for n in range(partitioner.count)), initial=0)
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_block")
    local_row_number = row_number().over(Window.partitionBy("_block").orderBy(*order))
    partitioned_df = blocks_df.repartitionById(partitioner.count, "_block")
    return partitioned_df.select((offset + local_row_number).alias(name), *df.columns)


def with_rolling_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Keys,
    rows: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over each row and the ``rows - 1`` preceding rows in its group.

    ``order`` must be a total order. The last rows of each block are replicated into the next to
    fill its first window frames and are then dropped, so only one shuffle is needed.
    """
    if rows < 1:
        raise ValueError("A rolling frame needs at least one row.")
    partitioner = RangePartitioner(df, [*group_keys, *order], overlap=rows - 1)
    window = (
        Window.partitionBy(*group_keys, "_block")
        .orderBy(*order)
        .rowsBetween(1 - rows, 0)
    )
    return (
        partitioner.with_block(
            partitioner.with_block(df, "_home"), "_served", early=True
        )
        .withColumn("_block", explode(sequence("_home", "_served")))
        .repartitionById(partitioner.count, "_block")
        .withColumns({name: value.over(window) for name, value in aggregates.items()})
        .filter(col("_block") == col("_home"))
        .drop("_home", "_served", "_block")
    )


def with_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Keys,
    block: Column,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Add running aggregates within each group.

    ``measures`` maps a column to ``F.sum``, ``F.min`` or ``F.max``. For each, ``<column>_before``
    covers the group's preceding rows (null if there are none) and ``<column>_total`` all its rows.
    A carry-in row that aggregates the group's preceding blocks is prepended to each block.
    """
    blocks_df = df.withColumn("_block", block)
    block_totals_df = blocks_df.groupBy(*group_keys, "_block").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    )
    group_window = Window.partitionBy(*group_keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_in_df = block_totals_df.select(
        *group_keys,
        "_block",
        lit(True).alias("_lead"),
        *[
            agg_fn(name).over(preceding_blocks).alias(name)
            for name, agg_fn in measures.items()
        ],
        *[
            agg_fn(name).over(all_blocks).alias(f"{name}_total")
            for name, agg_fn in measures.items()
        ],
    )
    preceding_rows = (
        Window.partitionBy(*group_keys, "_block")
        .orderBy(desc_nulls_last("_lead"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_columns = {}
    for name, agg_fn in measures.items():
        agg_columns[f"{name}_before"] = agg_fn(name).over(preceding_rows)
        agg_columns[f"{name}_total"] = first(f"{name}_total").over(preceding_rows)
    return (
        blocks_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(agg_columns)
        .filter(col("_lead").isNull())
        .select(*df.drop("_block").columns, *agg_columns)
    )


def with_lag(
    df: DataFrame, group_keys: Sequence[str], order: Keys, block: Column, value: Column
) -> DataFrame:
    """Add ``previous``: the preceding row's value in the group, or null for the first row.

    ``order`` must be a total order. Most rows have their predecessor in the same block. Only the
    first and last row of each block share a window partition with the group's other blocks.
    """
    block_window = Window.partitionBy(*group_keys, "_block").orderBy(*order)
    flagged_df = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(value).over(block_window),
            "_first": lag(lit(False), default=True).over(block_window),
            "_last": lead(lit(False), default=True).over(block_window),
        }
    )
    interior_block = when(~col("_first") & ~col("_last"), struct("_block"))
    cross_block_lag = lag(value).over(
        Window.partitionBy(*group_keys, interior_block).orderBy(*order)
    )
    previous = when(col("_first"), cross_block_lag).otherwise(col("previous"))
    return flagged_df.withColumn("previous", previous).drop("_block", "_first", "_last")


def rank_distinct_values(
    df: DataFrame, group_keys: Sequence[str], value: str, descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its position in the group.

    ``n`` counts the rows with that value, ``n_before`` those that sort before it and ``n_total``
    all non-null rows in the group.
    """
    values_df = df.select(*group_keys, value).filter(col(value).isNotNull())
    order = [-col(value) if descending else col(value)]
    counts_df = values_df.groupBy(*group_keys, value).agg(count("*").alias("n"))
    blocks_df = RangePartitioner(values_df, [*group_keys, *order]).with_block(counts_df)
    return with_running_aggregates(
        blocks_df, group_keys, order, col("_block"), {"n": F.sum}
    ).fillna(0, "n_before")


def compute_exact_median(
    df: DataFrame, group_keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the median of each group that has non-null values, without holding them in memory."""
    midpoint = col("n_total") / 2
    spans_midpoint = midpoint.between(col("n_before"), col("n_before") + col("n"))
    return (
        rank_distinct_values(df, group_keys, value)
        .filter(spans_midpoint)
        .groupBy(*group_keys)
        .agg(avg(value).alias(name))
    )


def get_top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Keys, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in column ``name``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task emits at
    most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn(name, rank).filter(col(name) <= k)


def get_latest_per_key(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order`` per key, using map-side aggregation."""
    value_columns = [
        column_named(name)
        for name in df.columns
        if name not in group_keys and name not in order
    ]
    latest_row = max_by(struct(*order, *value_columns), struct(*order)).alias("_row")
    return (
        df.groupBy(*group_keys)
        .agg(latest_row)
        .select(*group_keys, "_row.*")
        .select(*map(column_named, df.columns))
    )
