"""Blockwise windows and the salted join match their native equivalents and mitigate skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    floor,
    greatest,
    lag,
    lit,
    median,
    spark_partition_id,
)

from orbitsift.operators import ordering
from orbitsift.operators.joins import lookup
from orbitsift.session import materialize, create_small_df
from tests.support import assert_frames_equal, collect_sorted_rows

NUM_ROWS = 6000
ORDER = ["x", "id"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key and a third of its rows tied on the first sort key."""
    rng = random.Random(3)
    rows = [
        (
            f"{rng.choice('aZé星😀')}{n}",
            rng.choices(["hot", None, "", f"rare{n % 700}"], [6, 1, 1, 2])[0],
            rng.choices([2.5, None, 0.0, rng.uniform(-5, 5)], [7, 1, 1, 11])[0],
            rng.choice([None, 0.1, rng.random()]),
        )
        for n in range(NUM_ROWS)
    ]
    return materialize(
        create_small_df(spark, rows, "id string, g string, x double, v double"), "test"
    )


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_BLOCK_ROWS", 400)


def max_group_fraction(df, column):
    return max(Counter(collect_sorted_rows(df, column)).values()) / NUM_ROWS


def test_range_partitioner_splits_hot_key_and_ties(skewed):
    partitioned_df = ordering.RangePartitioner(skewed, ["g", *ORDER]).with_block(skewed)
    assert max_group_fraction(partitioned_df, "_block") < 0.2
    block_ids = [row["_block"] for row in partitioned_df.orderBy("g", *ORDER).collect()]
    assert block_ids == sorted(block_ids)


def test_block_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_BLOCK_ROWS", 50)
    for num_rows in (5_000, 1_500_000):
        num_blocks = ordering.RangePartitioner(spark.range(num_rows), ["id"]).count
        assert num_blocks == pytest.approx(num_rows / 50, rel=0.1)


def test_row_number_balances_duplicates_across_partitions(spark):
    duplicates_df = spark.range(NUM_ROWS).select(
        greatest("id", lit(NUM_ROWS // 2)).alias("x")
    )
    numbered_df = ordering.with_row_number(duplicates_df, ["x"])
    assert (
        max_group_fraction(
            numbered_df.select("*", spark_partition_id().alias("task")), "task"
        )
        < 0.15
    )
    assert collect_sorted_rows(numbered_df) == [
        (n + 1, max(n, NUM_ROWS // 2)) for n in range(NUM_ROWS)
    ]


def test_row_number_is_sequential_and_output_is_sorted(skewed):
    numbered_rows = ordering.with_row_number(skewed, ORDER).collect()
    assert [row.row_no for row in numbered_rows] == list(range(1, NUM_ROWS + 1))
    assert [row.id for row in numbered_rows] == [
        row.id for row in skewed.orderBy(*ORDER).collect()
    ]


@pytest.mark.parametrize(
    ("by", "rows"), [([], 1), ([], 10), (["g"], 10), (["g"], 60), ([], 7000)]
)
def test_rolling_aggregates_span_block_boundaries(skewed, by, rows):
    aggregates = {"mean": avg("v"), "size": count("*"), "start": first("id")}
    window = Window.partitionBy(*by).orderBy(*ORDER).rowsBetween(1 - rows, 0)
    expected_df = skewed.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    assert_frames_equal(
        ordering.with_rolling_aggregates(skewed, by, ORDER, rows, aggregates),
        expected_df,
    )


@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_running_aggregates_span_block_boundaries(skewed, combine):
    group_window = Window.partitionBy("g")
    preceding_window = group_window.orderBy(*ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.withColumns(
        {
            "v_before": combine("v").over(preceding_window),
            "v_total": combine("v").over(group_window),
        }
    )
    assert_frames_equal(
        ordering.with_running_aggregates(
            skewed, ["g"], ORDER, floor("x"), {"v": combine}
        ),
        expected_df,
    )


def test_lag_spans_block_boundaries(skewed):
    expected_df = skewed.withColumn(
        "previous", lag("v").over(Window.partitionBy("g").orderBy(*ORDER))
    )
    assert_frames_equal(
        ordering.with_lag(skewed, ["g"], ORDER, floor("x"), col("v")), expected_df
    )


def test_exact_median(skewed):
    expected_df = (
        skewed.dropna(subset="v").groupBy("g").agg(median("v").alias("middle"))
    )
    assert_frames_equal(
        ordering.compute_exact_median(skewed, ["g"], "v", "middle"), expected_df
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_null_safe_join(skewed, how):
    counts_df = skewed.groupBy("g").count().filter("count > 2")
    expected_df = skewed.join(
        counts_df.toDF("key", "count"), F.expr("g <=> key"), how
    ).drop("key")
    assert_frames_equal(lookup(skewed, counts_df, "g", "id", how), expected_df)


def test_lookup_distributes_hot_key_across_partitions(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    joined_df = lookup(skewed, skewed.groupBy("g").count(), "g", "id")
    assert max_group_fraction(joined_df, spark_partition_id()) < 0.15
