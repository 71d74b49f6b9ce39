"""Tests for column profiling."""

import math

import pytest

from orbitsift.operators.profiling import profile_columns
from orbitsift.session import create_small_df
from orbitsift.sources.tables import small_bodies
from tests.support import get_executed_plan, collect_sorted_rows

SCHEMA = "id string, `spk.id` bigint, position double, seen boolean"
ROWS = [
    ("a", 2**62, None, True),
    ("a", 2**62, None, None),
    ("", None, 1.5, False),
    (None,) * 4,
]


@pytest.mark.parametrize(
    ("figures", "scans"), [(["non_null_count", "mean_value"], 1), (["*"], 2)]
)
def test_only_string_min_max_requires_second_scan(spark, awkward_dir, figures, scans):
    plan = get_executed_plan(
        profile_columns(small_bodies(spark, awkward_dir)).select(*figures)
    )
    assert plan.count("FileScan") == scans


def test_profiles_nulls_duplicates_and_mixed_types(spark):
    large_value = float(2**62)
    assert collect_sorted_rows(
        profile_columns(create_small_df(spark, ROWS, SCHEMA))
    ) == [
        ("id", "string", 3, 1, None, None, None, None, "", "a"),
        ("position", "double", 1, 3, 1.5, 1.5, 1.5, None, None, None),
        ("seen", "boolean", 2, 2, None, None, None, None, None, None),
        (
            "spk.id",
            "bigint",
            2,
            2,
            large_value,
            large_value,
            large_value,
            0.0,
            None,
            None,
        ),
    ]


@pytest.mark.parametrize("name", ["id", "position", "seen"])
def test_empty_column_profile_has_consistent_schema(spark, name):
    empty_df = create_small_df(spark, [], SCHEMA)
    profile_df = profile_columns(empty_df, [name])
    assert profile_df.dtypes == profile_columns(empty_df).dtypes
    assert collect_sorted_rows(profile_df) == [
        (name, dict(empty_df.dtypes)[name], 0, 0, *[None] * 6)
    ]


def test_nan_counts_as_non_null(spark):
    row = profile_columns(
        create_small_df(spark, [(1.0,), (math.nan,)], "h double")
    ).first()
    assert (row.non_null_count, row.min_value) == (2, 1.0)
    assert all(map(math.isnan, [row.max_value, row.mean_value, row.stddev_value]))
