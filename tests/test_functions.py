"""Boundary-value tests for column functions."""

import datetime
import hashlib
import math

import pytest
from pyspark.sql.functions import col

from orbitsift.functions import categories, hashing, measures, text, times
from orbitsift.session import create_small_df
from tests.support import make_timestamp, collect_sorted_rows

CASES = {
    categories.magnitude_category: (
        "double",
        {14.99: "Very Bright", 15.0: "Moderately Bright", 20.0: "Dim", None: "Dim"},
    ),
    categories.orbit_category: (
        "string",
        {"M1": "Main Belt", "O1": "Outer Solar System", "I1": "Inner Solar System"}
        | dict.fromkeys(["m1", " M1", "", None], "Unknown"),
    ),
    categories.size_category: (
        "double",
        {0.99: "Small", 1.0: "Medium", 10.0: "Medium", 10.01: "Large", None: "Unknown"},
    ),
    categories.size_category_fine: (
        "double",
        {0.99: "Small", 1.0: "Medium", 5.0: "Large", 10.0: "X-Large", None: "Unknown"},
    ),
    categories.visibility_label: ("double", {0.2499: 0, 0.25: 1, None: 0}),
    categories.brightness_label: (
        "double",
        {0.2499: "Can't be seen", 0.25: "Moderately Bright", None: "Can't be seen"},
    ),
    categories.is_flagged: (
        "string",
        {"Y": True, "y": False, " Y": False, None: False},
    ),
    measures.scaled_magnitude: ("double", {3.0: 0.6, None: None}),
    measures.binary_exponent: (
        "double",
        {2.0**n: n for n in range(-60, 61)}
        | {math.nextafter(2.0**n, 0): n - 1 for n in range(-60, 61)},
    ),
    text.decimal_number: (
        "string",
        {"12": 12.0, " .5 ": 0.5, "5.": 5.0, "-4E-05": -4e-05}
        | dict.fromkeys(
            ["", ".", "1e", "NaN", "Infinity", "1f", "0x10", "1,5", "1\n", "٣", None]
        ),
    ),
    text.whole_number: (
        "string",
        {" +7 ": 7, "2147483647": 2**31 - 1}
        | dict.fromkeys(["2147483648", "7.0", "1e2", ""]),
    ),
    text.delimited_field: (
        "string",
        {"a,b,1500": 1500.0, ",,2,3,4": 2.0, "a,b": None, "a,b,x": None, None: None},
    ),
    times.approach_time: (
        "string",
        {"2024-Jan-05 13:07": make_timestamp(13 * 60 + 7, day=5)}
        | dict.fromkeys(
            ["2024-JAN-05 13:07", "2023-Feb-29 00:00", "2024-Jan-05 13:60", "soon"]
        ),
    ),
    times.iso_date: (
        "string",
        {"2024-02-29": datetime.date(2024, 2, 29)}
        | dict.fromkeys(["2023-02-29", "2024-1-5", "2024", "2024-01-05T00"]),
    ),
    times.utc_date: (
        "timestamp",
        {
            make_timestamp(1439.999): datetime.date(2024, 1, 1),
            make_timestamp(1440): datetime.date(2024, 1, 2),
        },
    ),
    hashing.unit_hash: (
        "string",
        {
            key: int(hashlib.md5(f"1:{key}".encode()).hexdigest()[:8], 16) / 2**32
            for key in ["a1", "", "星"]
        },
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_single_column_function(spark, function):
    dtype, expected = CASES[function]
    input_df = create_small_df(spark, [(value,) for value in expected], f"x {dtype}")
    assert dict(collect_sorted_rows(input_df, "x", function(col("x")))) == expected


def test_midpoint_rounds_half_to_even(spark):
    expected = [
        (None, 3.0, None),
        (2.0, 3.0, 2.0),
        (3.0, 4.0, 4.0),
        (999.0, 1000.0, 1000.0),
    ]
    bounds_df = create_small_df(
        spark, [row[:2] for row in expected], "low double, high double"
    )
    midpoint = measures.midpoint_diameter(col("low"), col("high"))
    assert collect_sorted_rows(bounds_df, "low", "high", midpoint) == expected
