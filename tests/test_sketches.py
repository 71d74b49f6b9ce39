"""Approximate results match the exact results within their documented error bounds."""

import datetime
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from orbitsift.operators.profiling import MAIN_MEASUREMENTS
from orbitsift.plans import catalog, messages, messages_sql, streams
from tests.support import (
    make_message_row,
    payload,
    read_records,
    collect_sorted_rows,
    run_sql,
    write_data_dir,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose per-group cardinality far exceeds sketch capacity."""
    rng = random.Random(5)
    catalog_rows = [
        {"id": str(n), "h": rng.lognormvariate(2, 1)} for n in range(200_000)
    ]
    log_rows = [
        make_message_row(
            n,
            payload(
                f"n{n}", rng.expovariate(0.001), f"2024-Jan-{5 + 3 * (n % 2):02} 13:07"
            ),
        )
        for n in range(100_000)
    ]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_data_dir(
        output_dir, small_bodies=catalog_rows, approach_messages=log_rows
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def decoded(data_dir):
    return run_sql(data_dir, messages_sql.DECODE_MESSAGES).to_pylist()


def assert_quantiles(result_df, records, key_fn, columns, shares, error):
    groups = defaultdict(list)
    for record in records:
        for column in columns:
            if record[column] is not None:
                groups[key_fn(record), column].append(record[column])
    rows = collect_sorted_rows(result_df)
    assert len(rows) == len(groups)
    for group, column, count, *quantiles in rows:
        values = sorted(groups[group, column])
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip(shares, quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = error * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_catalog_quartiles(spark, data_dir):
    assert_quantiles(
        catalog.approx_catalog_quartiles(spark, data_dir),
        read_records(data_dir, "small_bodies"),
        lambda body: body["class"],
        MAIN_MEASUREMENTS,
        shares=[0.25, 0.5, 0.75],
        error=0.001,
    )


def test_streaming_quantiles(spark, data_dir):
    assert_quantiles(
        streams.stream_approach_quantiles(spark, data_dir),
        decoded(data_dir),
        lambda message: message["arrival_ts"].date(),
        ["estimated_diameter", "velocity_km_h", "distance_to_earth_km"],
        shares=[0.05, 0.5, 0.95],
        error=0.01,
    )


def test_approx_distinct_bodies(spark, data_dir):
    names_by_day = defaultdict(list)
    for message in decoded(data_dir):
        if message["asteroid_name"] is not None and message["approach_ts"] is not None:
            names_by_day[message["approach_ts"].date()].append(message["asteroid_name"])
    rows = collect_sorted_rows(messages.approx_distinct_bodies(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (day, len(names)) for day, names in names_by_day.items()
    )
    for day, _, *estimates in rows:
        for window_days, estimate in zip([1, 10], estimates):
            exact = len(
                {
                    name
                    for n in range(window_days)
                    for name in names_by_day[day + datetime.timedelta(n)]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
