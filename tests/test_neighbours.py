"""Tests that compare nearest-orbit search across spatial partitions with brute-force results."""

import random

import pytest

from orbitsift.operators.neighbours import find_nearest_orbits
from orbitsift.plans.models_sql import NEAREST_ORBITS
from orbitsift.sources.tables import small_bodies
from tests.support import assert_frames_equal, run_sql, write_data_dir


@pytest.mark.parametrize("count", [4, 4000])
def test_dense_clusters_ties_and_outliers(spark, tmp_path, count):
    rng = random.Random(9)
    orbit_generators = [
        lambda: (2.0, 0.25, 0.0),
        lambda: (rng.randrange(12) / 4, rng.randrange(8) / 8, 0.0),
        lambda: (2.0, rng.random(), rng.uniform(0, 40)),
        lambda: (
            rng.choice([-1, 1]) * rng.paretovariate(0.5),
            rng.expovariate(1),
            170.0,
        ),
    ]
    records = [
        {
            "id": f"{rng.choice('aZ星😀')}{n}",
            "neo": "YNy"[n % 3],
            **dict(zip("aei", orbit_generators[n % 4]())),
        }
        for n in range(count)
    ]
    data_dir = write_data_dir(tmp_path, small_bodies=records)
    nearest_df = find_nearest_orbits(small_bodies(spark, data_dir), box_rows=60)
    assert_frames_equal(nearest_df, run_sql(data_dir, NEAREST_ORBITS))
