"""Tests that compare orbit families and connected components with brute-force results."""

import math
import random

import numpy as np
import pytest

from orbitsift.operators.components import connected_components
from orbitsift.operators.families import LINK_DISTANCE, find_orbit_families
from orbitsift.plans import models
from orbitsift.session import create_small_df
from tests.support import bodies, read_records, collect_sorted_rows


def find_connected_components(edges):
    components = {}
    for src, dst in edges:
        smaller, larger = sorted(
            [components.setdefault(src, {src}), components.setdefault(dst, {dst})],
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {id(component): component for component in components.values()}.values()


def brute_force_families(records):
    valid_records = [r for r in records if None not in (r["a"], r["e"], r["i"])]
    points = np.array(
        [(r["a"], r["e"], math.sin(math.radians(r["i"]))) for r in valid_records]
    )
    edges = (
        (valid_records[n]["id"], valid_records[m]["id"])
        for n, point in enumerate(points)
        for m in np.flatnonzero(
            np.linalg.norm(points[:n] - point, axis=1) <= LINK_DISTANCE
        )
    )
    families = [(members, min(members)) for members in find_connected_components(edges)]
    return sorted(
        (member, family_id, len(members))
        for members, family_id in families
        for member in members
    )


def make_edge_case_orbits():
    rng = random.Random(5)
    step = LINK_DISTANCE

    def sample_orbits(n, a, width, spread):
        return [
            (
                a + rng.random() * width,
                rng.random() * spread,
                rng.random() * spread * 57,
            )
            for _ in range(n)
        ]

    orbits = [(-0.05 + n * step * 0.999, 0.2, 3.0) for n in range(400)]
    orbits += [(1.0 + n * step * 1.001, 0.2, 3.0) for n in range(20)]
    orbits += [(2.0, 0.1, 30.0)] * 500 + [
        (2.0, 0.1, 150.0),
        (2.0 + step * 1.001, 0.1, 30.0),
    ]
    orbits += sample_orbits(1500, 3.0, 14 * step, 14 * step)
    # Pairs of thin, dense clusters separated by just under and just over the link distance.
    for a, gap in [(4.0, 1.015), (5.0, 1.03)]:
        orbits += sample_orbits(300, a, step / 40, step) + sample_orbits(
            300, a + gap * step, step / 40, step
        )
    orbits += [(1e30, 0.5, 1.0), (1e30, 0.5, 1.0), (2e30, 0.5, 1.0), (None, 0.1, 30.0)]
    orbits += [(9.0, 0.0, 0.0), (9.0, -0.0, -0.0)]
    rng.shuffle(orbits)
    return [
        {"id": f"b{n}", "a": a, "e": e, "i": i} for n, (a, e, i) in enumerate(orbits)
    ]


@pytest.mark.parametrize("crowd", [2, 16])
def test_chains_dense_clusters_and_link_distance_boundaries(spark, crowd):
    records = make_edge_case_orbits()
    assert collect_sorted_rows(
        find_orbit_families(bodies(spark, records), crowd=crowd)
    ) == brute_force_families(records)


def test_full_catalog_families_match_brute_force(spark, data_dir):
    expected = brute_force_families(read_records(data_dir, "small_bodies"))
    assert collect_sorted_rows(models.orbit_families(spark, data_dir)) == expected


def test_connected_components_when_graph_exceeds_task_edge_limit(spark):
    rng = random.Random(2)
    chain = rng.sample(range(10_000), 600)
    edges = list(zip(chain, chain[1:]))
    edges += [(-1, -n) for n in range(2, 200)]
    edges += [
        (20_000 + rng.randrange(300), 20_000 + rng.randrange(300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        create_small_df(spark, edges, "src long, dst long"), edges_per_task=60
    )
    assert components_df.count() == len({node for edge in edges for node in edge})
    assert sorted(
        map(sorted, find_connected_components(collect_sorted_rows(components_df)))
    ) == sorted(map(sorted, find_connected_components(edges)))
