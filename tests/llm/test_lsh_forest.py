"""Tests for LSH forest nearest-neighbour search, using brute-force distances as the reference."""

import math
from unittest.mock import Mock

import numpy as np
import pytest

from orbitsift.llm import lsh_forest, queries
from orbitsift.llm.lsh_forest import LshForest, find_nearest_neighbours
from orbitsift.session import create_small_df
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)


def compute_recall(rows, vectors, query_ids):
    """Validate the ranks and distances, then return recall@10."""
    hits = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        _, ranks, ids, scores = zip(*[row for row in rows if row[0] == query_id])
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        true_neighbours = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        hits += [n in ids for n in true_neighbours]
    assert len(rows) == len(hits)
    return np.mean(hits)


def test_query_recall(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_sample_table(sample_dir, "embeddings")]
    )
    rows = collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir))
    assert compute_recall(rows, vectors, range(0, len(vectors), 100)) >= 0.9


def test_recall_across_shards_with_varied_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 4 = 0"), shard_values=64 * 500
    )
    assert (
        compute_recall(
            collect_sorted_rows(neighbours_df), vectors.astype(float), range(0, 3000, 4)
        )
        >= 0.95
    )


def test_deduplicates_rows_before_search(spark):
    # Without deduplication, one task would compare 100,000 identical queries with 100,000 identical vectors.
    vectors_df = spark.range(200_002).selectExpr("if(id < 2, id, 2 + id % 2) AS vec_id")
    vectors_df = vectors_df.selectExpr(
        "vec_id", "array(1F, float(vec_id)) AS embedding"
    )
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 2"))
    assert collect_sorted_rows(neighbours_df) == [
        (2, 1, 1, 1.0),
        (2, 2, 3, 1.0),
        (2, 3, 0, 2.0),
    ]


def test_search_computes_few_distances_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    distances_spy = Mock(wraps=lsh_forest._distances)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    monkeypatch.setattr(lsh_forest, "_distances", distances_spy)
    ids = np.arange(4000)
    results = LshForest(ids, vectors, 128, 1).search(ids[::40], vectors[::40], 10, 0.95)
    assert all(
        (neighbours // 40 == query_id // 40).all()
        for query_id, neighbours, _ in results
    )
    assert (
        sum(len(call.args[0]) for call in distances_spy.call_args_list)
        < 0.02 * 100 * 4000
    )


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (1, [-3.0, 3.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [
        rows[0],
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, rows), "rank", "vector", "shard"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 5.0),
    ]
    assert find_nearest_neighbours(embeddings(spark, []), vectors_df).collect() == []
    assert find_nearest_neighbours(vectors_df, embeddings(spark, [])).collect() == []
