"""Tests that compare k-means results with brute-force calculations."""

import numpy as np
import pytest

from orbitsift.jobs import studies
from orbitsift.ml.clustering import Points
from orbitsift.plans import models, models_sql
from tests.support import bodies, collect_sorted_rows, run_sql


def load_points(data_dir):
    return (
        run_sql(data_dir, models_sql.CLUSTERING_TABLE)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )


def squared_distances(left, right):
    left, right = (points[["diameter", "e"]].to_numpy() for points in (left, right))
    return ((left[:, None] - right) ** 2).sum(axis=2)


def assert_converged(points, assignments, cost):
    """Assert that moving each centroid to its cluster mean reduces the cost by at most 5%."""
    features = points[["diameter", "e"]]
    updated_cost = (
        ((features - features.groupby(assignments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert updated_cost >= 0.95 * cost


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "split_dir", "awkward_dir"], indirect=True
)
def test_cluster_centroids(spark, data_dir):
    points, costs = load_points(data_dir), {}
    for k, centroids in (
        models.cluster_centers_job(spark, data_dir).toPandas().groupby("k")
    ):
        assert list(centroids.sort_values(["diameter", "e"]).cluster_no) == list(
            range(k)
        )
        distances = squared_distances(points, centroids)
        assignments = distances.argmin(axis=1)
        assert list(centroids.members) == list(np.bincount(assignments, minlength=k))
        assert np.allclose(
            centroids.cost, np.bincount(assignments, distances.min(axis=1), k)
        )
        assert set(centroids.bodies) == {len(points)}
        costs[k] = centroids.cost.sum()
        assert_converged(points, assignments, costs[k])
    assert costs[5] >= costs[10] >= costs[20]


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "split_dir", "awkward_dir"], indirect=True
)
def test_cluster_assignments(spark, data_dir):
    rows = (
        models.kmeans_assignments(spark, data_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    points = load_points(data_dir)
    centroids = rows.groupby("cluster_no").agg(
        diameter=("center_diameter", "first"), e=("center_e", "first")
    )
    distances = squared_distances(points, centroids)
    assert list(rows.index) == list(points.index)
    assert list(centroids.sort_values(["diameter", "e"]).index) == [0, 1, 2, 3, 4]
    assert list(rows.cluster_no) == list(distances.argmin(axis=1))
    assert np.allclose(rows.distance**2, distances.min(axis=1))
    assert_converged(points, rows.cluster_no, (rows.distance**2).sum())


def test_silhouettes_match_pairwise_calculation(spark, awkward_dir):
    points = load_points(awkward_dir)
    pairwise_distances = squared_distances(points, points)
    for _, centroids in (
        models.kmeans_silhouettes(spark, awkward_dir).toPandas().groupby("k")
    ):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster, cluster_size, silhouette in centroids[
            ["cluster_no", "members", "silhouette"]
        ].values:
            member_distances = pairwise_distances[assignments == cluster]
            assert cluster_size == len(member_distances)
            a = member_distances[:, assignments == cluster].sum(axis=1) / max(
                cluster_size - 1, 1
            )
            other_clusters = set(assignments) - {cluster}
            b = np.min(
                [
                    member_distances[:, assignments == n].mean(axis=1)
                    for n in other_clusters
                ],
                axis=0,
            )
            expected = ((b - a) / np.maximum(a, b)).mean() if cluster_size > 1 else 0
            assert silhouette == pytest.approx(expected)


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    catalog_df = bodies(
        spark, [{"diameter": 1.0, "e": 0.5}] * 9 + [{"diameter": 3.0, "e": 0.25}]
    )
    result_df = studies.silhouette_study(catalog_df, [5])
    assert collect_sorted_rows(result_df) == [
        (5, 0, 1.0, 0.5, 9, 10, 1.0),
        (5, 1, 3.0, 0.25, 1, 10, 0.0),
    ]


def test_clustering_uses_formula_features_and_ignores_label(spark):
    records = [{"a": a, "e": 0.5, "i": i} for a in (1.0, 3.0) for i in (0.0, 90.0)] + [
        {"a": 9.0}
    ]
    result_df = studies.cluster_study(
        bodies(spark, records), [2], "size_category ~ a + e + I"
    )
    assert result_df.columns == [
        "k",
        "cluster_no",
        "a",
        "e",
        "i",
        "members",
        "cost",
        "bodies",
    ]
    assert collect_sorted_rows(result_df) == [
        (2, 0, 2, 0.5, 0, 2, 2, 4),
        (2, 1, 2, 0.5, 90, 2, 2, 4),
    ]


def test_cost_does_not_increase_with_k_after_poor_initialization(spark, monkeypatch):
    centroids_by_k = {
        2: [(1.0, 0.0), (100.0, 0.0)],
        3: [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)],
    }
    monkeypatch.setattr(Points, "kmeans", lambda _, k: centroids_by_k[k])
    catalog_df = bodies(
        spark, [{"diameter": d, "e": 0.0} for d in (0.0, 1.0, 2.0, 100.0)]
    )
    total_costs_df = studies.cluster_study(catalog_df, [2, 3]).groupBy("k").sum("cost")
    assert collect_sorted_rows(total_costs_df) == [(2, 2.0), (3, 0.5)]


def test_extreme_outliers_do_not_reduce_cluster_count(spark):
    diameters = [*np.linspace(1, 2, 200), 1e4, 1e8, 1e12]
    catalog_df = bodies(spark, [{"diameter": float(d), "e": 0.1} for d in diameters])
    assert studies.cluster_study(catalog_df, [10]).count() == 10


@pytest.mark.parametrize(
    "query",
    [models.cluster_centers_job, models.kmeans_assignments, models.kmeans_silhouettes],
)
def test_empty_catalog_has_no_clusters(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
