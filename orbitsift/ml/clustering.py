"""K-means on unscaled features, by default diameter and eccentricity.

There are few centroids, so they are embedded in query plans as literals. Each pass over the data
is a single partial aggregation with one row per cluster.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from orbitsift.functions.categories import SIZE_BANDS
from orbitsift.ml.datasets import (
    CLUSTERING_FEATURES,
    assemble_features,
    cached_for_fitting,
)
from orbitsift.operators.parsing import with_column_no_inline
from orbitsift.session import run_concurrently, create_small_df

Point = tuple[float, ...]

CLUSTER_COUNTS = (5, 10, 20)
MAX_ITERATIONS = 20


def _double_array(sql_exprs: Iterable[str]) -> Column:
    """Build a double array from SQL strings, which is much faster than composing Columns."""
    return expr(f"CAST(array({', '.join(sql_exprs)}) AS ARRAY<DOUBLE>)")


def _lookup_by_cluster(values: Iterable[float]) -> Column:
    """Index into ``values`` by each row's ``cluster_no``."""
    return get(_double_array(f"{value!r}D" for value in values), "cluster_no")


class Points:
    """Clustering operations over the feature columns of a DataFrame."""

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        self.rows, self.features = rows, list(features)

    def assign(self, centroids: Sequence[Point]) -> DataFrame:
        """Add ``cluster_no`` and ``squared_distance`` for the nearest centroid (first on ties)."""
        return self._with_distances(self.rows, centroids).selectExpr(
            "* EXCEPT (_distances)",
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_no",
            "array_min(_distances) AS squared_distance",
        )

    def kmeans(self, k: int, seed: int = 1) -> list[Point]:
        """Fit k-means and return ``k`` sorted centroids, or fewer with too few distinct points.

        Requires a ``features`` vector column.
        """
        estimator = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS)
        centroids = estimator.fit(self.rows).clusterCenters()
        if len(centroids) < k:
            # An extreme outlier can consume an entire k-means|| initialisation step.
            centroids = estimator.setInitSteps(k).fit(self.rows).clusterCenters()
        return sorted({tuple(centroid.tolist()) for centroid in centroids})

    def refine(
        self,
        centroids: Sequence[Point],
        max_iterations: int = MAX_ITERATIONS,
        **aggregates: Column,
    ) -> tuple[list[Point], dict[int, Row]]:
        """Run Lloyd's algorithm; return the centroids and the last iteration's cluster stats.

        Spark ML does not accept initial centroids, so the iterations are written as aggregations.
        """
        centroids, clusters = list(centroids), {}
        for _ in range(max_iterations):
            clusters = _aggregate_by_cluster(
                self.assign(centroids), mean=self.mean(), **aggregates
            )
            prev_centroids = centroids
            centroids = list(centroids)
            for n, cluster in clusters.items():
                centroids[n] = tuple(cluster.mean)
            if centroids == prev_centroids:
                break
        return centroids, clusters

    def mean(self) -> Column:
        return array(*map(avg, self.features))

    def costs(self, centroids: Sequence[Point]) -> dict[int, Row]:
        """Return each cluster's size (``members``) and sum of squared distances (``value``)."""
        return _aggregate_by_cluster(
            self.assign(centroids), value=F.sum("squared_distance")
        )

    def silhouettes(self, centroids: Sequence[Point]) -> dict[int, Row]:
        """Compute each cluster's exact mean silhouette score using squared Euclidean distance.

        Takes two passes and no pairwise distances: a point's mean squared distance to a cluster's
        members equals its squared distance to their mean plus their variance.
        """
        assigned_df = self.assign(centroids)
        variance = sum(map(var_pop, self.features))
        moments = _aggregate_by_cluster(
            assigned_df, mean=self.mean(), variance=variance
        )
        # Empty clusters are omitted, so ``position`` indexes into the non-empty ones.
        clusters = list(moments.values())
        position = (
            array_position(_double_array(map(str, moments)), col("cluster_no")).cast(
                "int"
            )
            - 1
        )
        size = get(_double_array(str(cluster.members) for cluster in clusters), "place")
        mean_dists = _double_array(
            f"_distances[{n}] + {c.variance!r}D" for n, c in enumerate(clusters)
        )
        other_dists = _double_array(
            f"if(place = {n}, NULL, means[{n}])" for n in range(len(clusters))
        )
        scored_df = (
            self._with_distances(assigned_df, [cluster.mean for cluster in clusters])
            .withColumns({"place": position, "means": mean_dists})
            .withColumn("own", try_divide(get("means", "place") * size, size - 1))
            .withColumn("next", array_min(other_dists))
        )
        silhouette = try_divide(col("next") - col("own"), greatest("own", "next"))
        return _aggregate_by_cluster(
            scored_df, value=avg(coalesce(silhouette, lit(0.0)))
        )

    def _with_distances(self, rows: DataFrame, centroids: Sequence[Point]) -> DataFrame:
        """Add ``_distances``, the squared distance to each centroid.

        The coordinates are not inlined into the generated code, so the compiled code is reused
        across iterations.
        """
        coordinates = _double_array(
            f"{value!r}D" for centroid in centroids for value in centroid
        )
        distances = _double_array(
            " + ".join(
                f"pow(`{name}` - _at[{index}], 2)"
                for index, name in enumerate(self.features, n * len(self.features))
            )
            for n in range(len(centroids))
        )
        with_centroids_df = with_column_no_inline(rows, "_at", coordinates)
        return with_centroids_df.withColumn("_distances", distances).drop("_at")


def _aggregate_by_cluster(
    assigned_df: DataFrame, **aggregates: Column
) -> dict[int, Row]:
    """Collect the row count (``members``) and given aggregates for each non-empty cluster."""
    exprs = [value.alias(name) for name, value in aggregates.items()]
    rows = (
        assigned_df.groupBy("cluster_no")
        .agg(count("*").alias("members"), *exprs)
        .collect()
    )
    return {row.cluster_no: row for row in rows}


@contextmanager
def _cached_points(table: DataFrame, features: Sequence[str]) -> Iterator[Points]:
    """Yield points with feature vectors, cached once so that no fit caches its own copy."""
    with cached_for_fitting(
        assemble_features(table.select(*features), features)
    ) as cached_df:
        yield Points(cached_df, features)


class _KMeansResult(NamedTuple):
    centres: list[Point]
    clusters: dict[int, Row]

    @property
    def total(self) -> float:
        return sum(cluster.value for cluster in self.clusters.values())


def _fit_for_each_k(
    points: Points, k_values: Sequence[int]
) -> dict[int, _KMeansResult]:
    """Return the centroids and costs for each k, ensuring total cost never increases with k.

    A fit that costs more due to poor initialisation is restarted from the previous k's centroids.
    """
    if points.rows.isEmpty():
        return {}

    def evaluate(centroids: list[Point]) -> _KMeansResult:
        return _KMeansResult(centroids, points.costs(centroids))

    k_values = sorted(set(k_values))
    tasks = [lambda k=k: evaluate(points.kmeans(k)) for k in k_values]
    fits = dict(zip(k_values, run_concurrently(points.rows.sparkSession, *tasks)))
    for prev_k, k in pairwise(k_values):
        if fits[k].total > fits[prev_k].total:
            initial_centroids = list(
                dict.fromkeys(fits[prev_k].centres + fits[k].centres)
            )[:k]
            fits[k] = evaluate(sorted(points.refine(initial_centroids)[0]))
    return fits


def _build_cluster_summary(
    points: Points, fits: dict[int, _KMeansResult], metric_col: str, empty: float | None
) -> DataFrame:
    """Build one row per k and centroid. ``metric_col`` is set to ``empty`` for empty clusters."""
    rows = []
    for k, (centroids, clusters) in fits.items():
        stats = {n: (cluster.members, cluster.value) for n, cluster in clusters.items()}
        total_rows = sum(members for members, _ in stats.values())
        rows += [
            (k, n, *centroid, *stats.get(n, (0, empty)), total_rows)
            for n, centroid in enumerate(centroids)
        ]
    feature_ddl = ", ".join(f"`{feature}` double" for feature in points.features)
    schema = f"k int, cluster_no int, {feature_ddl}, members bigint, {metric_col} double, bodies bigint"
    return create_small_df(points.rows.sparkSession, rows, schema)


def compute_cluster_centers(
    table: DataFrame,
    k_values: Sequence[int] = CLUSTER_COUNTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
) -> DataFrame:
    """Return the centroids, cluster sizes and ``cost`` (sum of squared distances) for each k."""
    with _cached_points(table, features) as points:
        return _build_cluster_summary(
            points, _fit_for_each_k(points, k_values), "cost", empty=0.0
        )


def compute_cluster_silhouettes(
    table: DataFrame,
    k_values: Sequence[int] = CLUSTER_COUNTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
) -> DataFrame:
    """Return the centroids and per-cluster mean ``silhouette`` score for each k."""
    with _cached_points(table, features) as points:
        fits = _fit_for_each_k(points, k_values)
        tasks = [partial(points.silhouettes, fit.centres) for fit in fits.values()]
        scores = run_concurrently(table.sparkSession, *tasks)
    results = {
        k: _KMeansResult(fits[k].centres, clusters) for k, clusters in zip(fits, scores)
    }
    summary_df = _build_cluster_summary(points, results, "silhouette", empty=None)
    return summary_df.select(*summary_df.drop("silhouette").columns, "silhouette")


def assign_kmeans_clusters(
    table: DataFrame, k: int = 5, features: Sequence[str] = CLUSTERING_FEATURES
) -> DataFrame:
    """Return each body with its assigned cluster, centroid and distance to that centroid."""
    with _cached_points(table, features) as points:
        centroids = [] if points.rows.isEmpty() else points.kmeans(k)
    centroid_cols = {
        f"center_{name}": _lookup_by_cluster(centroid[n] for centroid in centroids)
        for n, name in enumerate(features)
    }
    return (
        Points(table.select("id", *features), features)
        .assign(centroids)
        .withColumns({**centroid_cols, "distance": sqrt("squared_distance")})
        .drop("squared_distance")
    )


def refine_size_bands(
    table: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means, initialised deterministically from the mean of each size band."""
    band = (array_position(lit(list(SIZE_BANDS)), col("size_category")) - 1).cast("int")
    with cached_for_fitting(
        table.select(*CLUSTERING_FEATURES, band.alias("band"))
    ) as cached_df:
        points = Points(cached_df, CLUSTERING_FEATURES)
        band_stats = _aggregate_by_cluster(
            cached_df.withColumn("cluster_no", col("band")), mean=points.mean()
        )
        bands = sorted(band_stats)
        same_band_count = count_if(col("band") == _lookup_by_cluster(bands))
        means = [tuple(band_stats[n].mean) for n in bands]
        centroids, clusters = points.refine(
            means, max_iterations, at_home=same_band_count
        )
    sizes = {n: (cluster.members, cluster.at_home) for n, cluster in clusters.items()}
    return create_small_df(
        table.sparkSession,
        [
            (SIZE_BANDS[band], *centroids[n], *sizes.get(n, (0, 0)))
            for n, band in enumerate(bands)
        ],
        "start_band string, diameter double, e double, members bigint, members_from_band bigint",
    )
