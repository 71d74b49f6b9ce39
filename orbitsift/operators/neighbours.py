"""Exact k-nearest-neighbour orbit search for near-Earth objects, without comparing all pairs.

A k-d tree partitions the space into leaves (boxes) with similar row counts. Searching an object's
own leaf gives an upper bound on the distance to its neighbours. A second pass searches only the
leaves within that radius, usually one. Bodies with identical coordinates are capped beforehand, so
that duplicate orbits cannot overload a leaf.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    radians,
    sin,
    sort_array,
    struct,
    when,
)

from orbitsift.operators.catalog import drop_incomplete, filter_flag
from orbitsift.operators.joins import lookup
from orbitsift.operators.ordering import get_top_k_per_group
from orbitsift.session import materialize, ship_library

MAX_LEAF_ROWS = 500_000
SAMPLES_PER_LEAF = 16
MAX_SAMPLE_SIZE = 2**25
MAX_PAIRS_PER_BATCH = 2**23

_AXES = ["x", "y", "z"]
# Rotate the split planes so that they also separate points that share a coordinate.
_ROTATION = np.linalg.qr(np.random.default_rng(1).normal(size=(3, 3)))[0]


def find_nearest_orbits(
    catalog_df: DataFrame, k: int = 5, box_rows: int = MAX_LEAF_ROWS
) -> DataFrame:
    """Find each near-Earth object's ``k`` nearest other bodies in (a, e, sin i) space.

    Ties are broken by id.
    """
    coordinates = [col("a"), col("e"), sin(radians("i"))]
    bodies_df = drop_incomplete(catalog_df, ["a", "e", "i"]).withColumns(
        dict(zip(_AXES, coordinates))
    )
    neo_df = filter_flag(bodies_df, "neo")
    # Keep k + 1 bodies per point, since an object also matches itself.
    capped_df = get_top_k_per_group(
        bodies_df.select("id", *_AXES), _AXES, ["id"], k + 1, "copy"
    )
    points_df = materialize(capped_df.drop("copy"), "orbits")
    broadcast_tree = catalog_df.sparkSession.sparkContext.broadcast(
        _build_partition_tree(points_df, box_rows)
    )
    ship_library(catalog_df.sparkSession)

    def assign_leaves(df: DataFrame) -> DataFrame:
        """Replicate each row to every leaf within its ``radius``, or only its own leaf if null."""

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                radii = batch["radius"].to_numpy(zero_copy_only=False)
                row_idx, leaf_idx = broadcast_tree.value.boxes(
                    _extract_coordinates(batch), radii
                )
                yield batch.take(row_idx).append_column("box", pa.array(leaf_idx))

        return df.mapInArrow(assign_batches, f"{df.schema.toDDL()}, box bigint")

    null_radius = lit(None).cast("double")
    points_by_leaf = assign_leaves(points_df.withColumn("radius", null_radius)).groupBy(
        "box"
    )

    def search_leaves(centres_df: DataFrame) -> DataFrame:
        return points_by_leaf.cogroup(
            assign_leaves(centres_df).groupBy("box")
        ).applyInArrow(
            lambda leaf_points, queries: _find_nearest_in_leaf(
                leaf_points, queries, k + 1
            ),
            "x double, y double, z double, neighbour_id string, distance double",
        )

    centres_df = neo_df.select(*_AXES).distinct()
    local_neighbours_df = search_leaves(centres_df.withColumn("radius", null_radius))
    radius = when(count("distance") > k, F.max("distance")).otherwise(math.inf)
    first_pass_df = centres_df.unionByName(
        local_neighbours_df, allowMissingColumns=True
    )
    candidates_df = search_leaves(
        materialize(first_pass_df.groupBy(*_AXES).agg(radius.alias("radius")), "radii")
    )

    order = ["distance", "neighbour_id"]
    point = struct(*_AXES).alias("point")
    ranked_df = get_top_k_per_group(candidates_df, _AXES, order, k + 1, "rank")
    neighbours_df = ranked_df.groupBy(*_AXES).agg(
        sort_array(collect_list(struct(*order))).alias("near")
    )
    nearest_excluding_self = F.slice(
        F.filter("near", lambda candidate: candidate.neighbour_id != col("id")), 1, k
    )
    return (
        lookup(
            neo_df.select("id", point),
            neighbours_df.select(point, "near"),
            "point",
            "id",
            "inner",
        )
        .select("id", posexplode(nearest_excluding_self).alias("place", "other"))
        .selectExpr(
            "id", "place + 1 AS neighbour_rank", "other.neighbour_id", "other.distance"
        )
    )


class KdTree:
    """A k-d tree that splits points at the median into leaves of roughly ``leaf_size`` points.

    ``order`` holds the point indices grouped by leaf, and ``bounds`` each leaf's offset into it.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        num_points = len(points)
        points = points @ _ROTATION
        self._depth = max(num_points // leaf_size, 1).bit_length() - 1
        self._axis, self._cut = np.zeros(2**self._depth, np.int8), np.zeros(
            2**self._depth
        )
        self.order = np.arange(num_points, dtype=np.int32)
        self.bounds = np.arange(2**self._depth + 1) * num_points >> self._depth
        for level in range(self._depth):
            child_bounds = self.bounds[:: 2 ** (self._depth - level - 1)]
            ordered_points = points[self.order]
            starts = child_bounds[:-1:2]
            extents = np.maximum.reduceat(ordered_points, starts) - np.minimum.reduceat(
                ordered_points, starts
            )
            split_axes = extents.argmax(axis=1)
            node_idx = np.repeat(np.arange(2**level), np.diff(child_bounds[::2]))
            values = ordered_points[np.arange(num_points), split_axes[node_idx]]
            sort_idx = np.lexsort((values, node_idx))
            self.order = self.order[sort_idx]
            level_nodes = slice(2**level, 2 ** (level + 1))
            self._axis[level_nodes], self._cut[level_nodes] = (
                split_axes,
                values[sort_idx[child_bounds[1::2]]],
            )

    def boxes(
        self, centres: np.ndarray, radii: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        """Return paired centre and leaf indices for every leaf within a centre's radius.

        A NaN radius matches only the leaf that contains the centre.
        """
        # Add a tolerance for floating-point error from the rotation.
        radii = radii + 1e-12 * (radii + np.abs(centres).sum(axis=1))
        centres, axis_offsets = centres @ _ROTATION, np.zeros(centres.shape)
        row_idx = np.arange(len(centres))
        node_idx = np.ones(len(centres), np.int64)
        for _ in range(self._depth):
            split_offset = centres[row_idx, self._axis[node_idx]] - self._cut[node_idx]
            far_offsets = np.where(
                np.arange(3) == self._axis[node_idx, None],
                split_offset[:, None],
                axis_offsets,
            )
            visit_far = np.linalg.norm(far_offsets, axis=1) <= radii[row_idx]
            near_child = 2 * node_idx + (split_offset >= 0)
            row_idx = np.r_[row_idx, row_idx[visit_far]]
            node_idx = np.r_[near_child, near_child[visit_far] ^ 1]
            axis_offsets = np.r_[axis_offsets, far_offsets[visit_far]]
        return row_idx, node_idx - 2**self._depth


def _build_partition_tree(points_df: DataFrame, box_rows: int) -> KdTree:
    """Build a k-d tree from a sample, with leaves covering up to about ``box_rows`` points.

    The sample only affects partitioning, never the search result.
    """
    fraction = min(2 * SAMPLES_PER_LEAF / box_rows, 1.0)
    if fraction * points_df.count() > MAX_SAMPLE_SIZE:
        raise ValueError(
            f"There are too many orbits for boxes of {box_rows}; allow larger ones."
        )
    sample = points_df.select(*_AXES).sample(fraction, seed=1).toArrow()
    return KdTree(_extract_coordinates(sample), SAMPLES_PER_LEAF)


def _extract_coordinates(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in _AXES])


def _find_nearest_in_leaf(leaf_points: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest points in one leaf, pruning the search by its radius."""
    leaf_points = leaf_points.sort_by("id")
    points = _extract_coordinates(leaf_points)
    centres = _extract_coordinates(queries)
    tree = KdTree(points, 2 * k)
    max_radii = queries["radius"].to_numpy()

    def query_tree(
        batch_idx: np.ndarray, radii: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        row_idx, leaf_idx = tree.boxes(centres[batch_idx], radii)
        sizes = tree.bounds[leaf_idx + 1] - tree.bounds[leaf_idx]
        positions = np.repeat(
            tree.bounds[leaf_idx + 1] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        query_idx = np.repeat(batch_idx[row_idx], sizes)
        point_idx = tree.order[positions]
        distances = np.sqrt(
            np.square(points[point_idx] - centres[query_idx]).sum(axis=1)
        )
        order = np.lexsort((point_idx, distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[rank < k]
        return query_idx[top_k_idx], point_idx[top_k_idx], distances[top_k_idx]

    results = []
    num_batches = len(centres) * len(points) // MAX_PAIRS_PER_BATCH + 1
    for batch_idx in np.array_split(np.arange(len(centres)), num_batches):
        local_distances = query_tree(batch_idx, math.nan)[2].reshape(
            len(batch_idx), min(k, len(points))
        )
        results.append(
            query_tree(
                batch_idx,
                np.fmin(local_distances.max(axis=1, initial=0), max_radii[batch_idx]),
            )
        )
    query_idx, point_idx, distances = map(np.concatenate, zip(*results))
    columns = [
        *queries.select(_AXES).take(query_idx).columns,
        leaf_points["id"].take(point_idx),
        distances,
    ]
    return pa.table(columns, [*_AXES, "neighbour_id", "distance"])
