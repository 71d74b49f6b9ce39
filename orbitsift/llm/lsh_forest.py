"""Approximate nearest neighbour search by Euclidean distance, using an LSH Forest.

The index follows Bawa, Condie and Ganesan (2005), with each tree stored as a sorted array of hash
codes. Each bit records which side of a random hyperplane a vector lies on. A query first finds the
longest prefix it shares with any indexed code, then ascends all trees synchronously, computing
distances to the candidates added by each shorter prefix.

The stopping criterion follows Aumüller, Christiani, Pagh and Vesterli, "PUFFINN" (2019): stop once
a vector as close as the current k-th neighbour would have been found with the target probability.
The recall guarantee therefore holds for any data, and only the search cost depends on how well
the vectors are clustered.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
)

from orbitsift.llm import arrays
from orbitsift.operators.ordering import get_top_k_per_group
from orbitsift.session import ship_library

HASH_BITS = 32
QUERY_BATCH_SIZE = 64
VECTOR_BATCH_SIZE = 512


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    num_trees: int = 128,
    shard_values: int = 2**20,
    seed: int = 1,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``distance``. Each true neighbour is found with probability at least ``recall``.
    Distances are exact, in double precision, and ties are broken by the smaller id. A query is
    compared only with vectors of the same dimension and a different id. If there are fewer than
    ``k`` of those, all are returned.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite value. Results are deduplicated by id, keeping the minimum distance. Other
    columns are ignored, and empty input returns no rows.

    Vectors are hash-partitioned by id and value into shards of about ``shard_values`` elements,
    each with its own forest. Queries are partitioned into blocks of the same size. Every block is
    searched against every shard, which bounds task memory even when many vectors or ids are equal.
    Rows with the same id and vector are deduplicated first.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1.")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards, num_blocks = (
        _parts(rows, shard_values, num_trees) for rows in (vectors, queries)
    )

    def group_by_tile(rows: DataFrame, shard: Column, block: Column) -> DataFrame:
        tile_keys = {"width": size("vector"), "shard": shard, "block": block}
        return rows.distinct().withColumns(tile_keys).groupBy(*tile_keys)

    def hash_to_partition(num_partitions: int) -> Column:
        return pmod(F.hash("id", "vector"), lit(num_partitions))

    def replicate_to_partitions(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            forest = LshForest(*_as_matrix(shard), num_trees, seed)
            results += forest.search(*_as_matrix(query_block), k, recall)
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "distance"]
        )

    ship_library(vectors.sparkSession)
    candidates_df = (
        group_by_tile(
            vectors, hash_to_partition(num_shards), replicate_to_partitions(num_blocks)
        )
        .cogroup(
            group_by_tile(
                queries,
                replicate_to_partitions(num_shards),
                hash_to_partition(num_blocks),
            )
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, distance double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    ranked_df = get_top_k_per_group(
        candidates_df, ["query_id"], ["distance", "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "distance")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("bigint"), "embedding").toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )


def _parts(rows: DataFrame, shard_values: int, num_trees: int) -> int:
    """Return the number of partitions needed, sizing short vectors by their hash code storage."""
    total_values = rows.agg(
        F.sum(greatest(size("vector"), lit(num_trees // 2)))
    ).first()[0]
    return math.ceil((total_values or 1) / shard_values)


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.astype(np.float64).reshape(len(rows), -1)


class LshForest:
    """LSH index of non-zero vectors. All trees share one sorted array, prefixed by tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_trees: int, seed: int):
        self._ids = ids
        self._vectors = vectors
        self._trees = num_trees
        rng = np.random.default_rng(seed)
        self._planes = rng.normal(size=(vectors.shape[1], num_trees * HASH_BITS))
        norms = np.linalg.norm(vectors, axis=1)
        self._norm_range = norms.min(), norms.max()
        hash_codes = self._hash_strings(vectors).T
        order = np.argsort(hash_codes, axis=1)
        self._strings = np.take_along_axis(hash_codes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> list[tuple]:
        """Return parallel arrays of (repeated query id, neighbour ids, distances) per query."""
        results = []
        shifts = np.arange(HASH_BITS + 1)[:, None]
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + QUERY_BATCH_SIZE)
            prefixes = self._hash_strings(queries[batch_slice])[:, None, :] >> shifts
            prefix_bounds = np.stack(
                [prefixes << shifts, prefixes + 1 << shifts], axis=1
            )
            batch_ranges = self._strings.searchsorted(prefix_bounds)
            for query_id, query, match_ranges in zip(
                ids[batch_slice], queries[batch_slice], batch_ranges
            ):
                neighbours, distances = self._ascend(
                    query_id, query, match_ranges, k, recall
                )
                results.append(
                    (np.full(len(neighbours), query_id), neighbours, distances)
                )
        return results

    def _hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a hash code per vector and tree, with the tree index in the high bits."""
        batches = np.split(
            vectors, range(VECTOR_BATCH_SIZE, len(vectors), VECTOR_BATCH_SIZE)
        )
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        return bits.view(f">u{HASH_BITS // 8}") | np.arange(self._trees) << HASH_BITS

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        match_ranges: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search progressively shorter prefixes until the top ``k`` meet the recall target.

        ``match_ranges[:, n, tree]`` is the index range of hash codes that match the query's when
        the lowest n bits are ignored.
        """
        start, end = match_ranges
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        is_unvisited = self._ids != query_id
        for ignored_bits in range(np.argmax((end > start).any(axis=1)), HASH_BITS + 1):
            is_candidate = np.full(len(is_unvisited), ignored_bits == HASH_BITS)
            if ignored_bits < HASH_BITS:
                is_candidate[
                    self._rows[_get_new_match_indices(start, end, ignored_bits)]
                ] = True
            new_indices = np.flatnonzero(is_candidate & is_unvisited)
            is_unvisited[new_indices] = False
            new_distances = _distances(self._vectors[new_indices], query)
            in_radius = new_distances <= (distances[-1] if len(ids) == k else np.inf)
            ids, distances = _select_top_k(
                np.append(ids, self._ids[new_indices[in_radius]]),
                np.append(distances, new_distances[in_radius]),
                k,
            )
            if len(ids) == k:
                collision_prob = self._least_agreement(query, distances[-1]) ** (
                    HASH_BITS - ignored_bits
                )
                if (1 - collision_prob) ** self._trees <= 1 - recall:
                    break
        return ids, distances

    def _least_agreement(self, query: np.ndarray, distance: float) -> float:
        """Lower-bound the per-bit collision probability for indexed vectors within ``distance``."""
        query_norm = np.linalg.norm(query)
        max_angle_norm = np.clip(
            np.sqrt(max(query_norm**2 - distance**2, 0)), *self._norm_range
        )
        cosine = (query_norm**2 + max_angle_norm**2 - distance**2) / (
            2 * query_norm * max_angle_norm
        )
        return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi


def _get_new_match_indices(
    start: np.ndarray, end: np.ndarray, ignored_bits: int
) -> np.ndarray:
    """Return the indices of hash codes that first match with ``ignored_bits`` low bits dropped."""
    inner_start, inner_end = (
        (start[ignored_bits - 1], end[ignored_bits - 1])
        if ignored_bits
        else (start[0], start[0])
    )
    range_starts = np.concatenate([start[ignored_bits], inner_end])
    return arrays.concat_ranges(
        range_starts, np.concatenate([inner_start, end[ignored_bits]]) - range_starts
    )


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _select_top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids and their distances, nearest first."""
    order = np.lexsort((ids, distances))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], distances[top_indices]
