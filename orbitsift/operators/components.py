"""Connected components of a graph that is too large for one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orbitsift.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the bigint ``(src, dst)`` edges.

    Each component is labelled with one of its node ids. The graph is contracted until no edges
    remain: first within each partition of ``edges``, which does most of the work if adjacent edges
    are co-located; then by merging every node into a random neighbour, which takes a logarithmic
    number of iterations even on a long chain; and finally in a single task once at most
    ``edges_per_task`` edges remain. Any columns before ``src`` act as a sort key that keeps
    related edges together within a partition.
    """
    # Sort so that a retried task produces the same chunks as an attempt already read downstream.
    sorted_edges = edges.sortWithinPartitions(*edges.columns).select("src", "dst")
    local_roots = _find_local_roots(sorted_edges, edges_per_task)
    # A node has one root per chunk it appears in, so those roots belong to the same component.
    roots_by_node = materialize(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots")), "roots"
    )
    min_root = array_min("roots")
    root_mappings = [roots_by_node.select("node", min_root.alias("root"))]
    edges = roots_by_node.select(
        min_root.alias("src"), explode("roots").alias("dst")
    ).filter("src != dst")
    while (edge_count := edges.count()) > edges_per_task:
        root_mappings.append(
            materialize(
                _pick_min_hash_neighbours(edges, seed=len(root_mappings)), "roots"
            )
        )
        edges = materialize(_contract_edges(edges, root_mappings[-1]), "edges")
    if edge_count:
        root_mappings.append(_find_local_roots(edges.repartition(1), edge_count))

    # Later mappings have fewer nodes, so composing in reverse keeps all but one join small.
    roots = root_mappings.pop()
    while root_mappings:
        roots = relabel(root_mappings.pop(), "root", roots)
    return roots.select("node", col("root").alias("component"))


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root or component, if it has one."""
    joined = df.join(roots.toDF("_node", "_root"), col(column) == col("_node"), "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_node", "_root")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Map endpoints to their roots, then drop self-loops and duplicate edges."""
    relabelled = relabel(relabel(edges, "src", roots), "dst", roots)
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return relabelled.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _pick_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    This is the randomised contraction of Bögeholz, Brand and Todor, "In-database connected
    component analysis" (2020).
    """
    endpoints = [col("src"), col("dst")]
    min_hash_endpoint = least(
        *[struct(xxhash64(node, lit(seed)), node.alias("id")) for node in endpoints]
    )
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), min_hash_endpoint.alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice").id.alias("root"))


def _find_local_roots(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Map each node to its lowest connected node id within each chunk of a partition's edges."""

    # Nested functions are pickled by value, so executors do not need to import this package.
    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_indices, 2)
        parent = np.arange(len(nodes))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[src] != parent[dst]
            src = parent[src[roots_differ]]
            dst = parent[dst[roots_differ]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_size:
                yield union_find(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield union_find(buffer)

    return edges.mapInArrow(process_partition, "node bigint, root bigint")
