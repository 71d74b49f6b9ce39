"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Exact duplicates collapse into one graph *node*, with LSH band keys from its BagMinHash
   signature.
2. Nodes sharing a band key form a bucket, and overlapping buckets form a candidate cluster.
3. Each candidate cluster's texts are shuffled to one *tile* (a unit of verification work), so
   candidate pairs are never shuffled. A cluster too large for one task is hash-partitioned into
   blocks, each compared only with itself and the first block. This resolves large groups of
   near-duplicates in linear time.
4. The rest of an oversized cluster is verified per bucket: nodes still outside the bucket's
   largest component are compared with the entire bucket, block by block.

Verification computes the exact multiset overlap and emits only enough edges to span each
connected component. These components are the final duplicate clusters (the ``class`` column).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    first,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from orbitsift.llm import arrays, tasks
from orbitsift.llm.bag_minhash import (
    compute_band_keys,
    count_shingles,
    compute_signatures,
)
from orbitsift.llm.checkpoints import checkpoint
from orbitsift.llm.identity import make_temp_column_name
from orbitsift.operators.components import connected_components, relabel

# Minimum weight of a node, in shingles. This bounds the number of nodes per block.
MIN_NODE_WEIGHT = 200


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings. Duplicate clusters are connected components of matching texts.

    Two texts match if their multisets of ``shingle``-word sequences have a weighted Jaccard
    similarity of at least ``threshold``. There are no false positives. A match is missed only if
    the texts share no band: with the defaults, the probability is 3 in a million at the threshold
    and under 1 in a trillion at 0.9. Each task holds at most about twice ``block_weight``
    shingles, and this limit does not reduce recall.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 32
    rows_per_band: int = 5
    block_weight: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def cluster_near_duplicates(
    docs: DataFrame, linking: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each document's duplicate cluster.

    Null text is treated as empty. Texts shorter than a shingle match only if their words are
    equal, and texts without words only if they are identical. Clustering depends only on the text,
    so rows with null or duplicate ids are handled like any others. ``class_id`` is null if every
    id in the cluster is null. Empty input returns no rows.

    Texts are never truncated. An existing ``class_id`` column is overwritten, and all others are
    preserved.
    """
    labelled_df, representatives_df = _build_duplicate_clusters(docs, linking)
    digest_col = make_temp_column_name("digest")
    class_id_col = make_temp_column_name("class")
    lookup_df = (
        labelled_df.join(representatives_df, "class")
        .select("digest", "head.doc_id")
        .toDF(digest_col, class_id_col)
    )
    # Both join sides are plain scans so Spark can split partitions skewed by heavily duplicated text.
    joined_df = docs.withColumn(digest_col, _text_digest()).join(
        checkpoint(lookup_df, "classes"), digest_col
    )
    return joined_df.withColumn("class_id", col(class_id_col)).drop(
        digest_col, class_id_col
    )


def drop_near_duplicates(
    docs: DataFrame, linking: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the one with the minimum id.

    Null ids sort last, and ties are broken by the smallest MD5 of the text, then arbitrarily.

    All input columns are preserved, regardless of their names.
    """
    key_col = make_temp_column_name("row")
    representatives_df = _build_duplicate_clusters(docs, linking)[1].select(
        col("head").alias(key_col)
    )
    return (
        docs.withColumn(key_col, _row(_text_digest()))
        .join(representatives_df, key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit(""))))


def _row(digest: Column) -> Column:
    """Build a non-null composite join key that distinguishes duplicate texts by ``doc_id``."""
    return struct(col("doc_id").alias("doc_id"), digest.alias("digest"))


def _build_duplicate_clusters(
    docs: DataFrame, linking: NearDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` to ``class`` mapping and each cluster's representative (``head``)."""
    texts = docs.select("doc_id", "text", _text_digest()).toDF(
        "doc_id", "text", "digest"
    )
    compute_keys = partial(_compute_lsh_keys, linking)
    hashed_df = tasks.with_computed_columns(
        texts, lambda: compute_keys, "weight bigint, keys array<bigint>", "text"
    )
    distinct_df = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *[first(name).alias(name) for name in ("weight", "keys")],
    )
    nodes_df = checkpoint(
        distinct_df.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    bucket_members_df = _find_shared_buckets(nodes_df)
    cluster_members_df = _build_candidate_clusters(
        nodes_df, bucket_members_df, linking.block_weight
    )
    row_key = _row(col("digest"))
    candidates_df = nodes_df.join(cluster_members_df, "node", "semi").select(
        row_key.alias("row"), "node"
    )
    candidate_texts_df = texts.select(row_key.alias("row"), "text").join(
        candidates_df, "row"
    )
    candidate_texts_df = checkpoint(
        candidate_texts_df.dropDuplicates(["row"]).drop("row"), "texts"
    )

    edges_df = _verify(
        _build_first_pass_tiles(cluster_members_df), candidate_texts_df, linking
    )
    components_df = checkpoint(connected_components(edges_df), "linked")
    pending_nodes_df = cluster_members_df.where(
        (col("blocks") > 2) & (_assign_block("blocks") > 0)
    )
    if not pending_nodes_df.isEmpty():
        pending_members_df = bucket_members_df.join(pending_nodes_df, "node", "semi")
        extra_edges_df = _verify(
            _build_final_pass_tiles(
                pending_members_df, components_df, linking.block_weight
            ),
            candidate_texts_df,
            linking,
        )
        components_df = checkpoint(
            connected_components(edges_df.union(extra_edges_df)), "linked"
        )

    labelled_df = relabel(
        nodes_df.drop("keys").withColumnRenamed("node", "class"), "class", components_df
    )
    representative = min_by(row_key, struct(isnull("doc_id"), row_key)).alias("head")
    return labelled_df, checkpoint(
        labelled_df.groupBy("class").agg(representative), "heads"
    )


def _compute_lsh_keys(linking: NearDedupConfig, texts: pa.Array) -> tasks.Columns:
    bags = count_shingles(texts, linking.shingle)
    num_bands = linking.bands
    sizes = bags.sizes
    keys = compute_band_keys(
        compute_signatures(bags, num_bands * linking.rows_per_band), num_bands
    )[sizes > 0]
    key_lists = arrays.to_lists(
        keys.ravel(), arrays.lengths_to_offsets(num_bands * (sizes > 0))
    )
    return np.maximum(sizes, MIN_NODE_WEIGHT), key_lists


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``weight`` and ``pivot`` (minimum node) for multi-node buckets.

    Here and below, aggregates are checkpointed before being joined back to their source rows.
    When both join sides are plain scans, Spark can split partitions skewed by a hot key.
    """
    exploded_df = nodes_df.select("node", "weight", explode("keys").alias("bucket"))
    buckets_df = exploded_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets_df = checkpoint(buckets_df.where("n > 1").drop("n"), "buckets")
    return checkpoint(exploded_df.join(shared_buckets_df, "bucket"), "candidates")


def _build_candidate_clusters(
    nodes_df: DataFrame, bucket_members_df: DataFrame, block_weight: int
) -> DataFrame:
    """Return each candidate ``node`` with its cluster (``group``) and block count (``blocks``)."""
    star_edges_df = bucket_members_df.select(
        col("pivot").alias("src"), col("node").alias("dst")
    )
    members_df = connected_components(star_edges_df).toDF("node", "group")
    members_df = checkpoint(
        members_df.join(nodes_df.select("node", "weight"), "node"), "clusters"
    )
    block_counts_df = members_df.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    return members_df.join(checkpoint(block_counts_df, "sizes"), "group")


def _build_first_pass_tiles(cluster_members_df: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each cluster's first block to its other tiles."""
    col_indices = array(_assign_block("blocks"))
    row_indices = array(lit(0))
    first_block_df = cluster_members_df.where(_assign_block("blocks") == 0)
    replicated_df = _assign_to_tiles(
        first_block_df,
        array_remove(_index_sequence("blocks"), 0),
        row_indices,
        probe=False,
    )
    return _assign_to_tiles(
        cluster_members_df, col_indices, row_indices, probe=True
    ).union(replicated_df)


def _build_final_pass_tiles(
    bucket_members_df: DataFrame, components_df: DataFrame, block_weight: int
) -> DataFrame:
    """Pair each block of a bucket with each block of the nodes outside its largest component."""
    members_df = bucket_members_df.withColumnRenamed("bucket", "group").withColumn(
        "class", col("node")
    )
    members_df = checkpoint(relabel(members_df, "class", components_df), "unsettled")
    weights_df = members_df.groupBy("group", "class").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats_df = weights_df.groupBy("group").agg(
        max_by("class", "weight").alias("main"),
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer_blocks"),
    )
    multi_component_df = members_df.join(
        checkpoint(bucket_stats_df.where("outer_blocks > 0"), "mixed"), "group"
    )
    minor_components_df = multi_component_df.where(col("class") != col("main"))
    targets_df = _assign_to_tiles(
        multi_component_df,
        array(_assign_block("blocks")),
        _index_sequence("outer_blocks"),
        probe=False,
    )
    probes_df = _assign_to_tiles(
        minor_components_df,
        _index_sequence("blocks"),
        array(_assign_block("outer_blocks")),
        probe=True,
    )
    return targets_df.union(probes_df)


def _assign_block(count: str) -> Column:
    """Hash a node to a block, salting with the group so each group is partitioned independently."""
    return pmod(xxhash64("group", "node"), count)


def _index_sequence(count: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count) - 1)


def _assign_to_tiles(
    members_df: DataFrame, col_indices: Column, row_indices: Column, probe: bool
) -> DataFrame:
    """Replicate each member to the given columns and rows of its group's tile grid."""
    exploded_df = members_df.withColumn("across", explode(col_indices)).withColumn(
        "down", explode(row_indices)
    )
    tile_id = xxhash64("group", "across", "down")
    return exploded_df.select(tile_id.alias("tile"), "node", lit(probe).alias("probe"))


def _verify(tiles: DataFrame, texts: DataFrame, linking: NearDedupConfig) -> DataFrame:
    """Verify each tile's probes and return ``(src, dst)`` edges spanning the components found."""
    tile_texts_df = (
        tiles.join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "probe")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch_by_key(batches, "tile"):
            bags = [
                count_shingles(chunk["text"], linking.shingle)
                for chunk in tasks.rebatch([batch])
            ]
            occurrences = np.concatenate([chunk.occurrences() for chunk in bags])
            sizes = np.concatenate([chunk.sizes for chunk in bags])
            offsets = arrays.lengths_to_offsets(sizes)
            node_ids = batch["node"].to_numpy()
            probe = batch["probe"].to_numpy(zero_copy_only=False)
            root_ids = np.empty_like(node_ids)
            for start, count in zip(*arrays.runs(batch["tile"].to_numpy())):
                tile_slice = slice(start, start + count)
                tile_occurrences = occurrences[offsets[start] : offsets[start + count]]
                labels = _cluster_within_tile(
                    tile_occurrences,
                    sizes[tile_slice],
                    probe[tile_slice],
                    linking.threshold,
                )
                root_ids[tile_slice] = node_ids[tile_slice][labels]
            yield root_ids[root_ids != node_ids], node_ids[root_ids != node_ids]

    return checkpoint(
        tasks.map_partitions(tile_texts_df, verify_partition, "src bigint, dst bigint"),
        "links",
    )


def _cluster_within_tile(
    occurrences: np.ndarray, sizes: np.ndarray, probe: np.ndarray, threshold: float
) -> np.ndarray:
    """Compare each probe with all preceding bags and return each bag's component root index.

    A pair is skipped if it is already connected, or if either bag shares too few shingles with
    the rest of the tile to reach the threshold.
    """
    shingle_ids, uniques = pd.factorize(occurrences)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shared_counts = arrays.sum_segments(is_shared, arrays.lengths_to_offsets(sizes))
    shingle_ids = shingle_ids[is_shared]
    offsets = arrays.lengths_to_offsets(shared_counts)
    labels = np.arange(len(sizes))
    in_probe = np.zeros(len(uniques), bool)

    def filter_by_jaccard(
        probe_index: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap / (sizes[probe_index] + sizes[candidates] - overlap) >= threshold
        ]

    for probe_index in np.flatnonzero(probe & (shared_counts / sizes >= threshold)):
        candidates = filter_by_jaccard(
            probe_index,
            np.arange(probe_index),
            np.minimum(shared_counts[:probe_index], shared_counts[probe_index]),
        )
        probe_shingles = shingle_ids[offsets[probe_index] : offsets[probe_index + 1]]
        in_probe[probe_shingles], batch_size = True, 4
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            hits = in_probe[
                shingle_ids[arrays.concat_ranges(offsets[batch], shared_counts[batch])]
            ]
            matches = filter_by_jaccard(
                probe_index,
                batch,
                arrays.sum_segments(
                    hits, arrays.lengths_to_offsets(shared_counts[batch])
                ),
            )
            if len(matches):
                labels[np.isin(labels, labels[matches])] = probe_index
                candidates = candidates[labels[candidates] != probe_index]
        in_probe[probe_shingles] = False
    return labels
