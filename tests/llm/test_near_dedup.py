"""Tests for MinHash signatures and near-duplicate clusters against exact pairwise similarities."""

import random
from collections import Counter

import numpy as np
import pytest

from orbitsift.llm import arrays, near_dedup
from orbitsift.llm.bag_minhash import MultisetBatch, compute_signatures
from orbitsift.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_shingles,
    find_connected_components,
    documents,
    generate_random_text,
    records,
    multiset_jaccard,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def to_bags(*counters):
    elements = np.array(
        [element for multiset in counters for element in multiset], np.uint64
    )
    weights = np.array(
        [weight for multiset in counters for weight in multiset.values()]
    )
    return MultisetBatch(
        arrays.mix64(elements),
        weights,
        arrays.lengths_to_offsets(list(map(len, counters))),
    )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 3}, {1: 4}),
        ({1: 1000, 2: 5}, {1: 37, 2: 90}),
        (
            {n: 1 + n % 7 for n in range(1, 400)},
            {n: 1 + n % 3 for n in range(100, 450)},
        ),
        ({1: 5}, {2: 5}),
    ],
)
def test_signature_match_rate_approximates_multiset_jaccard(one, other):
    signature_size = 8192
    first, second = compute_signatures(to_bags(one, other), signature_size)
    jaccard = multiset_jaccard(Counter(one), Counter(other))
    assert (
        abs((first == second).mean() - jaccard)
        <= 4 * (jaccard * (1 - jaccard) / signature_size) ** 0.5
    )


def test_early_stopping_does_not_change_signature():
    multiset = {n: 1 + n % 5 for n in range(1, 300)}
    full_sig, empty_sig, *element_sigs = compute_signatures(
        to_bags(multiset, {}, *[{n: multiset[n]} for n in multiset]), 64
    )
    assert (full_sig == np.min(element_sigs, axis=0)).all() and np.isinf(
        empty_sig
    ).all()


@pytest.mark.parametrize("block_weight", [NearDedupConfig.block_weight, 1_200])
def test_clusters_match_all_pairs_reference(spark, block_weight):
    rng = random.Random(4)
    base_words = generate_random_text(150)
    edit_chain = [generate_random_text(120, seed=1)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(base_words, rng.randrange(6), rng) for _ in range(70)
    ]
    variants += [apply_random_edits(words, 1, rng) for words in variants[:25]]
    shared_prefix = [
        [*base_words[:100], *generate_random_text(40, seed)] for seed in range(2, 12)
    ]
    at_threshold = [generate_random_text(104, seed=20)[:length] for length in (104, 84)]
    below_threshold = [
        generate_random_text(104, seed=21)[:length] for length in (104, 83)
    ]
    same_shingles = [["a", "b", "c"] * repeats for repeats in (10, 11, 30)]
    word_lists = [
        *edit_chain,
        *variants,
        *shared_prefix,
        *at_threshold,
        *below_threshold,
        *same_shingles,
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["x \n", "x y"]
    )
    rng.shuffle(texts)
    assert (
        multiset_jaccard(*[count_shingles(" ".join(words)) for words in at_threshold])
        == 0.8
    )

    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "class_id"
    )
    cluster_rows = records(
        cluster_near_duplicates(docs_df, NearDedupConfig(block_weight=block_weight))
    )
    actual = sorted((row["doc_id"], row["class_id"]) for row in cluster_rows)
    assert actual == list(enumerate(find_connected_components(texts)))


def test_large_cluster_is_verified_with_bounded_tiles_and_linear_work(
    spark, monkeypatch
):
    base_words = generate_random_text(195)
    original_verify = near_dedup._verify
    tile_sizes = []

    def verify_spy(tiles, *args):
        tile_sizes.extend(
            size for _, size in collect_sorted_rows(tiles.groupBy("tile").count())
        )
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    rows = [(n, " ".join([*base_words, f"page{min(n, 2000)}"])) for n in range(6000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_weight=10_000)
    )
    assert collect_sorted_rows(clusters_df.groupBy("class_id").count()) == [(0, 6000)]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3 * 2000


def test_keeps_exactly_one_row_per_cluster(spark):
    words = generate_random_text(200_000)
    rows = [
        (9, " ".join(words)),
        (8, " ".join(words[:190_000])),
        (7, " ".join(words[:90_000])),
    ]
    rows += [(3, "same"), (None, "no id")] * 2 + [(None, "same"), (3, "other")]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (2, ""), (1, None)]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in records(deduped_df)) == {
        8: 1,
        7: 1,
        3: 2,
        None: 1,
        1: 1,
    }


def test_handles_empty_input(spark):
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, []))) == []
