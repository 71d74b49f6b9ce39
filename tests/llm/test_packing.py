"""Tests that sequence packing matches a reference best-fit algorithm and preserves every token."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orbitsift.llm import queries
from orbitsift.llm.packing import (
    DocumentPiece,
    pack_best_fit,
    pack_sequences,
    unpack_sequences,
)
from orbitsift.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    get_reference_token_ids,
    generate_random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_best_fit(lengths, capacity, max_open_bins):
    """Run best-fit by scanning all open bins and return the fill levels in closing order."""
    open_fills, closed_fills = [], []
    for length in lengths:
        fill = max(
            (fill for fill in open_fills if fill + length <= capacity), default=0
        )
        if fill:
            open_fills.remove(fill)
        open_fills = sorted([*open_fills, fill + length])
        if open_fills[-1] == capacity or len(open_fills) > max_open_bins:
            closed_fills.append(open_fills.pop())
    return closed_fills + open_fills[::-1]


def split_into_chunks(doc_id, ids, capacity):
    offsets = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [
        (doc_id, n, offsets[n], tuple(ids[offsets[n] : offsets[n + 1]]))
        for n in range(len(offsets) - 1)
    ]


def assert_contiguous(pieces_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_bitset_best_fit_matches_linear_scan(open_bins):
    lengths = random.Random(open_bins).choices(range(1, 101), k=2000)
    pieces = [
        DocumentPiece(n, 0, 0, np.zeros(length)) for n, length in enumerate(lengths)
    ]
    packed = list(pack_best_fit(pieces, 100, open_bins, lookahead=1))
    fills = [sum(len(piece.ids) for piece in sequence) for sequence in packed]
    assert fills == reference_best_fit(lengths, 100, open_bins)
    assert sorted(piece.doc_id for sequence in packed for piece in sequence) == list(
        range(2000)
    )


def test_query_packs_all_tokens_densely_without_shuffle(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    result_df = queries.packed_pieces(spark, sample_dir)
    encoded = get_reference_token_ids(
        TOKENIZER_FILE, [doc["text"] for doc in docs], end_id=2
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (*piece_key, len(piece_tokens), zlib.crc32(np.array(piece_tokens, "<u4")))
        for doc, ids in zip(docs, encoded)
        for *piece_key, piece_tokens in split_into_chunks(doc["doc_id"], ids, 1024)
    ]
    assert np.mean(assert_contiguous(result_df, 1024)) >= 0.99 * 1024
    assert "Exchange" not in get_executed_plan(result_df)


def test_round_trips_edge_cases_and_long_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " a" * 15),
        (8, " a" * 16),
        (8, " a" * 16),
    ]
    rows += [(9, " a" * 31), (10, " ".join(generate_random_text(100) * 900))]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "offset")
    sequences_df = pack_sequences(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE), 2, 16, open_bins=2, lookahead=3
    )
    pieces_df = unpack_sequences(sequences_df)
    encoded = get_reference_token_ids(
        TOKENIZER_FILE, [text for _, text in rows], end_id=2
    )
    actual = collect_sorted_rows(pieces_df, "doc_id", "piece", "start", "ids")
    assert Counter(
        (*piece_key, tuple(unpack_token_ids(ids))) for *piece_key, ids in actual
    ) == Counter(
        piece
        for (doc_id, _), ids in zip(rows, encoded)
        for piece in split_into_chunks(doc_id, ids, 16)
    )
    assert_contiguous(pieces_df, 16)
    assert (
        pack_sequences(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 2
        ).collect()
        == []
    )
