"""Test the backtracking BPE encoder against the tiktoken library."""

import random
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from orbitsift.llm import queries
from orbitsift.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    bpe_decode,
    bpe_encode,
    bpe_encode_and_decode,
    read_ranks,
)
from orbitsift.llm.tokenizing import resolve_tokenizer_path
from orbitsift.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_random_text,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_same_token_ids(ranks, texts, pattern=SPLIT_PATTERN):
    actual = (
        BacktrackingEncoder(ranks, pattern).encode_texts(pa.array(texts)).to_pylist()
    )
    reference_encode = make_reference_encoder(ranks, pattern)
    assert [
        text
        for text, ids in zip(texts, actual)
        if unpack_token_ids(ids) != reference_encode(text)
    ] == []


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_on_random_texts_and_concatenated_tokens(name):
    rng = random.Random(2)
    ranks = read_ranks(resolve_tokenizer_path(name))
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        "".join(rng.choices(tokens, k=6)).replace(" ", "", n % 7) for n in range(3000)
    ]
    texts += ["".join(rng.choices("aeinst -=.0\n日é", k=60)) for _ in range(500)]
    texts += [char * n for char in "a-= 0\n" for n in (2, 3, 31, 65, 200)]
    assert_same_token_ids(ranks, texts + EDGE_CASE_TEXTS)


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_with_shuffled_ranks_and_custom_pattern(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randrange(2, 6))) for _ in range(70)}
    )
    tokens = [bytes([value]) for value in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    texts = [
        "".join(rng.choices("abc", k=rng.randrange(30))) + " ab" for _ in range(500)
    ]
    assert_same_token_ids(
        {token: rank for rank, token in enumerate(tokens)}, texts, r"\S+|\s"
    )


def test_pretokenization_matches_tiktoken_across_code_points():
    # The apostrophe is grouped with a preceding symbol, but merges with "s" after a letter or digit.
    # A digit before the character merges with its first byte only if both are digits.
    merged_tokens = [b"'s", *[bytes([ord("1"), value]) for value in range(256)]]
    tokens = [bytes([value]) for value in range(256)] + merged_tokens
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [
        "".join(f"1{char}'s " for char in chunk) for chunk in zip(*[characters] * 64)
    ]
    assert_same_token_ids({token: rank for rank, token in enumerate(tokens)}, texts)


def test_round_trip_preserves_long_runs_of_repeated_characters():
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE))
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    texts = [char * 200_000 + "x" for char in " \n7-é"]
    encoded = BacktrackingEncoder(ranks).encode_texts(pa.array(texts)).to_pylist()
    assert [
        b"".join(map(tokens_by_id.get, unpack_token_ids(ids))).decode()
        for ids in encoded
    ] == texts


def test_encodes_long_word_in_linear_time():
    encoder = BacktrackingEncoder(read_ranks(resolve_tokenizer_path(RANKS_FILE)))

    def measure_encode_time(repeats):
        start_time = time.process_time()
        encoder.encode(b"thereinto" * repeats)
        return time.process_time() - start_time

    assert measure_encode_time(64_000) < 100 * measure_encode_time(4_000)


def test_round_trip_query_matches_tiktoken(spark, sample_dir):
    reference_encode = make_reference_encoder(
        read_ranks(resolve_tokenizer_path(RANKS_FILE))
    )
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        for doc in read_sample_table(sample_dir, "documents")
        for ids in [np.array(reference_encode(doc["text"]), "<u4")]
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected


def in_two_steps(docs, path):
    return bpe_decode(bpe_encode(docs, path), path)


@pytest.mark.parametrize("round_trip", [in_two_steps, bpe_encode_and_decode])
def test_round_trip_preserves_edge_cases_and_long_text(spark, round_trip):
    path = resolve_tokenizer_path(RANKS_FILE)
    texts = [*EDGE_CASE_TEXTS * 2, " ".join(generate_random_text(200_000))]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    rows = records(round_trip(docs, path))
    reference_encode = make_reference_encoder(read_ranks(path))
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            unpack_token_ids(row["ids"]) == reference_encode(row["text"])
            and len(row["ids"]) == 4 * row["n_tokens"]
        )
        assert row["decoded"].decode() == (row["text"] or "")
    assert round_trip(documents(spark, []), path).collect() == []


def test_unknown_and_null_ids_decode_to_empty_bytes(spark):
    ids = np.array([64, 50256, 2**32 - 1, 65], "<u4").tobytes()
    decoded_df = bpe_decode(
        create_small_df(spark, [(ids,), (None,)], "ids binary"),
        resolve_tokenizer_path(RANKS_FILE),
    )
    assert collect_sorted_rows(decoded_df, "decoded") == [(b"",), (b"ab",)]
