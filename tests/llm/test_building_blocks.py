"""Test word spans, tokenization, caching and batching against Python and the tokenizers library."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from orbitsift.llm import tasks, tokenizing
from orbitsift.llm.checkpoints import checkpoint
from orbitsift.llm.pieces import PieceCache
from orbitsift.llm.words import WordSpans
from orbitsift.session import get_scratch_root
from tests.llm.support import EDGE_CASE_TEXTS, get_reference_token_ids, words_in

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
EDGE_CASE_CHARS = "ab Z'st.,!1\t\n\r\x00\x1c\x85\xa0 　éİß×́Σ日😀"
texts = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=30), max_size=6
)


@deterministic_settings
@given(texts)
def test_word_spans_match_reference_and_hash_consistently(batch):
    spans = WordSpans(pa.array(["skipped", *batch], pa.string())[1:])
    words = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert words == [word for text in batch for word in words_in(text)]
    assert spans.counts.tolist() == [len(words_in(text)) for text in batch]
    hashes = spans.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * n + "b" + "a" * (39 - n) for n in range(40)]
    variants += ["12345678abcdefgh", "abcdefgh12345678"]
    assert len(set(WordSpans(pa.array(variants)).hashes())) == len(variants)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_matches_whole_text_encoding(name):
    rng = np.random.default_rng(3)
    batch = [
        "".join(EDGE_CASE_CHARS[n] for n in rng.integers(len(EDGE_CASE_CHARS), size=40))
        for _ in range(3000)
    ]
    batch += [
        f"{c}. x{c} {c}\n{c},{c}" for c in map(chr, range(0x3100))
    ] + EDGE_CASE_TEXTS
    ids, offsets = tokenizing.encode(
        pa.array(batch), tokenizing.resolve_tokenizer_path(name), 7
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == get_reference_token_ids(name, batch, 7)


def test_tokenizer_with_prepend_normalizer_encodes_whole_texts(tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"^": 0, "a": 1, " ": 2, "?": 3}, [], unk_token="?")
    )
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(path := str(tmp_path / "marking.json"))
    assert tokenizing.encode(pa.array(["aa aa"]), path, 9)[0].tolist() == [
        0,
        1,
        1,
        2,
        1,
        1,
        9,
    ]


@pytest.mark.parametrize(("max_bytes", "times_computed"), [(10**6, 1), (10, 2)])
def test_piece_cache_reuses_results_until_full(max_bytes, times_computed):
    computed_pieces = []

    def repeat_twice(pieces):
        computed_pieces.extend(pieces.to_pylist())
        return pc.binary_repeat(pieces, 2)

    cache = PieceCache(repeat_twice, max_bytes)
    for _ in range(2):
        assert cache.concatenate(pa.array(["ab c c", None])).to_pylist() == [
            b"abab c c c c",
            b"",
        ]
    assert computed_pieces.count(b" c") == times_computed


@deterministic_settings
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    table = pa.table(
        [pa.array(sorted(keys), pa.int64()), ["x"] * len(keys)], ["key", "text"]
    )
    batches = [batch for batch in table.to_batches(batch_size) if len(batch)]
    chunks = [
        chunk["key"].to_pylist() for chunk in tasks.rebatch_by_key(batches, "key")
    ]
    assert [key for chunk in chunks for key in chunk] == sorted(keys)
    assert [key for chunk in chunks for key, _ in groupby(chunk)] == sorted(set(keys))


def test_slices_respect_size_limits_without_splitting_texts():
    sizes = [10, 3 * tasks.SLICE_BYTES, *[1000] * 3000, *[0] * 5000]
    chunks = [
        sizes[row_slice]
        for row_slice in tasks.iter_slices(pa.array(["x" * size for size in sizes]))
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(chunk[1:]) <= tasks.SLICE_BYTES for chunk in chunks)
    assert all(len(chunk) <= tasks.SLICE_ROWS for chunk in chunks)


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    def compute_length(batch):
        return [pc.utf8_length(batch)]

    docs = spark.range(20).selectExpr("string(id) AS text")
    filtered_df = tasks.with_computed_columns(
        docs, lambda: compute_length, "size int", "text"
    ).filter("size > 1")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.count() == 10


def test_checkpoint_writes_to_scratch_root_and_preserves_config(spark):
    original_conf = spark.conf.getAll
    df = checkpoint(spark.range(5).repartition(2), "numbers")
    assert all(
        get_scratch_root(spark).rpartition(":")[2] in file for file in df.inputFiles()
    )
    assert df.count() == 5 and spark.conf.getAll == original_conf
