"""Round-trip tests for token shards and stores, covering sequential and random access."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from orbitsift.llm import queries
from orbitsift.llm.token_shards import TokenShard, serialise_shard
from orbitsift.llm.token_store import TokenStore, to_arrow_uri
from orbitsift.llm.tokenizing import resolve_tokenizer_path
from orbitsift.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    get_reference_token_ids,
    generate_random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def serialize_shard(ids):
    return b"".join(
        serialise_shard(pa.array([None, 7]), ids, np.array([0, 1, len(ids)]))
    )


@pytest.mark.parametrize(
    ("count", "vocabulary"), [(1, 1), (512, 256), (1025, 257), (200_000, 70_000)]
)
def test_shard_round_trips_with_one_to_three_encoding_levels(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = rng.permutation(np.arange(count) % vocabulary * 3).astype(np.uint32)
    shard = TokenShard(serialize_shard(ids))
    positions = rng.permutation(count)
    assert len(shard) == count and shard.doc_ids.to_pylist() == [None, 7]
    assert (shard.decode() == ids).all()
    assert (shard.take(positions) == ids[positions]).all()


def test_frequent_ids_compress_to_about_one_byte():
    ids = 50_000 - np.minimum(np.random.default_rng(1).zipf(1.5, 200_000), 50_000)
    assert len(serialize_shard(ids)) < 1.35 * len(ids)


def test_rejects_truncated_or_wrong_format_file():
    # Both invalid files are synthetic.
    for content in (serialize_shard(np.arange(300))[:-8], b"PAR1" * 20):
        with pytest.raises(ValueError, match="token shard"):
            TokenShard(content)


def test_converts_hadoop_uris_to_arrow_uris():
    # The bucket and host names are placeholders.
    assert to_arrow_uri("s3a://bucket/s3a:x") == "s3://bucket/s3a:x"
    assert to_arrow_uri("hdfs://names:8020/store") == "hdfs://names:8020/store"
    assert to_arrow_uri("file:/mount/a store") == "/mount/a store"


def test_query_matches_reference_tokenizer(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    encoded = get_reference_token_ids(
        TOKENIZER_FILE, [doc["text"] for doc in docs], end_id=1
    )
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_dir)) == expected


def test_round_trips_edge_cases_across_shards_with_random_access(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    long_text = " ".join(generate_random_text(200) * 900)
    store_dir = f"{tmp_path}/a store"
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (20, "twice"), (20, "twice")]
    rows += [(30, long_text), (31, "after"), (40, long_text), (41, "last")]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]), "start", "file")
    store = TokenStore(spark, store_dir).write(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE), 1, shard_tokens=5
    )
    Path(store_dir, "shards", "left-by-a-lost-task.dac").write_bytes(
        serialize_shard(np.arange(9))
    )
    assert store.index().count() > 3

    encoded = get_reference_token_ids(
        TOKENIZER_FILE, [text for _, text in rows], end_id=1
    )
    start_offsets = accumulate(map(len, encoded), initial=0)
    stored_rows = collect_sorted_rows(
        TokenStore(spark, store_dir).documents(), "start", "doc_id", "ids"
    )
    assert [
        (start, doc_id, unpack_token_ids(ids)) for start, doc_id, ids in stored_rows
    ] == [
        (start, doc_id, ids)
        for (doc_id, _), ids, start in zip(rows, encoded, start_offsets)
    ]
    all_tokens = [token for ids in encoded for token in ids]
    valid_positions = sorted(
        {*range(150), *range(0, len(all_tokens), 997), len(all_tokens) - 1}
    )
    positions = [*valid_positions, 0, -1, len(all_tokens), None]
    positions_df = create_small_df(spark, zip(positions), "position bigint")
    assert collect_sorted_rows(store.tokens_at(positions_df)) == [
        (n, all_tokens[n]) for n in valid_positions
    ]


def test_duplicate_rows_are_distributed_across_write_tasks(spark, target, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(0, 900, 1, 9).selectExpr(
        "id DIV 900 AS doc_id", "'again' AS text"
    )
    store = TokenStore(spark, target).write(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE), 1
    )
    assert max(collect_sorted_rows(store.index(), "n_docs")) <= (400,)
    assert collect_sorted_rows(store.documents(), "start") == [
        (start,) for start in range(0, 1800, 2)
    ]


def test_empty_store_is_not_overwritten(spark, target):
    store = TokenStore(spark, target).write(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 1
    )
    assert store.documents().collect() == []
    with pytest.raises(FileExistsError):
        store.write(
            documents(spark, [(1, "a")]), resolve_tokenizer_path(TOKENIZER_FILE), 1
        )
