"""Tests for substring deduplication, using a brute-force window search as the reference."""

import random

import pytest

from orbitsift.llm import queries, queries_sql, substring_dedup
from orbitsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    records,
    run_sql,
    with_conflicting_columns,
    remove_duplicate_spans,
    words_in,
)
from tests.support import assert_frames_equal, get_executed_plan, collect_sorted_rows


def test_query_matches_sql_and_shuffles_texts_once(spark, sample_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = queries.repeated_passages(spark, sample_dir)
    assert (
        get_executed_plan(result_df).count(
            "ReadSchema: struct<doc_id:bigint,text:string>"
        )
        == 1
    )
    assert_frames_equal(result_df, run_sql(sample_dir, queries_sql.REPEATED_PASSAGES))


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_runs"),
    [(1, 14, 1000), (9, 2, 1000), (9, 3, 2), (50, 14, 1)],
)
def test_matches_reference_for_small_vocabulary(spark, window, minimiser, bucket_runs):
    rng = random.Random(window)
    separators = [" ", " ", "\n", " \t "]
    texts = [
        "".join(
            rng.choice("aaabé") + rng.choice(separators)
            for _ in range(rng.randrange(120))
        )
        for _ in range(60)
    ]
    texts += ["a " * 400, "b " + "a " * 700, " ".join(texts[:3]), *EDGE_CASE_TEXTS * 2]
    docs_df = documents(spark, list(enumerate(texts)))
    deduped_df = remove_repeated_passages(docs_df, window, minimiser, bucket_runs)
    rows = collect_sorted_rows(deduped_df, "doc_id", "text", "n_words", "n_removed")
    expected = remove_duplicate_spans(texts, window)
    for (_, text, *counts), input_text, expected_words in zip(
        rows, texts, expected, strict=True
    ):
        assert words_in(text) == expected_words
        assert counts == [
            len(words_in(input_text)),
            len(words_in(input_text)) - len(expected_words),
        ]
        assert counts[1] or text == input_text


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "x\na b\nc  y"),
        (7, "p q r"),
        (7, "p q r s"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, None)]), "n_words", "removed_spans"
    )
    output_rows = records(remove_repeated_passages(docs_df, window=3))
    assert [row["text"] for row in output_rows if row["doc_id"] == 5] == ["a b c"] * 2
    assert sorted(row["n_removed"] for row in output_rows if row["doc_id"] == 7) == [
        0,
        3,
    ]
    spans = {
        row["text"]: row["removed_spans"]
        for row in output_rows
        if row["doc_id"] is None
    }
    assert spans == {"x\ny": [{"start": 1, "end": 4}], None: []}


def test_detects_repeated_passage_at_end_of_long_text(spark):
    words = generate_random_text(300_000)
    word_lists = [
        words,
        [*generate_random_text(9, seed=1), *words[-50:]],
        ["short", *words[-49:]],
        words,
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, word_lists))))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 50),
        (2, 0),
        (3, 300_000),
    ]


def test_common_passage_causes_bucket_skew_but_exact_duplicates_do_not(spark):
    passage = generate_random_text(50)
    window_params = {"window": 50, "minimiser": 14}
    for seeds, expect_skew in [(range(1, 400), True), ([1] * 400, False)]:
        texts = [
            " ".join(
                [
                    *generate_random_text(30, seed),
                    *passage,
                    *generate_random_text(30, -seed),
                ]
            )
            for seed in seeds
        ]
        keyed_df = documents(spark, list(enumerate(texts))).selectExpr(
            "doc_id", "0L", "text"
        )
        assert (
            len(substring_dedup._profile_buckets(keyed_df, window_params, 300)[1].value)
            > 0
        ) == expect_skew


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
