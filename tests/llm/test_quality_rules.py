"""Tests for the quality rules, using SQL and Python references and handcrafted documents."""

import random
import re
from collections import Counter

from orbitsift.llm import queries, queries_sql
from orbitsift.llm.quality_rules import apply_quality_rules, with_text_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_ngrams,
    generate_random_text,
    records,
    run_sql,
    with_conflicting_columns,
    words_in,
)
from tests.support import assert_frames_equal, get_executed_plan, collect_sorted_rows


def reference_quality_metrics(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    counts = Counter(ngrams := make_ngrams(words, 5))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def body(seed, words=12):
    return " ".join(
        f"{word}{chr(0x4E00 + seed)}" for word in generate_random_text(words, seed)
    )


def test_query_matches_sql_without_python_udfs_or_cross_joins(spark, sample_dir):
    result_df = queries.rule_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
    assert_frames_equal(result_df, run_sql(sample_dir, queries_sql.RULE_VERDICTS))


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(6)
    words = generate_random_text(150_000)
    texts = [
        "".join(rng.choices("ab|  \n", k=n)) for n in range(0, 400, 4)
    ] + EDGE_CASE_TEXTS
    texts += ["a " * n for n in (4, 5, 6)] + [
        " ".join(words + words[:7]),
        "a b\n" * 50_000,
    ]
    metrics_df = with_text_metrics(documents(spark, list(enumerate(texts)))).drop(
        "text"
    )
    assert collect_sorted_rows(metrics_df) == [
        (n, *reference_quality_metrics(text)) for n, text in enumerate(texts)
    ]


def test_commas_and_braces_do_not_cause_ngram_collisions(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices([",", "a,", ",a", "a", "{", "null"], k=300))
        for _ in range(20)
    ]
    metrics_df = with_text_metrics(documents(spark, list(enumerate(texts)))).drop(
        "text"
    )
    assert collect_sorted_rows(metrics_df) == [
        (n, *reference_quality_metrics(text)) for n, text in enumerate(texts)
    ]


def test_filter_does_not_recompute_metrics(spark):
    metrics_df = with_text_metrics(documents(spark, [(1, "a"), (2, "b")]))
    filtered_df = metrics_df.where("100 * n_repeat_words <= 20 * n_words")
    sort_counts = [
        get_executed_plan(df).count("sort_array") for df in (metrics_df, filtered_df)
    ]
    assert sort_counts[0] == sort_counts[1] > 0


def test_line_frequency_counts_distinct_documents_per_host(spark):
    rows = [
        (1, f"Page 1 of 20\n{body(1)}\n\nPAGE  2 of 3", None),
        (2, f"{body(2, words=8)}\n page 77 of 80\r", None),
        (
            None,
            f"{body(3)}\n" + "Page 3 of 4\nPage 5 of 6\nPage 7 of 8\nPage 9 of 9",
            None,
        ),
        (None, "Page 4 of 4", None),
        (None, None, None),
        *[(5, f"Page 1 of 20\n{body(5)}", "elsewhere")] * 4,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0]], ", source string"), "kept", "n_words"
    )
    columns = [
        "clean_text",
        "n_removed_lines",
        "n_removed_words",
        "base_failed",
        "kept",
    ]
    output_rows = records(apply_quality_rules(docs_df))
    actual = Counter(tuple(row[name] for name in columns) for row in output_rows)
    assert actual == {
        (f"{body(1)}\n", 2, 8, False, True): 2,
        (body(2, words=8), 1, 4, False, False): 1,
        (body(3), 4, 16, False, False): 1,
        ("", 1, 4, True, False): 1,
        (None, 0, 0, True, False): 1,
        (rows[-1][1], 0, 0, False, True): 4,
    }


def test_boilerplate_threshold_scales_with_host_size(spark):
    rows = [
        (n, body(n) + "\nmenu" * (n < 7) + "\nquote" * (n < 6), "large")
        for n in range(600)
    ]
    cleaned_df = apply_quality_rules(documents(spark, rows, ", source string"))
    assert collect_sorted_rows(cleaned_df.where("doc_id = 0"), "clean_text") == [
        (f"{body(0)}\nquote",)
    ]


def test_blank_documents_count_towards_host_size_and_are_unchanged(spark):
    rows = [(n, f"\n{body(n)}\nmenu" + "\nquote" * (n < 6), "large") for n in range(7)]
    rows += [(n, [None, "", " \n"][n % 3], "large") for n in range(7, 600)]
    cleaned_df = apply_quality_rules(documents(spark, rows, ", source string"))
    expected = [(n, text and text.replace("\nmenu", "")) for n, text, _ in rows]
    assert collect_sorted_rows(cleaned_df, "doc_id", "clean_text") == expected


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [], ", source string")).collect() == []
