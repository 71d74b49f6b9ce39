"""Tests that validate the output of each corpus pipeline stage against that stage's input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from orbitsift.llm.corpus import read_table
from orbitsift.session import create_small_df
from tests.llm.support import (
    find_connected_components,
    unpack_token_ids,
    get_reference_token_ids,
    records,
    read_sample_table,
    with_conflicting_columns,
    remove_duplicate_spans,
    words_in,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    """Return the input and each stage's output for a sample subset with edge-case rows and columns."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = read_table(spark, sample_dir, "documents").filter("doc_id < 600")
    blank_rows = [
        (n, text, None, None, None) for n, text in enumerate([None, "", " \n"], 5000)
    ]
    duplicates_df = docs_df.filter("doc_id < 9")
    docs_df = docs_df.union(create_small_df(spark, blank_rows, docs_df.schema)).union(
        duplicates_df
    )
    docs_df = docs_df.union(
        duplicates_df.withColumn("doc_id", lit(None).cast("bigint"))
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "predicted", "lang_pred", "class_id", "n_removed"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    read_table(spark, sample_dir, "labels").write.parquet(f"{data_dir}/labels.parquet")

    stage_dfs = [docs_df]
    original_checkpoint = corpus_pipeline.checkpoint
    with pytest.MonkeyPatch.context() as patch:

        def checkpoint_spy(df, name):
            stage_dfs.append(original_checkpoint(df, name))
            return stage_dfs[-1]

        patch.setattr(corpus_pipeline, "checkpoint", checkpoint_spy)
        corpus_pipeline.run(spark, str(data_dir))
    return stage_dfs


def collect_sorted_by_id(docs_df):
    return sorted(
        records(docs_df), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )


def test_stages_before_packing_preserve_schema(stages):
    assert len(stages) == 6
    assert all(stage_df.dtypes == stages[0].dtypes for stage_df in stages[1:5])


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(stages, sample_dir):
    retained_ids = {row["doc_id"] for row in records(stages[1])}
    labels = [
        row for row in read_sample_table(sample_dir, "labels") if row["doc_id"] < 600
    ]
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained_ids) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[
        1, True
    ] and retained_ids.isdisjoint([5000, 5001])
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_language_filter_drops_only_unidentified_documents(spark, stages):
    assert stages[2].count() >= 0.99 * stages[1].count()
    rows = [
        (1, "the cat", "en"),
        (2, "die Katze", "de"),
        (3, "the cat", None),
        (4, "42 !", "en"),
    ]
    docs_df = create_small_df(
        spark, [*rows, (5, "日本語", None)], "doc_id bigint, text string, lang string"
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_identified_language(spark, docs_df, "unused")
        )
        == rows[:3]
    )


def test_filters_keep_valid_documents_without_training_data(spark, sample_dir):
    rows = [(None, text, None) for text in ("42", "words", "", None)]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_good_quality(spark, docs_df, sample_dir)
        )
        == rows[:2]
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_identified_language(spark, docs_df, sample_dir)
        )
        == rows[1:2]
    )


def test_near_dedup_keeps_one_document_per_cluster(stages):
    input_rows = collect_sorted_by_id(stages[2])
    cluster_roots = sorted(
        set(find_connected_components([row["text"] for row in input_rows]))
    )
    assert (
        collect_sorted_by_id(stages[3])
        == [input_rows[index] for index in cluster_roots]
        != input_rows
    )


def test_substring_dedup_removes_repeated_passages(stages):
    input_rows = collect_sorted_by_id(stages[3])
    output_rows = collect_sorted_by_id(stages[4])
    retained_words = remove_duplicate_spans([row["text"] for row in input_rows], 50)
    expected = [
        (row["doc_id"], words)
        for row, words in zip(input_rows, retained_words)
        if words
    ]
    assert [(row["doc_id"], words_in(row["text"])) for row in output_rows] == expected
    assert (
        all(row["n_chars"] == len(row["text"]) for row in output_rows)
        and output_rows != input_rows
    )


def test_packing_preserves_all_remaining_tokens(stages):
    input_rows = collect_sorted_by_id(stages[4])
    tokens_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(stages[5], "doc_id", "piece", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(ids))
    encoded = get_reference_token_ids(
        "byte_bpe_50k.json", [row["text"] for row in input_rows], end_id=2
    )
    assert tokens_by_doc == {
        row["doc_id"]: ids for row, ids in zip(input_rows, encoded)
    }


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
