"""Tests for the byte-level CNN classifier: input coverage, gradients and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from orbitsift.llm import quality_classifier, queries
from orbitsift.llm.byte_cnn import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    PADDING_BYTE,
    ByteCnn,
    chunk_texts,
    train,
)
from orbitsift.llm.corpus import is_held_out, read_table
from orbitsift.llm.quality_classifier import fit_quality_model, score_quality
from orbitsift.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_ngrams,
    generate_random_text,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_sorted_rows(queries.quality_scores(spark, str(tmp_path)))
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (true_labels[n], predicted)
        for n, held_out, _, predicted in rows
        if held_out and n in true_labels
    )
    assert confusion_matrix[1, 1] >= 30 * confusion_matrix[1, 0] and confusion_matrix[
        0, 0
    ] >= 5 * max(confusion_matrix[0, 1], 1)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )


@pytest.mark.parametrize("length", [1, 255, 256, 257, 508, 509, 5000])
def test_chunks_cover_every_filter_window_without_crossing_documents(length):
    text = np.random.default_rng(length).integers(1, 128, length, np.uint8).tobytes()
    chunks, offsets = chunk_texts(pa.array([b"\0" * 9, None, text, b"\0" * 300]))
    text_chunks = [
        chunk.tobytes().rstrip(bytes([PADDING_BYTE]))
        for chunk in chunks[offsets[2] : offsets[3]]
    ]
    assert (
        all(chunk in text for chunk in text_chunks)
        and offsets[1] == offsets[2] < offsets[3]
    )
    covered_ngrams = {
        ngram for chunk in text_chunks for ngram in make_ngrams(chunk, FILTER_WIDTH)
    }
    assert covered_ngrams == set(make_ngrams(text, FILTER_WIDTH))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {
        name: values.shape
        for name, values in vars(train([], np.empty(0), 1, 1)).items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    texts = pa.array([" ".join(generate_random_text(n, n)) for n in (3, 90, 200)])
    labels = np.array([1, 0, 1])
    gradients = vars(ByteCnn(**weights).gradients(*chunk_texts(texts), labels))

    def compute_loss(name, delta):
        probabilities = ByteCnn(
            **{**weights, name: weights[name] + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, shape in shapes.items():
        step = 1e-7 * rng.normal(size=shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            central_difference, rel=1e-4
        )


def test_scores_edge_cases_and_long_text_with_low_quality_tail(spark):
    texts = [
        (
            " ".join(generate_random_text(80, n))
            if n % 2
            else "### ".join(generate_random_text(80, n))
        )
        for n in range(40)
    ]
    edge_case_rows = [(None, "a"), (50, None), (1, texts[1])]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows])
    )
    label_rows = [(n, n % 2) for n in range(40)] + [
        (None, 1),
        (50, 1),
        (3, None),
        (5, 7),
        (1, 1),
    ]
    model = fit_quality_model(docs_df, create_labels_df(spark, label_rows), steps=60)

    long_rows = [(1, texts[1] * 3000), (2, texts[1] * 300 + texts[0] * 3000)]
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + long_rows * 2
    scored = records(
        score_quality(with_conflicting_columns(documents(spark, rows), "score"), model)
    )
    assert all(0 <= row["score"] <= 1 for row in scored) and len(scored) == len(rows)
    assert {row["score"] for row in scored if not row["text"]} == {0}
    predictions = {(row["doc_id"], row["predicted"]) for row in scored if row["doc_id"]}
    assert predictions == {(1, 1), (2, 0)}


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_quality_model(documents(spark, []), create_labels_df(spark, [(1, 1)]))
    assert collect_sorted_rows(score_quality(documents(spark, [(1, "a")]), model)) == [
        (1, "a", 0.5, 0)
    ]
    assert score_quality(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_spans_each_text(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "train", lambda examples, *_: examples)
    docs_df = documents(spark, [(n, "a" * 9000 + "z" * 9000) for n in range(30)])
    labels_df = create_labels_df(spark, [(n, 1) for n in range(-500, 30)])
    examples = fit_quality_model(docs_df, labels_df, max_documents=7, max_chunks=4)
    assert [chunks.shape for chunks in examples] == [(4, CHUNK_BYTES)] * 7
    assert bytes(examples[0][[0, -1], 0]) == b"az"
