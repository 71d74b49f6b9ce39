"""Score document quality with a byte-level convolutional neural network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from orbitsift.llm import arrays, tasks
from orbitsift.llm.byte_cnn import CHUNK_BYTES, ByteCnn, chunk_texts, train


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 8_000,
    max_chunks: int = 16,
    steps: int = 400,
    seed: int = 1,
) -> ByteCnn:
    """Train the classifier on documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a deterministic sample of up to ``max_documents`` documents, each with up to
    ``max_chunks`` evenly spaced chunks. With the defaults this is at most 33 MB, regardless of
    corpus size. Null ids, other label values and null or empty texts are ignored. Documents are
    deduplicated by id, keeping the minimum label. If no examples remain, the model predicts 0.5
    for every text.
    """
    valid_labels_df = labels.select("doc_id", col(label).cast("double").alias("label"))
    valid_labels_df = (
        valid_labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels_df = matched_labels_df.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(max_documents)
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )

    def sample_chunks(batch: pa.Array) -> tasks.Columns:
        chunks, offsets = chunk_texts(batch)
        chunk_counts = np.diff(offsets)
        sample_sizes = np.minimum(chunk_counts, max_chunks)
        text_ids = arrays.get_parent_indices(sample_sizes)
        selected_chunks = chunks[
            offsets[text_ids]
            + arrays.concat_ranges(0, sample_sizes)
            * chunk_counts[text_ids]
            // sample_sizes[text_ids]
        ]
        return [
            arrays.to_binary(
                selected_chunks.ravel(),
                arrays.lengths_to_offsets(sample_sizes * CHUNK_BYTES),
            )
        ]

    training_table = (
        tasks.with_computed_columns(
            texts_df.filter("text != ''"),
            lambda: sample_chunks,
            "chunks binary",
            "text",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toDF("doc_id", "label", "chunks")
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [
        np.frombuffer(chunks.as_buffer(), np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in training_table["chunks"]
    ]
    return train(examples, training_table["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, model: ByteCnn, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= ``threshold``, else 0).

    The score depends only on the text and uses every byte of it. Null or empty text scores 0.
    Rows are processed independently, so ids and duplicates have no effect. Empty input returns
    no rows.

    Long texts are split into more chunks, never truncated. Existing columns with the output names
    are overwritten, and all others are preserved.
    """

    def score_batch(texts: pa.Array) -> tasks.Columns:
        scores = model.probabilities(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return tasks.with_computed_columns(
        docs, lambda: score_batch, "score double, predicted int", "text"
    )
