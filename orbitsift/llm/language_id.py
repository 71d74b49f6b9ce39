"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the backoff from Jauhiainen et al., "HeLI, a word-based backoff method for language
identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its longest in-vocabulary n-grams.

A *word* is a lowercased run of letters and combining marks. Words and n-grams are both
*features*, identified by a 64-bit hash; whole words have ``order`` 0.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    get,
    lit,
    log1p,
    pmod,
    row_number,
    xxhash64,
)

from orbitsift.llm import arrays, tasks
from orbitsift.llm.pieces import PieceCache, split_into_pieces, decoded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Smoothing frequency for features missing from a language's vocabulary.
UNSEEN_FREQUENCY = 1e-7

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language matrix of ``gains`` in CSR layout.

    A gain is the log ratio of a feature's smoothed frequency to that of an unseen feature.
    ``bounds`` holds each feature's offsets into ``language_numbers`` and ``gains``.
    """

    languages: Sequence[str]
    max_order: int
    features: pd.Index
    bounds: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray


def fit_language_model(
    docs: DataFrame,
    max_order: int = 5,
    features_per_order: int = 10_000,
    documents_per_language: int = 5_000,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Features are counted over the full texts of up to roughly ``documents_per_language`` documents
    per language, sampled deterministically by a hash of ``doc_id`` and text. Each language keeps
    its ``features_per_order`` most frequent words, and as many n-grams of each length up to
    ``max_order``, with ties broken by lowest hash. This bounds the model to about 1 MB per
    language, regardless of corpus size.
    """
    labelled_df = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("lang")
    )
    labelled_df = labelled_df.toDF("doc_id", "text", "lang").where(
        col("lang").isNotNull()
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    languages = sorted(doc_counts)
    language_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    doc_count = get(
        lit([doc_counts[name] for name in languages]).cast("array<bigint>"), language_id
    )
    sample_df = labelled_df.where(
        pmod(xxhash64("doc_id", "text"), doc_count) < documents_per_language
    )

    counts_df = tasks.map_partitions(
        sample_df.select(language_id.alias("language"), "text"),
        partial(_count_features, max_order=max_order),
        "language int, order int, feature bigint, n bigint",
    )
    counts_df = counts_df.groupBy("language", "order", "feature").agg(
        F.sum("n").alias("n")
    )
    # Sampling bounds the size of each window partition.
    window = Window.partitionBy("language", "order")
    ranked_df = counts_df.select(
        "feature",
        "language",
        log1p(col("n") / F.sum("n").over(window) / UNSEEN_FREQUENCY)
        .cast("float")
        .alias("gain"),
        row_number().over(window.orderBy(desc("n"), "feature")).alias("rank"),
    )
    table = (
        ranked_df.where(col("rank") <= features_per_order).toArrow().sort_by("feature")
    )
    run_starts, language_counts = arrays.runs(features := table["feature"].to_numpy())
    return LanguageModel(
        languages,
        max_order,
        pd.Index(features[run_starts]),
        arrays.lengths_to_offsets(language_counts),
        table["language"].to_numpy(),
        table["gain"].to_numpy(),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using only the ``text`` column.

    The score is the softmax of the per-language total gains, which are first divided by the square
    root of the word count because words are not independent. Ties are broken by language name.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Rows are processed independently, so document IDs and duplicates have no effect, and
    empty input produces empty output.

    Texts are never truncated. Input columns pass through unless an output column has the same
    name, in which case they are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def build_predictor() -> partial:
        memo = PieceCache(partial(_score_pieces, broadcast_model.value))
        return partial(_predict, broadcast_model.value.languages, memo)

    return tasks.with_computed_columns(
        docs, build_predictor, "lang_pred string, score double", "text"
    )


class _HashedWordChars:
    """Words from a batch of pieces, space-padded and stored as a flat array of character hashes."""

    def __init__(self, pieces: pa.Array):
        words_by_piece = [
            _WORD_PATTERN.findall(piece.lower()) for piece in decoded(pieces)
        ]
        words = [f" {word} " for piece_words in words_by_piece for word in piece_words]
        self.words_per_piece = np.array(
            [len(piece_words) for piece_words in words_by_piece], np.int64
        )
        self._bounds = arrays.lengths_to_offsets([len(word) for word in words])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self._characters = arrays.mix64(code_points.astype(np.uint64))

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def features(self, order: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' features of one order, and each one's index into ``words``."""
        lengths = np.diff(self._bounds)[words]
        char_hashes = self._characters[
            arrays.concat_ranges(self._bounds[words], lengths)
        ]
        offsets = arrays.lengths_to_offsets(lengths)
        if order == 0:
            positional_hashes = arrays.hash_with_salt(
                char_hashes, arrays.concat_ranges(0, lengths)
            )
            return arrays.sum_segments(positional_hashes, offsets, np.uint64).view(
                np.int64
            ), np.arange(len(words))
        starts, counts = arrays.find_ngram_starts(offsets, order)
        return arrays.hash_ngrams(char_hashes, order)[starts].view(
            np.int64
        ), arrays.get_parent_indices(counts)


def _count_features(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[tasks.Columns]:
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            for sub_batch in tasks.rebatch([batch.filter(language_ids == language_id)]):
                for order, (features, counts) in enumerate(
                    _count_features_by_order(sub_batch["text"], max_order)
                ):
                    key_columns = np.full(len(counts), language_id), np.full(
                        len(counts), order
                    )
                    yield *key_columns, features, counts


def _count_features_by_order(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct features and their counts for each order from 0 to ``max_order``."""
    pieces, piece_counts = split_into_pieces(texts)[0].value_counts().flatten()
    hashed_words = _HashedWordChars(pieces)
    word_counts = np.repeat(piece_counts.to_numpy(), hashed_words.words_per_piece)
    for order in range(max_order + 1):
        features, word_idx = hashed_words.features(order, np.arange(len(hashed_words)))
        codes, unique_features = pd.factorize(features)
        yield unique_features, np.bincount(codes, word_counts[word_idx]).astype(
            np.int64
        )


def _score_pieces(model: LanguageModel, pieces: pa.Array) -> pa.Array:
    """Return each piece's total word gain per language, followed by its word count."""
    hashed_words = _HashedWordChars(pieces)
    n_languages = len(model.languages)
    scores = np.zeros((len(hashed_words), n_languages + 1), np.float32)
    scores[:, -1] = 1
    unscored_words = np.arange(len(hashed_words))
    for order in (0, *range(model.max_order, 0, -1)):
        features, word_idx = hashed_words.features(order, unscored_words)
        feature_idx = model.features.get_indexer(features)
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        n_matches = np.bincount(word_idx, minlength=len(unscored_words))
        language_counts = model.bounds[feature_idx + 1] - model.bounds[feature_idx]
        entry_idx = arrays.concat_ranges(model.bounds[feature_idx], language_counts)
        word_idx = np.repeat(word_idx, language_counts)
        flat_idx = (
            unscored_words[word_idx] * (n_languages + 1)
            + model.language_numbers[entry_idx]
        )
        np.add.at(
            scores.ravel(),
            flat_idx,
            (model.gains[entry_idx] / n_matches[word_idx]).astype(np.float32),
        )
        unscored_words = unscored_words[n_matches == 0]
    totals = arrays.sum_segments(
        scores, arrays.lengths_to_offsets(hashed_words.words_per_piece), np.float32
    )
    return pa.FixedSizeListArray.from_arrays(totals.ravel(), n_languages + 1)


def _predict(
    languages: Sequence[str], memo: PieceCache, texts: pa.Array
) -> tasks.Columns:
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    pieces, offsets = split_into_pieces(texts)
    piece_scores, score_idx = memo.lookup(pieces)
    columns = piece_scores.flatten().to_numpy().reshape(-1, len(languages) + 1).T
    *gains, n_words = (
        arrays.sum_segments(column.take(score_idx), offsets, np.float64)
        for column in columns
    )
    logits = np.array(gains) / np.sqrt(np.maximum(n_words, 1))
    confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    predicted_ids = np.where(n_words > 0, logits.argmax(axis=0), len(languages))
    return pa.array([*languages, UNDETERMINED]).take(predicted_ids), confidence * (
        n_words > 0
    )
