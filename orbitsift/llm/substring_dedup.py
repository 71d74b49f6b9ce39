"""Exact substring deduplication with super-k-mers: remove passages seen in an earlier document.

A window's *minimiser* is the minimum hash of the shorter word n-grams it contains, so identical
windows share a minimiser, as do most adjacent ones. A *run* of consecutive windows with the same
minimiser (a super-k-mer) is shuffled to that minimiser's bucket as a single string. Within a
bucket, windows are sorted by their words, so matching is exact: hashes only assign buckets.

A first pass shuffles minimisers without the text. It finds singleton runs (the only run in their
bucket), which make up most of a corpus and can skip the bucket shuffle, and skewed buckets, which
are split by window hash.

Buckets emit only the *first* occurrence of each window, and any window not reported for a document
is removed from it. Duplicates can therefore be combined map-side and need no rows in the join back.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    flatten,
    struct,
    when,
)

from orbitsift.llm import arrays, tasks
from orbitsift.llm.checkpoints import checkpoint
from orbitsift.llm.identity import document_key, make_temp_column_name
from orbitsift.llm.words import WordSpans

MAX_RUN_WINDOWS = 127
MAX_SKEWED_BUCKETS = 1_000_000

# A run is bit-packed into one integer: its word offset in the document, then its length in these
# low bits.
_LENGTH_BITS = MAX_RUN_WINDOWS.bit_length()
_VARIANT_BITS = 31
_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser: int = 14, bucket_runs: int = 1_000
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Every row is returned with the deduplicated ``text``, the original ``n_words``, ``n_removed``,
    and ``removed_spans`` as half-open ranges of word indices. Words are matched exactly, ignoring
    the whitespace between them, and always against the original input. A word is removed with its
    trailing whitespace; everything else is preserved, including repeats within the first document
    that contains a window.

    Null text stays null and has zero words, and text shorter than a window is unchanged. Rows with
    the same id and text count as one document and get the same result. Other ties on id are broken
    by a hash of the text, and null ids sort last. Empty input returns no rows.

    ``minimiser`` is the length in words of the n-grams used for bucketing. Buckets with more than
    roughly ``bucket_runs`` distinct runs are split, up to the ``MAX_SKEWED_BUCKETS`` largest.
    Neither parameter affects the result.

    Text is never truncated. Other columns pass through, but any that share a name with an output
    column are overwritten.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("Windows and minimisers need at least one word.")
    window_params = {"window": window, "minimiser": min(minimiser, window)}
    key_cols = [make_temp_column_name("id"), make_temp_column_name("check")]
    singletons_col = make_temp_column_name("alone")
    first_runs_col = make_temp_column_name("first")
    keyed_df = docs.withColumns(dict(zip(key_cols, document_key("text"))))

    def group_by_document(runs_df: DataFrame, output_col: str) -> DataFrame:
        return (
            runs_df.groupBy("id", "check")
            .agg(collect_list("run"))
            .toDF(*key_cols, output_col)
        )

    singletons_df, skewed_buckets = _profile_buckets(
        keyed_df.select(*key_cols, "text"), window_params, bucket_runs
    )
    profiled_df = keyed_df.join(
        group_by_document(singletons_df, singletons_col), key_cols, "left"
    )
    # Include the pass-through columns so this branch and the final removal share one shuffle of
    # the documents.
    input_cols = [*key_cols, "text", singletons_col]
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in profiled_df.drop(*input_cols).columns
    ]
    aliases = [
        "id",
        "check",
        "text",
        "alone",
        *[f"other_{n}" for n in range(len(passthrough_cols))],
    ]
    packed_runs_df = tasks.map_partitions(
        profiled_df.select(*input_cols, *passthrough_cols).toDF(*aliases),
        partial(_pack_runs, crowded=skewed_buckets, **window_params),
        "bucket bigint, packed binary, id bigint, check bigint, starts array<bigint>",
    )
    buckets_df = (
        packed_runs_df.groupBy("bucket", "packed")
        .agg(F.min(struct("id", "check", "starts")).alias("earliest"))
        .select("bucket", "packed", "earliest.*")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    first_runs_df = tasks.map_partitions(
        buckets_df,
        partial(_find_first_occurrences, window=window),
        "id bigint, check bigint, run bigint",
    )
    joined_df = profiled_df.join(
        group_by_document(first_runs_df, first_runs_col), key_cols, "left"
    )
    retained_runs = flatten(array_compact(array(singletons_col, first_runs_col)))
    deduplicated_df = tasks.with_computed_columns(
        joined_df,
        lambda: partial(_cut, window=window),
        _RESULT_SCHEMA,
        "text",
        retained_runs,
    )
    return deduplicated_df.drop(*key_cols, singletons_col, first_runs_col)


def _profile_buckets(
    texts: DataFrame, window_params: dict, bucket_runs: int
) -> tuple[DataFrame, Broadcast]:
    """Return the singleton runs and a broadcast of the sorted keys of skewed buckets."""
    runs_df = tasks.map_partitions(
        texts.toDF("id", "check", "text"),
        partial(_list_runs, **window_params),
        "bucket bigint, variant int, id bigint, check bigint, run bigint",
    )
    bucket_stats_df = runs_df.groupBy("bucket").agg(
        count("*").alias("runs"),
        *[F.min(name).alias(name) for name in runs_df.columns[1:]],
    )
    # Duplicate runs are merged before reaching a bucket, so only distinct runs cause skew. The
    # minimum of n distinct hashes exceeds 8 / n of the hash range with probability about 1/3000.
    is_high_cardinality = col("variant") < 8 * 2**_VARIANT_BITS / bucket_runs
    is_skewed = (col("runs") > bucket_runs) & is_high_cardinality
    flagged_df = bucket_stats_df.filter(is_skewed | (col("runs") == 1))
    flagged_df = checkpoint(
        flagged_df.withColumn("bucket", when(is_skewed, col("bucket"))), "runs"
    )
    largest_df = (
        flagged_df.filter(is_skewed).orderBy(desc("runs")).limit(MAX_SKEWED_BUCKETS)
    )
    skewed_keys = np.sort(largest_df.select("bucket").toArrow()["bucket"].to_numpy())
    return flagged_df.filter("runs = 1"), texts.sparkSession.sparkContext.broadcast(
        skewed_keys
    )


class _Windows:
    """Sliding windows over a batch of texts, with each window's text index, start and bucket."""

    def __init__(self, texts: pa.Array, window: int, minimiser: int):
        self.words = WordSpans(texts)
        self.first_word, counts = arrays.find_ngram_starts(self.words.bounds, window)
        self.text = arrays.get_parent_indices(counts)
        self._width = window - minimiser + 1
        self._grams = arrays.hash_ngrams(self.words.hashes(), minimiser)
        self.bucket = _sliding_minimum(self._grams, self._width)[self.first_word].view(
            np.int64
        )

    def keep(self, mask: np.ndarray) -> None:
        self.first_word, self.text = self.first_word[mask], self.text[mask]
        self.bucket = self.bucket[mask]

    def content_hash(
        self, run_starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash the words covered by ``lengths`` windows starting at each of ``run_starts``."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._grams)])
        starts = self.first_word[run_starts]
        return arrays.mix64(
            prefix_sums[starts + lengths + self._width - 1] - prefix_sums[starts]
        )

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's first window index and window count."""
        island_ids = self.first_word - np.arange(len(self.first_word))
        run_starts, lengths = arrays.runs(self.text, self.bucket, island_ids)
        n_chunks = -(-lengths // MAX_RUN_WINDOWS)
        run_starts = np.repeat(
            run_starts, n_chunks
        ) + MAX_RUN_WINDOWS * arrays.concat_ranges(0, n_chunks)
        return run_starts, np.diff(run_starts, append=len(self.text))

    def start_in_text(self, window_idx: np.ndarray) -> np.ndarray:
        return self.first_word[window_idx] - self.words.bounds[self.text[window_idx]]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_run_mask(words: WordSpans, runs: pa.Array) -> np.ndarray:
    """Return a mask of the words that start a window in one of their text's ``runs``."""
    encoded_runs = runs.flatten().to_numpy()
    text_idx = arrays.get_parent_indices(runs.value_lengths().fill_null(0).to_numpy())
    mask = np.zeros(len(words.starts), bool)
    starts = words.bounds[text_idx] + (encoded_runs >> _LENGTH_BITS)
    mask[arrays.concat_ranges(starts, encoded_runs & MAX_RUN_WINDOWS)] = True
    return mask


def _list_runs(
    batches: Iterator[pa.RecordBatch], window: int, minimiser: int
) -> Iterator:
    for batch in tasks.rebatch(batches):
        windows = _Windows(batch["text"], window, minimiser)
        run_starts, lengths = windows.runs()
        run_hashes = windows.content_hash(run_starts, lengths) >> np.uint64(
            64 - _VARIANT_BITS
        )
        yield (
            windows.bucket[run_starts],
            run_hashes.astype(np.int32),
            batch["id"].take(windows.text[run_starts]),
            batch["check"].take(windows.text[run_starts]),
            windows.start_in_text(run_starts) << _LENGTH_BITS | lengths,
        )


def _pack_runs(
    batches: Iterator[pa.RecordBatch], crowded: Broadcast, window: int, minimiser: int
) -> Iterator:
    """Yield each batch's distinct non-singleton runs with their earliest document and offsets."""
    for batch in tasks.rebatch(batches):
        batch = batch.select(["id", "check", "text", "alone"])
        batch = batch.sort_by([("id", "ascending"), ("check", "ascending")])
        windows = _Windows(batch["text"], window, minimiser)
        words = windows.words
        windows.keep(~_build_run_mask(words, batch["alone"])[windows.first_word])
        if len(crowded.value):
            candidate_keys = crowded.value.take(
                crowded.value.searchsorted(windows.bucket), mode="clip"
            )
            skewed_idx = np.flatnonzero(candidate_keys == windows.bucket)
            windows.bucket[skewed_idx] = windows.content_hash(skewed_idx, 1).view(
                np.int64
            )

        run_starts, lengths = windows.runs()
        byte_starts = words.starts[windows.first_word[run_starts]].tolist()
        byte_ends = words.ends[
            windows.first_word[run_starts] + lengths + window - 2
        ].tolist()
        data = words.data.tobytes()
        packed = pa.array(
            [data[start:end] for start, end in zip(byte_starts, byte_ends)], pa.binary()
        )
        encoded = packed.dictionary_encode()
        run_codes = encoded.indices.to_numpy()
        earliest_starts = run_starts[np.unique(run_codes, return_index=True)[1]]
        earliest_doc_runs = np.flatnonzero(
            windows.text[run_starts] == windows.text[earliest_starts][run_codes]
        )
        earliest_doc_runs = earliest_doc_runs[
            np.argsort(run_codes[earliest_doc_runs], kind="stable")
        ]
        list_offsets = arrays.lengths_to_offsets(
            np.bincount(run_codes[earliest_doc_runs])
        )
        yield (
            windows.bucket[earliest_starts],
            encoded.dictionary,
            batch["id"].take(windows.text[earliest_starts]),
            batch["check"].take(windows.text[earliest_starts]),
            arrays.to_lists(
                windows.start_in_text(run_starts[earliest_doc_runs]), list_offsets
            ),
        )


def _find_first_occurrences(batches: Iterator[pa.RecordBatch], window: int) -> Iterator:
    """Yield runs of windows not seen in any earlier document. Input must be sorted by bucket."""
    for batch in tasks.rebatch_by_key(batches, "bucket", "packed"):
        batch = batch.sort_by([("id", "ascending"), ("check", "ascending")])
        doc_idx = arrays.get_parent_indices(
            arrays.runs(batch["id"].to_numpy(), batch["check"].to_numpy())[1]
        )
        words = pc.ascii_split_whitespace(
            batch["packed"].cast(pa.binary()).view(pa.string())
        )
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        offsets = words.offsets.to_numpy()
        window_starts, counts = arrays.find_ngram_starts(offsets, window)
        row_idx = arrays.get_parent_indices(counts)

        window_keys = sliding_window_view(word_ids, window)[window_starts]
        window_keys = window_keys.view(f"V{window * word_ids.itemsize}").ravel()
        _, first_idx, inverse_idx = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_first = doc_idx[row_idx] == doc_idx[row_idx[first_idx]][inverse_idx]

        run_starts, lengths = arrays.runs(row_idx, is_first)
        run_starts, lengths = (
            run_starts[is_first[run_starts]],
            lengths[is_first[run_starts]],
        )
        positions = batch["starts"].take(row_idx[run_starts])
        run_idx = arrays.get_parent_indices(positions.value_lengths().to_numpy())
        source_rows = row_idx[run_starts][run_idx]
        start_in_text = (
            positions.flatten().to_numpy()
            + window_starts[run_starts][run_idx]
            - offsets[source_rows]
        )
        encoded_runs = start_in_text << _LENGTH_BITS | lengths[run_idx]
        yield batch["id"].take(source_rows), batch["check"].take(
            source_rows
        ), encoded_runs


def _cut(texts: pa.Array, own_runs: pa.Array, window: int) -> tasks.Columns:
    words = WordSpans(texts)
    window_starts, counts = arrays.find_ngram_starts(words.bounds, window)
    is_duplicate = ~_build_run_mask(words, own_runs)[window_starts]
    window_starts = window_starts[is_duplicate]
    text_idx = arrays.get_parent_indices(counts)[is_duplicate]
    island_ids = np.cumsum(np.diff(window_starts, prepend=0) > window)
    run_starts, lengths = arrays.runs(text_idx, island_ids)
    start = window_starts[run_starts]
    end = window_starts[run_starts + lengths - 1] + window
    text_idx = text_idx[run_starts]

    byte_starts = words.starts[start]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.text_bounds[text_idx + 1]
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    clean_offsets = (
        words.text_bounds
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    clean_data = np.delete(
        words.data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    clean_texts = (
        arrays.to_binary(clean_data, clean_offsets)
        .view(pa.large_string())
        .cast(texts.type)
    )
    spans = [start - words.bounds[text_idx], end - words.bounds[text_idx]]
    return (
        pc.if_else(texts.is_valid(), clean_texts, texts),
        words.counts,
        arrays.sum_segments(end - start, span_offsets),
        arrays.to_lists(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        ),
    )
