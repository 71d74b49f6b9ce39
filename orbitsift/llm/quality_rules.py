"""Rule-based quality filters for per-host boilerplate lines and repetition within a document.

Only built-in SQL functions are used, so all rows stay in the JVM. Cross-document aggregations use
line hashes rather than the text itself.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    char_length,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orbitsift.llm.checkpoints import checkpoint
from orbitsift.llm.identity import document_key, make_temp_column_name
from orbitsift.llm.words import WORD_PATTERN, normalise_whitespace, split_words
from orbitsift.operators.parsing import with_column_no_inline

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 3,
    max_share: float = 0.01,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_lost_share: float = 0.5,
) -> DataFrame:
    """Remove boilerplate lines and flag the documents that pass the quality rules.

    Lines are compared after lowercasing, collapsing whitespace and replacing numbers with 0. A line
    is boilerplate for a ``host`` if it appears in more than ``max_documents`` of its documents and
    in more than ``max_share`` of them. Every row is returned with the ``with_text_metrics``
    columns, computed on the original text, plus:

    - ``clean_text``: the text without boilerplate; ``n_removed_lines`` and ``n_removed_words``.
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of them repeated.
    - ``kept``: ``base_failed`` is false, at least ``min_words`` words remain after cleaning, and
      at most ``max_lost_share`` of the words were removed.

    Null text stays null, has zero words and is not kept. Blank lines are never removed. Null hosts
    are grouped as one host. Rows with the same id, host and text count as one document and get the
    same result; other rows are separate documents, regardless of id. Empty input returns no rows.

    Text is never truncated. Other columns pass through, but any that share a name with an output
    column are overwritten.
    """
    key_cols = [make_temp_column_name("id"), make_temp_column_name("check")]
    removed_lines_col = make_temp_column_name("removed")
    removed_words_col = make_temp_column_name("lost")
    keyed_df = docs.withColumns(dict(zip(key_cols, document_key(host, "text"))))
    pages_df = keyed_df.select(*key_cols, xxhash64(host), "text").toDF(
        "id", "check", "host", "text"
    )
    boilerplate_df = _find_boilerplate(pages_df, max_documents, max_share).toDF(
        *key_cols, removed_lines_col, removed_words_col
    )

    # Compute metrics before the join so the text is only shuffled if the caller selects it.
    joined_df = with_text_metrics(keyed_df).join(boilerplate_df, key_cols, "left")
    n_words = col("n_words")
    n_removed = coalesce(removed_words_col, lit(0))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < min_words) | is_repetitive
    failed_after_cleaning = (n_words - n_removed < min_words) | (
        n_removed > max_lost_share * n_words
    )
    return joined_df.withColumns(
        {
            "clean_text": coalesce(
                _remove_lines(col("text"), col(removed_lines_col)), "text"
            ),
            "n_removed_lines": coalesce(array_size(removed_lines_col), lit(0)).cast(
                "bigint"
            ),
            "n_removed_words": n_removed,
            "base_failed": base_failed,
            "kept": ~base_failed & ~failed_after_cleaning,
        }
    ).drop(*key_cols, removed_lines_col, removed_words_col)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metric columns computed over each full text. All metrics are 0 for null text.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters matching
    ``SYMBOL_PATTERN``); ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and
    ``n_repeat_words`` (words covered by a five-word window that occurs more than once in the text).
    """
    temp_cols = [
        make_temp_column_name(label)
        for label in ("words", "windows", "sorted", "repeats")
    ]
    words, windows, summary, n_repeat_words = map(col, temp_cols)
    # Higher-order functions disable codegen for their whole subtree, so per-word work is done in
    # separate steps without lambdas. No step is recomputed by a downstream filter on the metrics.
    steps = [
        split_words("text"),
        _build_word_windows(words),
        struct(
            size(words).alias("n_words"),
            char_length(concat_ws("", words)).alias("word_chars"),
            _sort_windows_if_repeated(windows).alias("windows"),
        ),
        _count_repeated_words(summary["windows"]),
    ]
    for name, step in zip(temp_cols, steps, strict=True):
        docs = with_column_no_inline(docs, name, step)

    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": summary["n_words"],
        "word_chars": summary["word_chars"],
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": _evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": n_repeat_words,
    }
    metric_cols = {metric: expr.cast("bigint") for metric, expr in metrics.items()}
    return docs.withColumns(metric_cols).drop(*temp_cols)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda reuses it."""
    return transform(array(value), func)[0]


def _build_word_windows(words: Column) -> Column:
    """Encode each sliding window as a string, which is unambiguous as words contain no spaces."""
    n_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    shifted = [F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)]
    return arrays_zip(*shifted).cast("array<string>")


def _sort_windows_if_repeated(windows: Column) -> Column:
    """Return sorted (``window``, ``start``) structs, or null if there are no duplicate windows."""
    starts = sequence(lit(1), size(windows))
    indexed_windows = arrays_zip(windows.alias("window"), starts.alias("start"))
    return when(
        size(array_distinct(windows)) < size(windows), sort_array(indexed_windows)
    )


def _count_repeated_words(sorted_windows: Column) -> Column:
    """Count the words covered by windows that occur more than once in ``sorted_windows``."""

    def is_duplicate(item: Column, i: Column) -> Column:
        return item.window.isin(
            get(sorted_windows, i - 1).window, get(sorted_windows, i + 1).window
        )

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_non_overlapping), lit(0), lambda acc, x: acc + x
        )

    return coalesce(
        _evaluate_once(
            sort_array(F.filter(sorted_windows, is_duplicate).start),
            count_covered_words,
        ),
        lit(0),
    )


def _hash_lines(pages_df: DataFrame) -> DataFrame:
    """Return each non-blank line's index (``number``), hash (``line``) and word count (``words``).

    Line 0 is always included, even if blank, so the result can also be used to count documents.
    """
    line = col("line")
    text = coalesce("text", lit(""))
    exploded_df = pages_df.select(
        "*", posexplode(split(text, "\n")).alias("number", "line")
    )
    lines_df = exploded_df.drop("text").filter(
        (col("number") == 0) | line.rlike(WORD_PATTERN)
    )
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return lines_df.withColumn("line", normalise_whitespace(line)).withColumns(
        {
            "line": xxhash64("host", regexp_replace(lower(line), "[0-9]+", "0")),
            "words": n_spaces + (line != "").cast("int"),
        }
    )


def _find_boilerplate(
    pages_df: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return the key, boilerplate line numbers and their word count for each affected document."""
    lines_df = checkpoint(_hash_lines(pages_df), "lines")
    first_lines_df = lines_df.filter("number = 0")
    non_blank_df = lines_df.filter("words > 0")

    # distinct() spreads rows by document and counts are pre-aggregated per task, avoiding hot keys.
    host_counts_df = (
        first_lines_df.select("host", "id", "check").distinct().groupBy("host").count()
    )
    thresholds_df = host_counts_df.select(
        "host", (max_share * col("count")).alias("limit")
    )
    doc_freq_df = (
        non_blank_df.select("host", "line", "id", "check")
        .distinct()
        .groupBy("host", "line")
        .count()
    )
    candidates_df = doc_freq_df.filter(col("count") > max_documents)
    frequent_df = candidates_df.join(checkpoint(thresholds_df, "hosts"), "host").filter(
        "count > limit"
    )
    # Checkpoint so Spark knows the small side's size and can either broadcast it or split the
    # skewed partition of a hot line.
    frequent_df = checkpoint(frequent_df.select("line"), "frequent")
    return (
        non_blank_df.join(frequent_df, "line")
        .select("id", "check", "number", "words")
        .distinct()
        .groupBy("id", "check")
        .agg(collect_list("number"), F.sum("words"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines from the text. Return null if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return when(
        line_numbers.isNotNull(),
        _evaluate_once(split(text, "\n"), join_remaining_lines),
    )
