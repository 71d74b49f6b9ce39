"""Small test corpora and reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orbitsift.llm.tokenizing import resolve_tokenizer_path
from orbitsift.session import create_small_df

# Unusual whitespace, scripts, symbols and special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 + 34 = 46!",
    "  It's  DON'T   we'll  　end. \n\n next\x1c \x85 line\r\n",
    "İ. Straße, ΟΔΟΣ; été: 日本語のテキスト 😀😀 नमस्ते दुनिया \x00 <|endoftext|>",
]

# Output and intermediate column names used by the operators, and names that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "check",
    "row",
    "node",
    "digest",
    "line",
    "count",
    "label",
    "a.b",
    "x`y",
]


def documents(spark, rows, extra_schema=""):
    """Build a multi-partition DataFrame from rows of id, text and any ``extra_schema`` columns."""
    return create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)


def with_conflicting_columns(docs, *output_columns):
    """Add columns that could cause name collisions, each filled with its own name."""
    return docs.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def records(df):
    """Collect the rows as dicts, asserting that any conflicting columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    assert not [name for name in df.columns if name.startswith("_")]
    rows = df.toArrow().to_pylist()
    if CONFLICTING_COLUMNS[0] in df.columns:
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def generate_random_text(num_words, seed=0):
    """Return a list of random words. Different seeds are unlikely to produce shared n-grams."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**5)}" for _ in range(num_words)]


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def remove_duplicate_spans(texts, window):
    """Return each text's words after removing spans of ``window`` words seen in earlier texts."""
    seen, deduplicated = set(), []
    for words in map(words_in, texts):
        ngrams = make_ngrams(words, window)
        duplicate_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
        seen.update(ngrams)
    return deduplicated


def count_shingles(text):
    words = words_in(text)
    return Counter(map(" ".join, make_ngrams(words, 5) or [words or [text or ""]]))


def multiset_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def find_connected_components(texts, threshold=0.8):
    """Label each text with the lowest index in its connected component of near-duplicates."""
    shingles, labels = [count_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and not shingles[a].keys().isdisjoint(shingles[b]):
            if multiset_jaccard(shingles[a], shingles[b]) >= threshold:
                low, high = sorted([labels[a], labels[b]])
                labels = [low if label == high else label for label in labels]
    return labels


def get_reference_token_ids(tokenizer_name, texts, end_id):
    """Encode whole texts with the tokenizers library, appending ``end_id`` to each."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def read_sample_table(data_dir, table_name):
    """Return the rows of a sample table as dicts, sorted by id."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        return connection.sql(sql).to_arrow_table()
