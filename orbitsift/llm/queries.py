"""Queries that run each operator with production parameters over a full corpus.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding). Every query takes
``(spark, data_dir)``. Text and token id outputs are returned as digests so that runs can be
compared. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from orbitsift.llm.byte_bpe import bpe_encode_and_decode
from orbitsift.llm.corpus import is_held_out, read_table
from orbitsift.llm.language_id import fit_language_model, identify_language
from orbitsift.llm.licenses import scan_licenses
from orbitsift.llm.lsh_forest import find_nearest_neighbours
from orbitsift.llm.near_dedup import cluster_near_duplicates
from orbitsift.llm.packing import pack_sequences, unpack_sequences
from orbitsift.llm.quality_classifier import fit_quality_model, score_quality
from orbitsift.llm.quality_rules import apply_quality_rules
from orbitsift.llm.substring_dedup import remove_repeated_passages
from orbitsift.llm.token_store import TokenStore
from orbitsift.llm.tokenizing import resolve_tokenizer_path
from orbitsift.llm.words import normalise_whitespace
from orbitsift.session import make_scratch_path


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document and summarise the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_passages(docs)
    digest = sha2(normalise_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares, with the best match in a separate column."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "license", "dice", "licenses")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarise each document."""
    store = TokenStore(spark, make_scratch_path(spark, "tokens"))
    docs = read_table(spark, data_dir, "documents")
    stored_df = store.write(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    round_trip_df = bpe_encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks_path
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return round_trip_df.select("doc_id", "n_tokens", *digests)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return apply_quality_rules(docs).drop("source", "text", "clean_text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a neural network trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1024-token training sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = unpack_sequences(
        pack_sequences(docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    )
    digest = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "piece", "start", "length", digest, "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, searching the full table."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % 100 == 0)
    )
    return neighbours_df.withColumnRenamed("distance", "score")
