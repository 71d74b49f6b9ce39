"""Pipeline that turns raw documents into packed training sequences.

Each stage in ``STAGES`` takes ``(spark, docs, data_dir)`` and processes the full output of the
previous stage. All but the last preserve their input columns, regardless of column names. Rows
with null or duplicate ids get no special handling, and empty input produces empty output.

Run with ``python corpus_pipeline.py CORPUS_FOLDER TARGET``, or through ``spark-submit``.
"""

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from orbitsift.llm.checkpoints import checkpoint
from orbitsift.llm.corpus import is_held_out, read_table
from orbitsift.llm.identity import make_temp_column_name
from orbitsift.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_language,
)
from orbitsift.llm.near_dedup import drop_near_duplicates
from orbitsift.llm.packing import pack_sequences, unpack_sequences
from orbitsift.llm.quality_classifier import fit_quality_model, score_quality
from orbitsift.llm.substring_dedup import remove_repeated_passages
from orbitsift.llm.tokenizing import resolve_tokenizer_path
from orbitsift.session import build_session

log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.9


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The classifier is trained on the labels in ``data_dir``. If no label matches a document, only
    null and empty texts are dropped.
    """
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    if not model.has_learned:
        log.warning("No document has a quality label, so only empty texts are dropped.")
        return docs.filter(col("text") != "")
    return _apply_preserving_schema(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no confident language prediction.

    The model is trained on rows with a ``lang`` label, but predicts from the text alone. If no row
    is labelled, every document that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        log.warning(
            "No document has a language, so only texts without a letter are dropped."
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _apply_preserving_schema(
        docs, lambda df: identify_language(df, model).filter(is_confident)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents emptied as a result."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_passages(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
        if "n_chars" not in df.columns:
            return deduped_df
        return deduped_df.withColumn(
            "n_chars", expr("if(n_removed > 0, char_length(text), n_chars)")
        )

    return _apply_preserving_schema(docs, deduplicate_passages)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and training sequence position."""
    chunks_df = unpack_sequences(
        pack_sequences(docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    )
    position_columns = ["doc_id", "piece", "start", "length", "sequence_id", "offset"]
    return chunks_df.select(*position_columns, crc32("ids").alias("ids_crc32"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_identified_language),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, checkpointing after each stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir), name)
    return docs


def _apply_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return only the input columns.

    Passthrough columns are temporarily renamed so that added columns cannot overwrite them.
    """
    exposed_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in exposed_columns else make_temp_column_name("other")
        for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenise and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with the Parquet tables documents and labels"
    )
    parser.add_argument("target", help="the new Parquet folder for the packed pieces")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.corpus).write.parquet(args.target)


if __name__ == "__main__":
    main()
