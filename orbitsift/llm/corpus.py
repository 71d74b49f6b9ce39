"""Corpus table loading and the holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 25% evaluation holdout, based on a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
