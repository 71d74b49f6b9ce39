"""Training datasets, with deterministic train/test splits and cross-validation folds."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, coalesce, col, floor, lit, when

from orbitsift.functions.categories import (
    brightness_label,
    size_category_fine,
    visibility_label,
)
from orbitsift.functions.hashing import unit_hash
from orbitsift.functions.measures import scaled_magnitude
from orbitsift.ml.formulas import Formula
from orbitsift.operators.catalog import drop_incomplete
from orbitsift.session import materialize

REQUIRED_TRAINING_COLUMNS = ("h", "epoch", "diameter", "diameter_sigma")

# Target leakage: the label is a threshold on albedo, which is also a feature, inflating scores.
VISIBILITY_LABEL = "can_be_seen"
VISIBILITY_FEATURES = ("h", "h_divd", "diameter", "albedo")
VISIBILITY_FORMULA = "can_be_seen ~ H + H_divd + diameter + albedo"

# Variants of the visibility formula, keyed by the measurement they omit.
ABLATIONS = {
    "none": VISIBILITY_FORMULA,
    "magnitude": "can_be_seen ~ diameter + albedo",
    "diameter": "can_be_seen ~ H + H_divd + albedo",
    "albedo": "can_be_seen ~ H + H_divd + diameter",
}

CLUSTERING_FEATURES = ("diameter", "e")
CLUSTERING_FORMULA = "size_category ~ diameter + e"


def impute_albedo(catalog: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Replace null albedo values with ``fill_value``."""
    return catalog.withColumn("albedo", coalesce("albedo", lit(fill_value)))


def with_visibility(catalog: DataFrame) -> DataFrame:
    """Impute albedo, then add the scaled magnitude and the visibility and brightness labels."""
    return impute_albedo(catalog).withColumns(
        {
            "h_divd": scaled_magnitude(col("h")),
            VISIBILITY_LABEL: visibility_label(col("albedo")),
            "brightness": brightness_label(col("albedo")),
        }
    )


def build_training_table(
    catalog: DataFrame, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Return measurements and visibility labels for bodies that have all required values."""
    measurements = ("albedo", "h", "h_divd", "diameter", "diameter_sigma", "epoch")
    labelled_df = with_visibility(drop_incomplete(catalog, REQUIRED_TRAINING_COLUMNS))
    return labelled_df.select(*keep, *measurements, VISIBILITY_LABEL, "brightness")


def build_clustering_table(
    catalog: DataFrame, features: Sequence[str] = CLUSTERING_FEATURES
) -> DataFrame:
    """Return the features and size band for bodies with no missing feature values."""
    return drop_incomplete(catalog, features).select(
        "id", *features, size_category_fine(col("diameter")).alias("size_category")
    )


def has_negative(features: Sequence[str] = VISIBILITY_FEATURES) -> Column:
    """Check whether any feature is negative, which multinomial naive Bayes does not support."""
    return array_min(array(*features)) < 0


def train_test_split(
    df: DataFrame, train_fraction: float = 0.7, seed: int = 1, key: str = "id"
) -> DataFrame:
    """Add a ``split`` column (``training`` or ``test``) from a deterministic hash of ``key``."""
    train_filter = unit_hash(col(key), seed) < train_fraction
    return df.withColumn("split", when(train_filter, "training").otherwise("test"))


def is_training() -> Column:
    """Check whether ``train_test_split`` assigned a row to the training set."""
    return col("split") == "training"


def assign_folds(
    df: DataFrame, k: int = 4, seed: int = 1, key: str = "id"
) -> DataFrame:
    """Add a ``fold`` column (0 to ``k - 1``) from a deterministic hash of ``key``."""
    return df.withColumn("fold", floor(unit_hash(col(key), seed) * k).cast("int"))


def union_folds(*folds: DataFrame) -> DataFrame:
    """Union per-fold DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, folds)


def build_fold_training_sets(df: DataFrame, k: int = 4) -> DataFrame:
    """For each ``held_out_fold``, return the other folds' rows with their original ``fold``."""
    # Partition by fold so that each branch of the union scans only its own partition.
    partitioned_df = materialize(assign_folds(df, k), "folds", partition_by="fold")
    folds = [partitioned_df.filter(col("fold") == fold) for fold in range(k)]
    return union_folds(
        *[
            union_folds(*folds[:n], *folds[n + 1 :]).select(
                lit(n).alias("held_out_fold"), "*"
            )
            for n in range(k)
        ]
    )


def assemble_features(
    df: DataFrame,
    features: Sequence[str] = VISIBILITY_FEATURES,
    output_col: str = "features",
) -> DataFrame:
    """Assemble ``features`` into an unscaled vector column for Spark ML."""
    return VectorAssembler(inputCols=list(features), outputCol=output_col).transform(df)


def apply_formula(df: DataFrame, formula: str) -> DataFrame:
    """Drop rows missing any formula term, then add ``features`` and, if specified, ``label``."""
    parsed = Formula.parse(formula, df.columns)
    assembled_df = assemble_features(
        drop_incomplete(df, parsed.columns), parsed.features
    )
    return (
        assembled_df.withColumn("label", col(parsed.label))
        if parsed.label
        else assembled_df
    )


def examples(
    df: DataFrame,
    label: str = VISIBILITY_LABEL,
    features: Sequence[str] = VISIBILITY_FEATURES,
) -> DataFrame:
    """Add the ``label``, ``features`` and ``split`` columns used for training and evaluation."""
    labelled_df = assemble_features(df, features).withColumn(
        "label", col(label).cast("double")
    )
    return train_test_split(labelled_df)


@contextmanager
def cached_for_fitting(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for iterative fitting and unpersist it on exit.

    The input partitioning is preserved. Lost blocks are recomputed from lineage.
    """
    cached_df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
