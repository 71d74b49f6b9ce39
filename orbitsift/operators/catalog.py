"""Row-level catalog transformations: categories, projections and filters."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trim

from orbitsift.functions.categories import (
    magnitude_category,
    orbit_category,
    size_category,
)

CATEGORY_COLUMNS = ("abs_mag_category", "orbit_class_category", "size_category")
OVERVIEW_COLUMNS = ("id", "full_name", "h", "diameter")


def enrich_catalog(catalog: DataFrame, orbit_column: str = "orbit_id") -> DataFrame:
    """Add the magnitude, orbit and size categories, keeping every row and column."""
    category_exprs = (
        magnitude_category(col("h")),
        orbit_category(col(orbit_column)),
        size_category(col("diameter")),
    )
    return catalog.withColumns(dict(zip(CATEGORY_COLUMNS, category_exprs)))


def select_columns(
    catalog: DataFrame, columns: Sequence[str] = OVERVIEW_COLUMNS
) -> DataFrame:
    """Select ``columns``, defaulting to id, name, absolute magnitude and diameter."""
    return catalog.select(*columns)


def filter_flag(catalog: DataFrame, flag_column: str) -> DataFrame:
    """Return bodies whose ``flag_column`` (``neo`` or ``pha``) is exactly ``Y``."""
    return catalog.filter(col(flag_column) == "Y")


def is_complete(columns: Sequence[str]) -> Column:
    """Build a not-null predicate on ``columns``. Unlike ``dropna``, it pushes down to Parquet."""
    return reduce(operator.and_, [col(name).isNotNull() for name in columns], lit(True))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(is_complete(df.columns if columns is None else columns))


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ("id",)
) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order_by`` for reproducible output."""
    return df.orderBy(*order_by).limit(n)


def bodies_by_name(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate the catalog by ``asteroid_name``, the trimmed ``full_name``.

    ``matches`` counts the bodies per name; ``id`` and ``columns`` come from the lowest-id row.
    """
    return (
        catalog.filter(col("full_name").isNotNull())
        .groupBy(trim("full_name").alias("asteroid_name"))
        .agg(count("*").alias("matches"), F.min(struct("id", *columns)).alias("body"))
        .select("asteroid_name", "matches", "body.*")
    )
