"""Data profiling and data quality checks for the catalog."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    signum,
    spark_partition_id,
    sqrt,
    stddev_samp,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from orbitsift.functions.categories import is_valid_flag
from orbitsift.functions.text import column_named
from orbitsift.operators.catalog import drop_incomplete, is_complete
from orbitsift.operators.joins import lookup
from orbitsift.operators.ordering import compute_exact_median

MAIN_MEASUREMENTS = ("h", "diameter", "albedo", "e", "q", "moid")

_MERGE_FAN_IN = 1000

_PROFILE_SCHEMA = (
    "column_name string, data_type string, non_null_count bigint, null_count bigint, "
    "min_value double, max_value double, mean_value double, stddev_value double, "
    "min_text string, max_text string"
)


def _build_stat_array(
    fields: Sequence[StructField],
    data_type: type[DataType],
    agg_fn: Callable[[Column], Column],
) -> Column:
    """Build an array with one aggregate per column, null for columns not of ``data_type``."""
    agg_exprs = [
        (
            agg_fn(column_named(field.name))
            if isinstance(field.dataType, data_type)
            else lit(None)
        )
        for field in fields
    ]
    return array(*agg_exprs)


def _compute_numeric_stats(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Return one row with counts for all columns and min, max, mean and stddev for numeric ones."""

    def agg_numeric(agg_fn: Callable[[Column], Column]) -> Column:
        return _build_stat_array(
            fields, NumericType, lambda column: agg_fn(column.cast("double"))
        )

    # Reuse each column's count for its null count and mean, since Spark only applies whole-stage
    # codegen to aggregates with up to ``spark.sql.codegen.maxFields`` buffer fields.
    return df.agg(
        _build_stat_array(fields, DataType, count).alias("non_null_count"),
        _build_stat_array(fields, DataType, lambda c: count("*") - count(c)).alias(
            "null_count"
        ),
        agg_numeric(F.min).alias("min_value"),
        agg_numeric(F.max).alias("max_value"),
        agg_numeric(lambda c: try_divide(F.sum(c), count(c))).alias("mean_value"),
        agg_numeric(stddev_samp).alias("stddev_value"),
    )


def _compute_string_stats(
    df: DataFrame, fields: Sequence[StructField]
) -> dict[str, Column]:
    """Compute string min and max in a separate subquery, as Spark cannot codegen this aggregate."""
    min_max = df.agg(
        struct(
            _build_stat_array(fields, StringType, F.min).alias("min_text"),
            _build_stat_array(fields, StringType, F.max).alias("max_text"),
        )
    ).scalar()
    return {name: min_max[name] for name in ("min_text", "max_text")}


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its type, null and non-null counts, range, mean and stddev.

    The table is scanned once; string columns are rescanned only if their min or max is selected.
    Statistics that do not apply to a column's type are null.
    """
    fields = [df.schema[name] for name in columns or df.columns]
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    stats_df = (
        _compute_numeric_stats(df, fields)
        .withColumns(_compute_string_stats(df, fields))
        .withColumn("column_name", lit([field.name for field in fields]))
        .withColumn(
            "data_type", lit([field.dataType.simpleString() for field in fields])
        )
    )
    exploded_df = stats_df.withColumn(
        "position", explode(lit(list(range(len(fields)))))
    )
    return exploded_df.select(
        *[get(name, "position").alias(name) for name in schema.names]
    ).to(schema)


def count_retained_rows(
    df: DataFrame, filters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows retained and dropped by each named list of required non-null columns."""
    count_structs = [
        struct(
            lit(name).alias("filter_name"),
            count("*").alias("total_rows"),
            count_if(is_complete(columns)).alias("kept_rows"),
        )
        for name, columns in filters.items()
    ]
    counts_df = df.agg(array(*count_structs).alias("rows")).select(inline("rows"))
    return counts_df.withColumn("dropped_rows", col("total_rows") - col("kept_rows"))


def approximate_quartiles(
    catalog: DataFrame,
    columns: Sequence[str] = MAIN_MEASUREMENTS,
    sketch_size: int = 8000,
) -> DataFrame:
    """Compute approximate quartiles per class and column; each is a value observed in that group.

    Uses KLL sketches with a rank error of about ``3 / sketch_size``. Every task builds a sketch per
    class, so a salted two-stage aggregation avoids merging them all in one task per class.
    """
    sketches = [
        kll_sketch_agg_double(col(name).cast("double"), sketch_size) for name in columns
    ]
    merged_df = (
        catalog.select(
            "class", *columns, (spark_partition_id() % _MERGE_FAN_IN).alias("salt")
        )
        .groupBy("class", "salt")
        .agg(*[sketch.alias(name) for name, sketch in zip(columns, sketches)])
        .unpivot("class", list(columns), "column_name", "sketch")
        .groupBy("class", "column_name")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .filter(col("value_count") > 0)
    )
    quartiles = kll_sketch_get_quantile_double("sketch", lit([0.25, 0.5, 0.75]))
    quartile_columns = {
        name: quartiles[i] for i, name in enumerate(["p25", "p50", "p75"])
    }
    return merged_df.withColumns(quartile_columns).drop("sketch")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass over rows with no nulls in ``columns``.

    The correlation is null for a constant column, where Spark's ``corr`` would fail in ANSI mode.
    """
    pair_structs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            count("*").alias("bodies"),
            try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))).alias("r"),
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    pairs_df = (
        drop_incomplete(df, columns)
        .agg(array(*pair_structs).alias("rows"))
        .select(inline("rows"))
    )
    clamped_corr = when(F.abs("r") > 1, signum("r")).otherwise(col("r"))
    return pairs_df.withColumn("correlation", clamped_corr).drop("r")


def profile_orbit_solutions(catalog: DataFrame) -> DataFrame:
    """Return the body count, most frequent class and median magnitude per orbit solution ID."""
    frequency_sort_key = when(
        col("class").isNotNull(),
        struct((-col("count")).alias("negated_count"), "class"),
    )
    stats_df = (
        catalog.groupBy("orbit_id", "class")
        .count()
        .groupBy("orbit_id")
        .agg(
            F.sum("count").alias("bodies"),
            count("class").alias("classes"),
            F.min(frequency_sort_key).alias("top"),
        )
    )
    medians_df = compute_exact_median(catalog, ["orbit_id"], "h", "median_h").toDF(
        "label", "median_h"
    )
    return stats_df.join(
        medians_df, col("orbit_id").eqNullSafe(col("label")), "left"
    ).select(
        "orbit_id",
        "bodies",
        "classes",
        col("top.class").alias("top_class"),
        (-col("top.negated_count") / col("bodies")).alias("top_class_share"),
        "median_h",
    )


def audit_data_quality(catalog: DataFrame) -> DataFrame:
    """Return one row per body and violated data quality rule. Nulls are not violations."""
    neo = col("neo")
    pha = col("pha")
    diameter = col("diameter")
    rules = {
        "bad_flag": ~is_valid_flag(neo) | ~is_valid_flag(pha),
        "hazard_not_near": (pha == "Y") & (neo == "N"),
        "bad_diameter": diameter <= 0,
        "bad_albedo": ~col("albedo").between(0, 1),
        "wide_sigma": col("diameter_sigma") > diameter,
    }
    violated_rules = array(*[when(rule, name) for name, rule in rules.items()])
    row_violations_df = catalog.select(
        "id", explode(violated_rules).alias("rule_name")
    ).dropna(subset="rule_name")

    names_df = catalog.filter(col("full_name").isNotNull()).select(
        "id", trim("full_name").alias("name")
    )
    duplicate_names_df = names_df.groupBy("name").count().filter(col("count") > 1)
    duplicates_df = lookup(
        names_df, duplicate_names_df, "name", spread_by="id", how="inner"
    )
    return row_violations_df.unionByName(
        duplicates_df.select("id", lit("shared_name").alias("rule_name"))
    )
