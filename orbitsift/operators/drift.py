"""Data drift between downloaded measurements and the models' training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    struct,
    try_divide,
    when,
)

from orbitsift.functions.times import utc_date
from orbitsift.operators.ordering import RangePartitioner, with_running_aggregates
from orbitsift.session import materialize

MONITORED_COLUMNS = ("h", "diameter", "albedo", "e")


def compute_download_drift(
    stored: DataFrame, downloads: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from ``stored`` per download day and column.

    The largest gap between the empirical CDFs occurs at or just below one of the day's values, so
    catalog values are ranked once rather than cross joined with every day. The distance is null if
    either side has no non-null values.
    """
    day = col("download_date")
    value = col("value")
    daily_downloads = downloads.select(
        utc_date(col("downloaded_at")).alias("download_date"), *columns
    )
    combined = daily_downloads.unionByName(
        stored.select(*columns), allowMissingColumns=True
    )
    unpivoted = combined.unpivot("download_date", list(columns), "column_name", "value")
    counts = materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n")), "values"
    )

    non_null_counts = counts.filter(value.isNotNull())
    by_value = non_null_counts.groupBy("column_name", "value").agg(
        F.sum(when(day.isNull(), col("n")).otherwise(0)).alias("stored"),
        collect_list(when(day.isNotNull(), struct(day, "n"))).alias("days"),
    )
    partitioned = RangePartitioner(
        non_null_counts, ["column_name", "value"]
    ).with_block(by_value, "block")
    stored_cumulative = with_running_aggregates(
        partitioned, ["column_name"], [value], col("block"), {"stored": F.sum}
    )
    by_day = stored_cumulative.select("*", inline("days")).drop("days")
    group_keys = ["download_date", "column_name"]
    cumulative = with_running_aggregates(
        by_day, group_keys, [value], col("block"), {"n": F.sum}
    )
    cumulative = cumulative.fillna(0, ["n_before", "stored_before"])

    cdf_diff_below = col("n_before") / col("n_total") - try_divide(
        "stored_before", "stored_total"
    )
    cdf_diff_at = expr(
        "(n_before + n) / n_total - try_divide(stored_before + stored, stored_total)"
    )
    distances = cumulative.groupBy(*group_keys).agg(
        F.max(greatest(F.abs(cdf_diff_below), F.abs(cdf_diff_at))).alias("ks")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    totals = counts.groupBy(*group_keys).agg(
        count_rows_where(value.isNotNull()).alias("download_values"),
        count_rows_where(value.isNull()).alias("download_nulls"),
    )
    stored_totals = counts.groupBy("column_name").agg(
        count_rows_where(day.isNull() & value.isNotNull()).alias("stored_values")
    )
    return (
        totals.filter(day.isNotNull())
        .join(stored_totals, "column_name")
        .join(distances, group_keys, "left")
        .select(*totals.columns, "stored_values", col("ks").alias("ks_distance"))
    )
