"""Population and hazard reports on the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    stddev_samp,
    try_divide,
)

from orbitsift.functions.categories import is_flagged
from orbitsift.operators.catalog import (
    CATEGORY_COLUMNS,
    drop_incomplete,
    enrich_catalog,
    filter_flag,
)
from orbitsift.operators.ordering import (
    with_row_number,
    get_top_k_per_group,
    with_rolling_aggregates,
)

# 1 January 2019 as a Modified Julian Date (MJD).
ANCHOR_MJD = 58484.0


def _diameter_desc_order() -> list[Column]:
    return [-col("diameter"), col("id")]


def _albedo_statistics() -> dict[str, Column]:
    return {"avg_albedo": avg("albedo"), "stddev_albedo": stddev_samp("albedo")}


def largest_bodies(catalog: DataFrame, k: int = 10, rows: int = 10) -> DataFrame:
    """Return the ``k`` largest bodies with rolling albedo statistics, by descending diameter.

    The window frame ends at the current row, so the limit is applied first and the window only
    processes ``k`` rows.
    """
    measured_df = drop_incomplete(catalog, ["diameter"]).select(
        "id", "full_name", "diameter", "albedo"
    )
    order_by = [desc("diameter"), asc("id")]
    window_spec = Window.orderBy(*order_by).rowsBetween(1 - rows, 0)
    rolling_stats = {
        name: expr.over(window_spec) for name, expr in _albedo_statistics().items()
    }
    return measured_df.orderBy(*order_by).limit(k).withColumns(rolling_stats)


def get_largest_per_class(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest bodies in each orbit class."""
    measured_df = drop_incomplete(catalog, ["diameter"])
    ranked_df = get_top_k_per_group(
        measured_df, ["class"], _diameter_desc_order(), k, "size_rank"
    )
    return ranked_df.select(
        "class", "size_rank", "id", "full_name", "diameter", "albedo"
    )


def compute_rolling_albedo(
    catalog: DataFrame, rows: int = 10, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rolling mean and sample stddev of albedo, ordered by descending diameter.

    Rows with a null albedo count towards the window frame but are ignored by the aggregates.
    """
    measured_df = drop_incomplete(catalog, ["diameter"]).select(
        "id", *partition_by, "diameter", "albedo"
    )
    return with_rolling_aggregates(
        measured_df, partition_by, _diameter_desc_order(), rows, _albedo_statistics()
    )


def magnitude_by_hazard_epoch(catalog: DataFrame, width: int = 10) -> DataFrame:
    """Return mean magnitude, grouped and sorted by hazard flag and ``width``-day epoch bucket."""
    bucket = (floor(col("epoch") / width) * width).alias("epoch_bucket")
    means_df = (
        drop_incomplete(catalog, ["h"])
        .groupBy("pha", bucket)
        .agg(avg("h").alias("avg_h"))
    )
    return means_df.orderBy("pha", "epoch_bucket")


def near_earth_category_profile(catalog: DataFrame) -> DataFrame:
    """Return mean diameter, albedo and perihelion distance of near-Earth objects per category."""
    avg_columns = {
        "avg_diameter": "diameter",
        "avg_albedo": "albedo",
        "avg_perihelion_distance": "q",
    }
    grouped = enrich_catalog(filter_flag(catalog, "neo")).groupBy(*CATEGORY_COLUMNS)
    return grouped.agg(
        *[avg(column).alias(name) for name, column in avg_columns.items()]
    )


def large_sunward_by_class(
    catalog: DataFrame, min_diameter: float = 1000, max_q: float = 0.5
) -> DataFrame:
    """Count bodies larger than ``min_diameter`` km with perihelion below ``max_q`` au per class."""
    is_large = col("diameter") > min_diameter
    is_near_sun = col("q") < max_q
    return catalog.filter(is_large & is_near_sun).groupBy("class").count()


def hazardous_by_moid(catalog: DataFrame) -> DataFrame:
    """Rank potentially hazardous bodies by distance from Earth's orbit (MOID), nulls first."""
    columns = ["id", "full_name", "diameter", "albedo", "epoch", "per", "moid"]
    return with_row_number(filter_flag(catalog, "pha").select(*columns), ["moid", "id"])


def nearest_to_epoch(catalog: DataFrame, mjd: float = ANCHOR_MJD) -> DataFrame:
    """Rank near-Earth objects by the number of days between their orbit epoch and ``mjd``."""
    days_diff = F.abs(col("epoch_mjd") - float(mjd)).alias("time_to_closest_approach")
    neo_df = filter_flag(catalog, "neo").select(
        "id", days_diff, "full_name", "diameter", "albedo"
    )
    return with_row_number(neo_df, ["time_to_closest_approach", "id"])


def near_earth_share(catalog: DataFrame) -> DataFrame:
    """Return the percentages of bodies that are and are not near-Earth objects."""
    counts_df = catalog.agg(
        count("*").alias("bodies"), count_if(is_flagged(col("neo"))).alias("near_earth")
    )
    neo_percent = try_divide(col("near_earth") * 100.0, "bodies")
    return counts_df.withColumns(
        {"neo_percent": neo_percent, "not_neo_percent": 100 - neo_percent}
    )


def class_summary(catalog: DataFrame) -> DataFrame:
    """Return the body count, mean magnitude and maximum diameter per orbit class."""
    return catalog.groupBy("class").agg(
        count("*").alias("bodies"),
        avg("h").alias("mean_h"),
        F.max("diameter").alias("max_diameter"),
    )


def build_category_cube(catalog: DataFrame) -> DataFrame:
    """Build a cube over the three categories, labelling rolled-up dimensions ``All``.

    Pre-aggregates at the finest grain to avoid expanding every input row into eight grouping sets.
    """
    measures = {
        "bodies": count("*"),
        "near_earth": count_if(is_flagged(col("neo"))),
        "hazardous": count_if(is_flagged(col("pha"))),
    }
    preaggregated_df = (
        enrich_catalog(catalog)
        .groupBy(*CATEGORY_COLUMNS)
        .agg(
            *[expr.alias(name) for name, expr in measures.items()],
            F.sum("diameter").alias("diameter_sum"),
            count("diameter").alias("diameters"),
        )
    )
    cube_df = preaggregated_df.cube(*CATEGORY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in measures],
        try_divide(F.sum("diameter_sum"), F.sum("diameters")).alias("avg_diameter"),
    )
    return cube_df.fillna("All", list(CATEGORY_COLUMNS))
