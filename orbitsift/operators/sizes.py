"""Size distributions, diameter estimates and density grids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, when

from orbitsift.functions.categories import is_flagged
from orbitsift.functions.measures import binary_exponent, photometric_diameter
from orbitsift.operators.joins import lookup
from orbitsift.operators.ordering import compute_exact_median, rank_distinct_values


def compute_size_frequency_distribution(catalog: DataFrame) -> DataFrame:
    """Compute the count and fraction of bodies at or above each distinct diameter, per class."""
    measured_df = catalog.filter(col("diameter") > 0)
    cumulative_count = col("n_before") + col("n")
    return rank_distinct_values(
        measured_df, ["class"], "diameter", descending=True
    ).select(
        "class",
        "diameter",
        col("n").alias("bodies"),
        cumulative_count.alias("bodies_at_least"),
        (cumulative_count / col("n_total")).alias("share_at_least"),
    )


def estimate_diameter_from_magnitude(catalog: DataFrame) -> DataFrame:
    """Estimate missing diameters from magnitude and albedo, defaulting to class median albedo."""
    has_albedo = col("albedo") > 0
    medians_df = compute_exact_median(
        catalog.filter(has_albedo), ["class"], "albedo", "class_albedo"
    )
    unmeasured_df = catalog.filter(col("diameter").isNull() & col("h").isNotNull())
    albedo = when(has_albedo, col("albedo")).otherwise(col("class_albedo"))
    return lookup(unmeasured_df, medians_df, "class", spread_by="id").select(
        "id",
        albedo.alias("albedo_used"),
        has_albedo.eqNullSafe(True).alias("own_albedo"),
        photometric_diameter(col("h"), albedo).alias("estimated_diameter_km"),
    )


def build_diameter_eccentricity_grid(catalog: DataFrame, e_bins: int = 32) -> DataFrame:
    """Build a 2D histogram with log2 diameter bins and ``e_bins`` bins per unit of eccentricity."""
    return (
        catalog.filter((col("diameter") > 0) & col("e").isNotNull())
        .groupBy(
            binary_exponent(col("diameter")).alias("diameter_bin"),
            floor(col("e") * e_bins).alias("e_bin"),
        )
        .agg(
            count("*").alias("bodies"),
            count_if(is_flagged(col("pha"))).alias("hazardous"),
        )
    )
