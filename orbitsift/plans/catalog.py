"""Queries on the stored catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from orbitsift.jobs.catalog import export_catalog, preview_cells, publish_reports
from orbitsift.ml.datasets import CLUSTERING_FEATURES, REQUIRED_TRAINING_COLUMNS
from orbitsift.operators import catalog, profiling, reports, sizes
from orbitsift.session import make_scratch_path
from orbitsift.sources.stores import Database, FolderStore
from orbitsift.sources.tables import small_bodies


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add brightness, orbit and size categories to every body."""
    return catalog.enrich_catalog(small_bodies(spark, data_dir))


def body_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, name, magnitude and diameter of every body."""
    return catalog.select_columns(small_bodies(spark, data_dir))


def near_earth_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows flagged as near-Earth objects."""
    return catalog.filter_flag(small_bodies(spark, data_dir), "neo")


def complete_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows with no missing values."""
    return catalog.drop_incomplete(small_bodies(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten bodies, ordered by ID."""
    return catalog.preview(small_bodies(spark, data_dir))


def largest_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest bodies with rolling albedo statistics, by descending diameter."""
    return reports.largest_bodies(small_bodies(spark, data_dir))


def largest_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest bodies in each orbit class."""
    return reports.get_largest_per_class(small_bodies(spark, data_dir))


def rolling_albedo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-row rolling albedo statistics by descending diameter over the whole catalog."""
    return reports.compute_rolling_albedo(small_bodies(spark, data_dir))


def rolling_albedo_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-row rolling albedo statistics by descending diameter within each orbit class."""
    rolling_df = reports.compute_rolling_albedo(
        small_bodies(spark, data_dir), partition_by=["class"]
    )
    return rolling_df.drop("albedo")


def magnitude_by_hazard_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean magnitude per hazard flag and ten-day orbit epoch bucket."""
    return reports.magnitude_by_hazard_epoch(small_bodies(spark, data_dir))


def near_earth_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile near-Earth objects by brightness, orbit and size category."""
    return reports.near_earth_category_profile(small_bodies(spark, data_dir))


def large_sunward_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bodies larger than 1000 km with perihelion below 0.5 au per class."""
    return reports.large_sunward_by_class(small_bodies(spark, data_dir))


def hazardous_by_moid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank potentially hazardous bodies by distance from Earth's orbit (MOID)."""
    return reports.hazardous_by_moid(small_bodies(spark, data_dir))


def nearest_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank near-Earth objects by the days between their orbit epoch and 1 January 2019."""
    return reports.nearest_to_epoch(small_bodies(spark, data_dir))


def near_earth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of bodies that are and are not near-Earth objects."""
    return reports.near_earth_share(small_bodies(spark, data_dir))


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body count, mean magnitude and maximum diameter per orbit class."""
    return reports.class_summary(small_bodies(spark, data_dir))


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals and subtotals for every combination of the three categories."""
    return reports.build_category_cube(small_bodies(spark, data_dir))


def size_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative size distribution of each orbit class."""
    return sizes.compute_size_frequency_distribution(small_bodies(spark, data_dir))


def diameter_from_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the diameter of each body that has a magnitude but no measured diameter."""
    return sizes.estimate_diameter_from_magnitude(small_bodies(spark, data_dir))


def diameter_eccentricity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of diameter and eccentricity."""
    return sizes.build_diameter_eccentricity_grid(small_bodies(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null and non-null counts, range, mean and stddev of every catalog column."""
    return profiling.profile_columns(small_bodies(spark, data_dir))


def retained_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with no missing values in the training, clustering and full column sets."""
    bodies_df = small_bodies(spark, data_dir)
    filters = {
        "training": REQUIRED_TRAINING_COLUMNS,
        "clustering": CLUSTERING_FEATURES,
        "all_columns": bodies_df.columns,
    }
    return profiling.count_retained_rows(bodies_df, filters)


def approx_catalog_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the main measurements per orbit class."""
    return profiling.approximate_quartiles(small_bodies(spark, data_dir))


def orbit_solution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each orbit solution ID predicts the orbit class."""
    return profiling.profile_orbit_solutions(small_bodies(spark, data_dir))


def catalog_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality violations that would silently distort reports and models."""
    return profiling.audit_data_quality(small_bodies(spark, data_dir))


def catalog_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to a new table in the session's database and read it back."""
    table_name = f"small_bodies_{uuid.uuid4().hex[:12]}"
    return export_catalog(
        small_bodies(spark, data_dir), Database.from_session(spark), table_name
    )


def report_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven reports and return the first twenty rows of each, unpivoted to cells."""
    store = FolderStore(spark, make_scratch_path(spark, "reports"))
    publish_reports(small_bodies(spark, data_dir), store)
    return preview_cells(store)
