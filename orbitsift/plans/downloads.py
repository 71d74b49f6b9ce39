"""Queries on the raw lines of catalog downloads."""

from pyspark.sql import DataFrame, SparkSession

from orbitsift.jobs import catalog as jobs
from orbitsift.operators import downloads, drift
from orbitsift.schemas import CATALOG
from orbitsift.session import make_scratch_path
from orbitsift.sources.catalog_files import Download
from orbitsift.sources.stores import FolderStore
from orbitsift.sources.tables import catalog_lines, small_bodies


def _load_download(spark: SparkSession, data_dir: str) -> Download:
    return Download(catalog_lines(spark, data_dir))


def catalog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads into a typed table, rejecting invalid lines."""
    loaded_df = jobs.load_catalog(
        _load_download(spark, data_dir), make_scratch_path(spark, "load")
    )
    return loaded_df.select("file_name", *CATALOG.names)


def catalog_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their source location and rejection reason."""
    rejected_df = jobs.quarantine_lines(
        _load_download(spark, data_dir), make_scratch_path(spark, "rejects")
    )
    return rejected_df.drop("line_hash", "downloaded_at")


def catalog_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven reports and return their row counts and the near-Earth percentages."""
    store = FolderStore(spark, make_scratch_path(spark, "reports"))
    return jobs.publish_reports(_load_download(spark, data_dir).catalog(), store)


def catalog_explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and preview the downloads, returning mean magnitude and max diameter per class."""
    store = FolderStore(spark, make_scratch_path(spark, "explore"))
    return jobs.explore_catalog(
        _load_download(spark, data_dir).catalog(), store
    ).classes


def catalog_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each body's latest downloaded record into the catalog and tag rows by change type."""
    merged_df = jobs.refresh_catalog(
        small_bodies(spark, data_dir),
        _load_download(spark, data_dir),
        make_scratch_path(spark, "refresh"),
    )
    return merged_df.drop(*downloads.RECENCY_COLUMNS)


def catalog_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of every body for point-in-time reporting."""
    stored_df = small_bodies(spark, data_dir)
    target_path = make_scratch_path(spark, "history")
    return jobs.extend_history(stored_df, _load_download(spark, data_dir), target_path)


def download_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift between daily downloads and the catalog to decide when to retrain."""
    valid_df = _load_download(spark, data_dir).sound_rows()
    return drift.compute_download_drift(small_bodies(spark, data_dir), valid_df)


def catalog_hazard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each body's potentially hazardous flag was set or cleared."""
    valid_df = downloads.sound_rows(catalog_lines(spark, data_dir))
    return downloads.detect_hazard_changes(small_bodies(spark, data_dir), valid_df)


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to detect schema drift."""
    return downloads.infer_column_types(catalog_lines(spark, data_dir))
