"""Batch jobs on the catalog: load, refresh, report, explore and export."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orbitsift.operators import downloads, reports
from orbitsift.operators.catalog import (
    CATEGORY_COLUMNS,
    enrich_catalog,
    preview,
    select_columns,
)
from orbitsift.operators.profiling import profile_columns
from orbitsift.schemas import CATALOG, CATALOG_LINES
from orbitsift.session import run_concurrently, materialize, create_small_df
from orbitsift.sources.catalog_files import Download
from orbitsift.sources.folder_table import FolderTable
from orbitsift.sources.folders import Folder
from orbitsift.sources.stores import (
    Database,
    FolderStore,
    IfExists,
    Store,
    TableExistsError,
)
from orbitsift.sources.tables import read_raw_table

log = logging.getLogger(__name__)

# Report builders, keyed by the table names that dashboards depend on.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "neo": enrich_catalog,
    "largest_asteroids": reports.largest_bodies,
    "pha_avg_h": reports.magnitude_by_hazard_epoch,
    "neo_group_set": reports.near_earth_category_profile,
    "perh_dist": reports.large_sunward_by_class,
    "hazardous_asteroids": reports.hazardous_by_moid,
    "close_hazardous_asteroids": reports.nearest_to_epoch,
}

# Sort keys for each table's preview; a minus sign means descending.
PREVIEW_ORDERS = {
    "neo": ("id",),
    "largest_asteroids": ("-diameter", "id"),
    "pha_avg_h": ("pha", "epoch_bucket"),
    "neo_group_set": CATEGORY_COLUMNS,
    "perh_dist": ("class",),
    "hazardous_asteroids": ("row_no",),
    "close_hazardous_asteroids": ("row_no",),
}
PREVIEW_ROWS = 20

# Deduplication key across runs. Excludes the file timestamp, which changes when a file is copied.
_LINE_KEY_COLUMNS = ["file_name", "line_id", "line_hash"]


def _in_file_range(lines_df: DataFrame) -> Column:
    """Build a min/max predicate on ``file_name`` so that Parquet scans can skip other loads."""
    min_name, max_name = lines_df.agg(F.min("file_name"), F.max("file_name")).first()
    return col("file_name").between(min_name, max_name)


def _append_new_lines(
    df: DataFrame, path: str, lines_df: DataFrame | None = None
) -> DataFrame:
    """Append the rows that are not already in the table, and return the table.

    The anti join shuffles all of ``df``. For large inputs, pass the raw source lines as
    ``lines_df`` to compare only rows in the same file name range, which often avoids the join.
    """
    table = FolderTable(df.sparkSession, path)
    if table.exists():
        existing_keys_df = table.read().select(*_LINE_KEY_COLUMNS)
        if lines_df is not None:
            existing_keys_df = existing_keys_df.where(_in_file_range(lines_df))
        if lines_df is None or not existing_keys_df.isEmpty():
            df = df.join(existing_keys_df, _LINE_KEY_COLUMNS, "left_anti")
    table.append(df)
    return table.read()


def land_lines(download: Download, target: str) -> DataFrame:
    """Append new raw lines to the Parquet landing folder that streaming jobs read from."""
    spark = download.lines.sparkSession
    lines_df = downloads.with_line_hash(download.lines)
    if download.layouts is not None:
        standard_headers = [
            header for header, schema in download.layouts.items() if schema == CATALOG
        ]
        if not lines_df.where(~col("header").isin(*standard_headers)).isEmpty():
            raise ValueError(
                f"A table of lines holds only files with the columns {CATALOG.names}."
            )
    if Folder(spark, target).size():
        landed_df = downloads.with_line_hash(
            read_raw_table(spark, target, CATALOG_LINES)
        )
        lines_df = lines_df.join(landed_df, _LINE_KEY_COLUMNS, "left_anti")
    lines_df.to(CATALOG_LINES).write.parquet(target, mode="append")
    return read_raw_table(spark, target, CATALOG_LINES)


def quarantine_lines(download: Download, target: str) -> DataFrame:
    """Append invalid lines to ``target/rejects``, and return that table."""
    return _append_new_lines(download.rejected_lines(), f"{target}/rejects")


def load_catalog(download: Download, target: str) -> DataFrame:
    """Append valid lines to ``target/catalog`` and invalid lines to ``target/rejects``.

    The load is idempotent: each table skips lines it already contains, so a rerun also completes
    a run that wrote only one of them. Files may have different schemas; the table has the union
    of their columns. Returns the catalog table.
    """
    loaded_df, _ = run_concurrently(
        download.lines.sparkSession,
        lambda: _append_new_lines(
            download.sound_rows(), f"{target}/catalog", download.lines
        ),
        lambda: quarantine_lines(download, target),
    )
    return loaded_df


def publish_downloads(
    files: Sequence[Download], target: str, replace: bool = False
) -> DataFrame:
    """Load downloads with arbitrary schemas in order, and publish them as ``target/neo``.

    The table has every loaded column, with types inferred from all values, plus the category
    columns. Returns its profile, with one row per column.
    """
    *_, loaded_df = [load_catalog(download, target) for download in files]
    typed_df = downloads.with_inferred_types(loaded_df.drop(*downloads.LINEAGE_COLUMNS))
    store = FolderStore(typed_df.sparkSession, target)
    store.write(
        "neo", enrich_catalog(typed_df), "replace" if replace else "fail", count=False
    )
    return profile_columns(store.read("neo"))


def _validate_download_columns(stored_df: DataFrame, download: Download) -> None:
    for schema in (download.layouts or {}).values():
        if missing_columns := sorted(
            set(stored_df.columns) & (set(CATALOG.names) - set(schema.names))
        ):
            raise ValueError(
                f"A download without the columns {missing_columns} would erase their values."
            )


def refresh_catalog(stored_df: DataFrame, download: Download, target: str) -> DataFrame:
    """Upsert a download into the copy of ``stored_df`` at ``target/catalog``, and return the copy.

    ``stored_df`` must have one row per id. The copy tracks the source line of each upserted row,
    so upserts are idempotent and order-independent. Invalid lines go to ``target/rejects``.

    An upsert replaces the entire row, so a file missing any of the stored catalog's standard
    columns is rejected. Extra columns are kept, and are null for rows from files without them.
    """
    _validate_download_columns(stored_df, download)
    table = FolderTable(stored_df.sparkSession, f"{target}/catalog")
    fixed_type_columns = [
        *CATALOG.names,
        *[name for name, data_type in stored_df.dtypes if data_type == "string"],
    ]
    updates_df = downloads.with_inferred_types(
        download.sound_rows().drop(*downloads.SOURCE_LINE_COLUMNS), fixed_type_columns
    )
    if table.exists():
        prior_updates_df = (
            table.read().where(col("line_id").isNotNull()).drop("change_kind")
        )
        updates_df = DataFrame.union(
            *downloads.align_schemas(prior_updates_df, updates_df)
        )
    run_concurrently(
        stored_df.sparkSession,
        lambda: table.replace(downloads.upsert_revisions(stored_df, updates_df)),
        lambda: quarantine_lines(download, target),
    )
    return table.read()


def extend_history(stored_df: DataFrame, download: Download, target: str) -> DataFrame:
    """Update the per-body version history at ``target/history``, and return it.

    The download is first loaded into ``target``, then the history is rebuilt from all data loaded
    there. A late-arriving download is therefore ordered correctly, even between two identical
    versions. The previous history stays readable until the new one is fully written.
    """
    _validate_download_columns(stored_df, download)
    baseline_df = stored_df.select(
        *[name for name in CATALOG.names if name in stored_df.columns]
    )
    table = FolderTable(stored_df.sparkSession, f"{target}/history")
    table.replace(
        downloads.build_version_history(baseline_df, load_catalog(download, target))
    )
    return table.read()


def publish_reports(
    catalog_df: DataFrame, store: Store, replace: bool = False
) -> DataFrame:
    """Write the seven report tables, and return their row counts and the near-Earth percentages.

    A preview of each table is logged as it is published. Unless ``replace`` is set, nothing is
    written if any of the tables already exists.
    """
    spark = catalog_df.sparkSession
    conflicting_tables = (
        [] if replace else [name for name in REPORTS if store.exists(name)]
    )
    if conflicting_tables:
        raise TableExistsError(
            f"These tables already exist: {', '.join(conflicting_tables)}."
        )

    def publish(name: str, source_df: DataFrame) -> tuple:
        row_count = store.write(
            name, REPORTS[name](source_df), "replace" if replace else "fail"
        )
        if log.isEnabledFor(logging.INFO):
            preview_text = (
                preview_table(store, name)
                .toArrow()
                .to_pandas()
                .to_string(max_colwidth=40)
            )
            log.info("Published %d rows as %s:\n%s", row_count, name, preview_text)
        return name, row_count, None

    # Materialize the input as Parquet so it is parsed once and each report gets column pruning.
    # For a folder store, the "neo" table doubles as that copy.
    if isinstance(store, FolderStore):
        summary = [publish("neo", catalog_df)]
        source_df, remaining = store.read("neo"), [
            name for name in REPORTS if name != "neo"
        ]
    else:
        summary, source_df, remaining = (
            [],
            materialize(catalog_df, "report-input"),
            list(REPORTS),
        )
    summary += run_concurrently(
        spark, *[partial(publish, name, source_df) for name in remaining]
    )
    percentages = reports.near_earth_share(source_df).first()
    summary += [
        (name, None, percentages[name]) for name in ("neo_percent", "not_neo_percent")
    ]
    return create_small_df(
        spark, summary, "output_name string, row_count bigint, percentage double"
    )


def preview_table(store: Store, name: str, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of a published table, sorting reports by ``PREVIEW_ORDERS``."""
    if name not in PREVIEW_ORDERS:
        return store.read(name).limit(num_rows)
    return preview(
        store.read(name), num_rows, [expr(key) for key in PREVIEW_ORDERS[name]]
    )


def preview_cells(store: Store, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Unpivot the previews of all published reports into one table with a row per cell."""

    def collect_cells(name: str) -> list[tuple]:
        row_count = store.read(name).count()
        return [
            (name, row_number, column, *_to_text_or_number(value), row_count)
            for row_number, row in enumerate(
                preview_table(store, name, num_rows).collect(), 1
            )
            for column, value in row.asDict().items()
        ]

    spark = store.read("neo").sparkSession
    previews = run_concurrently(
        spark, *[partial(collect_cells, name) for name in REPORTS]
    )
    return create_small_df(
        spark,
        [cell for report_cells in previews for cell in report_cells],
        "report string, preview_no int, column_name string, "
        "text_value string, number_value double, report_rows bigint",
    )


def _to_text_or_number(value: object) -> tuple[str | None, float | None]:
    if isinstance(value, int | float):
        return None, float(value)
    return None if value is None else str(value), None


@dataclass(frozen=True)
class CatalogProfile:
    """Column statistics, preview rows and orbit class summary for a catalog."""

    columns: list[Row]
    first_rows: list[Row]
    classes: DataFrame


def explore_catalog(
    catalog_df: DataFrame, store: Store, view: str = "bodies", replace: bool = False
) -> CatalogProfile:
    """Register the catalog as a temp view, profile and preview it, and summarise each orbit class.

    The identifier, brightness and size columns of every row are written to the ``overview`` table.
    """
    spark = catalog_df.sparkSession
    catalog_df = materialize(catalog_df, "explore-input")
    catalog_df.createOrReplaceTempView(view)
    column_profiles, first_rows, row_count = run_concurrently(
        spark,
        lambda: profile_columns(catalog_df).collect(),
        lambda: preview(catalog_df).collect(),
        lambda: store.write(
            "overview", select_columns(catalog_df), "replace" if replace else "fail"
        ),
    )
    for row in column_profiles:
        log.info("Column of %s: %s", view, row.asDict())
    for row in first_rows:
        log.info("Row of %s: %s", view, row.asDict())
    log.info("Delivered %d rows as table overview.", row_count)
    return CatalogProfile(
        column_profiles, first_rows, reports.class_summary(catalog_df).drop("bodies")
    )


def export_catalog(
    catalog_df: DataFrame, database: Database, table: str, if_exists: IfExists = "fail"
) -> DataFrame:
    """Write the catalog to a database table, and return the table read back from the database."""
    row_count = database.write(table, catalog_df, if_exists)
    log.info("Table %s holds %d rows.", table, row_count)
    quantiles = catalog_df.approxQuantile("h", [0.05, 0.95], 0.01)
    partition_spec = (
        ("h", math.floor(quantiles[0]), math.ceil(quantiles[1])) if quantiles else None
    )
    return database.read(table, partition_spec)
