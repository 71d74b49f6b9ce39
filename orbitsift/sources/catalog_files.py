"""Catalog readers for tables and for CSV files with a header row."""

import csv
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.types import StringType, StructField, StructType

from orbitsift.operators import downloads
from orbitsift.operators.downloads import LINEAGE_COLUMNS, with_inferred_types
from orbitsift.schemas import CATALOG, CATALOG_LINES
from orbitsift.session import materialize
from orbitsift.sources.folder_table import FolderTable
from orbitsift.sources.folders import Folder
from orbitsift.sources.tables import read_raw_table

MAX_HEADERS = 100


class Download(NamedTuple):
    """Raw CSV lines, parsed with the catalog schema unless ``layouts`` is given.

    ``layouts`` maps each valid value of the ``header`` column to its schema.
    """

    lines: DataFrame
    layouts: Mapping[str, StructType] | None = None

    def sound_rows(self) -> DataFrame:
        """Return valid rows with lineage. Unknown columns are strings; missing ones are null."""
        return _union_by_name(downloads.sound_rows(*group) for group in self._parts())

    def rejected_lines(self) -> DataFrame:
        """Return rejected lines with a reason, which is ``bad_header`` if the header is invalid."""
        rejected_dfs = [downloads.rejected_lines(*group) for group in self._parts()]
        if self.layouts is not None:
            has_bad_header = ~col("header").isin(*self.layouts)
            bad_header_df = downloads.with_line_hash(self.lines.filter(has_bad_header))
            rejected_dfs.append(
                bad_header_df.drop("header").withColumn("reason", lit("bad_header"))
            )
        return _union_by_name(rejected_dfs)

    def catalog(self) -> DataFrame:
        """Return valid catalog rows, including duplicates, inferring types for unknown columns."""
        return with_inferred_types(self.sound_rows().drop(*LINEAGE_COLUMNS))

    def _parts(self) -> list[tuple[DataFrame, StructType]]:
        if not self.layouts:
            return [
                (self.lines if self.layouts is None else self.lines.limit(0), CATALOG)
            ]
        return [
            (self.lines.filter(col("header") == header), schema)
            for header, schema in self.layouts.items()
        ]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    name: str | None = None,
) -> DataFrame:
    """Read any trusted CSV files with a header row, and register a temp view if ``name`` is set.

    Without a schema the types are inferred, which costs a second pass over the files.
    """
    df = spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, escape='"'
    )
    if name:
        df.createOrReplaceTempView(name)
    return df


def read_download(spark: SparkSession, source: str) -> Download:
    """Read CSV files with a header row, or a Parquet table of their lines, for per-line validation.

    Each file's header defines its columns and their order. A file whose header lacks an id column
    or has duplicate names is rejected without affecting the others. The file modification time is
    used as the download timestamp.
    """
    if Folder(spark, source).holds_parquet():
        return Download(read_raw_table(spark, source, CATALOG_LINES))

    # Positions depend on how the scan is partitioned, so materialize them to keep them stable.
    raw_df = materialize(
        spark.read.text(source).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("_metadata.file_modification_time").alias("downloaded_at"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        ),
        "csv-lines",
    )
    preceding_splits_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(F.sum("lines").over(preceding_splits_window), lit(0))
    first_line = first("first_line").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    splits_df = materialize(
        raw_df.groupBy("file_name", "split")
        .agg(
            count("*").alias("lines"),
            F.min("position").alias("first"),
            min_by("line_text", "position").alias("first_line"),
        )
        .withColumns(
            {"shift": lines_before - col("first") + 1, "header": lower(first_line)}
        )
        .select("file_name", "split", "shift", "header"),
        "csv-splits",
    )
    line_no = col("position") + col("shift")
    lines_df = raw_df.join(splits_df, ["file_name", "split"]).select(
        # The id increases within a file and is deterministic across runs.
        (shiftleft(F.hash("file_name").cast("bigint"), 32) + line_no).alias("line_id"),
        "file_name",
        line_no.cast("int").alias("line_no"),
        "downloaded_at",
        "line_text",
        "header",
    )
    return Download(lines_df, _build_header_schemas(splits_df))


def _build_header_schemas(splits_df: DataFrame) -> dict[str, StructType]:
    """Build a schema for each header that has an id column and unique column names."""
    candidates_df = splits_df.select("header").filter(
        col("header").rlike(r'(^|,)[ "]*id[ "]*(,|$)')
    )
    headers = sorted(
        header for (header,) in candidates_df.distinct().take(MAX_HEADERS + 1)
    )
    if len(headers) > MAX_HEADERS:
        raise ValueError(
            f"The files have over {MAX_HEADERS} headers; read fewer at once."
        )
    catalog_fields = {field.name: field for field in CATALOG}
    header_schemas = {}
    for header in headers:
        columns = [name.strip() for name in next(csv.reader([header]))]
        if "id" in columns and len(set(columns) - {"", *LINEAGE_COLUMNS}) == len(
            columns
        ):
            fields = [
                catalog_fields.get(name, StructField(name, StringType()))
                for name in columns
            ]
            header_schemas[header] = StructType(fields)
    return header_schemas


def read_catalog(
    spark: SparkSession, source: str, newest_only: bool = False
) -> DataFrame:
    """Read catalog rows from a ``FolderTable``, Parquet, or CSV files with a header row.

    Ingested tables store unknown columns as strings to avoid type conflicts with later downloads.
    Their types are inferred here from all values. With ``newest_only``, downloaded rows are
    deduplicated by id, keeping the latest record.
    """
    table = FolderTable(spark, source)
    if table.exists():
        df = table.read()
    elif Folder(spark, source).holds_parquet():
        df = spark.read.parquet(source)
    else:
        df = read_download(spark, source).sound_rows()
    if "line_text" in df.columns:
        df = Download(df).sound_rows()
    if "line_no" not in df.columns:
        return df.toDF(*[name.lower() for name in df.columns]).drop(
            *LINEAGE_COLUMNS, "change_kind"
        )
    return with_inferred_types(
        (downloads.get_latest_records(df) if newest_only else df).drop(*LINEAGE_COLUMNS)
    )
