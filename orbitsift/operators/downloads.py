"""Catalog downloads: parse raw CSV lines and upsert them into the stored catalog.

Each line is parsed independently, so an unclosed quote cannot corrupt subsequent lines.
See ``functions.csv_lines`` for the validation rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    first,
    get,
    lag,
    lead,
    lit,
    posexplode,
    raise_error,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orbitsift.functions.categories import is_flagged
from orbitsift.functions.csv_lines import (
    get_first_validation_error,
    is_simple_line,
    split_fields,
    parse_line,
)
from orbitsift.functions.text import column_named, is_decimal_number, whole_number
from orbitsift.operators.ordering import get_latest_per_key, with_lag
from orbitsift.operators.parsing import with_column_no_inline
from orbitsift.schemas import CATALOG

# Sort key for the recency of a body's lines: greater values mean a newer line.
RECENCY_COLUMNS = ("downloaded_at", "line_id")

# Additional lineage columns. The hash lets a later run recognise a previously seen line.
SOURCE_LINE_COLUMNS = ("file_name", "line_no", "line_hash")
LINEAGE_COLUMNS = ("line_id", *SOURCE_LINE_COLUMNS, "downloaded_at")

# Column types from the narrowest to the widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def with_line_hash(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_hash", xxhash64("line_text"))


def sound_rows(lines: DataFrame, schema: StructType = CATALOG) -> DataFrame:
    """Parse valid lines into catalog rows, with the lineage columns first."""
    data_lines = with_line_hash(lines).filter(col("line_no") > 1)
    parsed = with_column_no_inline(
        data_lines, "row", parse_line(col("line_text"), schema)
    )
    return parsed.filter(col("row").isNotNull()).select(*LINEAGE_COLUMNS, "row.*")


def rejected_lines(lines: DataFrame, schema: StructType = CATALOG) -> DataFrame:
    """Return invalid lines with their first validation error and leftmost unparseable column."""
    line = col("line_text")
    candidates = with_line_hash(lines).filter(
        (col("line_no") > 1) & ~is_simple_line(line, schema)
    )
    split_lines = candidates.withColumn("fields", split_fields(line))
    validated = with_column_no_inline(
        split_lines, "fault", get_first_validation_error(line, col("fields"), schema)
    )
    return validated.filter(col("fault").isNotNull()).select(
        *LINEAGE_COLUMNS, "fault.*", line
    )


def _infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits all values (``string`` if none)."""
    # Parse once and range-check: an overflowing cast costs Spark an exception for every value.
    number = whole_number(text, "bigint")
    type_index = (
        when(number.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(number.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(is_decimal_number(text), INFERRED_TYPES.index("double"))
        .when(text.isNotNull(), INFERRED_TYPES.index("string"))
    )
    return coalesce(get(lit(list(INFERRED_TYPES)), F.max(type_index)), lit("string"))


def with_inferred_types(
    df: DataFrame, known_columns: Sequence[str] = CATALOG.names
) -> DataFrame:
    """Cast each string column not in ``known_columns`` to the narrowest type that fits it."""
    new_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in known_columns
    ]
    if not new_columns:
        return df
    dtypes = df.agg(
        *[_infer_narrowest_type(column_named(name)) for name in new_columns]
    ).first()
    return df.withColumns(
        {
            name: column_named(name).try_cast(dtype)
            for name, dtype in zip(new_columns, dtypes)
        }
    )


def align_schemas(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast both DataFrames to a merged schema, widening types and null-filling missing columns."""
    dtypes = dict(left.dtypes)
    for name, dtype in right.dtypes:
        if dtypes.setdefault(name, dtype) in INFERRED_TYPES and dtype in INFERRED_TYPES:
            dtypes[name] = max(dtypes[name], dtype, key=INFERRED_TYPES.index)

    def apply_merged_schema(df: DataFrame) -> DataFrame:
        columns = {name: column_named(name) for name in df.columns}
        return df.select(
            *[
                columns.get(n, lit(None)).try_cast(dtype).alias(n)
                for n, dtype in dtypes.items()
            ]
        )

    return apply_merged_schema(left), apply_merged_schema(right)


def infer_column_types(lines: DataFrame, schema: StructType = CATALOG) -> DataFrame:
    """Infer the narrowest type and count the non-null values for each file and column."""
    # Treat headers and lines with the wrong field count as all null, so every file is reported.
    is_data_row = (col("line_no") > 1) & (array_size("fields") == len(schema))
    fields = when(is_data_row, col("fields")).otherwise(
        array_repeat(lit(None), len(schema))
    )
    exploded = lines.withColumn("fields", split_fields(col("line_text"))).select(
        "file_name", posexplode(fields).alias("position", "text")
    )
    text = col("text")
    return (
        exploded.groupBy("file_name", "position")
        .agg(
            _infer_narrowest_type(text).alias("inferred_type"),
            count(text).alias("filled"),
        )
        .select(
            "file_name",
            get(lit(schema.names), "position").alias("column_name"),
            "inferred_type",
            "filled",
        )
    )


def get_latest_records(downloads: DataFrame) -> DataFrame:
    """Return the latest downloaded row for each body, regardless of ingestion order."""
    return get_latest_per_key(downloads, ["id"], RECENCY_COLUMNS)


def upsert_revisions(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Upsert the latest row per body from ``downloads`` into the stored catalog.

    ``change_kind`` describes the change relative to ``stored``. The recency columns identify the
    source line and are null for bodies absent from ``downloads``. A duplicate id in ``stored``
    raises an error, since its current row would be ambiguous.
    """
    stored, downloads = align_schemas(stored, downloads.drop(*SOURCE_LINE_COLUMNS))
    value_columns = [
        column_named(name)
        for name in stored.columns
        if name not in ("id", *RECENCY_COLUMNS)
    ]
    duplicate_id_error = raise_error(
        concat(lit("The stored catalog repeats the id "), col("id"))
    )
    unique_row = when(count("*") > 1, duplicate_id_error).otherwise(
        first(struct(*value_columns))
    )
    existing = stored.groupBy("id").agg(unique_row.alias("old"))
    updates = get_latest_records(
        downloads.select("id", *RECENCY_COLUMNS, struct(*value_columns).alias("new"))
    )
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(updates, "id", "full")
        .withColumns({"row": coalesce("new", "old"), "change_kind": change_kind})
        .select("id", "row.*", "change_kind", *RECENCY_COLUMNS)
    )


def build_version_history(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each body, with versions numbered from 1.

    A version is valid from its download time until the next version's. The stored row comes first,
    with a null ``valid_from``. Only the last line per body and download is used, and consecutive
    duplicate versions are dropped.
    """
    values = struct(*[column_named(name) for name in stored.columns if name != "id"])
    downloaded_versions = downloads.select("id", *RECENCY_COLUMNS, values.alias("row"))
    # Deduplicating to one row per body and download bounds the window partitions below.
    latest = get_latest_per_key(
        downloaded_versions, ["id", "downloaded_at"], ["line_id"]
    )
    versions = stored.select("id", values.alias("row")).unionByName(
        latest, allowMissingColumns=True
    )
    version_window = Window.partitionBy("id").orderBy("downloaded_at")
    return (
        versions.withColumn(
            "repeated", col("row").eqNullSafe(lag("row").over(version_window))
        )
        .filter(~col("repeated"))
        .select(
            "id",
            "row.*",
            row_number().over(version_window).alias("version_no"),
            col("downloaded_at").alias("valid_from"),
            lead("downloaded_at").over(version_window).alias("valid_to"),
        )
    )


def detect_hazard_changes(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the downloaded rows that set or clear a body's hazard flag.

    Each row is compared with the body's previous download, or its stored row if there is none.
    """
    state = struct(is_flagged(col("pha")).alias("hazardous"), "moid", "h")
    old, new = col("previous"), col("state")
    # Line ids are unique, so a block has at most 2^16 lines.
    block = struct("downloaded_at", shiftright("line_id", 16).alias("lines"))
    # Apply the join's implicit not-null filter up front, so both branches reuse the same shuffles.
    versions = downloads.filter(col("id").isNotNull()).select(
        "id", *RECENCY_COLUMNS, state.alias("state")
    )
    lagged = with_lag(versions, ["id"], RECENCY_COLUMNS, block, new)
    stored_states = stored.select("id", state.alias("previous"))
    first_downloads = (
        lagged.filter(old.isNull()).drop("previous").join(stored_states, "id")
    )
    return (
        first_downloads.unionByName(lagged)
        .filter(old.hazardous != new.hazardous)
        .select(
            "line_id",
            "id",
            "downloaded_at",
            when(new.hazardous, "raised").otherwise("cleared").alias("change_kind"),
            old.moid.alias("old_moid"),
            new.moid.alias("new_moid"),
            old.h.alias("old_h"),
            new.h.alias("new_h"),
        )
    )
