"""Shared test helpers for building small tables and comparing results."""

import datetime
import json
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orbitsift import schemas
from orbitsift.session import create_small_df

TABLE_SCHEMAS = {
    "small_bodies": schemas.CATALOG,
    "catalog_lines": schemas.CATALOG_LINES,
    "feed_documents": schemas.FEED_DOCUMENTS,
    "approach_messages": schemas.MESSAGE_LOG,
    "legacy_messages": schemas.DELIMITED_LOG,
}

CATALOG_CSV_HEADER = ",".join(schemas.CATALOG.names).replace(",h,", ",H,")


def make_timestamp(minutes=0.0, day=1):
    """Return a UTC timestamp ``minutes`` after midnight on the given day of January 2024."""
    midnight = datetime.datetime(2024, 1, day, tzinfo=datetime.UTC)
    return midnight + datetime.timedelta(minutes=minutes)


def create_df(spark, records, schema):
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return create_small_df(
        spark, [[r.get(name) for name in schema.names] for r in records], schema
    )


def bodies(spark, records):
    """Create a catalog DataFrame from dicts, generating any missing IDs."""
    records_with_ids = [
        {"id": f"b{n:06}", **record} for n, record in enumerate(records)
    ]
    return create_df(spark, records_with_ids, schemas.CATALOG)


def make_csv_line(**fields):
    return ",".join(str(fields.get(name, "")) for name in schemas.CATALOG.names)


def download(lines, day=1, first_line_id=1):
    """Build the ``catalog_lines`` rows for one CSV file, including its header."""
    return [
        {
            "line_id": first_line_id + n,
            "file_name": f"day{day}.csv",
            "line_no": n + 1,
            "downloaded_at": make_timestamp(day=day),
            "line_text": line,
        }
        for n, line in enumerate([CATALOG_CSV_HEADER, *lines])
    ]


def payload(
    name="Aster", metres=1500, time="2024-Jan-05 13:07", km="9000.5", **overrides
):
    return json.dumps(
        {
            "asteroid_name": name,
            "estimated_diameter": metres,
            "close_approach_date_time": time,
            "velocity_km_h": "40000.25",
            "distance_to_earth_km": km,
            "is_potentially_hazardous_asteroid": False,
            **overrides,
        }
    )


def make_message_row(message_id, text, minutes=0.0, **overrides):
    """Build a row for the topic's message log."""
    return {
        "message_id": message_id,
        "partition_no": 0,
        "offset_no": message_id,
        "sent_ts": make_timestamp(minutes),
        "arrival_ts": make_timestamp(minutes),
        "payload": text,
        **overrides,
    }


def approach(time="2024-Jan-05 13:07", km="9000.5", speed="40000.25"):
    return {
        "close_approach_date_full": time,
        "relative_velocity": {"kilometers_per_hour": speed},
        "miss_distance": {"kilometers": km},
    }


def listed(name="Aster", low=1000, high=2000, **overrides):
    """Build a near-Earth object entry in the feed's format."""
    diameter_range = {"estimated_diameter_min": low, "estimated_diameter_max": high}
    return {
        "name": name,
        "estimated_diameter": {"meters": diameter_range},
        "is_potentially_hazardous_asteroid": False,
        "close_approach_data": [approach()],
        **overrides,
    }


def response(objects_by_date, **overrides):
    return json.dumps({"near_earth_objects": objects_by_date, **overrides})


def make_feed_document(fetch_id, text, day=1, minutes=0.0):
    """Build a ``feed_documents`` row."""
    return {
        "fetch_id": fetch_id,
        "request_date": datetime.date(2024, 1, day + 1),
        "fetched_at": make_timestamp(minutes, day),
        "response": text,
    }


def land(folder, records, schema):
    """Atomically add a Parquet file to ``folder`` by writing a hidden file and renaming it."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    temp_path = Path(folder, f".{name}")
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path)
    temp_path.rename(Path(folder, name))


def write_data_dir(folder, **tables):
    """Write a data directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        land(Path(folder, f"{name}.parquet"), tables.get(name, []), schema)
    return str(folder)


def read_records(data_dir, table_name):
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _to_naive_arrow(result):
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_rows(rows):
    """Sort by non-float values, then rounded floats, so rounding error does not affect the order."""

    def sort_key(row):
        exact_values = [repr(v) for v in row if not isinstance(v, float)]
        return exact_values, [float(f"{v:.6g}") for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first. Timestamps are timezone-aware (UTC)."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(v is not None, v) for v in row])


def assert_frames_equal(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same schema and rows, ignoring row order."""
    actual = _to_naive_arrow(actual)
    expected = _to_naive_arrow(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(_to_tuples(actual)), _sort_rows(_to_tuples(expected))
    ):
        for a, b in zip(actual_row, expected_row):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, including subqueries."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_indent is None or indent < initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)
