"""Tests for loading, refreshing, reporting on and exporting the catalog."""

import logging
import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from orbitsift.jobs import catalog as jobs
from orbitsift.operators import downloads, reports
from orbitsift.plans import downloads_sql
from orbitsift.schemas import CATALOG_LINES
from orbitsift.session import create_small_df
from orbitsift.sources import tables
from orbitsift.sources.catalog_files import (
    Download,
    read_csv,
    read_catalog,
    read_download,
)
from orbitsift.sources.folder_table import FolderTable
from orbitsift.sources.stores import Database, FolderStore, TableExistsError
from tests import awkward
from tests.support import (
    CATALOG_CSV_HEADER,
    assert_frames_equal,
    bodies,
    make_csv_line,
    create_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def database(spark):
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["folder", "database"])
def store(request, spark, target, database):
    return database if request.param == "database" else FolderStore(spark, target)


def make_download(spark, *file_names):
    lines = [
        line for line in awkward.catalog_lines() if line["file_name"] in file_names
    ]
    return Download(create_df(spark, lines, CATALOG_LINES))


def test_reload_appends_only_new_lines(spark, target, awkward_dir):
    jobs.load_catalog(make_download(spark, "day14.csv"), target)
    loaded_df = jobs.load_catalog(make_download(spark, "day14.csv", "day7.csv"), target)
    loaded_df = loaded_df.drop("line_id", "line_no", "line_hash", "downloaded_at")
    assert_frames_equal(loaded_df, run_sql(awkward_dir, downloads_sql.CATALOG_LOAD_JOB))
    rejects_df = (
        FolderTable(spark, f"{target}/rejects")
        .read()
        .drop("line_hash", "downloaded_at")
    )
    assert_frames_equal(
        rejects_df, run_sql(awkward_dir, downloads_sql.CATALOG_LINE_REJECTS)
    )


def test_anti_join_runs_only_for_previously_seen_files(spark, target, monkeypatch):
    original_append = FolderTable.append
    used_anti_join = []

    def spy_append(table, df):
        if "reason" not in df.columns:
            used_anti_join.append(
                "LeftAnti" in df._jdf.queryExecution().optimizedPlan().toString()
            )
        return original_append(table, df)

    monkeypatch.setattr(FolderTable, "append", spy_append)
    for file_name in ["day14.csv", "day7.csv", "day14.csv"]:
        jobs.load_catalog(make_download(spark, file_name), target)
    assert used_anti_join == [False, False, True]


def test_load_keeps_duplicate_ids_and_null_file_names(spark, target):
    line = {"line_id": 2, "line_no": 2, "line_text": make_csv_line(id="same")}
    for file_names in [["b", "b", None], [], [None], ["a", "b", "c", None], ["a", "c"]]:
        lines_df = create_df(
            spark, [{**line, "file_name": name} for name in file_names], CATALOG_LINES
        )
        loaded_df = jobs.load_catalog(Download(lines_df), target)
    expected = [None, None, None, "a", "b", "b", "c"]
    assert collect_sorted_rows(loaded_df, "file_name", "id") == [
        (name, "same") for name in expected
    ]


def test_late_or_replayed_download_does_not_overwrite_newer_data(
    spark, target, awkward_dir
):
    stored_df = tables.small_bodies(spark, awkward_dir)
    for file_name in ["day14.csv", "day14.csv", "day7.csv"]:
        merged_df = jobs.refresh_catalog(
            stored_df, make_download(spark, file_name), target
        )
    expected = run_sql(awkward_dir, downloads_sql.CATALOG_REFRESH_MERGE)
    assert_frames_equal(merged_df.drop(*downloads.RECENCY_COLUMNS), expected)


def test_late_download_is_backfilled_into_history(spark, target, awkward_dir):
    stored_df = tables.small_bodies(spark, awkward_dir)
    for file_names in [["day14.csv"], ["day14.csv", "day7.csv"]]:
        history_df = jobs.extend_history(
            stored_df, make_download(spark, *file_names), target
        )
    assert_frames_equal(
        history_df, run_sql(awkward_dir, downloads_sql.CATALOG_HISTORY_JOB)
    )


def test_refresh_rejects_stored_catalog_with_duplicate_ids(spark, target):
    stored_df = bodies(spark, [{"id": "a", "h": 1.0}, {"id": "a", "h": 2.0}])
    with pytest.raises(Exception, match="repeats the id a"):
        jobs.refresh_catalog(stored_df, make_download(spark, "day7.csv"), target)


def test_refresh_rejects_download_with_missing_columns(spark, tmp_path, target):
    (tmp_path / "narrow.csv").write_text("id,H\na,1\n")
    with pytest.raises(ValueError, match="would erase"):
        jobs.refresh_catalog(
            bodies(spark, [{}]), read_download(spark, f"{tmp_path}/*.csv"), target
        )


def test_load_merges_schemas_and_ignores_mtime_only_changes(spark, tmp_path, target):
    wide_path = tmp_path / "wide.csv"
    narrow_path = tmp_path / "narrow.csv"
    wide_path.write_text(
        f"{CATALOG_CSV_HEADER},spin\n{make_csv_line(id='a', diameter=2)},7\n"
    )
    narrow_path.write_text("id,H\nb,3\n")
    for path in (wide_path, narrow_path, wide_path):
        jobs.load_catalog(read_download(spark, str(path)), target)
        os.utime(path, (1e9, 1e9))
    loaded_df = read_catalog(spark, f"{target}/catalog")
    assert len(loaded_df.columns) == 19
    rows = collect_sorted_rows(loaded_df, "id", "h", "diameter", "spin")
    assert rows == [("a", None, 2, 7), ("b", 3, None, None)]


def test_reports_include_extra_columns_with_inferred_types(spark, tmp_path, target):
    extra_values = ["1,1,1,1,", "-2,3000000000,.5,n/a,"]
    lines = [f"{make_csv_line(id=n)},{values}" for n, values in enumerate(extra_values)]
    (tmp_path / "wide.csv").write_text(
        "\n".join([f"{CATALOG_CSV_HEADER},n,big,real,note,unused", *lines])
    )
    jobs.publish_reports(
        read_catalog(spark, f"{tmp_path}/wide.csv"), FolderStore(spark, target)
    )
    published_df = spark.read.parquet(f"{target}/neo").select(
        "n", "big", "real", "note", "unused"
    )
    assert [dtype for _, dtype in published_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(published_df) == [
        (-2, 3_000_000_000, 0.5, "n/a", None),
        (1, 1, 1.0, "1", None),
    ]


def test_edge_case_downloads_are_fully_published_without_count_action(
    spark, tmp_path, target, monkeypatch
):
    # The missing id and the non-numeric value are synthetic test data.
    file_contents = {
        "usual": f"{CATALOG_CSV_HEADER}\n{make_csv_line(id='d')}",
        "wide": "id,H,spin\na,1,7\na,,\n,2,x\nc,x,x",
        "empty": "id,note",
        "narrow": "id,H\nb,3",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    sources = [read_download(spark, f"{tmp_path}/{name}.csv") for name in file_contents]
    monkeypatch.setattr(
        type(sources[0].lines), "count", lambda _: pytest.fail("An unused count.")
    )
    profile_df = jobs.publish_downloads(sources, target).filter(
        "column_name IN ('h', 'note', 'spin')"
    )
    assert collect_sorted_rows(
        profile_df, "column_name", "data_type", "non_null_count", "mean_value"
    ) == [
        ("h", "double", 2, 2.0),
        ("note", "string", 0, None),
        ("spin", "int", 1, 7.0),
    ]
    assert collect_sorted_rows(FolderStore(spark, target).read("neo"), "id") == [
        ("a",),
        ("a",),
        ("b",),
        ("d",),
    ]
    rejects_df = FolderTable(spark, f"{target}/rejects").read()
    assert collect_sorted_rows(rejects_df, "line_no", "reason") == [
        (4, "missing_id"),
        (5, "bad_number"),
    ]


def test_type_inference_at_integer_boundaries(spark):
    values_by_type = {
        "int": [str(2**31 - 1), str(-(2**31)), " +7 ", "0" * 30 + "1"],
        "bigint": [str(2**31), str(-(2**31) - 1), str(2**63 - 1), str(-(2**63))],
        "double": [str(2**63), str(-(2**63) - 1), "1.0", "1e3"],
        "string": [None, "", "-", "NaN"],
    }
    values, expected_types = zip(
        *[(text, dtype) for dtype in values_by_type for text in values_by_type[dtype]]
    )
    df = create_small_df(
        spark, [values], ", ".join(f"c{n} string" for n in range(len(values)))
    )
    assert (
        tuple(dtype for _, dtype in downloads.with_inferred_types(df).dtypes)
        == expected_types
    )
    assert downloads.with_inferred_types(df.limit(0)).dtypes == df.dtypes


def test_csv_columns_are_mapped_by_header(spark, tmp_path):
    # The unclosed quote and the non-numeric value are synthetic test data.
    lines = ['3.4,007,a1," One, ""1"""', '5,8,a2,"cut', "x,9,a3,", "6,,a4,"]
    text = "\r\n".join(["H,Spk.ID,id,full_name", *lines])
    (tmp_path / "bodies.csv").write_text(text, encoding="utf-8-sig", newline="")
    catalog_df = read_catalog(spark, str(tmp_path))
    assert catalog_df.columns == ["h", "spk.id", "id", "full_name"]
    assert collect_sorted_rows(catalog_df) == [
        (3.4, 7, "a1", ' One, "1"'),
        (5.0, 8, "a2", "cut"),
        (6.0, None, "a4", None),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    for name in ("one", "two"):
        lines = ["id,epoch_mjd", *[f"{name},{n}" for n in range(2, 300)]]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    rows = read_download(spark, f"{tmp_path}/*.csv").sound_rows().collect()
    assert len({row.line_id for row in rows}) == len(rows) == 2 * 298
    assert all(row.line_no == row.epoch_mjd for row in rows)


def test_headers_are_parsed_and_rejected_per_file(spark, tmp_path):
    # The two malformed headers are synthetic test data.
    for n, text in enumerate(
        ["id,H\na,1", "H,e,id\n2,.5,b\nx,,c", "<html>\nd,4", "id,H,h\ne,5,5"]
    ):
        (tmp_path / f"{n}.csv").write_text(text)
    download = read_download(spark, str(tmp_path))
    assert collect_sorted_rows(download.catalog(), "id", "h", "e") == [
        ("a", 1.0, None),
        ("b", 2.0, 0.5),
    ]
    reason_counts_df = download.rejected_lines().groupBy("reason").count()
    assert collect_sorted_rows(reason_counts_df) == [
        ("bad_header", 4),
        ("bad_number", 1),
    ]


def test_read_csv_infers_types_and_registers_view(spark, tmp_path):
    (tmp_path / "bodies.csv").write_text("id,H,epoch_mjd\na1,3.4,58600\na2,,59000\n")
    read_csv(spark, str(tmp_path), name="scanned")
    dtypes = dict(spark.table("scanned").dtypes)
    assert dtypes == {"id": "string", "H": "double", "epoch_mjd": "int"}


def test_reports_are_fully_published_and_not_overwritten_by_default(
    spark, store, awkward_dir
):
    catalog_df = tables.small_bodies(spark, awkward_dir).filter(
        "diameter IS NULL OR diameter <= 1000"
    )
    row_counts = dict(
        collect_sorted_rows(
            jobs.publish_reports(catalog_df, store), "output_name", "row_count"
        )
    )
    assert row_counts["perh_dist"] == 0
    for name, build_report in jobs.REPORTS.items():
        written = store.read(name).toArrow()
        assert_frames_equal(written, build_report(catalog_df))
        assert row_counts[name] == written.num_rows
    with pytest.raises(TableExistsError):
        jobs.publish_reports(catalog_df.limit(1), store)
    assert store.read("neo").count() == row_counts["neo"]


def test_published_folders_are_plain_parquet_after_replace(
    spark, target, awkward_dir, caplog
):
    catalog_df = tables.small_bodies(spark, awkward_dir)
    store = FolderStore(spark, target)
    jobs.publish_reports(catalog_df.limit(1), store)
    caplog.set_level(logging.INFO, "orbitsift")
    jobs.publish_reports(catalog_df, store, replace=True)
    for name, build_report in jobs.REPORTS.items():
        written = spark.read.parquet(f"{target}/{name}").toArrow()
        assert_frames_equal(written, build_report(catalog_df))
        assert f"Published {written.num_rows} rows as {name}:" in caplog.text
    assert "avg_perihelion_distance" in caplog.text


def test_failed_replace_preserves_published_table(spark, store):
    store.write("numbers", spark.range(3))
    failing_df = spark.range(9).selectExpr("bigint(raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        store.write("numbers", failing_df, "replace")
    assert collect_sorted_rows(jobs.preview_table(store, "numbers")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_connection_failure_is_not_treated_as_missing_table(spark, database):
    assert not database.exists("bodies") and not database.exists("nobody.bodies")
    with pytest.raises(Py4JJavaError, match="not found"):
        Database(spark, "jdbc:derby:memory:never_created").exists("bodies")


def test_store_respects_write_mode_and_validates_table_name(spark, store):
    catalog_df = bodies(spark, [{"h": 1.0}, {"full_name": ""}])
    assert store.write("bodies", catalog_df) == 2
    with pytest.raises(TableExistsError):
        store.write("bodies", catalog_df)
    assert store.write("bodies", catalog_df, "append") == 4
    assert store.write("bodies", catalog_df, "replace") == 2
    with pytest.raises(ValueError, match="plain table name"):
        store.write("../bodies", catalog_df)


def test_export_recovers_from_duplicate_inserts_on_task_retry(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save

    def save_twice(writer, mode):
        monkeypatch.undo()
        original_save(writer, mode=mode)
        original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    catalog_df = bodies(spark, [{"h": 0.1 + 0.2}, {}])
    assert_frames_equal(jobs.export_catalog(catalog_df, database, "bodies"), catalog_df)


def test_database_reads_jdbc_options_from_session_config(spark, settings):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    # The username is a dummy value.
    settings({"spark.orbitsift.jdbc.url": url, "spark.orbitsift.jdbc.user": "analyst"})
    Database.from_session(spark).write("bodies", bodies(spark, [{}]))
    assert Database(spark, url).exists("analyst.bodies")


def test_explore_catalog(spark, target, awkward_dir):
    catalog_df = tables.small_bodies(spark, awkward_dir)
    store = FolderStore(spark, target)
    result = jobs.explore_catalog(catalog_df, store, view="explored")
    assert {row.column_name: row.data_type for row in result.columns} == dict(
        catalog_df.dtypes
    )
    assert [(row.id,) for row in result.first_rows] == collect_sorted_rows(
        catalog_df, "id"
    )[:10]
    overview_df = spark.sql("SELECT id, full_name, h, diameter FROM explored")
    assert_frames_equal(store.read("overview"), overview_df)


def test_magnitude_report_is_sorted_with_nulls_first(spark, awkward_dir):
    report_df = reports.magnitude_by_hazard_epoch(
        tables.small_bodies(spark, awkward_dir)
    )
    assert [tuple(row[:2]) for row in report_df.collect()] == collect_sorted_rows(
        report_df, "pha", "epoch_bucket"
    )
