"""End-to-end CLI tests, from CSV and JSON input to console and file output."""

import json
import os

import pytest

from orbitsift import cli
from orbitsift.sources.folder_table import FolderTable
from tests.support import (
    CATALOG_CSV_HEADER,
    make_timestamp,
    make_csv_line,
    listed,
    response,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, capsys):
    def invoke(*argv):
        cli.run(spark, cli.parse_arguments([str(argument) for argument in argv]))
        return capsys.readouterr().out

    return invoke


@pytest.fixture
def csv_file(tmp_path):
    common_fields = {"h": 15, "epoch": 2459000.5, "diameter_sigma": 1, "e": 0.1}
    lines = [
        make_csv_line(
            id=f"b{n}", neo="YNNN"[n % 4], diameter=n, albedo=n / 80, **common_fields
        )
        for n in range(40)
    ]
    path = tmp_path / "bodies.csv"
    path.write_text("\n".join([CATALOG_CSV_HEADER, *lines]))
    return path


def test_load_then_refresh_and_report(run, csv_file, tmp_path):
    # b2 is duplicated in the first download; only its last record should appear in the reports.
    csv_file.write_text(
        csv_file.read_text().replace("\n", f"\n{make_csv_line(id='b2', neo='Y')}\n", 1)
    )
    run("load", csv_file, tmp_path / "loaded")
    (tmp_path / "later.csv").write_text(
        f"{CATALOG_CSV_HEADER}\n{make_csv_line(id='b1', neo='Y')}\n"
    )
    run(
        "refresh",
        tmp_path / "loaded/catalog",
        tmp_path / "later.csv",
        tmp_path / "fresh",
    )
    assert "27.5" in run("report", tmp_path / "fresh/catalog", tmp_path / "reports")
    assert "b39" in run("show", tmp_path / "reports/largest_asteroids")
    preview_output = run(
        "preview", tmp_path / "reports", "largest_asteroids", "--rows", 2
    )
    assert "b38" in preview_output and "b37" not in preview_output


def test_landed_downloads_update_class_summary(spark, run, csv_file, tmp_path):
    (tmp_path / "later.csv").write_text(
        f"{CATALOG_CSV_HEADER}\n{make_csv_line(id='b39', diameter=1)}\n"
    )
    for _ in range(2):
        run("land", tmp_path / "later.csv", tmp_path / "lines")
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 2
    run("class-summary", csv_file, tmp_path / "lines", tmp_path / "classes")
    assert collect_sorted_rows(FolderTable(spark, f"{tmp_path}/classes").read()) == [
        (None, 40, 15.0, 38.0)
    ]


def test_study_commands_apply_cli_options(spark, run, csv_file, tmp_path):
    run(
        "cluster",
        csv_file,
        "--k",
        2,
        3,
        "--features",
        "Albedo",
        "--output",
        tmp_path / "centres",
    )
    centroids_df = spark.read.parquet(f"{tmp_path}/centres")
    assert centroids_df.count() == 5 and centroids_df.columns[2:4] == [
        "albedo",
        "members",
    ]
    for command in ("sweep", "compare", "cross-validate"):
        with pytest.raises(ValueError, match="unknown columns .'colour'"):
            run(command, csv_file, "--formula", "can_be_seen ~ colour")
    options = ["--learner", "tree", "--formula", "can_be_seen ~ albedo", "--folds", 2]
    run("cross-validate", csv_file, *options, "--output", tmp_path / "folds")
    folds = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/folds"), "fold", "accuracy"
    )
    assert [fold for fold, accuracy in folds if accuracy > 0.8] == [0, 1]


def test_feed_pipeline_computes_window_means_from_response_files(spark, run, tmp_path):
    objects_by_date = {
        "2024-01-02": [listed(), listed(low=10, high=30)],
        "2024-01-04": [listed()],
    }
    response_path = tmp_path / "feed" / "feed-2024-01-02.json"
    response_path.parent.mkdir()
    response_path.write_text(response(objects_by_date))
    os.utime(response_path, (make_timestamp(7).timestamp(),) * 2)

    topic = tmp_path / "topic"
    run("publish", response_path.parent, topic, tmp_path / "producer", "--days", 2)
    run("consume", topic, tmp_path / "archive")
    output_lines = run("consume", topic, tmp_path / "printer", "--console").splitlines()
    assert len(output_lines) == 2 and all(
        "Aster" in json.loads(line)["payload"] for line in output_lines
    )
    run("monitor", topic, tmp_path / "means", "--min-metres", 20, "--window", "1 hour")
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 2
    assert collect_sorted_rows(FolderTable(spark, f"{tmp_path}/means").read()) == [
        (make_timestamp(0), make_timestamp(60), 2, 760.0)
    ]
    assert "2024-01-02|usable" in run(
        "audit-feed", response_path.parent, tmp_path / "audit"
    )


def test_predefined_query(run, awkward_dir):
    assert "neo_percent" in run("query", "near_earth_share", awkward_dir)
