"""Test queries on small inputs against hand-computed expected results."""

import datetime

import pytest

from orbitsift.operators.messages import HAZARD_FLAG
from orbitsift.plans import downloads, feed, messages, models, streams
from tests.support import (
    approach,
    make_timestamp,
    make_csv_line,
    download,
    make_feed_document,
    listed,
    make_message_row,
    payload,
    response,
    collect_sorted_rows,
    write_data_dir,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_data_dir(tmp_path, **tables))
    )


def make_weekly_downloads(*batches):
    """Build download rows from (day, lines) pairs, given in ingestion order."""
    return [
        row
        for n, (day, lines) in enumerate(batches)
        for row in download(lines, day, 10 * n)
    ]


def make_forecast(fetch_id, day, distance_km):
    objects = [
        listed(close_approach_data=[approach("2024-Jan-09 12:00", str(distance_km))])
    ]
    return make_feed_document(fetch_id, response({"2024-01-09": objects}), day)


FORECASTS = [
    make_forecast(1, 1, 130),
    make_forecast(2, 1, 90),
    make_forecast(3, 5, 100),
    make_forecast(4, 7, 100),
]


def test_catalog_at_arrival(run):
    catalog_rows = [{"id": "a", "full_name": "  Aster", "pha": "N", "moid": 0.5}]
    lines = make_weekly_downloads(
        (7, [make_csv_line(id="a", pha="Y", moid=0.01)]),
        (3, [make_csv_line(id="a", moid=0.2)]),
    )
    arrival_times = {
        1: make_timestamp(day=2),
        2: make_timestamp(day=3),
        3: make_timestamp(-1, day=7),
        4: make_timestamp(day=9),
    }
    log_rows = [
        make_message_row(n, payload(), arrival_ts=ts) for n, ts in arrival_times.items()
    ]
    log_rows += [log_rows[0], make_message_row(5, payload("Unknown"))]
    tables = {
        "small_bodies": catalog_rows,
        "catalog_lines": lines,
        "approach_messages": log_rows,
    }
    assert run(messages.catalog_at_arrival, **tables) == [
        (1, arrival_times[1], "a", None, "N", 0.5),
        (2, arrival_times[2], "a", make_timestamp(day=3), None, 0.2),
        (3, arrival_times[3], "a", make_timestamp(day=3), None, 0.2),
        (4, arrival_times[4], "a", make_timestamp(day=7), "Y", 0.01),
    ]


def test_forecast_error_by_lead_time(run):
    errors = run(feed.forecast_error_by_lead_time, feed_documents=FORECASTS * 2)
    assert errors == [(4, 1, 0, 0.0, 0.0), (8, 2, 2, 20.0, 30.0)]


def test_forecast_revisions(run):
    revisions = run(feed.approach_forecast_revisions, feed_documents=FORECASTS * 2)
    assert revisions == [
        ("Aster", make_timestamp(720, day=9), 4, 2, 130.0, 100.0, 90.0, 130.0)
    ]


def test_hazard_watchlist(run):
    catalog_rows = [
        {"id": "a", "full_name": " Aster", "pha": "Y", "moid": 0.01},
        {"id": "b", "full_name": "Quiet", "pha": "Y", "moid": 0.02},
        {"id": "c", "full_name": "Aster", "pha": "N", "moid": 0.9},
    ]
    approaches = [("Jan-31", "1"), ("Feb-03", "30"), ("Feb-02", "20"), ("Feb-02", "25")]
    log_rows = [
        make_message_row(n, payload(time=f"2024-{d} 00:00", km=km), n)
        for n, (d, km) in enumerate(approaches)
    ]
    expected_approach_ts = datetime.datetime(2024, 2, 2, tzinfo=datetime.UTC)
    assert run(
        messages.hazard_watchlist, small_bodies=catalog_rows, approach_messages=log_rows
    ) == [
        ("a", " Aster", 0.01, 2, expected_approach_ts, 25.0),
        ("b", "Quiet", 0.02, 0, None, None),
    ]


def test_catalog_agreement(run):
    catalog_rows = [
        {"id": "b", "full_name": "Aster", "class": "MBA", "diameter": 9.0, "pha": "Y"},
        {
            "id": "a",
            "full_name": " Aster ",
            "class": "APO",
            "diameter": 2.0,
            "pha": "N",
        },
    ]
    payloads = [
        payload(metres=9000),
        payload(metres=500, **{HAZARD_FLAG: True}),
        payload("Stranger"),
    ]
    log_rows = [make_message_row(n, text, n) for n, text in enumerate(payloads)]
    assert run(
        messages.approach_catalog_agreement,
        small_bodies=catalog_rows,
        approach_messages=log_rows,
    ) == [
        ("Aster", 500.0, 2, "a", "APO", 0.25, False),
        ("Stranger", 1500.0, 0, None, None, None, None),
    ]


def test_delivery_audit(run):
    log_rows = [make_message_row(n, None) for n in (62, 63, 63, 64, 67)]
    log_rows.append(make_message_row(70, None, 11, sent_ts=make_timestamp(0)))
    log_rows.append(
        make_message_row(5, None, 10, sent_ts=make_timestamp(0), partition_no=1)
    )
    assert run(messages.topic_delivery_audit, approach_messages=log_rows) == [
        (0, 6, 5, 62, 70, 4, 2, 1),
        (1, 1, 1, 5, 5, 0, 0, 0),
    ]


def test_hazard_changes(run):
    catalog_rows = [{"id": "a", "pha": "N", "moid": 0.5, "h": 20.0}]
    cleared_line = make_csv_line(id="a", moid=0.3, h=22)
    raised_line = make_csv_line(id="a", pha="Y", moid=0.01, h=21)
    lines = make_weekly_downloads(
        (14, [cleared_line]),
        (7, [raised_line, raised_line, make_csv_line(id="new", pha="Y")]),
    )
    assert run(
        downloads.catalog_hazard_changes, small_bodies=catalog_rows, catalog_lines=lines
    ) == [
        (1, "a", make_timestamp(day=14), "cleared", 0.01, 0.3, 21.0, 22.0),
        (11, "a", make_timestamp(day=7), "raised", 0.5, 0.01, 20.0, 21.0),
    ]


def test_body_history(run):
    approaches = [
        ("05 00:00", "50"),
        ("05 01:30", "70"),
        ("20 01:30", "90"),
        ("20 01:30", "40"),
    ]
    log_rows = [
        make_message_row(n, payload(time=f"2024-Jan-{t}", km=km), n)
        for n, (t, km) in enumerate(approaches)
    ]
    assert run(messages.body_approach_history, approach_messages=log_rows) == [
        ("Aster", make_timestamp(day=5), 1, None, 50.0, True),
        ("Aster", make_timestamp(90, day=5), 2, 90, 70.0, False),
        ("Aster", make_timestamp(90, day=20), 3, 15 * 1440, 40.0, True),
    ]


def test_kmeans_from_size_bands(run):
    # Centroids start at the band means: 0.5, 3 and 20. K-means converges after reassigning
    # the 1 km body to the first cluster.
    diameters = [0.5, 1.0, 4.0, 4.0, 20.0]
    catalog_rows = [
        {"id": str(n), "diameter": diameter, "e": 0.5}
        for n, diameter in enumerate(diameters)
    ]
    assert run(models.kmeans_from_size_bands, small_bodies=catalog_rows) == [
        ("Medium", 4.0, 0.5, 2, 2),
        ("Small", 0.75, 0.5, 2, 1),
        ("X-Large", 20.0, 0.5, 1, 1),
    ]


def test_history_records_reverted_values_as_new_version(run):
    magnitudes = {9: [1], 3: [1], 5: [7, 2], 7: [2]}
    lines = make_weekly_downloads(
        *[
            (day, [make_csv_line(id="a", h=h) for h in values])
            for day, values in magnitudes.items()
        ]
    )
    catalog_rows = [{"id": "a", "h": 1.0}]
    history = run(
        downloads.catalog_history_job, small_bodies=catalog_rows, catalog_lines=lines
    )
    assert sorted((*row[-3:], row[4]) for row in history) == [
        (1, None, make_timestamp(day=5), 1.0),
        (2, make_timestamp(day=5), make_timestamp(day=9), 2.0),
        (3, make_timestamp(day=9), None, 1.0),
    ]


def test_drift(run):
    # Just below 3.5, the empirical CDF of magnitude is 0.75 for the catalog and 0 for the download.
    catalog_rows = [{"id": str(h), "h": float(h)} for h in (1, 2, 3, 4)]
    lines = download([make_csv_line(id="a", h=h, e=0.1) for h in (3.5, 9, "")])
    drift = run(
        downloads.download_drift, small_bodies=catalog_rows, catalog_lines=lines
    )
    assert [row[1:] for row in drift] == [
        ("albedo", 0, 3, 0, None),
        ("diameter", 0, 3, 0, None),
        ("e", 3, 0, 0, None),
        ("h", 2, 1, 4, 0.75),
    ]


def test_legacy_migration(run):
    payloads = [
        " Böö, II,2024-Jan-05 00:10, 1e3 ,7,.5,True",
        ",soon,big,,1,true",
        "a,b,c,d,e",
        "{}",
    ]
    log_rows = [make_message_row(n, text, n) for n, text in enumerate(payloads)]
    assert run(streams.legacy_migration_job, legacy_messages=log_rows * 2) == [
        (
            0,
            make_timestamp(0),
            " Böö, II",
            1000.0,
            make_timestamp(10, day=5),
            7.0,
            0.5,
            True,
        ),
        (1, make_timestamp(1), None, None, None, None, 1.0, None),
        (3, make_timestamp(3), None, None, None, None, None, None),
    ]
