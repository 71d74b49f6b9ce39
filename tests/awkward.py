"""A small edge-case dataset. All of it is synthetic, including the corrupted text."""

import json
import random

from tests.support import (
    CATALOG_CSV_HEADER,
    approach,
    make_timestamp,
    make_csv_line,
    download,
    make_feed_document,
    listed,
    make_message_row,
    payload,
    response,
)

HAZARD_FLAG = "is_potentially_hazardous_asteroid"

# One body's miss distance by day of February.
DISTANCES = {2: None, 3: "50", 9: "50", 10: None, 17: 49.5, 25: "60", 26: "1"}


def small_bodies():
    """Return catalog rows that randomly combine boundary values, near-boundary values and nulls."""
    values_by_column = {
        "full_name": [
            "  Aster",
            "Aster ",
            "aster",
            ' Böö, "星" 😀',
            "",
            "  ",
            "Lone" * 900,
        ],
        "neo": ["Y", "Y", "N", "y", " Y", ""],
        "pha": ["Y", "Y", "N", "N", "n", "Y "],
        "h": [-1.5, 0.0, 14.99, 15.0, 19.99, 20.0, 22.0, 22.01],
        "diameter": [
            0.0,
            0.125,
            0.99,
            1.0,
            5.0,
            7.999999999999999,
            8.0,
            10.0,
            1000.0,
            1000.5,
        ],
        "diameter_sigma": [0.0, 1.0, 20.0],
        "albedo": [-0.1, 0.0, 0.1, 0.2499, 0.25, 0.4, 1.0, 1.2],
        "orbit_id": ["M1", "O1", "I1", "m1", " M1", "", "SOL 1"],
        "epoch": [2458599.5, 2458600.0, 2458600.5, -0.5],
        "epoch_mjd": [58484, 58483, 58485, -(2**31)],
        "e": [0.0, 0.03125, 0.5, 3.2],
        "q": [0.49, 0.5, 2.0],
        "per": [365.25, 1500.0],
        "moid": [0.0, 0.05, 0.051],
        "class": ["MBA", "MBA", "MBA", "mba", "APO ", "", "Ｚ", "😀"],
        "a": [-8.0, 2.5, 2.5003, 2.5006],
        "i": [0.0, 10.0, 170.0],
    }
    rng = random.Random(7)
    rows = [
        {
            "id": f"b{n}",
            **{
                name: rng.choice([*values, None])
                for name, values in values_by_column.items()
            },
        }
        for n in range(400)
    ]
    # The downloads update b1, and most messages refer to the first body named Aster.
    rows[0]["full_name"], rows[1]["full_name"] = "First", " Aster"
    return rows


def catalog_lines():
    invalid_lines = [
        "",
        "   ",
        CATALOG_CSV_HEADER,
        'b1,"cut in the na',
        make_csv_line(id="b1") + ",",
        make_csv_line(id="b1")[:-1],
        make_csv_line(full_name="no id"),
        make_csv_line(id='""'),
        *[
            make_csv_line(id="b1", h=text)
            for text in ["NaN", "Infinity", "1d", "0x1p3", " ", ".", "１"]
        ],
        *[
            make_csv_line(id="b1", epoch_mjd=text)
            for text in ["1.0", "1e3", "2147483648", "9" * 30]
        ],
        make_csv_line(id="b1", albedo='"0,5"', q="word"),
    ]
    valid_lines = [
        make_csv_line(
            id="b1",
            full_name='" Ä, ""x"" 星"',
            pha="Y",
            h=" 12 ",
            diameter=2000,
            q=".4",
        ),
        make_csv_line(
            id="b1", pha="N", h="4E-05", diameter="5.", epoch_mjd="-2147483648", neo="Y"
        ),
        make_csv_line(
            id="#new", full_name="back\\slash", pha="Y", h="+1e2", epoch_mjd=" +7 "
        ),
        make_csv_line(id=" b2", full_name='""', i='"7.5'),
        make_csv_line(id="b3", pha="Y", moid="0.01", **{"class": "MBA"}),
        make_csv_line(id="b3", pha="Y", moid="0.01", **{"class": "MBA"}),
    ]
    older_lines = [
        make_csv_line(id="b1", pha="Y", h=30),
        make_csv_line(id="#new", pha="y", epoch_mjd=5, per=2**40),
    ]
    return [
        *download([*invalid_lines, *valid_lines], day=14),
        *download(older_lines, day=7, first_line_id=100),
        *download([], day=21, first_line_id=200),
    ]


def feed_documents():
    approaches = [
        approach(km=None),
        approach("2024-Jan-03 01:00", "5"),
        None,
        approach(km=5.0),
    ]
    malformed_objects = [
        None,
        7,
        listed("No bounds", estimated_diameter="large"),
        listed("List for bounds", estimated_diameter={"meters": [1, 2]}),
        listed("Object for list", close_approach_data={"first": approach()}),
        listed("Text for approach", close_approach_data=["soon", approach()]),
        listed(12, **{HAZARD_FLAG: "true"}),
    ]
    well_formed_objects = [
        listed(low=2, high=3),
        listed(low="3", high=" 4 ", close_approach_data=[approach(km="9000.50")]),
        listed(
            "Böö 星 😀",
            999,
            1000,
            close_approach_data=approaches,
            **{HAZARD_FLAG: True},
        ),
        listed(None, high=None, close_approach_data=[], **{HAZARD_FLAG: True}),
        listed(
            "Bad values", close_approach_data=[approach("2024-Feb-30 10:00", "", "n/a")]
        ),
        {},
    ]
    updated_response = response(
        {"2024-01-06": [listed(close_approach_data=[approach(km="8000")])]}
    )
    malformed_days = {
        "2024-1-7": [listed()],
        "2024-02-30": [listed()],
        "2024-01-08": {},
        "x": 1,
    }
    valid = response(
        {"2024-01-06": well_formed_objects, "2024-01-07": []}, element_count=6
    )
    boundary_days = {
        f"2024-01-{day:02}": [listed(f"Day {day}")] for day in (5, 6, 15, 16)
    }
    rows = [
        make_feed_document(1, valid),
        make_feed_document(2, updated_response, day=3),
        make_feed_document(
            3,
            response(
                {"2024-01-06": malformed_objects, **malformed_days}, element_count="5"
            ),
            day=2,
        ),
        make_feed_document(4, response({}, element_count=0)),
        make_feed_document(
            5,
            json.dumps({"near_earth_objects": boundary_days}, indent=2),
            day=5,
            minutes=1439.9,
        ),
        make_feed_document(6, valid, day=4),
        make_feed_document(7, response({"2024-01-06": None})),
        make_feed_document(
            8,
            response({"2024-01-09": [listed("Escaped")]}).replace("-01-", r"\u002d01-"),
        ),
    ]
    unusable = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        "null",
        "{}",
    ]
    unusable += [
        response([]),
        response(None),
        response("none"),
        valid.replace('"', "'"),
    ]
    return [
        *rows,
        rows[0],
        *[make_feed_document(n, text, day=9) for n, text in enumerate(unusable, 20)],
    ]


def approach_messages():
    valid = payload()
    payloads = [
        None,
        "",
        "ping",
        "12",
        "null",
        "[]",
        f"[{valid}]",
        "{}",
        valid[:-1],
        valid[:40],
    ]
    payloads += [
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        f" {valid}\n",
        valid.replace('"', "'"),
    ]
    payloads += [
        payload(metres=parseable) for parseable in [999, 1000, "1e3", " 2000 "]
    ]
    payloads += [
        payload(metres=unparseable) for unparseable in ["1,000", "NaN", True, [1], None]
    ]
    payloads += [
        payload(time=time)
        for time in [
            "2024-jan-05 13:07",
            "2024-Jan-5 13:07",
            "2024-Feb-30 00:00",
            "2024-01-05",
        ]
        + [
            "2024-Jan-05 24:00",
            "2024-Feb-29 23:59",
            "2024-Feb-01 00:00",
            "2024-Jan-31 23:59",
            5,
        ]
    ]
    payloads += [
        payload(name) for name in ["aster", " Aster", "", None, 7, 'Böö, "星" 😀']
    ]
    payloads += [payload(**{HAZARD_FLAG: flag}) for flag in [True, None, "true", 1]]
    payloads += [
        payload(None, **{HAZARD_FLAG: True}),
        payload(velocity_km_h=""),
        payload(extra="x" * 50_000),
    ]
    payloads += [
        payload(time=f"2024-Feb-{day:02} 10:00", km=km) for day, km in DISTANCES.items()
    ]
    payloads += [json.dumps({"ASTEROID_NAME": "Aster", "estimated_diameter": 5000})]
    rows = [
        make_message_row(n, text, minutes=2.5 * n) for n, text in enumerate(payloads)
    ]
    rows += [
        make_message_row(
            100, valid, 500, partition_no=1, offset_no=-1, sent_ts=make_timestamp(490)
        ),
        make_message_row(
            101,
            payload(km=None),
            500,
            partition_no=1,
            offset_no=0,
            sent_ts=make_timestamp(489.999),
        ),
        make_message_row(
            102, payload("Late"), 505, partition_no=1, offset_no=63, sent_ts=None
        ),
        make_message_row(103, payload("Late"), 510.001, partition_no=1, offset_no=64),
        make_message_row(104, payload("Late"), 600, partition_no=1, offset_no=2**40),
    ]
    rows += [
        make_message_row(110 + n, valid, 1440 * day)
        for n, day in enumerate([5.999, 6, 12, 13])
    ]
    return [*rows, *rows[::3]]


def legacy_messages():
    payloads = [
        None,
        "",
        "a,b",
        "a,b,",
        "a,b,1500",
        "a,b, 1e3 ,c",
        "a,b,999.9",
        "a,x,b,1500",
    ]
    payloads += ['"a,b",c,1500', "a,b,Infinity", "a,b,+2000.,c,d,True", payload()]
    rows = [make_message_row(n, text, minutes=n) for n, text in enumerate(payloads)]
    return [*rows, *rows]
