"""Compare parsing of synthetically corrupted input against Python's json and csv modules."""

import csv
import json
import random
import re
from itertools import product

import pytest

from orbitsift.operators.downloads import rejected_lines, sound_rows
from orbitsift.operators.feed import audit_responses, flatten_feed
from orbitsift.operators.messages import validate_messages
from orbitsift.schemas import CATALOG, CATALOG_LINES, FEED_DOCUMENTS, MESSAGE_LOG
from orbitsift.sources.feed_files import read_feed
from orbitsift.streaming.sinks import append_to
from tests.support import (
    approach,
    make_csv_line,
    download,
    make_feed_document,
    create_df,
    listed,
    make_message_row,
    payload,
    response,
    collect_sorted_rows,
)


def generate_corrupted_variants(text, alphabet, num_mutations=3000):
    """Return every prefix of `text`, plus variants with a character inserted, replaced or removed."""
    rng = random.Random(11)
    variants = [text[:end] for end in range(len(text) + 1)]
    for _ in range(num_mutations):
        pos = rng.randrange(len(text) + 1)
        variants.append(
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
        )
    return variants


def generate_suffix_variants(text):
    """Return `text` with each suffix of up to three fragments that may close or reopen a JSON envelope."""
    fragments = [
        "",
        "]",
        "}",
        "]}",
        ",",
        ",{}",
        '],"x":[',
        '],"items":[',
        '],"ended":true}',
        " junk",
    ]
    return sorted(
        {
            text + "".join(suffix)
            for suffix in product([*fragments, text, '"'], repeat=3)
        }
    )


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_messages_must_be_valid_json_objects(spark):
    texts = generate_corrupted_variants(
        payload("Böö", extra=[{"a": None}]), "{}[]\",:\\' \t0x"
    )
    texts += generate_suffix_variants(payload())
    log_df = create_df(
        spark, [make_message_row(n, text) for n, text in enumerate(texts)], MESSAGE_LOG
    )
    for n, reason, name in collect_sorted_rows(
        validate_messages(log_df), "message_id", "reason", "asteroid_name"
    ):
        parsed = parse_json_object(texts[n])
        assert (reason == "not_json") == (parsed is None), texts[n]
        assert name == (parsed or {}).get("asteroid_name"), texts[n]


def test_responses_must_be_valid_json_objects(spark):
    texts = generate_corrupted_variants(
        response({"2024-01-06": [listed(), {}]}, links={"a": [1]}), '{}[]",:\\ x'
    )
    texts += generate_suffix_variants(response({"2024-01-06": [listed()]}))
    documents_df = create_df(
        spark,
        [make_feed_document(n, text) for n, text in enumerate(texts)],
        FEED_DOCUMENTS,
    )
    for n, status in collect_sorted_rows(
        audit_responses(documents_df), "fetch_id", "status"
    ):
        parsed = parse_json_object(texts[n])
        is_usable = isinstance((parsed or {}).get("near_earth_objects"), dict)
        assert status == (
            "not_json" if parsed is None else "usable" if is_usable else "no_feed"
        )


def test_unquoted_numbers_preserve_original_format(spark):
    literals = ["12345678.5", "5.0", "-1E+2", "0.10"]
    approaches = [approach(km=f"<{n}>", speed=f"<{n}>") for n in literals]
    objects = [listed(close_approach_data=[entry]) for entry in approaches]
    # The second response has a malformed field to exercise the fallback parser.
    texts = [
        response({"2024-01-06": objects, **extra_fields})
        for extra_fields in ({}, {"2024-01-07": 1})
    ]
    documents = [
        make_feed_document(n, re.sub('"<|>"', "", text)) for n, text in enumerate(texts)
    ]
    listings_df = flatten_feed(create_df(spark, documents, FEED_DOCUMENTS))
    actual = collect_sorted_rows(listings_df, "velocity_km_h", "distance_to_earth_km")
    assert actual == sorted([(n, n) for n in literals] * 2)


@pytest.mark.parametrize("streaming", [False, True])
def test_reads_each_jsonl_line_as_separate_fetch(spark, tmp_path, target, streaming):
    text = response({"2024-01-06": [listed()]})
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/feed-2024-01-06.jsonl").write_bytes(
        f"{text}\r\n{text}\n\ncut\n".encode()
    )
    documents_df = read_feed(spark, f"{tmp_path}/feed", streaming, one_per_line=True)
    if streaming:
        documents_df = append_to(documents_df, target).result()
    audit_rows = collect_sorted_rows(
        audit_responses(documents_df), "status", "request_date"
    )
    assert [status for status, _ in audit_rows] == [
        "not_json",
        "not_json",
        "usable",
        "usable",
    ]
    assert {day.isoformat() for _, day in audit_rows} == {"2024-01-06"}


def parse_typed_fields(line):
    """Parse a catalog CSV line into typed values, or return None if it is invalid."""
    parsers = {
        "string": (r"(?s).*", str),
        "int": (r" *[+-]?\d+ *", int),
        "double": (r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", float),
    }
    fields = next(csv.reader([line]), [])
    if len(fields) != len(CATALOG) or not fields[0]:
        return None
    values = []
    for field, column in zip(fields, CATALOG):
        pattern, convert = parsers[column.dataType.simpleString()]
        if field and not re.fullmatch(pattern, field):
            return None
        values.append(convert(field) if field else None)
    return tuple(values)


def test_every_line_is_loaded_or_rejected(spark):
    values = {
        "id": "b1",
        "h": 17.5,
        "albedo": ".25",
        "epoch_mjd": 59000,
        "class": "MBA",
    }
    alphabet = ", .e+-#\\\t\0星"
    texts = generate_corrupted_variants(
        make_csv_line(full_name="  Aster", i=3, **values), alphabet + '"'
    )
    texts += generate_corrupted_variants(
        make_csv_line(full_name='" A, ""b"""', i='"3"', **values), alphabet + '"'
    )
    texts += [
        "," * 30_000,
        make_csv_line(id="long", full_name='"' + 'a""' * 40_000 + '"'),
    ]
    lines_df = create_df(spark, download(texts, first_line_id=-1), CATALOG_LINES)
    loaded_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(sound_rows(lines_df), "line_id", *CATALOG.names)
    }
    rejected_ids = {
        n for (n,) in collect_sorted_rows(rejected_lines(lines_df), "line_id")
    }
    for n, text in enumerate(texts):
        assert loaded_by_id.get(n) == parse_typed_fields(text), text
        assert (n in rejected_ids) != (n in loaded_by_id), text
