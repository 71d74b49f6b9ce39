"""Tests for the licence scanner, using brute-force Dice coefficients as the reference."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from orbitsift.llm import queries
from orbitsift.llm.license_templates import (
    LICENSE_TEXT_TEMPLATES,
    LicenseTemplate,
    build_standard_templates,
)
from orbitsift.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_ngrams,
    generate_random_text,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(build_standard_templates(), 0.8)
    return lambda text: scanner.scan(pa.array(["another\ntext", text]))[0][1]


def dice(left, right):
    left, right = (
        Counter(make_ngrams(re.findall("[a-z0-9]+", text.lower()), 2))
        for text in (left, right)
    )
    return 2 * (left & right).total() / (left.total() + right.total())


def test_query_finds_only_expected_notices_in_sample(spark, sample_dir):
    actual = collect_sorted_rows(
        queries.declared_licenses(spark, sample_dir), "doc_id", "licenses.license"
    )
    expected = [
        (
            doc["doc_id"],
            sorted(
                name
                for notice, name in LICENSE_NOTICES.items()
                if notice in doc["text"]
            ),
        )
        for doc in read_sample_table(sample_dir, "documents")
    ]
    assert actual == expected and any(names for _, names in actual)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("// SPDX-License-Identifier: LGPL-2.1", ["LGPL-2.1"]),
        ("Photo by someone, LICENSED under CC‑BY 4.0, cropped.", ["CC-BY-4.0"]),
        ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        (
            "Released under the “MIT Licence”.\nAll rights reserved",
            [*sorted(LICENSE_NOTICES.values())[3:]],
        ),
        ("This work is licensed under the terms that we agreed on.", []),
        ("She studied at MIT, and has a license to fly.", []),
    ],
)
def test_detects_notice_variants_without_false_positives(scan, text, names):
    assert [match[0] for match in scan(text)] == names


def test_detects_full_license_in_comment_with_different_holder(scan):
    license_text = max(
        (t.text for t in LICENSE_TEXT_TEMPLATES if t.license == "BSD-3-Clause"), key=len
    )
    lines = license_text.replace("the copyright holder", "Example Widgets").splitlines()
    text = "\n".join(["int x;", *[f" * {line}\n *" for line in lines], "int y;"])
    [(name, coefficient, first_line, last_line)] = scan(text)
    assert (name, first_line, last_line) == ("BSD-3-Clause", 2, 2 * len(lines))
    assert (
        coefficient == pytest.approx(dice(" ".join(lines), license_text))
        and coefficient < 1
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_bounds_do_not_drop_matches(threshold):
    rng = random.Random(8)
    vocabulary = generate_random_text(60)
    templates = [
        LicenseTemplate(f"L{n}", " ".join(vocabulary[:n])) for n in (3, 7, 12, 25, 60)
    ]
    # Each text starts and ends with a template bigram, and no substring scores higher.
    texts = [
        " ".join(vocabulary[rng.randrange(8) : rng.randrange(10, 61)])
        for _ in range(300)
    ]
    [matches_per_text] = LicenseScanner(templates, threshold).scan(pa.array(texts))
    for text, matches in zip(texts, matches_per_text, strict=True):
        best_score = max(dice(text, template.text) for template in templates)
        assert [match[1] for match in matches] == (
            [best_score] if best_score >= threshold else []
        )


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    long_text = (
        " ".join(generate_random_text(300_000)) + "\n\nReleased under the MIT License."
    )
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, long_text), (1, long_text)]
    scanned = records(
        scan_licenses(
            with_conflicting_columns(documents(spark, rows), "license", "licenses")
        )
    )
    assert Counter(
        (row["license"], row["dice"], len(row["licenses"])) for row in scanned
    ) == {
        (None, None, 0): len(EDGE_CASE_TEXTS),
        ("MIT", 1.0, 1): 2,
    }
    assert scan_licenses(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows[-1:]), templates=[]), "licenses"
    ) == [([],)]
