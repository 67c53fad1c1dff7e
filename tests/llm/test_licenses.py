import re

import pytest

from countywise.llm.license_notices import NOTICES
from countywise.llm.licenses import (
    MIN_SIMILARITY,
    Catalogue,
    document_licenses,
    scan_licenses,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, read_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@pytest.fixture(scope="module")
def findings():
    catalogue = Catalogue(MIN_SIMILARITY, NOTICES)
    return lambda text: catalogue.findings(re.findall("[a-z0-9]+", text.lower()), 0)


def test_each_notice_matches_its_own_license(findings):
    for license_id, notice in NOTICES:
        (finding,) = findings(f"{generate_text(1, 5)} {notice} {generate_text(2, 5)}")
        assert (finding.license, finding.first_word, finding.similarity) == (
            license_id,
            5,
            1,
        ), notice


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 4.",
        "Licensed under the GNU Library General Public License, version 2.",
        "This is not released under the MIT License.",
        "Licensed under CC BY-NC 2.5.",
        "Her driving license was released under the door.",
        "Some rights reserved.",
    ],
)
def test_rejects_best_match_with_significant_difference(findings, text):
    assert findings(text) == []


def test_reports_minor_differences(findings):
    (finding,) = findings(
        "Licensed under the terms of the GNU General Public License 3."
    )
    assert (finding.license, finding.missing) == ("GPL-3.0", ["version"])
    assert sorted(finding.added) == ["of", "terms", "the"] and finding.saved_bytes > 10


def test_detects_notices_anywhere_in_document(spark):
    cases = [
        *[(text, []) for text in EDGE_CASE_TEXTS],
        (
            f"{generate_text(1, 50_000)} RELEASED UNDER\n * THE MIT LICENSE",
            [("MIT", 50_000)],
        ),
        (
            "All rights reserved. Licensed under CC BY-NC-SA 4.0",
            [(ALL_RIGHTS_RESERVED, 0), ("CC-BY-NC-SA-4.0", 3)],
        ),
        (
            "All rights reserved. " * 100,
            [(ALL_RIGHTS_RESERVED, 3 * n) for n in range(100)],
        ),
        ("Released under the", []),
        ("MIT License", []),
    ]
    rows = [*enumerate(cases), (7, cases[7]), (None, cases[7])]
    docs = create_documents_df(spark, [(doc_id, text) for doc_id, (text, _) in rows])
    actual = [
        (row.doc_id, [finding[:2] for finding in row.findings])
        for row in scan_licenses(docs).collect()
    ]
    assert_same_rows(actual, [(doc_id, expected) for doc_id, (_, expected) in rows])
    assert scan_licenses(docs.limit(0)).count() == 0


def test_sample_licenses_match_substring_search(spark, corpus_dir):
    phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "general public license version 3",
        ALL_RIGHTS_RESERVED: "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        normalized = " ".join(re.findall(r"\w+", (row["text"] or "").lower()))
        expected.append(
            (
                row["doc_id"],
                [
                    license_id
                    for license_id, phrase in phrases.items()
                    if phrase in normalized
                ],
            )
        )
    assert_same_rows(
        document_licenses(spark, corpus_dir).select("doc_id", "licenses"), expected
    )
