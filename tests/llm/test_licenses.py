"""Tests for license detection in headers and notices. All copyright holders are fictional."""

import textwrap

import pyarrow.parquet as pq

from branchtally.llm.license_rules import PUBLIC_LICENSES
from branchtally.llm.licenses import scan_licenses
from branchtally.llm.queries import license_scan
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def build_license_header(*parts: str, mark: str = " * ") -> str:
    """Build a line-wrapped comment, expanding known sentence names and treating other parts as literal text."""
    sentences = [PUBLIC_LICENSES.sentences.get(part, [part])[-1] for part in parts]
    return "\n".join(
        textwrap.fill(text, 70, initial_indent=mark, subsequent_indent=mark)
        for text in sentences
    )


BSD = "bsd-grant", "1.", "bsd-source", "2.", "bsd-binary"
ENDORSEMENT = PUBLIC_LICENSES.sentences["bsd-endorsement"][0].replace(
    "the copyright holder", "Example Works"
)
CASES = [
    (
        f"Copyright (c) 2020 Example Works\n{build_license_header('mit-grant', 'mit-condition', mark='# ')}",
        ["MIT"],
        "permissive",
    ),
    (build_license_header("mit-condition", "mit-grant"), [], None),
    (
        build_license_header("mit-grant", "One.", "Two.", "mit-condition"),
        ["MIT"],
        "permissive",
    ),
    (
        build_license_header("mit-grant", "One.", "Two.", "Three.", "mit-condition"),
        [],
        None,
    ),
    (build_license_header(*BSD, "bsd-warranty"), ["BSD-2-Clause"], "permissive"),
    (
        build_license_header(*BSD, ENDORSEMENT, "bsd-warranty"),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        build_license_header("rights-reserved", "isc-grant"),
        ["All-Rights-Reserved", "ISC"],
        "permissive",
    ),
    (
        "© 2024 Example Works, all rights reserved",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\r\nint main() {}",
        ["GPL-2.0"],
        "copyleft",
    ),
    (
        "menu\nRELEASED UNDER THE MIT LICENCE. Licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        f"{generate_prose('long', 70_000)}\nThis work is licensed under the GNU GPL v3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "This work is not licensed under the MIT License. We discussed the Apache License, Version 2.0.",
        [],
        None,
    ),
]


def test_detects_expected_licenses_and_categories(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    actual = scan_licenses(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    ).collect()
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)] + [
        (doc_id, [], None) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, row.licenses, row.category) for row in actual], expected
    )
    assert next(row.sentences for row in actual if row.doc_id == 1) == [
        "mit-condition",
        "mit-grant",
    ]


def test_rule_sentences_match_only_their_own_license(spark):
    rows = [
        (doc_id, build_license_header(*rule.sentences))
        for doc_id, rule in enumerate(PUBLIC_LICENSES.rules)
    ]
    actual = sorted(
        collect_tuples(
            scan_licenses(create_documents_df(spark, rows)).select("doc_id", "licenses")
        )
    )
    assert actual == [
        (doc_id, [rule.license]) for doc_id, rule in enumerate(PUBLIC_LICENSES.rules)
    ]


def test_query_matches_substring_search_and_avoids_shuffle(spark, medium_dir):
    notices = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: ",".join(
            name for text, name in notices.items() if text in row["text"]
        )
        for row in rows
    }
    actual_df = license_scan(spark, medium_dir)
    assert dict(actual_df.select("doc_id", "licenses").collect()) == expected
    assert "Exchange" not in get_physical_plan(actual_df)
