"""Tests for pairwise line alignment on known overlaps, and for deduplication invariants that hold for any corpus."""

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.llm.alignment import PatienceDiff
from branchtally.llm.line_dedup import find_duplicate_lines
from branchtally.llm.queries import line_dedup
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support import assert_same_rows

A, B, C, D, E, F, G, H = generate_prose("lines", 96).split("\n")
MENU = ["Home page", "About the team", "Contact us today", "Terms of service"]

# doc_id -> (input lines, indices of the lines expected to be deleted)
CASES = {
    1: ([A, B, "Yes.", C, D], []),
    2: ([E, f"  {B}\r", "Yes.", C, F], [1, 2, 3]),
    3: ([G, "Yes.", H, H], []),
    4: ([A, B, "Yes.", C, D], [0, 1, 2, 3, 4]),
    5: ([D, "Own line.", G], [0, 2]),
    6: ([generate_prose("six", 9), "", generate_prose("seven", 9)], []),
    7: (["Title", generate_prose("six", 9), "", generate_prose("seven", 9)], [1, 2, 3]),
    8: ([C, D, "Swapped.", A, B], [0, 1, 3, 4]),
    100: ([*MENU, generate_prose(100, 9)], []),
    **{
        doc_id: ([generate_prose(doc_id, 9), *MENU], [1, 2, 3, 4])
        for doc_id in range(101, 300)
    },
    9999: (["Quoted:", *generate_prose("long", 70_000).split("\n")[-2:]], [1, 2]),
}


@pytest.mark.parametrize("rare_holders", [32, 1])
def test_removes_duplicate_blocks_from_later_documents_only(spark, rare_holders):
    rows = [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in CASES.items()]
    actual = find_duplicate_lines(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS, (None, A)]),
        rare_holders=rare_holders,
    ).collect()
    expected = [
        (
            doc_id,
            deleted,
            "\n".join(line for i, line in enumerate(lines) if i not in deleted),
        )
        for doc_id, (lines, deleted) in CASES.items()
    ]
    assert_same_rows(
        [*map(tuple, actual)],
        [
            *expected,
            *[(doc_id, [], text) for doc_id, text in EDGE_CASE_ROWS],
            (None, [0], ""),
        ],
    )


def test_rare_lines_also_match_against_latest_revision(spark):
    block = ["Thirty characters in this line", "and thirty more in this other."]
    rows = [
        (1, block[0]),
        (2, block[1]),
        (3, "\n".join([A, *block])),
        (4, "\n".join([B, *block])),
    ]
    actual = {
        row.doc_id: row.deleted_lines
        for row in find_duplicate_lines(create_documents_df(spark, rows)).collect()
    }
    assert actual == {1: [], 2: [], 3: [], 4: [1, 2]}


def test_removes_block_of_lines_first_seen_separately_at_any_document_frequency(spark):
    cases = []
    for doc_freq in (2, 31, 32, 70):
        block = [f"{label}-of-{doc_freq}".ljust(30, "-") for label in ("top", "bottom")]
        cases += [([line], []) for line in block]
        cases += [([generate_prose(doc_freq, 9), *block], []), (block[::-1], [])]
        cases += [
            ([generate_prose(f"{doc_freq} {i}", 9), *block], [1, 2])
            for i in range(1, doc_freq)
        ]
    actual_df = find_duplicate_lines(
        create_documents_df(
            spark,
            [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in enumerate(cases)],
        )
    )
    assert [row.deleted_lines for row in sorted(actual_df.collect())] == [
        deleted for _, deleted in cases
    ]


def test_removes_all_occurrences_regardless_of_document_length(spark):
    cases = []
    for n_unique in (0, 20):
        block = [f"{label}-of-{n_unique}".ljust(30, "-") for label in ("top", "bottom")]
        shared_line = generate_prose(n_unique, 12)
        unique_lines = [
            generate_prose(f"{n_unique} {i}", 9) for i in range(n_unique + 2)
        ]
        cases += [([block[0], shared_line, *unique_lines[2:], *block], [])]
        cases += [
            (
                [
                    *block,
                    unique_lines[0],
                    shared_line,
                    shared_line,
                    unique_lines[1],
                    *block,
                ],
                [0, 1, 3, 4, 6, 7],
            )
        ]
    actual_df = find_duplicate_lines(
        create_documents_df(
            spark,
            [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in enumerate(cases)],
        )
    )
    assert [row.deleted_lines for row in sorted(actual_df.collect())] == [
        deleted for _, deleted in cases
    ]


def test_deletions_match_brute_force_block_comparison(spark):
    rng = random.Random(0)
    rows = []
    expected = {}
    seen = set()
    line_pool = ["x" * length for length in (0, 1, 7, 12, 18, 24, 25, 26, 49, 50)]
    for doc_id in range(300):
        lines = rng.choices(line_pool, k=rng.randrange(25))
        lines.insert(rng.randint(0, len(lines)), str(doc_id))
        blocks = [
            (start, tuple(lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        duplicates = [
            (start, block)
            for start, block in blocks
            if block in seen and len("".join(block)) >= 50
        ]
        expected[doc_id] = sorted(
            {
                start + offset
                for start, block in duplicates
                for offset in range(len(block))
            }
        )
        seen.update(block for _, block in blocks)
        rows.append((doc_id, "\n".join(lines)))
    assert {
        row.doc_id: row.deleted_lines
        for row in find_duplicate_lines(create_documents_df(spark, rows)).collect()
    } == expected


def test_keeps_first_occurrences_and_removes_duplicates(spark, medium_dir):
    cleaned = {row.doc_id: row.text for row in line_dedup(spark, medium_dir).collect()}
    seen_lines, seen_texts, n_duplicates, n_remaining = set(), set(), 0, 0
    for row in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        texts = row["text"], cleaned[row["doc_id"]]
        before, after = (
            {line.strip() for line in text.split("\n")} - {""} for text in texts
        )
        assert before - seen_lines <= after <= before
        assert not (after and row["text"] in seen_texts and len(row["text"]) > 60)
        long_duplicates = {line for line in before & seen_lines if len(line) >= 50}
        n_duplicates = n_duplicates + len(long_duplicates)
        n_remaining = n_remaining + len(long_duplicates & after)
        seen_lines |= before
        seen_texts.add(row["text"])
    assert n_duplicates > 100 and n_remaining == 0


def test_removes_short_matches_unless_possibly_coincidental(spark):
    cases = {
        0: (["Share this page", generate_prose(0, 9), "Yes."], []),
        **{
            doc_id: (
                [
                    "Yes.",
                    generate_prose(doc_id, 9),
                    "Share this page",
                    "Share this page",
                ],
                [2, 3],
            )
            for doc_id in range(1, 33)
        },
        40: (["Good morning", "Hi"], []),
        41: ([" Good morning", "Hi"], [0, 1]),
        42: (["Good morning", A], []),
    }
    actual = find_duplicate_lines(
        create_documents_df(
            spark, [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in cases.items()]
        )
    ).collect()
    assert {row.doc_id: row.deleted_lines for row in actual} == {
        doc_id: deleted for doc_id, (_, deleted) in cases.items()
    }


def test_keeps_short_boilerplate_in_exactly_one_document(spark, medium_dir):
    def count_docs_per_line(texts):
        return Counter(
            line
            for text in texts
            for line in {line.strip() for line in text.split("\n")}
        )

    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    before = count_docs_per_line(row.text for row in docs.collect())
    after = count_docs_per_line(
        row.text for row in find_duplicate_lines(docs).collect()
    )
    boilerplate = [
        line for line, count in before.items() if count > 32 and len(line.split()) > 1
    ]
    assert {after[line] for line in boilerplate if len(line) < 50} == {1}


def test_patience_diff_anchors_on_unique_lines_and_preserves_order():
    assert PatienceDiff([1, 0, 2, 0, 3, 9]).common_blocks([8, 3, 1, 0, 2, 7]) == [
        (2, 0, 3)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 12), max_size=12)] * 2)
def test_common_blocks_match_in_order_and_form_lcs_for_unique_lines(query, reference):
    blocks = PatienceDiff(reference).common_blocks(query)
    query_end = 0
    reference_end = 0
    for query_start, reference_start, length in blocks:
        assert query_start >= query_end and reference_start >= reference_end
        query_end = query_start + length
        reference_end = reference_start + length
        assert query[query_start:query_end] == reference[reference_start:reference_end]
    query, reference = list(dict.fromkeys(query)), list(dict.fromkeys(reference))
    lcs_lengths: dict[int, int] = {}
    for pos in (reference.index(line) for line in query if line in reference):
        lcs_lengths[pos] = 1 + max(
            (length for end, length in lcs_lengths.items() if end < pos), default=0
        )
    assert sum(
        block.length for block in PatienceDiff(reference).common_blocks(query)
    ) == max(lcs_lengths.values(), default=0)
