"""Test substring deduplication by window doubling against a brute-force reference that stores every window."""

import random

import pytest

from branchtally.llm.queries import substring_dedup
from branchtally.llm.substring_dedup import repeat_profile, repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    run_reference_statement,
    split_words,
)
from tests.support import assert_same_rows, assert_same_table, collect_tuples


def compute_expected_deduped_rows(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id, text] = sorted(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]
    return [(row[0], *results[row]) for row in rows]


@pytest.mark.parametrize(
    ("window", "first_length", "block_bytes"),
    [(20, 5, 2000), (7, 1, 1 << 20), (1, 5, 1 << 20)],
)
def test_spans_match_reference_implementation(spark, window, first_length, block_bytes):
    rng = random.Random(window)
    passage = split_words(generate_prose("passage", 60))
    rows = [
        (doc_id, " ".join(rng.choices("ab", [5, 1], k=doc_id))) for doc_id in range(70)
    ]
    rows += [
        (
            100 + size,
            f"{generate_prose(size, 9)} {' '.join(passage[:size])}\n{generate_prose(99 + size, 3)}",
        )
        for size in range(60)
    ]
    rows += [
        (200, " ".join(passage[:10])),
        (201, " ".join(passage[10:20])),
        (9999, generate_prose("long", 70_000)[-900:]),
    ]
    rows += [row for row in EDGE_CASE_ROWS if window > 1 or row[0] != 9007]
    actual = [
        (
            doc_id,
            [index for start, end in spans for index in range(start, end)],
            split_words(text),
        )
        for doc_id, spans, text in repeated_spans(
            create_documents_df(spark, rows), window, first_length, block_bytes
        ).collect()
    ]
    assert_same_rows(actual, compute_expected_deduped_rows(rows, window))


def test_preserves_remaining_whitespace_and_null_text(spark):
    rows = [(1, "a b c"), (2, " x\n\ny\ta b  c z\n"), (3, None), (None, "a b c")]
    expected = [(1, "a b c"), (2, " x\n\ny\tz\n"), (3, None), (None, "")]
    assert_same_rows(
        collect_tuples(
            repeated_spans(create_documents_df(spark, rows), window=3).drop("spans")
        ),
        expected,
    )


def test_doubling_ends_early_when_nothing_repeats(spark):
    rows = [(seed, generate_prose(seed, 50)) for seed in range(5)]
    assert sorted(collect_tuples(repeated_spans(create_documents_df(spark, rows)))) == [
        (doc_id, [], text) for doc_id, text in rows
    ]


def test_doubling_continues_until_no_window_repeats(spark):
    rows = [
        (seed, f"{generate_prose(seed, 30)} {generate_prose('passage', 50)}")
        for seed in range(2)
    ]
    assert repeat_profile(create_documents_df(spark, rows), first_length=10) == {
        10: 2 * 41,
        20: 2 * 31,
        40: 2 * 11,
        80: 0,
    }


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        substring_dedup(spark, medium_dir),
        run_reference_statement("substring_dedup", medium_dir),
    )
