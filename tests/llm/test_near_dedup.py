"""Tests comparing near-duplicate clustering with brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.llm import near_dedup, prefix_filter
from branchtally.llm.alignment import within_edit_distance
from branchtally.llm.components import connected_components
from branchtally.llm.order_minhash import OrderMinHash
from branchtally.sources.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def compute_expected_classes(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    tokenized = [split_words((text or "").lower()) for _, text in rows]
    shingles = [
        [" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]
        for words in tokenized
    ]
    multisets, roots = [*map(Counter, shingles)], list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        min_len, max_len = sorted((len(shingles[left]), len(shingles[right])))
        is_candidate = (
            5 * min_len >= 4 * max_len
            and 5 * (multisets[left] & multisets[right]).total() >= 4 * max_len
        )
        if (
            is_candidate
            and roots[left] != roots[right]
            and 5 * edit_distance(shingles[left], shingles[right]) <= max_len
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (rows[i][0], rows[root][0], roots.count(root), i == root)
        for i, root in enumerate(roots)
    ]


def build_corpus() -> list[tuple]:
    original = generate_prose("family", 120)
    passage = generate_prose("passage", 70)
    lines = generate_prose("order", 120).split("\n")
    revisions = [generate_prose("chain", 100)]
    for step in range(12):
        revisions.append(apply_random_edits(revisions[-1], step, 3))
    overlapping_texts = [f"{passage} {generate_prose(seed, 35)}" for seed in range(40)]
    texts = [
        *[original] * 30,
        *[apply_random_edits(original, seed, 1 + seed % 9) for seed in range(70)],
        *revisions,
        *overlapping_texts,
        *[apply_random_edits(text, 1, 2) for text in overlapping_texts[:6]],
        *["\n".join(lines), "\n".join(lines[5:] + lines[:5]), "  ".join(lines).upper()],
        *["ha " * 60, "ha " * 65, "ha " * 100, "two words", "Two  words", "two swords"],
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *[row for row in EDGE_CASE_ROWS if row[0] != 9005]]


@pytest.mark.parametrize("block_texts", [96, 8])
def test_clusters_match_brute_force_comparison(spark, block_texts):
    actual_df = near_dedup.near_duplicates(
        create_documents_df(spark, build_corpus()), block_texts=block_texts
    )
    assert_same_rows(
        collect_tuples(actual_df), compute_expected_classes(build_corpus())
    )


def test_oversized_bucket_preserves_edges_between_non_hub_nodes(spark):
    texts = [generate_prose(seed, 80) for seed in range(30)]
    texts += [apply_random_edits(text, 0, 1) for text in texts[1:11]]
    members_df = create_df(
        spark,
        [(0, node, 76) for node in range(40)],
        "cell long, node long, length long",
    )
    with Scratch() as scratch:
        nodes_df = create_df(spark, list(enumerate(texts)), "node long, text string")
        components_df = near_dedup._verify_candidates(
            members_df, nodes_df, OrderMinHash(), 3, scratch
        )
        assert sorted(collect_tuples(components_df)) == [
            (29 + node, node) for node in range(1, 11)
        ]


def test_prefix_filter_keeps_all_similar_pairs_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "BLOCK_SHINGLES", 5000)
    variants = [
        apply_random_edits(generate_prose("family", 100), seed, 6)
        for seed in range(100)
    ]
    texts = [
        *variants,
        *[
            apply_random_edits(text, 100 + seed, 1 + seed % 5)
            for seed, text in enumerate(variants)
        ],
    ]
    rows = [
        (node, node, len(split_words(text)) - 4, text)
        for node, text in enumerate(texts)
    ]
    with Scratch() as scratch:
        nodes_df = create_df(
            spark, rows, "node long, root long, length long, text string"
        )
        members = sorted(
            collect_tuples(
                prefix_filter.prefix_groups(nodes_df, OrderMinHash(), scratch).select(
                    "group", "node"
                )
            )
        )
    groups = [
        [node for _, node in group]
        for _, group in groupby(members, key=lambda member: member[0])
    ]
    candidate_pairs = {pair for group in groups for pair in combinations(group, 2)}

    multisets = [
        Counter(zip(*[split_words(text.lower())[offset:] for offset in range(5)]))
        for text in texts
    ]
    all_pairs = combinations(enumerate(multisets), 2)
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in all_pairs
        if 5 * (a & b).total() >= 4 * max(a.total(), b.total())
    }
    assert (
        len(similar_pairs) > 50
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 0.05 * 200 * 199 / 2
    )


def test_compares_very_long_texts_without_truncation():
    text = generate_prose("long", 60_000)
    minhash = OrderMinHash()
    shingles = minhash.shingles(
        pa.array(
            [
                text,
                apply_random_edits(text, 1, 200),
                f"{text[:300_000]} {generate_prose('other', 15_000)}",
            ]
        )
    )
    assert minhash.merge_classes(shingles, np.arange(3)).tolist() == [0, 0, 2]


def test_sketches_capture_order_and_repetition_and_are_batch_independent():
    minhash = OrderMinHash(shingle_words=1, sketches=600)
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(words),
        " ".join(reversed(words)),
        "a b " * 50,
        "a " * 50 + "b " * 50,
    ]
    buckets = minhash.buckets(minhash.shingles(pa.array(texts)))
    assert not (buckets[0] == buckets[1]).any()
    assert 0.2 < (buckets[2] == buckets[3]).mean() < 0.8
    assert (
        minhash.buckets(minhash.shingles(pa.array(texts[3:])))[0] == buckets[3]
    ).all()


def test_pairs_near_the_threshold_become_candidates():
    minhash = OrderMinHash()
    texts = [generate_prose(seed, 104) for seed in range(1000)]
    variants = [
        " ".join(
            "x" if i % 25 == 12 else word for i, word in enumerate(split_words(text))
        )
        for text in texts
    ]
    left, right = (
        minhash.buckets(minhash.shingles(pa.array(batch)))
        for batch in (texts, variants)
    )
    assert (left == right).any(axis=1).mean() >= 0.998


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2, st.integers(0, 70))
def test_banded_edit_distance_matches_full_matrix(left, right, suffix_length):
    left = left + [1] * suffix_length
    right = right + [1] * suffix_length
    distance = edit_distance(left, right)
    sequences = (np.array(left, np.int64), np.array(right, np.int64))
    assert within_edit_distance(*sequences, distance) and within_edit_distance(
        *sequences, distance + 3
    )
    assert distance == 0 or not within_edit_distance(*sequences, distance - 1)


def test_finds_connected_components_in_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *[(199, node) for node in range(100, 200)]]
    with Scratch() as scratch:
        root_by_node = dict(
            connected_components(
                create_df(spark, edges, "node long, root long"), scratch
            ).collect()
        )
    assert root_by_node == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys(range(101, 200), 100),
    }
