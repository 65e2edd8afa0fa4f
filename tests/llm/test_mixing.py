"""Tests for source mixing: target sizes against a reference allocation, and per-document copy counts."""

from collections import Counter

import pytest
from pytest import approx

from branchtally.llm.mixing import Mix, mix_counts, mix_sources, named_weights
from branchtally.llm.queries import STANDARD_MIX, source_mixing
from tests.llm.corpora import EDGE_CASE_ROWS, split_words
from tests.support import create_df

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_query_meets_source_targets(spark, medium_dir):
    mixed = source_mixing(spark, medium_dir).toArrow().to_pandas()
    source_stats = mixed.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (source_stats["size"] == source_stats.source_size).all() and (
        mixed.taken <= 2 * mixed["size"]
    ).all()
    assert source_stats.target.to_dict() == approx(
        compute_expected_targets(source_stats["size"].to_dict())
    )
    assert source_stats.taken.to_dict() == approx(
        source_stats.target.to_dict(), rel=0.05
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_computes_targets_and_copy_counts_for_edge_case_sources(
    spark, settings, broadcast_bytes
):
    sources = ["hot"] * 4 + ["Z", "é", "\uffff", "🌿", "", None]
    rows = [
        (doc_id, "word " * (doc_id % 23), sources[doc_id % 10])
        for doc_id in range(1500)
    ]
    rows += [
        (doc_id, text and text[:300], "odd") for doc_id, text in EDGE_CASE_ROWS
    ] + [(2000, None, "wordless")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        counts = mix_counts(create_df(spark, rows, SCHEMA), STANDARD_MIX).collect()
        sampled = mix_sources(
            create_df(spark, rows[::-1], SCHEMA).repartition(5), STANDARD_MIX
        ).collect()

    assert len(counts) == len(rows)
    assert {row.source: row.target for row in counts} == approx(
        compute_expected_targets(sizes)
    )
    assert all(abs(row.copies - row.rate) < 1 for row in counts)
    assert Counter(row.doc_id for row in sampled) == Counter(
        row.doc_id for row in counts for _ in range(row.copies)
    )


def test_extra_copy_probability_equals_fractional_part_of_sampling_rate(spark):
    rows = [(doc_id, "word", "ab"[doc_id % 2]) for doc_id in range(20_000)]
    counts_df = mix_counts(
        create_df(spark, rows, SCHEMA),
        Mix(named_weights({"a": 1}), volume=1.15, draws=1),
    )
    actual = {
        (source, copies): count
        for source, copies, count in counts_df.groupBy("source", "copies")
        .count()
        .collect()
    }
    assert actual == approx({("a", 2): 7000, ("a", 3): 3000, ("b", 0): 10_000}, abs=150)
