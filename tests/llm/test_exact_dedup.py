"""Tests comparing tree-merge exact deduplication with grouping directly by text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from branchtally.llm.exact_dedup import ExactMatch, exact_duplicates, merge_runs
from branchtally.llm.queries import exact_dedup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    run_reference_statement,
    split_words,
    write_documents,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    collect_tuples,
)

ROWS = [
    *[(i, f"{'ab'[i % 2]}{' ' * (i % 3)}{i % 7}") for i in range(90)],
    (None, "a  0"),
    *EDGE_CASE_ROWS,
]


def compute_expected_groups() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(text))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    ]


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_documents(tmp_path, ROWS)):
        assert_same_table(
            exact_dedup(spark, data_dir),
            run_reference_statement("exact_dedup", data_dir),
        )


@pytest.mark.parametrize(
    ("match", "fan_in"),
    [
        (ExactMatch(), 2),
        (ExactMatch(digest=lambda text: F.length(text) % 2), 3),
        (ExactMatch(digest=lambda _: F.lit(0), witness=lambda text: text), 16),
    ],
    ids=["deep tree", "colliding digests", "texts as witness"],
)
def test_groups_are_independent_of_fan_in_and_digest(spark, match, fan_in):
    actual_df = exact_duplicates(
        create_documents_df(spark, ROWS, partitions=11), match, fan_in
    )
    assert_same_rows(
        collect_tuples(actual_df.drop("witness")), compute_expected_groups()
    )


def test_each_merge_level_uses_parallel_sort_aggregate(spark):
    columns = (
        "id % 9 AS run",
        "id % 5 AS text_key",
        "id AS doc_id",
        "id AS entry",
        "1 AS length",
    )
    plan = get_physical_plan(merge_runs(spark.range(99).selectExpr(*columns), 3))
    assert plan.count("Arguments: hashpartitioning") == 2
    assert (
        "SortAggregate" in plan
        and "HashAggregate" not in plan
        and "SinglePartition" not in plan
    )
