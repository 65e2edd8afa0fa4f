"""Tests for the generic DataFrame operators, against brute-force results and on skewed input."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchtally.operators.columns import normalize_names
from branchtally.operators.dedup import deduplicate_rows, keep_first
from branchtally.operators.lookup import lookup
from branchtally.operators.quantiles import exact_quantiles
from branchtally.operators.ranking import number_rows, with_position
from branchtally.operators.sampling import stratified_sample
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_normalizes_header_names():
    assert normalize_names([" ID ", "Ciudad", "id", "", "a.b"]) == [
        "id",
        "ciudad",
        "id_3",
        "column_4",
        "a.b",
    ]


def test_keep_first_returns_entire_first_row_per_key(spark):
    df = create_df(
        spark,
        [(3, 1, "b"), (2, 1, None), (5, None, "c"), (4, None, "d")],
        "line int, key int, text string",
    )
    assert_same_rows(
        collect_tuples(keep_first(df, ["key"], "line")), [(2, 1, None), (4, None, "d")]
    )


def test_deduplicate_rows_keeps_lowest_line_number(spark):
    df = create_df(spark, [(None, 3), (None, 2), ("a", 4)], "text string, line int")
    assert_same_rows(
        collect_tuples(deduplicate_rows(df, "line")), [(None, 2), ("a", 4)]
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_salts_hot_key_and_matches_plain_join(
    spark, settings, hot_key, match_nulls
):
    fact_df = spark.range(60_000).selectExpr(
        "id AS line_no", f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    dimension_df = spark.range(4000).selectExpr(
        "nullif(id, 0) AS key", "id + 1 AS value"
    )
    join_condition = (
        fact_df.key.eqNullSafe(dimension_df.key)
        if match_nulls
        else fact_df.key == dimension_df.key
    )
    expected_df = fact_df.join(dimension_df, join_condition, "left")
    with settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(fact_df, dimension_df, "key", match_nulls=match_nulls)
        actual = (
            joined_df.select("line_no", "value", F.spark_partition_id().alias("task"))
            .toArrow()
            .to_pydict()
        )
    assert joined_df.columns == ["line_no", "key", "value"]
    assert sorted(zip(actual["line_no"], actual["value"])) == sorted(
        collect_tuples(expected_df.select("line_no", "value"))
    )
    assert max(Counter(actual["task"]).values()) < 60_000 / 5


def test_lookup_broadcasts_small_dimension_without_salting(spark):
    plan = get_physical_plan(
        lookup(
            spark.range(10**9).toDF("key"),
            spark.range(9).selectExpr("id AS key", "1 AS one"),
            "key",
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("slots", [8, 200_000])
def test_quantiles_are_exact(spark, slots):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(15, 2) for _ in range(1001)],
        "one band": [1e6 + rng.random() for _ in range(600)],
        "mostly equal": [5.0] * 400 + [rng.uniform(4.99, 5.01) for _ in range(200)],
        "signed": [
            -0.0,
            0.0,
            -1e300,
            1e300,
            5e-324,
            -3.0,
            *[rng.gauss(0, 1e-9) for _ in range(90)],
        ],
        "four": [1.0, 2.0, 3.0, 4.0],
        "single": [-7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "highest": 1.0,
    }
    quantiles_df = exact_quantiles(
        create_df(spark, rows, "name string, x double"),
        "x",
        ["name"],
        probabilities,
        slots=slots,
    )
    assert {name: stats for name, *stats in quantiles_df.collect()} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))],
            rel=1e-14,
            abs=0,
        )
        for name, values in groups.items()
    }


def test_quantiles_are_null_for_all_null_input(spark):
    assert collect_tuples(
        exact_quantiles(create_df(spark, [(None,)], "x double"), "x")
    ) == [(0, None, None)]


def test_distributed_row_numbering_matches_local_sort(spark, settings):
    rng = random.Random(5)
    rows = [
        (rng.choice("aab"), rng.choice([0, 0, rng.randrange(99)]), key)
        for key in range(3000)
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            create_df(spark, rows, "kind string, x int, key int"),
            "n",
            [F.desc("x"), "key"],
            by=["kind"],
        )
    groups = [
        sorted(
            (row for row in rows if row[0] == kind), key=lambda row: (-row[1], row[2])
        )
        for kind in "ab"
    ]
    assert_same_rows(
        collect_tuples(numbered_df),
        [
            (*row, n, len(group))
            for group in groups
            for n, row in enumerate(group, start=1)
        ],
    )


def test_positions_match_between_small_and_large_input_plans(spark, settings):
    report_df = spark.range(500).selectExpr("id", "nullif(id % 7, 3) AS x")
    order_by = [F.desc_nulls_last("x"), "id"]
    windowed_df = with_position(report_df, "position", order_by)
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        distributed_df = with_position(report_df, "position", order_by)
    assert "row_number" not in get_physical_plan(distributed_df)
    assert distributed_df.dtypes == windowed_df.dtypes
    assert_same_rows(collect_tuples(distributed_df), collect_tuples(windowed_df))


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, settings):
    df = spark.range(9000).selectExpr(
        "id", "IF(id < 3, 'tiny', IF(id < 100, 'few', 'most')) AS kind"
    )
    hashed_rows = sorted(
        collect_tuples(df.selectExpr("xxhash64(11, id)", "id", "kind"))
    )
    expected = []
    for stratum, population, sample_size in [
        ("tiny", 3, 3),
        ("few", 97, 25),
        ("most", 8900, 1785),
    ]:
        expected += [
            (key, stratum, population / sample_size)
            for _, key, row_stratum in hashed_rows
            if row_stratum == stratum
        ][:sample_size]
    for n_partitions in ("3", "64"):
        with settings({"spark.sql.shuffle.partitions": n_partitions}):
            repartitioned_df = df.repartition(int(n_partitions))
            sample_df = stratified_sample(
                repartitioned_df, ["kind"], "id", lambda n: F.ceil(n / 5) + 5, seed=11
            )
            assert_same_rows(collect_tuples(sample_df), expected)
