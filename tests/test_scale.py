"""Cluster readiness tests: physical plans, consistent results on large-data code paths, and shared scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from branchtally.catalog import QUERIES
from branchtally.plans.warehouse import Warehouse
from branchtally.reports.baskets import product_cross_holding
from branchtally.reports.selection import filter_visible_customers
from branchtally.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    temporary_results,
)
from branchtally.statements import build_statement
from tests.support import assert_same_table, get_physical_plan, run_sql

# Disable automatic broadcast joins and shrink input partitions so that every table is treated as large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "8192",
}


@pytest.mark.parametrize(
    "name",
    [
        "enriched_fact",
        "rejected_sales",
        "product_ranking",
        "filter_options",
        "branch_rank_by_quarter",
        "region_flows",
        "dashboard_filter",
        "tiers_within_product",
    ],
)
def test_results_match_reference_sql_with_large_data_conf(
    spark, settings, odd_dir, name
):
    with settings(LARGE_DATA_CONF):
        assert_same_table(
            QUERIES[name](spark, odd_dir), run_sql(build_statement(name), odd_dir)
        )


def test_chunking_wide_baskets_preserves_product_pairs(spark, odd_dir):
    warehouse = Warehouse.open(spark, odd_dir)
    pairs = product_cross_holding(
        warehouse.sales,
        filter_visible_customers(warehouse.located_customers),
        chunk_size=3,
    )
    assert_same_table(pairs, run_sql(build_statement("product_cross_holding"), odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "star_join",
        "dashboard_filter",
        "csv_ingest",
        "source_profile",
        "profit_by_segment_at_sale",
        "forecast_backtest",
    ],
)
def test_plans_have_no_python_udfs_or_keyless_joins(spark, small_dir, name):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )


def test_each_sales_column_is_repaired_and_parsed_once(spark, small_dir):
    plan = get_physical_plan(QUERIES["clean_sales"](spark, small_dir))
    assert plan.count("aggregate(sequence(") == 5
    assert plan.count("regexp_replace(fecha") == 1
    assert plan.count("Arguments: hashpartitioning") == 1 and "partial_min" in plan


def test_reports_prune_unused_columns(spark, small_dir):
    scans = " ".join(
        re.findall(
            "ReadSchema: .*", get_physical_plan(QUERIES["kpi_cards"](spark, small_dir))
        )
    )
    assert not re.search("nombre|departamento|received_at|gerente", scans)


@pytest.mark.parametrize(
    "name", ["clean_customers", "top_customers", "approx_frequent_customers"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )


def test_top_sales_avoids_global_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["top_sales"](spark, small_dir)
    )


def test_ingested_files_are_parsed_once(spark, small_dir, stored_plans):
    for name in ("csv_ingest", "stream_file_load"):
        stored_plans.clear()
        final_plan = get_physical_plan(QUERIES[name](spark, small_dir))
        assert (
            len(re.findall(r"decode\(csv_bytes", "".join([*stored_plans, final_plan])))
            == 1
        )


def test_stale_sales_detection_runs_once(spark, small_dir, stored_plans):
    final_plan = get_physical_plan(QUERIES["fact_restatement"](spark, small_dir))
    assert (
        sum("<=> new#" in plan for plan in stored_plans) == 1
        and "Join" not in final_plan
    )


def test_small_report_on_large_input_avoids_range_partitioning(
    spark, settings, small_dir, stored_plans
):
    with settings({"spark.sql.files.maxPartitionBytes": "65536"}):
        QUERIES["product_ranking"](spark, small_dir)
    assert len(stored_plans) == 1 and "rangepartitioning" not in stored_plans[0]


def test_page_does_not_materialize_sales_alongside_fact_table(spark, small_dir):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.glob("*-sales-*"))
    QUERIES["page_forecast"](spark, small_dir)
    assert set(checkpoint_dir.glob("*-sales-*")) == existing_paths


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_only_temporary_results_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    with temporary_results():
        materialize(spark.range(3), "short-lived")
    materialize(spark.range(3), "long-lived")
    assert not list(checkpoint_dir.glob("*-short-lived-*")) and list(
        checkpoint_dir.glob("*-long-lived-*")
    )


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(fake_spark, "anything")
