"""Tests for shuffle and write volume when only tiny tables are broadcast. All records are synthetic."""

import csv
import re
import uuid
from contextlib import contextmanager
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from branchtally.catalog import QUERIES
from branchtally.operators.dedup import deduplicate_rows
from branchtally.operators.lookup import lookup_distinct
from branchtally.operators.sizes import bounded_tasks, shuffle_width
from branchtally.plans.customer_history import CustomerStore
from branchtally.plans.incremental import (
    BatchSummary,
    FactStore,
    batches_by_arrival_year,
)
from branchtally.plans.warehouse import Warehouse
from branchtally.schemas import SOURCE_SCHEMAS
from branchtally.sources.scratch import Scratch
from branchtally.sources.versioned import VersionedTable
from branchtally.statements import build_statement
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    run_sql,
    collect_tuples,
    write_source,
)

SALES, CUSTOMERS, YEARS = 12_000, 300, 4


def make_sale_row(line_no: int) -> tuple:
    """Build a raw sales row. Every hundredth row duplicates the previous one but arrives a year earlier."""
    sale_no, arrival_no = (
        (line_no - 1, line_no - 2) if line_no % 100 == 99 else (line_no, line_no)
    )
    sale_date = f"{sale_no % 28 + 1}/3/{2021 + sale_no % YEARS}"
    values = (
        sale_no % CUSTOMERS,
        sale_date,
        "cdt",
        str(sale_no % 7 + sale_no % YEARS),
        str(sale_no),
        f"0.{sale_no % 8}",
        1,
    )
    return line_no, *values, datetime(2021 + arrival_no % YEARS, 4, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("volume")
    tables = {
        "raw_sales": [make_sale_row(line_no) for line_no in range(SALES)],
        "legacy_sales": [
            make_sale_row(line_no) for line_no in range(SALES - 20, SALES + 100)
        ],
        "raw_customers": [
            (key, key, f"Cliente {key}", "joven", "1", key % 2)
            for key in range(CUSTOMERS)
        ],
        "raw_cities": [
            (0, 0, "Cali", "Valle", "Sur"),
            (1, 1, "Tunja", "Boyacá", "Centro"),
        ],
        "raw_branches": [(1, 1, "Norte", 1, "Ana")],
        "customer_updates": [
            (key, datetime(2025, 1, 1), key, "Otro", "pyme", "0", 1) for key in range(6)
        ],
    }
    for name in (*tables, "legacy_customers", "sales_files", "saved_filters"):
        write_source(source_dir, name, tables.get(name, []))
    return str(source_dir)


@pytest.fixture(autouse=True)
def small_broadcasts(settings):
    """Lower the broadcast threshold so that cities and branches are broadcast, but customers are not."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "3500"}):
        yield


@contextmanager
def counted(spark):
    """Collect metrics for the Spark stages run inside the block. The yielded object is populated on exit.

    ``read``, ``shuffled`` and ``wrote`` are row counts. ``most_tasks`` is the highest task count of any stage that
    reads shuffle data. ``shuffled_bytes`` and ``memory`` (peak execution memory summed over all tasks) are in bytes.
    """
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    metrics = SimpleNamespace()

    def run_marker_stage() -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(group_id)[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    yield metrics
    stage_ids = filter(
        tracker.getStageInfo, range(start_stage_id + 1, run_marker_stage())
    )
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.wrote = sum(stage.outputRecords() for stage in stages)
    metrics.most_tasks = max(
        (stage.numTasks() for stage in stages if stage.shuffleReadRecords()), default=0
    )
    metrics.memory = sum(stage.peakExecutionMemory() for stage in stages)


def test_restatement_reshuffles_only_sales_of_updated_customers(spark, data_dir):
    with counted(spark) as metrics:
        restated_df = QUERIES["fact_restatement"](spark, data_dir)
    assert_same_table(
        restated_df, run_sql(build_statement("fact_restatement"), data_dir)
    )
    assert 0.9 * SALES < metrics.shuffled < 1.5 * SALES


def test_restatement_reuses_dimensions_and_sample_from_load(
    spark, data_dir, tmp_path, stored_plans
):
    warehouse = Warehouse.open(spark, data_dir)
    store = FactStore(warehouse, str(tmp_path))
    store.load({"all": warehouse.raw("raw_sales")})
    updates_df = (
        spark.range(CUSTOMERS)
        .filter("id % 10 = 0")
        .selectExpr("id AS update_no", "id", "0L AS ciudad")
    )
    column_exprs = (
        "TIMESTAMP_NTZ'2025-01-01' AS changed_at",
        "sha2(string(id), 512) AS nombre",
        "'pyme' AS segmento",
    )
    stored_plans.clear()
    with counted(spark) as metrics:
        restated_df = store.restate(
            updates_df.selectExpr("*", *column_exprs, "'0' AS cliente_estrategico")
        )
    assert not any(re.search("raw_(customers|cities)", plan) for plan in stored_plans)
    assert metrics.read < 2.75 * SALES
    assert restated_df.count() == SALES // 10


def test_upsert_reads_stored_customers_once(spark, data_dir, tmp_path, settings):
    warehouse = Warehouse.open(spark, data_dir)
    store = CustomerStore(spark, str(tmp_path), buckets=1)
    store.start_from(warehouse.customers)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), counted(
        spark
    ) as metrics:
        store.upsert(warehouse.raw("customer_updates"))
    assert metrics.read < 1.5 * CUSTOMERS
    assert_same_table(
        store.changes(), run_sql(build_statement("customer_upsert"), data_dir)
    )


@pytest.mark.parametrize("flood", ["7", "NULL", "id % 900"])
def test_lookup_distinct_matches_deduplicate_then_join(spark, flood):
    df = spark.range(30_000).selectExpr(
        "id AS line", f"IF(id % 3 = 0, {flood}, id % 900) AS key", "id % 7 AS cell"
    )
    dimension_df = spark.range(800).selectExpr(
        "nullif(id, 0) AS key", "id + 1 AS value"
    )
    expected_df = deduplicate_rows(df, "line").join(dimension_df, "key", "left")
    assert_same_rows(
        collect_tuples(lookup_distinct(df, dimension_df, "key", "line")),
        collect_tuples(expected_df),
    )


def test_string_values_round_trip_through_shuffle(spark):
    values = [
        None,
        "",
        " ñ\n",
        "\x1f",
        "\x1b",
        "\x1bs",
        "\x1be",
        "\x1bes",
        "\x1b\x1f",
        "a\x1f",
        "\x1fa",
        "a",
    ]
    records = [
        (line_no, 1, *texts)
        for line_no, texts in enumerate(2 * list(product(values, repeat=3)))
    ]
    df = create_df(
        spark, records, "line long, key long, first string, `no.` string, last string"
    )
    joined_df = lookup_distinct(
        df, spark.range(800).selectExpr("id AS key", "id + 1 AS value"), "key", "line"
    )
    assert_same_rows(
        collect_tuples(joined_df),
        [(*rest, line_no, 2) for line_no, *rest in records[: len(values) ** 3]],
    )


def test_packed_short_strings_shuffle_fewer_bytes_than_separate_columns(spark):
    column_exprs = [
        f"string(pmod(hash(id, {i}), {10**i})) AS cell_{i}" for i in range(1, 6)
    ]
    df = spark.range(50_000).selectExpr("id AS line", "id % 900 AS key", *column_exprs)
    with counted(spark) as baseline:
        df.repartition("key").toArrow()
    with counted(spark) as metrics:
        lookup_distinct(
            df,
            spark.range(800).selectExpr("id AS key", "id + 1 AS value"),
            "key",
            "line",
        ).toArrow()
    assert metrics.shuffled_bytes < 0.9 * baseline.shuffled_bytes


def test_overlapping_bounded_tasks_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first = bounded_tasks(spark, 2**30)
    second = bounded_tasks(spark, 2**33)
    first.__enter__()
    assert shuffle_width(spark.range(1)) == 128
    with second:
        first.__exit__(None, None, None)
        assert shuffle_width(spark.range(1)) == 1024
    assert spark.conf.getAll == original_conf


def test_small_feeds_do_not_each_trigger_full_rewrite(spark, data_dir):
    with counted(spark) as metrics:
        fact_df = QUERIES["mended_warehouse_load"](spark, data_dir)
    assert fact_df.count() == (SALES + 100) * 99 // 100
    assert metrics.shuffled < 2 * SALES and SALES < metrics.wrote < 3.5 * SALES


def test_streaming_top_sales_shuffles_once_and_scales_partitions_with_batch_size(
    spark, data_dir, settings, monkeypatch
):
    monkeypatch.setattr("branchtally.operators.sizes._TASK_BYTES", 16 * 1024)
    with settings(
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ), counted(spark) as metrics:
        top_sales_df = QUERIES["stream_top_sales"](spark, data_dir)
    assert_same_table(
        top_sales_df, run_sql(build_statement("stream_top_sales"), data_dir)
    )
    assert (
        0.9 * SALES < metrics.shuffled < 1.5 * SALES
        and metrics.most_tasks > 2 * shuffle_width(top_sales_df)
    )


def test_backlog_load_commits_every_batch_and_rewrites_stored_sales_once(
    spark, data_dir, tmp_path
):
    with counted(spark) as metrics:
        QUERIES["incremental_fact_load"](spark, data_dir, str(tmp_path))
    store = FactStore(Warehouse.open(spark, data_dir), str(tmp_path))
    assert_same_table(
        store.fact.read().drop("digest"),
        run_sql(build_statement("enriched_fact"), data_dir),
    )
    assert len(store.loaded_batches()) == YEARS
    assert metrics.shuffled < 2.5 * SALES and SALES < metrics.wrote < 3.5 * SALES


def test_merge_prunes_to_overlapping_year_and_reads_it_once(spark, data_dir, tmp_path):
    warehouse = Warehouse.open(spark, data_dir)
    store = FactStore(warehouse, str(tmp_path))
    raw_sales = warehouse.raw("raw_sales")
    initial_batches = {
        "most": raw_sales.filter("line_no NOT IN (5, 98)"),
        "next": raw_sales.filter("line_no = 5"),
    }
    store.load(initial_batches, refresh=False)
    with counted(spark) as metrics:
        store.load(
            {
                "late": create_df(
                    spark,
                    [make_sale_row(98)],
                    SOURCE_SCHEMAS["raw_sales"].simpleString(),
                )
            },
            refresh=False,
        )
    assert metrics.read < 2 * SALES / YEARS
    assert_same_table(store.read(), run_sql(build_statement("enriched_fact"), data_dir))


def test_first_batch_defers_computing_measures_until_refresh(
    spark, data_dir, tmp_path, stored_plans
):
    warehouse = Warehouse.open(spark, data_dir)
    store = FactStore(warehouse, str(tmp_path))
    store.load({"all": warehouse.raw("raw_sales")}, refresh=False)
    assert not any("_product_rate" in plan for plan in stored_plans)
    store.refresh()
    assert_same_table(
        store.fact.read().drop("digest"),
        run_sql(build_statement("enriched_fact"), data_dir),
    )


@pytest.mark.parametrize(
    ("batch", "passes"), [("line_no % 4 = 0", 3), ("line_no % 200 = 0", 2)]
)
def test_batch_merge_preparation_scans_backlog_once(
    spark, data_dir, tmp_path, batch, passes
):
    """The merge itself scans a small batch once. A large batch needs one more scan if its customer keys are skewed."""
    warehouse = Warehouse.open(spark, data_dir)
    store = FactStore(warehouse, str(tmp_path))
    with counted(spark) as metrics:
        store.load({"batch": warehouse.raw("raw_sales").filter(batch)}, refresh=False)
    assert metrics.read < (passes + 0.5) * SALES


@pytest.mark.parametrize(("size", "hot"), [(0, "7L"), (30_000, "7L"), (30_000, "NULL")])
def test_batch_summary_preserves_fingerprint_format_and_samples_hot_keys(
    spark, size, hot
):
    duplicated_df = spark.range(size).selectExpr("id div 2 AS line_no")
    batch_df = duplicated_df.selectExpr(
        "*", f"IF(line_no % 3 = 0, {hot}, line_no) AS id_cliente"
    )
    count, hash_sum = batch_df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38)))"
    ).first()
    with Scratch() as scratch:
        summary = BatchSummary.of(batch_df.repartition(3), scratch)
        sample_size, hot_key_count = summary.buyers.selectExpr(
            "count(*)", f"count_if(id_cliente <=> {hot})"
        ).first()
    assert (summary.size, summary.fingerprint) == (size, f"{count}:{hash_sum}")
    assert (
        size / 400 <= sample_size <= size / 50
        and sample_size / 5 <= hot_key_count <= sample_size / 2
    )


def test_commit_to_few_partitions_skips_sort(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition="id % 4")
    original_conf = spark.conf.getAll
    with counted(spark) as metrics:
        table.commit(spark.range(1000), "numbers")
    assert metrics.memory == 0 and spark.conf.getAll == original_conf
    assert sorted(collect_tuples(table.read([1]))) == [
        (row_id,) for row_id in range(1, 1000, 4)
    ]


def test_load_interrupted_before_refresh_is_readable_and_resumable(
    spark, data_dir, tmp_path
):
    warehouse = Warehouse.open(spark, data_dir)
    expected = run_sql(build_statement("enriched_fact"), data_dir)
    raw_sales = warehouse.raw("raw_sales")
    batches = {
        "with copies": batches_by_arrival_year(raw_sales)["2022"],
        "all": raw_sales,
    }
    store = FactStore(warehouse, str(tmp_path))
    store.load(batches, refresh=False)
    assert_same_table(store.read(), expected)
    assert store.fact.superseded() == []

    resumed_store = FactStore(warehouse, str(tmp_path))
    resumed_store.load(batches)
    assert_same_table(resumed_store.fact.read().drop("digest"), expected)
    assert len(resumed_store.fact.superseded()) == len(batches)


def test_profile_task_count_scales_with_source_size(
    spark, data_dir, settings, monkeypatch, stored_plans
):
    monkeypatch.setattr("branchtally.operators.sizes._TASK_BYTES", 4 * 1024)
    with settings(
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ), counted(spark) as metrics:
        profile_df = QUERIES["source_profile"](spark, data_dir)
        assert_same_table(
            profile_df, run_sql(build_statement("source_profile"), data_dir)
        )
    assert metrics.most_tasks > 2 * shuffle_width(profile_df)
    assert not re.search("EvalPython|Cartesian|NestedLoop", stored_plans[0])


def test_rejected_sales_does_not_reshuffle_valid_records(spark, data_dir):
    with counted(spark) as metrics:
        rejected_df = QUERIES["rejected_sales"](spark, data_dir)
    assert_same_table(rejected_df, run_sql(build_statement("rejected_sales"), data_dir))
    assert 0.9 * SALES < metrics.shuffled < 1.5 * SALES
