"""Tests that incremental loads reach the same table state regardless of batching, replays or interruptions."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from branchtally.plans import queries
from branchtally.plans.customer_history import CustomerStore
from branchtally.plans.incremental import FactStore
from branchtally.plans.warehouse import Warehouse
from branchtally.sources import files
from branchtally.sources.versioned import VersionedTable
from branchtally.statements import build_statement
from tests import odd_sources
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    collect_tuples,
    write_source,
)


class SimulatedCrash(Exception):
    pass


def crash_before_commit(monkeypatch, label: str) -> None:
    """Simulate a single crash after a commit's data is written but before the commit is published."""
    original_publish_line = files.publish_line

    def crash_or_publish(spark, path, line):
        if json.loads(line)["label"].startswith(label):
            monkeypatch.undo()
            raise SimulatedCrash(path)
        original_publish_line(spark, path, line)

    monkeypatch.setattr(files, "publish_line", crash_or_publish)


def test_commit_is_atomic_and_overwrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), partition="id div 10")
    table.commit(spark.range(8, 12), "first/load")
    crash_before_commit(monkeypatch, "lost")
    with pytest.raises(SimulatedCrash):
        table.commit(spark.range(30), "lost")
    assert sorted(collect_tuples(table.read())) == [(8,), (9,), (10,), (11,)]

    table.commit(table.read([1]).selectExpr("id + 5 AS id"), "second")
    reopened = VersionedTable(spark, str(tmp_path), partition="id div 10")
    assert sorted(collect_tuples(reopened.read())) == [(8,), (9,), (15,), (16,)]
    assert reopened.labels() == ["first/load", "second"]
    replaced_path, uncommitted_path = reopened.superseded()
    assert sorted(collect_tuples(spark.read.parquet(replaced_path))) == [(10,), (11,)]
    assert spark.read.parquet(uncommitted_path).count() == 30


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.commit(spark.range(1), "first")
    with pytest.raises(FileExistsError):
        second_writer.commit(spark.range(2), "second")
    assert collect_tuples(VersionedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_load_matches_full_rebuild_after_each_batch_and_crash_recovery(
    spark, odd_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse.open(spark, odd_dir)
    store_dir = str(tmp_path / "store")
    tables = odd_sources.tables()
    for name, rows in tables.items():
        write_source(tmp_path, name, rows)
    batches = {}
    for name, low, high in [
        ("late lines", 6e11, 1e12),
        ("middle", 1e11, 7e11),
        ("early lines", 0, 1e11),
    ]:
        batches[name] = warehouse.raw("raw_sales").filter(
            f"line_no BETWEEN {low} AND {high}"
        )
        if name == "middle":
            crash_before_commit(monkeypatch, name)
            with pytest.raises(SimulatedCrash):
                FactStore(warehouse, store_dir).load(batches)
        store = FactStore(warehouse, store_dir)
        store.load(batches)
        write_source(
            tmp_path,
            "raw_sales",
            [sale for sale in tables["raw_sales"] if sale[0] >= low],
        )
        assert_same_table(
            store.read(), run_sql(build_statement("enriched_fact"), tmp_path)
        )

    paths_before = set(Path(store_dir).rglob("*"))
    store.load(batches)
    assert (
        store.loaded_batches() == list(batches)
        and set(Path(store_dir).rglob("*")) == paths_before
    )


def test_loads_late_arriving_sale_for_already_loaded_year(spark, tmp_path):
    tables = odd_sources.tables()
    received_at = tables.pop("raw_sales")[0][-1]
    for name, rows in tables.items():
        write_source(tmp_path, name, rows)
    for line_no in (1, 2):
        sale = line_no, 1, "3/1/2024", "cdt", str(line_no), "1", "1", 1, received_at
        write_source(tmp_path, "raw_sales", [sale], part=str(line_no))
        assert (
            queries.incremental_fact_load(
                spark, str(tmp_path), str(tmp_path / "store")
            ).count()
            == line_no
        )


@pytest.mark.parametrize("broadcast_bytes", ["32m", "-1"])
def test_deduplicates_across_empty_and_invalid_batches(
    spark, tmp_path, settings, broadcast_bytes
):
    """Synthetic sales cover a date first seen in the second batch, null fields, and duplicates in both line_no orders."""
    sparse_sale = (1, "3/1/2020", None, "5", None, None, None)
    complete_sale = (2, "4/1/2021", "cdt", "7", "1", "0.1", 1)
    arrivals = [
        (1, (None,) * 7, 2020),
        (8, sparse_sale, 2021),
        (2, sparse_sale, 2022),
        (3, complete_sale, 2022),
        (9, complete_sale, 2023),
    ]
    sales = [
        (line_no, *fields, datetime(year, 6, 1)) for line_no, fields, year in arrivals
    ]
    for name, rows in {**odd_sources.tables(), "raw_sales": sales}.items():
        write_source(tmp_path, name, rows)
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        fact_df = queries.incremental_fact_load(spark, str(tmp_path))
    assert sorted(collect_tuples(fact_df.select("line_no"))) == [(2,), (3,)]
    assert_same_table(fact_df, run_sql(build_statement("enriched_fact"), tmp_path))


def test_customer_bucket_count_is_persisted_with_table(spark, odd_dir, tmp_path):
    warehouse = Warehouse.open(spark, odd_dir)
    FactStore(warehouse, str(tmp_path), customer_buckets=2).customers.start_from(
        warehouse.customers
    )
    assert FactStore(warehouse, str(tmp_path)).customers.table.partitions_of(
        warehouse.customers
    ) == {0, 1}


def test_late_and_replayed_updates_do_not_overwrite_newer_data(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse.open(spark, odd_dir)
    updates_df = warehouse.raw("customer_updates")
    for batch_filter in (
        "year(changed_at) = 2025",
        "year(changed_at) < 2025",
        "update_no < 20",
    ):
        store = CustomerStore(spark, str(tmp_path))
        store.start_from(warehouse.customers)
        store.upsert(updates_df.filter(batch_filter))
    assert_same_table(
        store.changes(), run_sql(build_statement("customer_upsert"), odd_dir)
    )


def test_restatement_is_idempotent_and_preserved_by_later_batches(
    spark, odd_dir, tmp_path
):
    restatement_sql = f"""
        SELECT f.* REPLACE (c.customer_name AS customer_name, c.segment AS segment, c.is_strategic AS is_strategic,
            c.city_id AS city_id, h.city AS city, h.department AS department, h.region AS region)
        FROM ({build_statement("enriched_fact")}) f
        LEFT JOIN ({build_statement("customer_upsert")}) c USING (customer_id)
        LEFT JOIN ({build_statement("clean_cities")}) h ON h.city_id IS NOT DISTINCT FROM c.city_id
    """
    expected = run_sql(restatement_sql, odd_dir)
    queries.incremental_fact_load(spark, odd_dir, str(tmp_path))
    assert queries.fact_restatement(spark, odd_dir, str(tmp_path)).count() > 0
    warehouse = Warehouse.open(spark, odd_dir)
    store = FactStore(warehouse, str(tmp_path))
    assert_same_table(store.read(), expected)

    paths_before = set(Path(store.fact.path).rglob("*"))
    assert_same_rows(
        collect_tuples(queries.fact_restatement(spark, odd_dir, str(tmp_path))), []
    )
    assert set(Path(store.fact.path).rglob("*")) == paths_before

    store.load({"all again": warehouse.raw("raw_sales")})
    assert_same_table(store.read(), expected)


def test_restatement_immediately_after_load_handles_null_keys_and_duplicate_ids(
    spark, odd_dir, settings
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        restated_df = queries.fact_restatement(spark, odd_dir)
    assert_same_table(
        restated_df, run_sql(build_statement("fact_restatement"), odd_dir)
    )
