"""Check that streaming results match the batch reference SQL after incremental input, restarts and batch replays."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from branchtally.sources.tables import stream_source
from branchtally.sources.versioned import BatchLog
from branchtally.statements import build_statement
from branchtally.streaming import jobs, queries
from branchtally.streaming.sinks import Sink
from tests import odd_sources
from tests.support import assert_same_table, run_sql, write_source

STREAMS = [
    queries.stream_fact_append,
    queries.stream_branch_scorecard,
    queries.stream_weekly_forecast,
    queries.stream_top_sales,
    queries.stream_feed_monitor,
]


@pytest.mark.parametrize("stream", STREAMS)
def test_restart_does_not_lose_or_duplicate_records(spark, odd_dir, tmp_path, stream):
    source_dir = tmp_path / "feed"
    job_dir = tmp_path / "job"
    tables = odd_sources.tables()
    sales_by_line_desc = sorted(tables.pop("raw_sales"), reverse=True)
    for name, rows in tables.items():
        write_source(source_dir, name, rows)

    write_source(source_dir, "raw_sales", sales_by_line_desc[:400], part="first")
    stream(spark, str(source_dir), str(job_dir))
    write_source(source_dir, "raw_sales", sales_by_line_desc[400:800], part="second")
    stream(spark, str(source_dir), str(job_dir))
    # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
    for commit_file in (job_dir / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    write_source(source_dir, "raw_sales", sales_by_line_desc[800:], part="third")

    assert_same_table(
        stream(spark, str(source_dir), str(job_dir)),
        run_sql(build_statement(stream.__name__), odd_dir),
    )


def test_deduplicates_before_shuffle_and_keeps_state_only_for_valid_sales(
    spark, tmp_path, stored_plans
):
    received_at = odd_sources.tables()["raw_sales"][0][-1]
    raw_dates = ["3/1/2024"] * 30_000 + [f"no date {i}" for i in range(50)]
    rows = [
        (line_no, 1, raw_date, "cdt", "5", "1", "1", 1, received_at)
        for line_no, raw_date in enumerate(raw_dates)
    ]
    write_source(tmp_path, "raw_sales", rows)
    assert (
        queries.stream_weekly_forecast(spark, str(tmp_path), f"{tmp_path}/job")
        .first()
        .n_sales
        == 1
    )
    assert [
        len(row.digest) for row in spark.read.parquet(f"{tmp_path}/job/seen").collect()
    ] == [32]
    assert "partial_min(line_no" in stored_plans[0] and not re.search(
        "Python|Arrow", "".join(stored_plans)
    )


def test_late_sale_rewrites_only_its_partition_and_counts_once_after_restart(
    spark, tmp_path, monkeypatch
):
    tables = odd_sources.tables()
    source_dir = str(tmp_path)
    job_dir = tmp_path / "job"
    for name, rows in {**tables, "raw_branches": [(1, 1, "Norte", 1, "Ana")]}.items():
        write_source(tmp_path, name, rows, part="first")
    initial_count = sum(
        row.n_sales
        for row in queries.stream_branch_scorecard(
            spark, source_dir, str(job_dir)
        ).collect()
    )

    late_sale = (
        0,
        odd_sources.HOT_CUSTOMER_ID,
        "9/2/2024",
        "cdt",
        "77",
        "7",
        "0.7",
        1,
        tables["raw_sales"][0][-1],
    )
    write_source(tmp_path, "raw_sales", [late_sale], part="second")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        # Fail the job after the sale is added to the scorecard but before it is saved to the deduplication state.
        patch.delattr(BatchLog, "append")
        queries.stream_branch_scorecard(spark, source_dir, str(job_dir))
    assert (
        sum(
            row.n_sales
            for row in queries.stream_branch_scorecard(
                spark, source_dir, str(job_dir)
            ).collect()
        )
        == initial_count + 1
    )
    assert [
        partition.name for partition in (job_dir / "table").glob("00000[2-9]*/_part=*")
    ] == ["_part=202402"]


def test_running_job_processes_new_files_and_preserves_session_conf(
    spark, odd_dir, tmp_path
):
    sales = odd_sources.tables()["raw_sales"]
    write_source(tmp_path, "raw_sales", sales[:500], part="first")
    original_conf = spark.conf.getAll
    sales_stream = stream_source(spark, str(tmp_path), "raw_sales")
    job = jobs.feed_monitor(
        sales_stream, Sink(f"{tmp_path}/job", interval="100 milliseconds")
    )
    try:
        job.stream.processAllAvailable()
        assert sum(row.n_rows for row in job.read().collect()) == 500
        write_source(tmp_path, "raw_sales", sales[500:], part="_arriving")
        (tmp_path / "raw_sales.parquet" / "_arriving.parquet").rename(
            tmp_path / "raw_sales.parquet" / "second.parquet"
        )
        job.stream.processAllAvailable()
    finally:
        job.stop()
    assert_same_table(
        job.read(), run_sql(build_statement("stream_feed_monitor"), odd_dir)
    )
    assert spark.conf.getAll == original_conf
