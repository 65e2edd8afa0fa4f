"""Entry points for running the streaming jobs on a directory of Parquet sources.

Each job processes all available files and returns its output table. Reusing ``job_dir`` resumes from the
checkpoint and reads only new files. ``mend`` also repairs text that is only partially garbled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from branchtally.operators.sizes import input_bytes
from branchtally.plans.cleaning import mended
from branchtally.plans.feeds import MultiFeedStore
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.scratch import create_scratch_folder
from branchtally.sources.tables import read_source, stream_source
from branchtally.streaming import jobs
from branchtally.streaming.sinks import LiveTable, Sink

# Split a large backlog into several micro-batches to limit reprocessing after a restart.
_BATCH_BYTES_PER_PARTITION = 128 * 1024**2
_BACKLOG_BYTES_PER_PARTITION = 4 * 1024**3


def stream_file_load(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, mend: bool = False
) -> DataFrame:
    """Ingest the delivered files and return the cleaned sales, deduplicated across deliveries."""
    return jobs.load_files(
        *_create_source_and_sink(spark, data_dir, job_dir, source="sales_files"), mend
    ).finish()


def stream_fact_append(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, mend: bool = False
) -> DataFrame:
    """Append new sales to the fact table and return the table."""
    with Warehouse.open(spark, data_dir, mend).with_stored_dimensions() as warehouse:
        return jobs.append_fact(
            *_create_source_and_sink(spark, data_dir, job_dir, mend), warehouse
        ).finish()


def stream_branch_scorecard(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, mend: bool = False
) -> DataFrame:
    """Update and return the monthly scorecard for branches and managers."""
    with Warehouse.open(spark, data_dir, mend).with_stored_dimensions() as warehouse:
        return jobs.branch_scorecard(
            *_create_source_and_sink(spark, data_dir, job_dir, mend), warehouse
        ).finish()


def stream_weekly_forecast(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, mend: bool = False
) -> DataFrame:
    """Update and return the weekly totals and forecasts for credit and investment."""
    return jobs.weekly_forecast(
        *_create_source_and_sink(spark, data_dir, job_dir, mend)
    ).finish()


def stream_top_sales(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, mend: bool = False
) -> DataFrame:
    """Update and return the ten most profitable sales per region."""
    with Warehouse.open(spark, data_dir, mend).with_stored_dimensions(
        ["customers", "cities"]
    ) as warehouse:
        return jobs.top_sales(
            *_create_source_and_sink(spark, data_dir, job_dir, mend), warehouse
        ).finish()


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Update and return the daily counts of invalid and late-arriving records."""
    return jobs.feed_monitor(
        *_create_source_and_sink(spark, data_dir, job_dir)
    ).finish()


def mended_warehouse_load(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Load current sales, legacy batches and the file stream into one fact table, repairing garbled text in each."""
    sales_files_df, sink = _create_source_and_sink(
        spark, data_dir, job_dir, source="sales_files"
    )
    store = MultiFeedStore(Warehouse.open(spark, data_dir), sink.folder)
    store.load_tables(refresh=False)
    return LiveTable(
        sink.start(sales_files_df, partial(store.load_delivery, refresh=False)),
        store.refresh,
    ).finish()


def _create_source_and_sink(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None,
    mend: bool = False,
    source: str = "raw_sales",
) -> tuple[DataFrame, Sink]:
    backlog = input_bytes(read_source(spark, data_dir, source))
    partitions = max(
        spark.sparkContext.defaultParallelism, backlog // _BACKLOG_BYTES_PER_PARTITION
    )
    batch_bytes = partitions * _BATCH_BYTES_PER_PARTITION
    df = stream_source(spark, data_dir, source, maxBytesPerTrigger=str(batch_bytes))
    sink_dir = job_dir or create_scratch_folder(spark, "stream")
    return mended(df) if mend else df, Sink(
        sink_dir, partitions=partitions, batch_bytes=min(backlog, batch_bytes)
    )
