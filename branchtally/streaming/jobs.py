"""Structured Streaming jobs.

No job uses a watermark: late sales are always included, and duplicates are detected no matter how long after the
original they arrive. The results therefore match the batch jobs regardless of micro-batch order and size.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchtally.forecasting import BASE_WEEKS
from branchtally.functions.parsing import to_datetime, to_number
from branchtally.functions.periods import week_start
from branchtally.operators.columns import column_expr, quoted, text_columns, union_all
from branchtally.operators.dedup import deduplicate_rows
from branchtally.operators.ranking import top_rows
from branchtally.plans.cleaning import (
    SALE_COLUMNS,
    mended,
    repair_records,
    parse_valid_sales,
)
from branchtally.plans.fact import with_sale_attributes
from branchtally.plans.warehouse import Warehouse
from branchtally.reports.customers import TOP_N, get_top_sales_order
from branchtally.reports.measures import (
    build_measure_columns,
    build_subtotal_columns,
    compute_subtotals,
)
from branchtally.reports.selection import filter_visible_sales
from branchtally.schemas import FACT_SCHEMA
from branchtally.sources import deliveries
from branchtally.sources.scratch import Scratch
from branchtally.sources.versioned import BatchLog, VersionedTable
from branchtally.streaming.new_sales import process_new_sales
from branchtally.streaming.sinks import LiveTable, Sink, create_empty_df

Transform = Callable[[DataFrame], DataFrame]

LATE_AFTER_DAYS = 7


def load_files(sales_files: DataFrame, sink: Sink, repair: bool = False) -> LiveTable:
    """Append cleaned, deduplicated sales from delivered files. Rejections are written to ``refused/table``."""
    spark = sales_files.sparkSession
    schema = StructType([FACT_SCHEMA[name] for name in SALE_COLUMNS])
    batch_log = BatchLog(spark, sink.table_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            records = scratch.store(deliveries.parse_file_records(batch_df), "records")
            BatchLog(spark, f"{sink.folder}/refused/table").append(
                deliveries.get_rejections(records), batch_id
            )
            sales = deliveries.extract_valid_sales(
                records, prepare=mended if repair else None
            )
            sales = sales.drop("file_id").withColumnRenamed("record_no", "line_no")
            process_new_sales(
                sales,
                batch_id,
                sink.folder,
                lambda new_sales: batch_log.append(new_sales.drop("line_no"), batch_id),
            )

    return LiveTable(
        sink.start(sales_files, process_batch), lambda: batch_log.read(schema)
    )


def append_fact(raw_sales: DataFrame, sink: Sink, warehouse: Warehouse) -> LiveTable:
    """Append deduplicated sales with all fact columns that do not depend on future sales."""

    def enrich_sales(sales: DataFrame) -> DataFrame:
        return with_sale_attributes(warehouse.star_join(sales)).drop("line_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_new_sales(
            repair_records(batch_df),
            batch_id,
            sink.folder,
            lambda new_sales: batch_log.append(enrich_sales(new_sales), batch_id),
        )

    batch_log = BatchLog(raw_sales.sparkSession, sink.table_path)
    return LiveTable(
        sink.start(raw_sales, process_batch),
        lambda: batch_log.read(enrich_sales(_create_empty_sales(raw_sales)).schema),
    )


def branch_scorecard(
    raw_sales: DataFrame, sink: Sink, warehouse: Warehouse
) -> LiveTable:
    """Maintain monthly metrics per branch and manager. Each batch rewrites only the affected month partitions."""

    def prepare_visible_sales(sales: DataFrame) -> DataFrame:
        return filter_visible_sales(
            with_sale_attributes(warehouse.star_join(sales))
        ).dropna(subset=["branch", "manager"])

    keys = ["year", "month", "branch", "manager"]
    measures = ["n_sales", "amount", "profit", "mean_rate"]
    return _maintain_running_totals(
        raw_sales,
        sink,
        prepare_visible_sales,
        keys,
        measures,
        partition="year * 100 + month",
    )


def weekly_forecast(raw_sales: DataFrame, sink: Sink) -> LiveTable:
    """Maintain weekly credit and investment totals, with a forecast as of each complete week."""

    def with_week(sales: DataFrame) -> DataFrame:
        return with_sale_attributes(sales).withColumn(
            "week_start", week_start(F.col("sale_date"))
        )

    keys = ["product_type", "week_start"]
    measures = ["n_sales", "amount", "profit"]
    return _maintain_running_totals(
        raw_sales, sink, with_week, keys, measures, derive=_with_forecasts
    )


def top_sales(
    raw_sales: DataFrame, sink: Sink, warehouse: Warehouse, limit: int = TOP_N
) -> LiveTable:
    """Maintain the most profitable sales in each region.

    The stored top-N lists are the only state. A duplicate of a listed sale is detected by its text columns
    (``spelling``). A duplicate of any other sale enters the list only if its own line number ranks it high enough.
    """
    output_columns = (
        "line_no",
        "customer_id",
        "product",
        "segment",
        "amount",
        "profit",
    )

    def select_top_per_region(sales: DataFrame) -> DataFrame:
        return top_rows(sales, get_top_sales_order(), limit, by=["region"])

    def select_candidates(batch_df: DataFrame) -> DataFrame:
        records = repair_records(batch_df)
        sales = warehouse.customer_sales(
            records, spelling=F.struct(*map(quoted, text_columns(records)))
        )
        visible_sales = filter_visible_sales(
            with_sale_attributes(warehouse.with_city(sales))
        )
        return select_top_per_region(
            visible_sales.select("region", *output_columns, "branch_id", "spelling")
        )

    def deduplicate_and_rank(sales: DataFrame) -> DataFrame:
        return select_top_per_region(deduplicate_rows(sales.drop("rank"), "line_no"))

    live_table = sink.reduce(raw_sales, deduplicate_and_rank, select_candidates)
    return replace(
        live_table,
        read=lambda: live_table.read().select("region", "rank", *output_columns),
    )


def feed_monitor(raw_sales: DataFrame, sink: Sink) -> LiveTable:
    """Maintain daily counts of received, invalid and late records, including duplicates."""
    quality_checks = repair_records(
        raw_sales.withColumn("received_day", F.col("received_at").cast("date"))
    ).select(
        "received_day",
        F.col("id_cliente").isNull().alias("no_customer"),
        F.datediff(
            "received_day", column_expr("fecha", to_datetime).cast("date")
        ).alias("delay"),
        column_expr("monto", to_number).isNull().alias("bad_amount"),
    )
    metric_exprs = (
        "count(*) AS n_rows",
        "count_if(no_customer) AS n_no_customer",
        "count_if(delay IS NULL) AS n_bad_date",
        "count_if(bad_amount) AS n_bad_amount",
        "count_if(NOT (no_customer OR delay IS NULL OR bad_amount)) AS n_usable",
        f"count_if(delay > {LATE_AFTER_DAYS}) AS n_late",
        "max(delay) AS max_delay_days",
    )
    return sink.upsert(
        quality_checks.groupBy("received_day").agg(*map(F.expr, metric_exprs)),
        ["received_day"],
    )


def _maintain_running_totals(
    raw_sales: DataFrame,
    sink: Sink,
    prepare: Transform,
    keys: Sequence[str],
    measures: Sequence[str],
    partition: str | None = None,
    derive: Transform = lambda totals: totals,
) -> LiveTable:
    """Maintain ``measures`` of the prepared sales by ``keys``, along with the subtotals each batch is merged into."""

    def merge_subtotals(subtotal_dfs: Sequence[DataFrame]) -> DataFrame:
        combined_df = union_all(subtotal_dfs)
        return derive(
            combined_df.groupBy(*keys).agg(
                *build_measure_columns(combined_df, measures),
                *build_subtotal_columns(combined_df, measures),
            )
        )

    def update_totals(sales: DataFrame, label: str) -> None:
        table = VersionedTable(sales.sparkSession, sink.table_path, partition)
        if table.last_label() == label:
            return
        with Scratch() as scratch:
            subtotal_dfs = [compute_subtotals(prepare(sales), keys, measures)]
            if table.version:
                batch_subtotals = scratch.store(subtotal_dfs[0], "added")
                subtotal_dfs = [
                    batch_subtotals,
                    table.read(
                        table.partitions_of(batch_subtotals) if partition else None
                    ),
                ]
            totals = merge_subtotals(subtotal_dfs)
            table.commit(
                totals.repartition(F.expr(partition)) if partition else totals, label
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_new_sales(
            repair_records(batch_df),
            batch_id,
            sink.folder,
            partial(update_totals, label=f"batch-{batch_id}"),
        )

    def read_totals() -> DataFrame:
        table = VersionedTable(raw_sales.sparkSession, sink.table_path)
        totals = (
            table.read()
            if table.version
            else merge_subtotals(
                [
                    compute_subtotals(
                        prepare(_create_empty_sales(raw_sales)), keys, measures
                    )
                ]
            )
        )
        return totals.select(
            *[name for name in totals.columns if not name.startswith("_")]
        )

    return LiveTable(sink.start(raw_sales, process_batch), read_totals)


def _create_empty_sales(raw_sales: DataFrame) -> DataFrame:
    return parse_valid_sales(create_empty_df(raw_sales.sparkSession, raw_sales.schema))


def _with_forecasts(totals: DataFrame) -> DataFrame:
    window = Window.partitionBy("product_type").orderBy("week_start")
    is_complete = (
        F.lag("week_start").over(window).isNotNull()
        & F.lead("week_start").over(window).isNotNull()
    )
    moving_avg = F.avg(F.when(F.col("is_complete"), F.col("profit"))).over(
        window.rowsBetween(1 - BASE_WEEKS, 0)
    )
    return totals.withColumn("is_complete", is_complete).withColumn(
        "next_forecast", F.when(F.col("is_complete"), moving_avg)
    )
