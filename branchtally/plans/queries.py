"""Entry points for the warehouse jobs, which run on a directory of Parquet sources.

Jobs that write output take an optional target directory and default to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.functions.parsing import to_datetime, to_number
from branchtally.functions.periods import calendar_parts
from branchtally.functions.text import repair_text
from branchtally.operators.columns import column_expr, union_all
from branchtally.plans import customer_history
from branchtally.plans.cleaning import SALE_COLUMNS, deduplicate_records, mended
from branchtally.plans.delivered import load_deliveries, with_extras_listed
from branchtally.plans.fact import FACT_TABLE
from branchtally.plans.incremental import FactStore, batches_by_arrival_year
from branchtally.plans.warehouse import Warehouse
from branchtally.schemas import RAW_TABLES, RAW_SALE_COLUMNS
from branchtally.sources import deliveries
from branchtally.sources.scratch import materialize, create_scratch_folder
from branchtally.sources.tables import read_source, replace_table


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and calendar fields of every sales record; null where the date cannot be parsed."""
    raw_sales = read_source(spark, data_dir, "raw_sales")
    dates = raw_sales.select(
        "line_no", column_expr("fecha", repair_text, to_datetime).alias("sale_date")
    )
    return dates.withColumns(calendar_parts(F.col("sale_date")))


def coerce_sale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount, profit and rate of every sales record as numbers; invalid values become null."""
    source_columns = {
        name: SALE_COLUMNS[name][0] for name in ("amount", "profit", "rate")
    }
    repair_exprs = [
        column_expr(source_column, repair_text).alias(name)
        for name, source_column in source_columns.items()
    ]
    text_measures = read_source(spark, data_dir, "raw_sales").select(
        "line_no", *repair_exprs
    )
    return text_measures.withColumns(
        {name: column_expr(name, to_number) for name in source_columns}
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired, deduplicated sales records, before parsing and validation."""
    return deduplicate_records(read_source(spark, data_dir, "raw_sales")).select(
        "line_no", *RAW_SALE_COLUMNS
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated sales, excluding records that lack a customer, date or amount."""
    return Warehouse.open(spark, data_dir).sales


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension."""
    return Warehouse.open(spark, data_dir).customers


def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city dimension."""
    return Warehouse.open(spark, data_dir).cities


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension."""
    return Warehouse.open(spark, data_dir).branches


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every clean sale to its customer, the customer's city and the selling branch."""
    warehouse = Warehouse.open(spark, data_dir)
    return warehouse.star_join(warehouse.sales)


def enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched fact table used by reports."""
    return Warehouse.open(spark, data_dir).fact


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mend: bool = False,
) -> DataFrame:
    """Return the valid records of all delivered sales files, and write rejections to ``refused_deliveries``."""
    records = materialize(
        deliveries.parse_file_records(read_source(spark, data_dir, "sales_files")),
        "records",
    )
    replace_table(
        deliveries.get_rejections(records),
        output_dir or create_scratch_folder(spark, "ingest"),
        "refused_deliveries",
    )
    return deliveries.extract_valid_sales(records, prepare=mended if mend else None)


def etl_delivered_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from delivered sales files, and return its fact table with extra columns in ``extras``."""
    dimensions = {
        name: read_source(spark, data_dir, name)
        for name in RAW_TABLES
        if name != "raw_sales"
    }
    sales_files = read_source(spark, data_dir, "sales_files")
    result = load_deliveries(
        sales_files,
        dimensions,
        warehouse_dir or create_scratch_folder(spark, "warehouse"),
    )
    return with_extras_listed(result.fact)


def incremental_fact_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, mend: bool = False
) -> DataFrame:
    """Load the sales into a stored fact table in one batch per arrival year, and return that table."""
    with Warehouse.open(spark, data_dir, mend) as warehouse:
        raw_sales = read_source(spark, data_dir, "raw_sales")
        store = FactStore(warehouse, store_dir or create_scratch_folder(spark, "store"))
        store.load(batches_by_arrival_year(raw_sales) or {"empty": raw_sales}, mend)
    return store.read()


def customer_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int = customer_history.BUCKETS,
) -> DataFrame:
    """Upsert the customer updates into a stored customer dimension, and return each customer with its ``action``."""
    warehouse = Warehouse.open(spark, data_dir)
    customer_store = FactStore(
        warehouse, store_dir or create_scratch_folder(spark, "store"), buckets
    ).customers
    customer_store.start_from(warehouse.customers)
    customer_store.upsert(warehouse.raw("customer_updates"))
    return customer_store.changes()


def fact_restatement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int = customer_history.BUCKETS,
) -> DataFrame:
    """Apply the customer updates to a stored fact table, and return the sales whose segment, flag or city changed."""
    with Warehouse.open(spark, data_dir) as warehouse:
        store = FactStore(
            warehouse, store_dir or create_scratch_folder(spark, "store"), buckets
        )
        store.load(
            {} if store.fact.version else {"all-sales": warehouse.raw("raw_sales")}
        )
        return store.restate(warehouse.raw("customer_updates"))


def profit_by_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit by year and customer segment at the time of sale."""
    warehouse = Warehouse.open(spark, data_dir)
    updates = warehouse.raw("customer_updates")
    return customer_history.profit_by_segment_at_sale(
        warehouse.sales, warehouse.customers, updates
    )
