"""Load visible sales directly from the sources, building only the parts of the fact table that a report needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.plans.fact import (
    product_mean_rates,
    tier_edges,
    with_amount_tier,
    with_rate_diff,
)
from branchtally.plans.warehouse import Warehouse
from branchtally.reports.measures import compute_subtotals
from branchtally.reports.selection import FILTER_COLUMNS, filter_visible_sales
from branchtally.sources.scratch import materialize


def shown_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visible sales with customer and home city attributes in a single pass."""
    return filter_visible_sales(Warehouse.open(spark, data_dir).located_sales)


def load_visible_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subtotals per visible customer for reports by customer attribute. Pre-aggregating avoids joining every sale."""
    warehouse = Warehouse.open(spark, data_dir)
    totals = compute_subtotals(
        warehouse.sales, ["customer_id"], ["amount", "profit", "mean_rate"]
    )
    customers = warehouse.located_customers.dropna(subset=["region", "segment"])
    return totals.join(customers, "customer_id").withColumn(
        "_flags", F.expr("is_strategic * _sales")
    )


def load_visible_branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visible sales with customer, home city, branch and manager attributes."""
    warehouse = Warehouse.open(spark, data_dir)
    return warehouse.with_branch(filter_visible_sales(warehouse.located_sales))


def load_visible_rate_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visible sales with their profit and their difference from the product's mean rate over all sales."""
    sales = materialize_columns(
        Warehouse.open(spark, data_dir).located_sales,
        *FILTER_COLUMNS,
        "product",
        "profit",
        "rate"
    )
    return filter_visible_sales(with_rate_diff(sales, product_mean_rates(sales)))


def load_visible_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visible sales with their amount and tier. Tier boundaries are computed over all sales."""
    sales = materialize_columns(
        Warehouse.open(spark, data_dir).located_sales, *FILTER_COLUMNS, "amount"
    )
    return filter_visible_sales(with_amount_tier(sales, tier_edges(sales)))


def materialize_columns(sales: DataFrame, *columns: str) -> DataFrame:
    """Materialize ``line_no`` and ``columns`` to avoid recomputation in reports that make several passes."""
    return materialize(sales.select("line_no", *columns), "sales")
