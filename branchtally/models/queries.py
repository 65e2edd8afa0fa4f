"""Entry points that run the models on a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from branchtally.models import effects, habits, profit, strategic
from branchtally.plans.warehouse import Warehouse


def rate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product, segment and branch effects on the rate, so branches with different sales mixes compare fairly."""
    warehouse = Warehouse.open(spark, data_dir)
    return effects.rate_effects(warehouse.with_customer(warehouse.sales))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five clusters by purchase behavior, reported alongside their bank-assigned segment."""
    warehouse = Warehouse.open(spark, data_dir)
    return habits.customer_clusters(warehouse.sales, warehouse.customers)


def estimate_missing_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the profit of every sale, including those whose missing profit the reports treat as zero."""
    return profit.estimate_profits(Warehouse.open(spark, data_dir).stored_sales)


def score_strategic_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each customer is strategic from their segment and purchases."""
    warehouse = Warehouse.open(spark, data_dir)
    return strategic.score_customers(
        strategic.labelled_customers(warehouse.raw("raw_customers")), warehouse.sales
    )
