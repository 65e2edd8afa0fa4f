"""Entry points for individual charts over a directory of Parquet sources, using the dashboard's default filters."""

from pyspark.sql import DataFrame, SparkSession

from branchtally.reports import charts
from branchtally.reports.inputs import (
    load_visible_branch_sales,
    load_visible_customer_totals,
    load_visible_rate_diffs,
    shown_sales,
    load_visible_tiers,
)


def profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per month of the year, January first."""
    return charts.PROFIT_BY_MONTH.table(shown_sales(spark, data_dir))


def profit_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and profit share per product type (credit or investment)."""
    return charts.PROFIT_BY_PRODUCT_TYPE.table(shown_sales(spark, data_dir))


def profit_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per product, lowest first."""
    return charts.PROFIT_BY_PRODUCT.table(shown_sales(spark, data_dir))


def rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rate per product as a percentage, lowest first."""
    return charts.RATE_BY_PRODUCT.table(shown_sales(spark, data_dir))


def monthly_profit_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per month of the year and product."""
    return charts.MONTHLY_PROFIT_BY_PRODUCT.table(shown_sales(spark, data_dir))


def amount_by_type_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount lent or invested per product type and amount tier."""
    return charts.AMOUNT_BY_TYPE_AND_TIER.table(load_visible_tiers(spark, data_dir))


def profit_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per customer segment, highest first."""
    return charts.PROFIT_BY_SEGMENT.table(load_visible_customer_totals(spark, data_dir))


def rate_diff_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's difference from the product mean rates in percentage points, highest first."""
    return charts.RATE_DIFF_BY_SEGMENT.table(load_visible_rate_diffs(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of sales per amount tier, most frequent first."""
    return charts.TIER_DISTRIBUTION.table(load_visible_tiers(spark, data_dir))


def strategic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of sales to strategic and non-strategic customers, most frequent first."""
    return charts.STRATEGIC_DISTRIBUTION.table(
        load_visible_customer_totals(spark, data_dir)
    )


def profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per home region, highest first."""
    return charts.PROFIT_BY_REGION.table(load_visible_customer_totals(spark, data_dir))


def profit_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per home department, lowest first."""
    return charts.PROFIT_BY_DEPARTMENT.table(
        load_visible_customer_totals(spark, data_dir)
    )


def profit_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per home city, highest first."""
    return charts.PROFIT_BY_CITY.table(load_visible_customer_totals(spark, data_dir))


def profit_by_region_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per home region and customer segment."""
    return charts.PROFIT_BY_REGION_AND_SEGMENT.table(
        load_visible_customer_totals(spark, data_dir)
    )


def rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rate per branch name, lowest first."""
    return charts.RATE_BY_BRANCH.table(load_visible_branch_sales(spark, data_dir))
