"""Reports on customers and their segments.

Reports that take ``customers`` pre-aggregate sales by customer to avoid join skew: a shared account with
a large fraction of all sales contributes only a few rows to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.functions.labels import rate_label
from branchtally.operators.ranking import number_rows, top_rows, with_position
from branchtally.reports.charts import PROFIT_BY_SEGMENT, RATE_DIFF_BY_SEGMENT
from branchtally.reports.measures import (
    build_measure_columns,
    build_subtotal_columns,
    summarize,
)
from branchtally.sources.scratch import materialize

TOP_N = 10
TOP_SALE_COLUMNS = (
    "line_no",
    "customer_id",
    "product",
    "segment",
    "amount",
    "profit",
    "rate",
)


def segment_ranking(sales: DataFrame) -> DataFrame:
    """Rank segments by profit and by their difference from the product mean rates."""
    segments = summarize(sales, ["segment"], ["profit", "rate_diff_pct"])
    segments = with_position(segments, "profit_position", PROFIT_BY_SEGMENT.order())
    return with_position(segments, "diff_position", RATE_DIFF_BY_SEGMENT.order())


def get_top_sales_order() -> list[Column | str]:
    """Return the sort order shared by all top-N lists of individual sales."""
    return [F.desc_nulls_last("profit"), "line_no"]


def top_sales(
    sales: DataFrame, by: Sequence[str] = (), limit: int = TOP_N
) -> DataFrame:
    """Return the top individual sales ranked by profit. A customer may appear more than once."""
    top_n = top_rows(
        sales.select(*by, *TOP_SALE_COLUMNS), get_top_sales_order(), limit, by
    )
    return top_n.select(
        *by, "rank", *TOP_SALE_COLUMNS, rate_label(F.col("rate")).alias("rate_label")
    )


def customer_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize each customer's sales, including the product that is most profitable for the bank."""
    measures = ("n_sales", "amount", "profit", "mean_rate")
    per_product = sales.groupBy("customer_id", "product").agg(
        *build_subtotal_columns(sales, measures),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    per_customer = per_product.groupBy("customer_id").agg(
        *build_measure_columns(per_product, measures),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.expr("int(count(product)) AS n_products"),
        F.expr(
            "min_by(product, struct(product IS NULL, -coalesce(_profit, 0), product)) AS main_product"
        ),
    )
    summary = per_customer.join(
        customers.select("customer_id", "segment", "is_strategic"),
        "customer_id",
        "left",
    )
    return summary.select(
        "customer_id", "segment", "is_strategic", *per_customer.columns[1:]
    )


def top_customers(
    sales: DataFrame, customers: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the customers with the highest total profit in each year and segment."""
    measures = ("n_sales", "amount", "profit")
    totals = summarize(sales, ["customer_id", "year"], measures).join(
        customers, "customer_id"
    )
    top_n = top_rows(
        totals, [F.desc("profit"), "customer_id"], limit, by=["year", "segment"]
    )
    return top_n.select(
        "year", "segment", "rank", "customer_id", "is_strategic", *measures
    )


def profit_concentration(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Group customers into exact percentiles by descending profit, with the cumulative share of total profit."""
    totals = summarize(sales, ["customer_id"], ["profit"]).join(
        customers, "customer_id"
    )
    numbered = number_rows(
        totals.drop("region", "segment"), "number", [F.desc("profit"), "customer_id"]
    )
    percentiles = numbered.groupBy(
        F.expr("int((100 * number + group_size - 1) div group_size) AS percentile")
    ).agg(
        F.count("*").alias("n_customers"),
        F.expr("count_if(is_strategic = 1) AS n_strategic"),
        F.sum("profit").alias("profit"),
        F.min("profit").alias("min_profit"),
    )
    cumulative_window = Window.orderBy("percentile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("profit").over(cumulative_window), F.sum("profit").over(total_window)
    )
    return percentiles.withColumn("cumulative_share", share)


def customer_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute quarterly retention per cohort (segment and first-purchase quarter) up to the last quarter with sales."""
    with_period = sales.withColumn("period", F.expr("year * 4 + quarter - 1"))
    activity = summarize(with_period, ["customer_id", "period"], ["profit"]).join(
        customers, "customer_id"
    )
    activity = activity.withColumn(
        "first", F.min("period").over(Window.partitionBy("customer_id"))
    )
    keys = ["segment", "first", "period"]
    cohort_activity = activity.groupBy(keys).agg(
        F.count("*").alias("n_active"), F.sum("profit").alias("profit")
    )
    cohort_activity = materialize(cohort_activity, "cohorts")

    latest_period = F.lit(cohort_activity.agg(F.max("period")).first()[0]).cast("int")
    cohorts = cohort_activity.filter("period = first").selectExpr(
        "segment", "first", "n_active AS cohort_size"
    )
    cohort_quarters = (
        cohorts.withColumn("period", F.explode(F.sequence("first", latest_period)))
        .join(cohort_activity, keys, "left")
        .fillna(0)
    )
    return cohort_quarters.selectExpr(
        "segment",
        "make_date(int(first DIV 4), first % 4 * 3 + 1, 1) AS cohort_start",
        "period - first AS quarters_since",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
        "profit",
        "sum(profit) OVER (PARTITION BY segment, first ORDER BY period) / cohort_size AS profit_per_customer",
    )
