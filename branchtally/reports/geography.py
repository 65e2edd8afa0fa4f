"""Geography reports. Sales are attributed to the customer's home location unless a column name refers to the branch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchtally.operators.ranking import with_position
from branchtally.reports.measures import (
    build_measure_columns,
    compute_subtotals,
    summarize,
)

LEVELS = ("region", "department", "city")


def geography_ranking(sales: DataFrame) -> DataFrame:
    """Rank by profit: regions and cities descending, departments ascending. Same-named locations merge within a level."""
    subtotals = compute_subtotals(sales, LEVELS, ["profit"])
    unpivoted = subtotals.unpivot(
        [name for name in subtotals.columns if name not in LEVELS],
        list(LEVELS),
        "level",
        "name",
    )
    order = [F.expr("IF(level = 'department', profit, -profit)"), "name"]
    return with_position(
        summarize(unpivoted, ["level", "name"], ["profit"]),
        "position",
        order,
        by=["level"],
    )


def geography_drilldown(sales: DataFrame) -> DataFrame:
    """Roll up profit from city level to the bank-wide total, with each location's share of its parent."""
    subtotals = compute_subtotals(sales, LEVELS, ["profit"])
    level = F.lit(["total", *LEVELS])[len(LEVELS) - F.bit_count(F.grouping_id())].alias(
        "level"
    )
    rollup = subtotals.rollup(*LEVELS).agg(
        level, *build_measure_columns(subtotals, ["n_sales", "profit"])
    )
    parent_keys = [F.when(F.col("level") != name, F.col(name)) for name in LEVELS]
    share = F.try_divide(
        "profit", F.sum("profit").over(Window.partitionBy("level", *parent_keys))
    )
    parent_share = F.when(F.col("level") != "total", share).alias("parent_share")
    return rollup.select("level", *LEVELS, "n_sales", "profit", parent_share)


def region_flows(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales, customer counts and profit by customer home region and ``branch_region``."""
    customer_totals = compute_subtotals(
        sales, ["customer_id", "branch_region"], ["profit"]
    ).join(customers, "customer_id")
    n_sales, profit = build_measure_columns(customer_totals, ["n_sales", "profit"])
    flows = customer_totals.groupBy(
        F.col("region").alias("home_region"), "branch_region"
    ).agg(n_sales, F.count("*").alias("n_customers"), profit)
    return flows.withColumn(
        "sales_share",
        F.col("n_sales") / F.sum("n_sales").over(Window.partitionBy("home_region")),
    )
