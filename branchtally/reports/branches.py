"""Reports on branches and their managers. Reports grouped by branch name merge branches with the same name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchtally.functions.labels import rate_label
from branchtally.functions.periods import month_name
from branchtally.operators.ranking import with_position
from branchtally.reports.charts import RATE_BY_BRANCH, SCORECARD
from branchtally.reports.measures import summarize


def branch_scorecard(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank branches and their managers by profit. Branches without a manager are excluded."""
    ranked = with_position(SCORECARD.figures(sales, by), "rank", SCORECARD.order(), by)
    label = rate_label(F.col("mean_rate")).alias("rate_label")
    return ranked.select(*by, "rank", *SCORECARD.keys, *SCORECARD.measures, label)


def branch_rate_ranking(sales: DataFrame) -> DataFrame:
    """Rank branches by mean rate, lowest first, regardless of manager."""
    return with_position(
        RATE_BY_BRANCH.figures(sales), "position", RATE_BY_BRANCH.order()
    )


def best_worst_month_by_branch(sales: DataFrame) -> DataFrame:
    """Return the most and least profitable month per branch and year. Ties resolve to the earlier month."""
    monthly_profit = summarize(sales, ["branch", "year", "month"], ["profit"])
    return monthly_profit.groupBy("branch", "year").agg(
        F.count("*").cast("int").alias("n_months"),
        month_name(F.expr("min_by(month, struct(-profit, month))")).alias("best_month"),
        F.max("profit").alias("best_profit"),
        month_name(F.expr("min_by(month, struct(profit, month))")).alias("worst_month"),
        F.min("profit").alias("worst_profit"),
    )


def branch_rank_by_quarter(sales: DataFrame) -> DataFrame:
    """Return the quarterly scorecard rank of each branch and manager, with the quarter-over-quarter change."""
    quarterly_profit = summarize(
        sales, ["year", "quarter", *SCORECARD.keys], ["profit"]
    )
    ranked = with_position(
        quarterly_profit, "rank", SCORECARD.order(), by=["year", "quarter"]
    )
    prev_quarter_window = (
        Window.partitionBy(*SCORECARD.keys)
        .orderBy(F.expr("year * 4 + quarter"))
        .rangeBetween(-1, -1)
    )
    with_previous_rank = ranked.withColumn(
        "previous_rank", F.max("rank").over(prev_quarter_window)
    )
    return with_previous_rank.withColumn(
        "places_gained", F.expr("previous_rank - rank")
    )


def branch_customer_counts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct, strategic, new and exclusive customers per branch and year.

    Sales are pre-aggregated, so the window functions process one row per customer, branch and year.
    """
    activity = summarize(sales, ["customer_id", "branch_id", "year"], ["n_sales"])
    activity = activity.repartition("customer_id").join(customers, "customer_id")
    flagged = activity.withColumns(
        {
            "is_new": F.col("year")
            == F.min("year").over(Window.partitionBy("customer_id", "branch_id")),
            "is_exclusive": F.count("*").over(Window.partitionBy("customer_id", "year"))
            == 1,
        }
    )
    return flagged.groupBy("branch_id", "year").agg(
        F.sum("n_sales").alias("n_sales"),
        F.count("*").alias("n_customers"),
        F.expr("count_if(is_strategic = 1) AS n_strategic"),
        F.count_if("is_new").alias("n_new"),
        F.count_if("is_exclusive").alias("n_exclusive"),
    )
