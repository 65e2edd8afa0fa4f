"""Bank-wide forecast by ISO week number.

Weeks with the same number are combined across years, so everything after ``weekly_totals`` handles at most 53
rows and unpartitioned windows are safe. See ``series`` for forecasts by calendar week.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchtally.forecasting import BASE_WEEKS
from branchtally.functions.arithmetic import change_pct, total
from branchtally.functions.labels import billions_label, signed_percent_label

# Labels for the two bar types in the forecast chart.
HISTORY = "Histórico"
PROJECTION = "Proyección (MA)"


def weekly_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales count, profit and amount by week number."""
    return sales_df.groupBy("week").agg(
        F.count("*").alias("n_sales"),
        total("profit").alias("profit"),
        total("amount").alias("amount"),
    )


def complete_weeks(totals_df: DataFrame, window_size: int = BASE_WEEKS) -> DataFrame:
    """Drop the first and last weeks, which may be partial, and flag the latest ``window_size`` as ``in_base``."""
    latest_first = Window.orderBy(F.desc("week"))
    recency_rank = F.row_number().over(latest_first) - 1
    previous_week = F.lead("week").over(latest_first)
    trimmed_df = totals_df.withColumns(
        {"age": recency_rank, "older": previous_week}
    ).filter("age > 0 AND older IS NOT NULL")
    return trimmed_df.select(
        *totals_df.columns, (F.col("age") <= window_size).alias("in_base")
    )


def base_weeks(weeks: DataFrame) -> DataFrame:
    """Return the complete weeks in the moving average window."""
    return weeks.filter("in_base").drop("in_base")


def forecast_summary(weeks: DataFrame) -> DataFrame:
    """Return one row with the base weeks' mean profit and mean change, and the linear trend of all complete weeks."""
    previous_profit = F.lag(F.when(F.col("in_base"), F.col("profit"))).over(
        Window.orderBy("week")
    )
    summary_df = weeks.withColumn(
        "change", change_pct(F.col("profit"), previous_profit)
    ).selectExpr(
        "int(count(*)) AS n_weeks",
        "max(week) + 1 AS next_week",
        "avg(profit) FILTER (WHERE in_base) AS moving_average",
        "avg(change) AS change_pct",
        "regr_slope(profit, week) AS slope",
        "regr_intercept(profit, week) AS intercept",
    )
    labels = {
        "average_label": billions_label(F.col("moving_average")),
        "change_label": signed_percent_label(F.col("change_pct")),
        "trend_label": billions_label(F.col("trend_forecast")),
    }
    return summary_df.withColumn(
        "trend_forecast", F.expr("intercept + slope * next_week")
    ).withColumns(labels)


def history_with_projection(weeks: DataFrame) -> DataFrame:
    """Return the complete weeks plus a one-week-ahead projection, each with its trend line value."""
    fitted_df = weeks.selectExpr(
        "*",
        "week = max(week) OVER () AS is_last",
        "avg(IF(in_base, profit, NULL)) OVER () AS moving_average",
        "regr_slope(profit, week) OVER () AS slope",
        "regr_intercept(profit, week) OVER () AS intercept",
    )
    # Explode the last week into two rows; the second becomes the projection.
    bars_df = fitted_df.selectExpr("*", "explode(sequence(0, int(is_last))) AS ahead")
    return bars_df.selectExpr(
        "week + ahead AS week",
        f"IF(ahead = 0, '{HISTORY}', '{PROJECTION}') AS kind",
        "IF(ahead = 0, n_sales, NULL) AS n_sales",
        "IF(ahead = 0, profit, moving_average) AS profit",
        "IF(ahead = 0, amount, NULL) AS amount",
        "ahead = 0 AND in_base AS in_base",
        "intercept + slope * (week + ahead) AS trend",
    )
