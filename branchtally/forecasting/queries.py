"""Forecast queries over a directory of Parquet sources. They use all cleaned sales, with no report filters."""

from pyspark.sql import DataFrame, SparkSession

from branchtally.forecasting import learned, robust, series, weekly
from branchtally.forecasting.series import WeeklySeries
from branchtally.plans.fact import with_sale_attributes
from branchtally.plans.warehouse import Warehouse


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales count, profit and amount by ISO week number."""
    return weekly.weekly_totals(
        with_sale_attributes(Warehouse.open(spark, data_dir).sales)
    )


def trim_edge_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly totals used for forecasting, excluding the first and last weeks."""
    return weekly.complete_weeks(weekly_totals(spark, data_dir))


def last_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four weeks in the moving average window."""
    return weekly.base_weeks(trim_edge_weeks(spark, data_dir)).orderBy("week")


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's profit using the four-week moving average, mean weekly change and linear trend."""
    return weekly.forecast_summary(trim_edge_weeks(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast chart's bars and trend line directly from the sales."""
    return weekly.history_with_projection(trim_edge_weeks(spark, data_dir)).select(
        "week", "kind", "profit", "trend"
    )


def branch_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per branch and calendar week, with its moving average and week-over-week change."""
    return series.rolling_figures(_series(spark, data_dir, "branch_id"))


def forecast_by_branch_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, mean weekly change and linear trend forecasts per branch and product."""
    return series.next_week_forecasts(_series(spark, data_dir, "branch_id", "product"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average and linear trend forecasts for each branch."""
    return series.backtest(_series(spark, data_dir, "branch_id"))


def robust_branch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust weekly trend for each branch and extrapolate it one week ahead."""
    return robust.robust_trends(_series(spark, data_dir, "branch_id"))


def learned_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each branch's last eight weeks and next week with a global model, alongside the four-week mean."""
    return learned.learned_forecasts(_series(spark, data_dir, "branch_id"))


def _series(spark: SparkSession, data_dir: str, *keys: str) -> WeeklySeries:
    return WeeklySeries.of(Warehouse.open(spark, data_dir).sales, keys)
