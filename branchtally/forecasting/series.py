"""Grouped weekly profit time series, indexed by calendar weeks starting on Monday."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from branchtally.forecasting import BASE_WEEKS
from branchtally.functions.arithmetic import change_pct, total
from branchtally.functions.periods import week_start
from branchtally.sources.scratch import materialize


@dataclass(frozen=True)
class WeeklySeries:
    """One time series per combination of ``keys``, all sharing the same weekly index.

    The index covers every week with any sales, except the first and last, which may be partial.
    ``weeks`` holds week offsets from ``origin``, the first indexed Monday in days since the Unix epoch; its size
    is bounded by the date range. ``totals`` is sparse: a series has rows only for ``elapsed`` weeks with sales.
    """

    keys: Sequence[str]
    totals: DataFrame
    origin: int
    weeks: Sequence[int]

    @classmethod
    def of(
        cls, sales_df: DataFrame, keys: Sequence[str] = ("branch_id",)
    ) -> "WeeklySeries":
        """Aggregate sales by series and week in one pass. Sales with a null key are excluded from the totals."""
        monday = F.unix_date(week_start(F.col("sale_date"))).alias("monday")
        weekly_df = sales_df.groupBy(*keys, monday).agg(
            F.count("*").alias("n_sales"), total("profit").alias("profit")
        )
        weekly_df = materialize(weekly_df, "weekly-totals")
        mondays = weekly_df.agg(F.sort_array(F.collect_set("monday"))).first()[0][1:-1]
        origin = mondays[0] if mondays else 0
        weeks = [(day - origin) // 7 for day in mondays]
        totals_df = weekly_df.dropna(subset=list(keys)).withColumn(
            "elapsed", F.expr(f"int((monday - {origin}) / 7)")
        )
        complete_weeks_df = totals_df.filter(
            F.col("elapsed").between(0, max(weeks, default=-1))
        )
        return cls(tuple(keys), complete_weeks_df.drop("monday"), origin, weeks)

    @property
    def next_week(self) -> int:
        """The offset of the week to forecast."""
        return max(self.weeks, default=-1) + 1

    @property
    def in_order(self) -> WindowSpec:
        """A window partitioned by series and ordered by week, ascending."""
        return Window.partitionBy(*self.keys).orderBy("elapsed")

    def monday(self, week_offset: Column) -> Column:
        """Convert a week offset to the week's start date."""
        return F.date_from_unix_date(week_offset * 7 + self.origin)

    def calendar(self, with_next_week: bool = False) -> DataFrame:
        """Return the weekly index as a DataFrame."""
        return self.totals.sparkSession.range(1, numPartitions=1).select(
            self._every_week(with_next_week)
        )

    def filled(self, with_next_week: bool = False) -> DataFrame:
        """Return one row per series and week, zero-filling weeks in which the series has no sales."""
        grid_df = (
            self.totals.select(*self.keys)
            .distinct()
            .select("*", self._every_week(with_next_week))
        )
        return grid_df.join(self.totals, [*self.keys, "elapsed"], "left").fillna(
            0, ["n_sales", "profit"]
        )

    def _every_week(self, with_next_week: bool) -> Column:
        weeks = [*self.weeks, self.next_week] if with_next_week else list(self.weeks)
        return F.explode(F.from_json(F.lit(json.dumps(weeks)), "array<int>")).alias(
            "elapsed"
        )


def rolling_figures(series: WeeklySeries, window_size: int = BASE_WEEKS) -> DataFrame:
    """Return weekly profit with its moving average and week-over-week change."""
    return series.filled().select(
        *series.keys,
        series.monday(F.col("elapsed")).alias("week_start"),
        "n_sales",
        "profit",
        F.avg("profit")
        .over(series.in_order.rowsBetween(1 - window_size, 0))
        .alias("moving_average"),
        change_pct(F.col("profit"), F.lag("profit").over(series.in_order)).alias(
            "change_pct"
        ),
    )


def next_week_forecasts(
    series: WeeklySeries, window_size: int = BASE_WEEKS
) -> DataFrame:
    """Compute the moving average, mean weekly change and linear trend for each series.

    Weeks without sales contribute nothing to the sums, so the series do not need zero-filling.
    """
    weeks = series.weeks or [0]
    mean_week = fmean(weeks)
    sum_of_squares = sum((week - mean_week) ** 2 for week in weeks)
    slope = F.try_divide(
        F.sum((F.col("elapsed") - mean_week) * F.col("profit")), F.lit(sum_of_squares)
    )

    recent_profits = [
        total(F.when(F.col("elapsed") == week, F.col("profit")))
        for week in weeks[-window_size:]
    ]
    changes = [
        change_pct(current, previous)
        for previous, current in zip(recent_profits, recent_profits[1:])
    ]
    return series.totals.groupBy(*series.keys).agg(
        F.count("*").cast("int").alias("n_active_weeks"),
        series.monday(F.lit(series.next_week)).alias("next_week_start"),
        _row_mean(recent_profits).alias("moving_average"),
        _row_mean(changes).alias("change_pct"),
        slope.alias("slope"),
        (F.sum("profit") / len(weeks) + slope * (series.next_week - mean_week)).alias(
            "trend_forecast"
        ),
    )


def backtest(series: WeeklySeries, window_size: int = BASE_WEEKS) -> DataFrame:
    """Return MAE, RMSE and bias from a walk-forward backtest of the moving average and linear trend."""
    history_window = series.in_order.rowsBetween(Window.unboundedPreceding, -1)
    intercept, slope = (
        regr_fn("profit", "elapsed").over(history_window)
        for regr_fn in (F.regr_intercept, F.regr_slope)
    )
    forecasts_df = series.filled().withColumns(
        {
            "weeks_known": F.count("*").over(history_window),
            "moving_average": F.avg("profit").over(
                series.in_order.rowsBetween(-window_size, -1)
            ),
            "trend": intercept + slope * F.col("elapsed"),
        }
    )
    eval_df = forecasts_df.filter(F.col("weeks_known") >= window_size)
    eval_df = eval_df.unpivot(
        [*series.keys, "profit"], ["moving_average", "trend"], "method", "forecast"
    )
    error = F.col("forecast") - F.col("profit")
    return eval_df.groupBy(*series.keys, "method").agg(
        F.count("*").cast("int").alias("n_forecasts"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    )


def _row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    zero = F.lit(0.0)
    non_null_count = sum((value.isNotNull().cast("int") for value in values), F.lit(0))
    return F.try_divide(
        sum((F.coalesce(value, zero) for value in values), zero), non_null_count
    )
