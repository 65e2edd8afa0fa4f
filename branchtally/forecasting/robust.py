"""Outlier-robust trend lines using least absolute deviations (LAD) regression."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.forecasting.series import WeeklySeries

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BISECTIONS = 64


def robust_trends(series: WeeklySeries) -> DataFrame:
    """Return each series' LAD trend line, total absolute error and next-week forecast. Requires at least two weeks.

    Each series is collected into one row, bounded by the number of weeks, and rows are fitted in batches with NumPy.
    """
    weeks = np.array(series.weeks)

    @F.arrow_udf("array<double>")
    def fit(histories: pa.Array) -> pa.Array:
        observations = histories.flatten()
        row_indices = np.repeat(np.arange(len(histories)), histories.value_lengths())
        profits = np.zeros((len(histories), len(weeks)))
        profits[row_indices, np.searchsorted(weeks, observations.field("elapsed"))] = (
            observations.field("profit")
        )
        return pa.array(_fit_lad_lines(weeks, profits).tolist(), pa.list_(pa.float64()))

    eligible_df = series.totals.filter(F.lit(len(weeks) >= 2))
    histories_df = eligible_df.groupBy(*series.keys).agg(
        F.collect_list(F.struct("elapsed", "profit")).alias("history")
    )
    return histories_df.withColumn("line", fit("history")).selectExpr(
        *series.keys,
        f"{len(weeks)} AS n_weeks",
        "line[0] AS intercept",
        "line[1] AS slope",
        "line[2] AS abs_error",
        f"line[0] + line[1] * {series.next_week} AS forecast",
    )


def _fit_lad_lines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the LAD intercept, slope and total absolute error for each row of ``y``.

    For a given slope the optimal intercept is the median residual, and the error is the sum of the upper half of
    the residuals minus that of the lower half. The error is convex in the slope, so bisection finds its minimum.
    """
    half = len(x) // 2
    high = np.ptp(y, axis=1, keepdims=True)
    low = -high
    for _ in range(_BISECTIONS):
        slope = (low + high) / 2
        x_by_residual = x[np.argpartition(y - slope * x, half, axis=1)]
        slope_too_low = x_by_residual[:, -half:].sum(
            axis=1, keepdims=True
        ) > x_by_residual[:, :half].sum(axis=1, keepdims=True)
        low = np.where(slope_too_low, slope, low)
        high = np.where(slope_too_low, high, slope)
    residuals = y - high * x
    intercept = np.median(residuals, axis=1, keepdims=True)
    return np.hstack(
        [intercept, high, np.abs(residuals - intercept).sum(axis=1, keepdims=True)]
    )
