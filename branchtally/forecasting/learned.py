"""A global linear forecasting model trained across all series.

A branch's weekly profit is noisy, mostly because individual sales vary in size. Its share of the bank's sales
and its profit per sale are stable, and bank-wide weekly volume gives a low-noise seasonal signal. The model
learns a correction to the moving average from interaction features that multiply these three.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from branchtally.forecasting import BASE_WEEKS
from branchtally.forecasting.series import WeeklySeries
from branchtally.functions.arithmetic import total
from branchtally.operators.columns import union_all
from branchtally.sources.scratch import materialize

HELD_OUT_WEEKS = 8

_QUARTER, _YEAR = 13, 52
# Prior weight, in number of sales, for smoothing a series' profit per sale toward the bank-wide average.
_PRIOR_SALES = 500
_FEATURES = {
    "level": "level",
    "by_quarter_share": "per_sale * quarter_share * recent_volume",
    "by_year_share": "per_sale * year_share * recent_volume",
    "by_last_week": "per_sale * quarter_share * last_volume",
    "by_season": "per_sale * quarter_share * recent_volume * seasonal_step",
}


def learned_forecasts(
    series: WeeklySeries, holdout_weeks: int = HELD_OUT_WEEKS
) -> DataFrame:
    """Predict the last ``holdout_weeks`` weeks and next week, alongside the moving average baseline.

    To avoid leakage, training uses only weeks before the holdout period, and each week's features use only
    earlier weeks. The result is empty if the training period is shorter than the holdout period.
    """
    if len(series.weeks) < 2 * holdout_weeks or series.totals.isEmpty():
        return _build_forecast_report(
            series, _build_features(series, F.col("profit")), F.col("baseline")
        ).limit(0)

    is_training = F.col("elapsed") < series.weeks[-holdout_weeks]
    features_df = materialize(
        _build_features(series, _clipped_profit(series.totals.filter(is_training))),
        "forecast-examples",
    )
    train_df = features_df.filter(
        is_training & F.col("baseline").isNotNull()
    ).withColumn("label", F.expr("tamed - level"))
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    weights = LinearRegression(fitIntercept=False).fit(assembled_df).coefficients
    correction = sum(
        F.col(name) * float(weight) for name, weight in zip(_FEATURES, weights)
    )
    return _build_forecast_report(
        series, features_df.filter(~is_training), F.col("level") + correction
    )


def _build_forecast_report(
    series: WeeklySeries, features_df: DataFrame, prediction: Column
) -> DataFrame:
    return features_df.select(
        *series.keys,
        series.monday(F.col("elapsed")).alias("week_start"),
        F.when(F.col("elapsed") < series.next_week, F.col("profit")).alias("profit"),
        "baseline",
        prediction.alias("predicted_profit"),
    )


def _clipped_profit(totals_df: DataFrame) -> Column:
    """Clip weekly profit to a plausible range for its sales count, limiting the effect of outliers on training."""
    weekly_df = totals_df.groupBy("elapsed").agg(
        F.expr("sum(abs(profit)) / sum(n_sales) AS per_sale")
    )
    median_per_sale = weekly_df.agg(F.median("per_sale")).first()[0]
    limit = F.lit(median_per_sale) * (3 * F.col("n_sales") + 100)
    return F.greatest(-limit, F.least(limit, F.col("profit")))


def _build_features(series: WeeklySeries, clipped_profit: Column) -> DataFrame:
    def sum_preceding(name: str, n_weeks: int | None = None) -> Column:
        return F.sum(name).over(_preceding_window(series.in_order, n_weeks))

    def compute_sales_share(n_weeks: int) -> Column:
        return F.try_divide(
            sum_preceding("n_sales", n_weeks), sum_preceding("bank_sales", n_weeks)
        )

    bank_per_sale = F.try_divide(
        sum_preceding("bank_profit"), sum_preceding("bank_sales")
    )
    history_df = (
        series.filled(with_next_week=True)
        .withColumn("tamed", clipped_profit)
        .join(_bank_weekly_totals(series, clipped_profit), "elapsed")
    )
    history_df = history_df.withColumns(
        {
            "baseline": F.avg("profit").over(
                _preceding_window(series.in_order, BASE_WEEKS)
            ),
            "level": F.avg("tamed").over(
                _preceding_window(series.in_order, BASE_WEEKS)
            ),
            "per_sale": (sum_preceding("tamed") + bank_per_sale * _PRIOR_SALES)
            / (sum_preceding("n_sales") + _PRIOR_SALES),
            "quarter_share": compute_sales_share(_QUARTER),
            "year_share": compute_sales_share(_YEAR),
        }
    )
    feature_exprs = [
        f"coalesce({formula}, 0) AS {name}" for name, formula in _FEATURES.items()
    ]
    return history_df.selectExpr(
        *series.keys, "elapsed", "profit", "tamed", "baseline", *feature_exprs
    )


def _bank_weekly_totals(series: WeeklySeries, clipped_profit: Column) -> DataFrame:
    """Aggregate all series to one row per week, with bank-wide totals and lagged volume features."""
    weekly = union_all([series.totals, series.calendar(with_next_week=True)]).groupBy(
        "elapsed"
    )
    weekly = weekly.agg(
        total("n_sales").alias("bank_sales"), total(clipped_profit).alias("bank_profit")
    )

    week_window = Window.orderBy("elapsed")
    prior_year_volume = F.avg("bank_sales").over(
        week_window.rangeBetween(-_YEAR - 1, -_YEAR + 1)
    )
    prior_year_baseline = F.avg("bank_sales").over(
        week_window.rangeBetween(-_YEAR - BASE_WEEKS, -_YEAR - 1)
    )
    return weekly.withColumns(
        {
            "recent_volume": F.avg("bank_sales").over(
                _preceding_window(week_window, BASE_WEEKS)
            ),
            "last_volume": F.lag("bank_sales").over(week_window),
            "seasonal_step": F.try_divide(
                prior_year_volume - prior_year_baseline,
                prior_year_volume + prior_year_baseline,
            ),
        }
    )


def _preceding_window(window: WindowSpec, n_weeks: int | None) -> WindowSpec:
    return window.rowsBetween(-n_weeks if n_weeks else Window.unboundedPreceding, -1)
