"""Tests for forecasts against known results, and for fitted models against brute force and held-out weeks."""

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from branchtally.forecasting import learned, queries, robust, series, weekly
from branchtally.forecasting.series import WeeklySeries
from tests.support import create_df, collect_tuples


def make_weekly_series(
    spark, profits: dict[int | None, list[float | None]]
) -> WeeklySeries:
    """Build a WeeklySeries from each branch's weekly profits. A profit of None marks a week with no sales."""
    rows = [
        (branch, datetime(2024, 1, 3) + timedelta(weeks=week), float(profit))
        for branch, weekly_profits in profits.items()
        for week, profit in enumerate(weekly_profits)
        if profit is not None
    ]
    return WeeklySeries.of(
        create_df(spark, rows, "branch_id long, sale_date timestamp_ntz, profit double")
    )


@pytest.mark.parametrize(
    ("profits", "expected"),
    [
        ([5, 5], (0, None, None, None, None, None, None)),
        ([5, 8, 5], (1, 3, 8, None, None, None, None)),
        ([5, 0, 10, 20, 5], (3, 5, 10, 100, 10, -20, 30)),
    ],
)
def test_forecast_handles_short_series_and_changes_from_zero(spark, profits, expected):
    rows = [(week, float(profit), 1.0) for week, profit in enumerate(profits, start=1)]
    weeks = weekly.complete_weeks(
        weekly.weekly_totals(
            create_df(spark, rows, "week int, profit double, amount double")
        )
    )
    assert collect_tuples(weekly.forecast_summary(weeks))[0][:7] == approx(expected)
    assert weekly.history_with_projection(weeks).count() == (
        expected[0] and expected[0] + 1
    )


def test_linear_trend_forecast_is_exact_with_missing_weeks(spark):
    linear_series = make_weekly_series(
        spark, {1: [None if week in (4, 5) else 100 + 7 * week for week in range(12)]}
    )
    forecast = series.next_week_forecasts(linear_series).first()
    assert (forecast.slope, forecast.trend_forecast) == approx((7, 177))
    assert series.backtest(linear_series).where(
        "method = 'trend'"
    ).first().mae == approx(0, abs=1e-9)


@pytest.mark.parametrize("length", [4, 5, 22, 23])
def test_robust_trends_match_brute_force_minimum_absolute_error(spark, length):
    rng = np.random.default_rng(length)
    profits = {
        0: [1e9 if week == 2 else 3 * week for week in range(length)],
        1: [4] * length,
        2: [None, 50, *[None] * (length - 2)],
        **{
            branch: list(rng.lognormal(10, 2, length) * (rng.random(length) < 0.6))
            for branch in range(3, 20)
        },
    }
    trends = robust.robust_trends(make_weekly_series(spark, profits)).collect()
    assert len(trends) == len(profits)
    for trend in trends:
        y = np.array([profit or 0 for profit in profits[trend.branch_id][1:-1]])
        x = np.arange(len(y))
        min_error = min(
            np.abs(y - y[i] - (y[j] - y[i]) / (j - i) * (x - i)).sum()
            for i, j in combinations(x, 2)
        )
        assert (
            trend.abs_error
            == approx(min_error, abs=1e-5)
            == np.abs(y - trend.intercept - trend.slope * x).sum()
        )
        assert trend.forecast == approx(trend.intercept + trend.slope * len(y))


def test_insufficient_history_returns_no_rows(spark, empty_dir):
    assert robust.robust_trends(make_weekly_series(spark, {1: [1, 2, 3]})).isEmpty()
    assert learned.learned_forecasts(make_weekly_series(spark, {1: [1] * 17})).isEmpty()
    assert learned.learned_forecasts(
        make_weekly_series(spark, {None: [1] * 30})
    ).isEmpty()
    assert queries.robust_branch_trend(spark, empty_dir).isEmpty()
    assert queries.learned_weekly_forecast(spark, empty_dir).isEmpty()


def test_learned_forecast_beats_moving_average_on_held_out_weeks(spark, medium_dir):
    forecasts = queries.learned_weekly_forecast(spark, medium_dir).toArrow().to_pandas()
    assert set(
        forecasts.groupby("branch_id")
        .profit.agg(["size", "count"])
        .itertuples(index=False)
    ) == {(9, 8)}
    assert np.isfinite(forecasts.predicted_profit).all()
    assert ((forecasts.predicted_profit - forecasts.profit) ** 2).mean() < (
        (forecasts.baseline - forecasts.profit) ** 2
    ).mean()


def test_learned_forecast_has_no_leakage_from_current_or_future_weeks(spark):
    profits = {
        branch: list(np.random.default_rng(branch).uniform(50, 150, 70))
        for branch in range(6)
    }
    perturbed = {
        branch: [*weekly_profits[:-4], *[9e6 if branch else None] * 4]
        for branch, weekly_profits in profits.items()
    }
    before, after = (
        learned.learned_forecasts(make_weekly_series(spark, history))
        .where("branch_id = 1")
        .orderBy("week_start")
        .collect()
        for history in (profits, perturbed)
    )
    assert before[0].baseline == approx(np.mean(profits[1][-13:-9]))
    assert after[5].profit == 9e6
    assert [row.predicted_profit for row in after[:6]] == approx(
        [row.predicted_profit for row in before[:6]], rel=1e-4
    )


def test_learned_forecast_is_robust_to_single_outlier(spark):
    profits = {
        branch: list(np.random.default_rng(branch).uniform(0, 200, 120))
        for branch in range(60)
    }
    profits[0][60] = 1e9
    forecasts = (
        learned.learned_forecasts(make_weekly_series(spark, profits))
        .toArrow()
        .to_pandas()
    )
    assert ((forecasts.predicted_profit - forecasts.profit) ** 2).mean() < (
        (forecasts.baseline - forecasts.profit) ** 2
    ).mean()


@pytest.mark.parametrize("profit", [0, 5])
def test_learned_forecast_predicts_constant_profit(spark, profit):
    forecasts = learned.learned_forecasts(
        make_weekly_series(spark, {1: [profit] * 18})
    ).collect()
    assert [row.predicted_profit for row in forecasts] == approx([profit] * 9, abs=1e-3)
