"""Tests that approximate reports stay within their error bounds of the exact results."""

import math

import pytest

from branchtally.reports import queries
from branchtally.reports.selection import FILTER_COLUMNS
from branchtally.statements import build_statement
from tests.support import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_tier_edges_are_within_rank_error_bounds(spark, data_dir):
    sales = run_sql(
        f"SELECT year, amount FROM ({build_statement('enriched_fact')})", data_dir
    ).to_pandas()
    amounts_by_scope = {
        str(year): amounts for year, amounts in sales.groupby("year").amount
    }
    if amounts_by_scope:
        amounts_by_scope["all"] = sales.amount
    edges = queries.approx_tier_edges(spark, data_dir).collect()
    assert {row.scope: row.n_sales for row in edges} == {
        scope: len(amounts) for scope, amounts in amounts_by_scope.items()
    }
    for scope, n, *quartiles in edges:
        for p, estimate in zip((0.25, 0.75), quartiles):
            assert (amounts_by_scope[scope] < estimate).sum() <= (p + 0.001) * n + 1
            assert (amounts_by_scope[scope] <= estimate).sum() >= (p - 0.001) * n - 1


def test_approx_distinct_customers_are_within_error_bounds(spark, data_dir):
    exact_sql = f"""SELECT filter_id, coalesce(month, 0), count(*), count(DISTINCT customer_id)
        FROM ({build_statement("selected_sales")}) GROUP BY filter_id, ROLLUP (month)"""
    expected = sorted(zip(*run_sql(exact_sql, data_dir).to_pydict().values()))
    actual = sorted(queries.approx_distinct_customers(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, n_sales, estimate), (*_, n_customers) in zip(actual, expected):
        assert (
            abs(estimate - n_customers) <= max(2, 0.05 * n_customers)
            and 1 <= estimate <= n_sales
        )


def test_dashboard_sample_is_stratified_and_estimates_total(spark, data_dir):
    strata = list(FILTER_COLUMNS)
    sales = run_sql(
        f"SELECT * EXCLUDE (sale_date) FROM ({build_statement('shown_sales')})",
        data_dir,
    ).to_pandas()
    sample = queries.dashboard_sample(spark, data_dir).toArrow().to_pandas()
    assert sample.line_no.is_unique and len(sample.merge(sales)) == len(sample)

    variance = 0.0
    for stratum, amounts in sales.groupby(strata).amount:
        n = len(amounts)
        k = min(n, max(10, math.ceil(n / 100)))
        assert list(sample.groupby(strata).get_group(stratum).weight) == [n / k] * k
        variance += n * (n - k) / k * amounts.var() if k < n else 0
    assert abs(
        (sample.amount * sample.weight).sum() - sales.amount.sum()
    ) <= 5 * math.sqrt(variance)
