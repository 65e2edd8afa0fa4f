"""Refresh all standard reports from one snapshot of the fact table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.forecasting import weekly
from branchtally.functions.arithmetic import total
from branchtally.operators.columns import union_all
from branchtally.reports import branches, customers, geography, products, summary
from branchtally.reports.selection import filter_options, filter_visible_sales
from branchtally.session import run_concurrently
from branchtally.sources.tables import replace_table


def get_standard_report_builders(fact: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each standard report, keyed by report name."""
    sales = filter_visible_sales(fact)
    weeks = weekly.complete_weeks(weekly.weekly_totals(fact))
    return {
        "filter_options": partial(filter_options, fact),
        "kpi_cards": partial(summary.kpi_cards, sales),
        "amount_quartiles": partial(summary.amount_quartiles, fact),
        "monthly_trend": partial(summary.monthly_trend, sales),
        "product_ranking": partial(products.product_ranking, sales),
        "segment_ranking": partial(customers.segment_ranking, sales),
        "geography_ranking": partial(geography.geography_ranking, sales),
        "top_sales": partial(customers.top_sales, sales),
        "branch_scorecard": partial(branches.branch_scorecard, sales),
        "branch_rate_ranking": partial(branches.branch_rate_ranking, sales),
        "forecast_summary": partial(weekly.forecast_summary, weeks),
        "page_forecast": partial(weekly.history_with_projection, weeks),
    }


def publish_reports(fact: DataFrame, report_dir: str) -> DataFrame:
    """Overwrite each standard report's table in ``report_dir`` and return a summary of the written tables.

    ``fact`` should be a stored table: the reports run concurrently, and each scans only the columns it needs.
    """

    def publish_report(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        published = replace_table(build_report(), report_dir, name)
        return published.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            F.lit(len(published.columns)).alias("n_columns"),
            (
                total("profit")
                if "profit" in published.columns
                else F.lit(None).cast("double")
            ).alias("total_profit"),
        )

    jobs = {
        name: partial(publish_report, name, build_report)
        for name, build_report in get_standard_report_builders(fact).items()
    }
    return union_all(run_concurrently(fact.sparkSession, jobs).values())
