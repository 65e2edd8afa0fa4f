"""Build the full dashboard and the extra column report from one snapshot of the stored fact table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.operators.columns import quoted, union_all
from branchtally.plans.fact import extra_columns, read_fact
from branchtally.reports import pages
from branchtally.reports.measures import (
    build_measure_columns,
    compute_subtotals,
    summarize,
)
from branchtally.reports.selection import (
    FILTER_COLUMNS,
    Selection,
    Selections,
    filter_options,
)
from branchtally.session import run_concurrently

_FILTERED_PAGES = {
    "page_executive_summary": pages.executive_summary_page,
    "page_products": pages.products_page,
    "page_customers": pages.customers_page,
    "page_geography": pages.geography_page,
    "page_branches": pages.branches_page,
}


@dataclass(frozen=True)
class Dashboard:
    """The six dashboard pages, keyed by name, and the available filter options."""

    pages: Mapping[str, pages.Page]
    options: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        warehouse_dir: str,
        selections: Selections = Selection(),
    ) -> "Dashboard":
        """Build the pages concurrently. The fact table's files are listed once, so all pages read the same snapshot."""
        fact = read_fact(spark, warehouse_dir)
        jobs = {
            name: partial(build_page, fact, selections)
            for name, build_page in _FILTERED_PAGES.items()
        }
        jobs["page_forecast"] = partial(pages.forecast_page, fact)
        return cls(run_concurrently(spark, jobs), filter_options(fact))

    def long_form(self) -> DataFrame:
        """Union the measures of all pages in long format. Forecast rows are not tied to a selection."""
        return union_all(
            page.long_form().select(F.lit(name).alias("page"), "*")
            for name, page in self.pages.items()
        )


def extra_column_report(
    fact: DataFrame, selections: Selections = Selection()
) -> DataFrame:
    """Aggregate the selected sales by extra column and value, with each group's share of the selection's sales count."""
    by = selections.keys
    keys = ["column_name", "value"]
    measures = ["n_sales", "amount", "profit", "mean_rate"]
    sales = selections.narrow(fact)
    extras = extra_columns(fact)
    pairs = [
        F.struct(F.lit(name), F.col(quoted(column)).cast("string"))
        for name, column in extras.items()
    ]
    pairs = F.array(*pairs).cast("array<struct<column_name: string, value: string>>")
    unpivoted = sales.select(
        *FILTER_COLUMNS, "amount", "profit", "rate", F.inline(pairs)
    ).filter("value IS NOT NULL")
    report = summarize(
        selections.assign(
            compute_subtotals(unpivoted, [*FILTER_COLUMNS, *keys], measures)
        ),
        [*by, *keys],
        measures,
    )

    totals = selections.assign(
        compute_subtotals(sales.select(*FILTER_COLUMNS), FILTER_COLUMNS, [])
    )
    totals = (
        totals.groupBy(*by)
        .agg(*build_measure_columns(totals, ["n_sales"]))
        .toDF(*by, "selected")
    )
    with_totals = (
        report.join(totals, list(by))
        if by
        else report.withColumn("selected", totals.scalar())
    )
    return with_totals.withColumn(
        "sales_share", F.col("n_sales") / F.col("selected")
    ).drop("selected")
