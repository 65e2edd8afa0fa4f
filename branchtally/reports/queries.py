"""Entry points for running reports on a directory of Parquet sources.

Each report builds only the parts of the fact table it needs. Unless stated otherwise, reports cover visible
sales, which the dashboard shows by default: those whose customer has a non-null region and segment.

Reports that accept ``warehouse_dir`` read the fact table stored there, and build one only if it is omitted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from branchtally.plans.fact import read_fact, store_fact, with_sale_attributes
from branchtally.plans.queries import etl_delivered_files
from branchtally.plans.warehouse import Warehouse
from branchtally.reports import (
    baskets,
    branches,
    customers,
    dashboard,
    estimates,
    geography,
    pages,
    products,
    publish,
    selection,
    summary,
)
from branchtally.reports.inputs import (
    load_visible_branch_sales,
    load_visible_customer_totals,
    load_visible_rate_diffs,
    shown_sales,
    materialize_columns,
)
from branchtally.reports.selection import (
    FILTER_COLUMNS,
    SavedSelections,
    filter_visible_customers,
)
from branchtally.sources.scratch import materialize, create_scratch_folder
from branchtally.sources.tables import read_source, replace_table


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, regions, segments and product types available as dashboard filters."""
    return selection.filter_options(Warehouse.open(spark, data_dir).located_sales)


def dashboard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that match each saved selection."""
    sales = shown_sales(spark, data_dir).select(
        "line_no", *FILTER_COLUMNS, "amount", "profit"
    )
    return _read_saved_selections(spark, data_dir).assign(sales)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit, amount, mean rate and strategic sales KPIs with their display labels."""
    return summary.kpi_cards(load_visible_customer_totals(spark, data_dir))


def amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount quartiles for all sales and for visible sales."""
    sales = Warehouse.open(spark, data_dir).located_sales.select(
        *FILTER_COLUMNS, "amount"
    )
    return summary.amount_quartiles(materialize(sales, "amounts"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit and amount by month of the year, flagging the best and worst months."""
    return summary.monthly_trend(shown_sales(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``dashboard_cube`` table with the KPIs for every filter combination and return it."""
    cube = summary.dashboard_cube(
        *_get_sales_and_customers(Warehouse.open(spark, data_dir))
    )
    return replace_table(
        cube, report_dir or create_scratch_folder(spark, "reports"), "dashboard_cube"
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by profit and by mean rate, both ascending."""
    return products.product_ranking(shown_sales(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year profit growth per product."""
    return products.product_monthly_growth(shown_sales(spark, data_dir))


def tiers_within_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-product amount tiers with bank-wide tiers across all sales."""
    return products.tiers_within_product(
        materialize_columns(Warehouse.open(spark, data_dir).sales, "product", "amount")
    )


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-product rate outliers across all sales, for pricing review."""
    sales = Warehouse.open(spark, data_dir).sales
    return products.rate_outliers(
        materialize_columns(sales, "customer_id", "branch_id", "product", "rate")
    )


def product_cross_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that customers in each segment hold together, to guide cross-selling."""
    return baskets.product_cross_holding(
        *_get_sales_and_customers(Warehouse.open(spark, data_dir))
    )


def segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by profit and by rate difference from the product mean."""
    return customers.segment_ranking(load_visible_rate_diffs(spark, data_dir))


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable sales."""
    return customers.top_sales(shown_sales(spark, data_dir))


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable sales with the dashboard's display columns and Spanish headings."""
    return pages.with_headings(top_sales(spark, data_dir).orderBy("rank"), "top_sales")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all sales per customer, including customers missing from the customer table."""
    warehouse = Warehouse.open(spark, data_dir)
    return customers.customer_summary(warehouse.sales, warehouse.customers)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable customers per year and segment."""
    return customers.top_customers(
        *_get_sales_and_customers(Warehouse.open(spark, data_dir))
    )


def profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated profit is among top customers and whether they are flagged as strategic."""
    return customers.profit_concentration(
        *_get_sales_and_customers(Warehouse.open(spark, data_dir))
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention and value of each quarterly first-purchase cohort, per segment."""
    return customers.customer_retention(
        *_get_sales_and_customers(Warehouse.open(spark, data_dir))
    )


def geography_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer home regions, departments and cities by profit."""
    return geography.geography_ranking(load_visible_customer_totals(spark, data_dir))


def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up profit from city level to the bank-wide total."""
    return geography.geography_drilldown(load_visible_customer_totals(spark, data_dir))


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer home region and branch region."""
    warehouse = Warehouse.open(spark, data_dir)
    sales, visible_customers = _get_sales_and_customers(warehouse)
    return geography.region_flows(
        warehouse.with_branch_region(sales), visible_customers
    )


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches and their managers by profit."""
    return branches.branch_scorecard(load_visible_branch_sales(spark, data_dir))


def branch_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by ascending mean rate."""
    return branches.branch_rate_ranking(load_visible_branch_sales(spark, data_dir))


def best_worst_month_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst month per branch and year."""
    return branches.best_worst_month_by_branch(
        load_visible_branch_sales(spark, data_dir)
    )


def branch_rank_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter rank changes for branches and their managers."""
    return branches.branch_rank_by_quarter(load_visible_branch_sales(spark, data_dir))


def branch_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per branch and year."""
    return branches.branch_customer_counts(
        *_get_sales_and_customers(Warehouse.open(spark, data_dir))
    )


def approx_tier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount quartiles of all sales, overall and per year, to monitor drift in tier boundaries."""
    return estimates.approx_tier_edges(Warehouse.open(spark, data_dir).sales)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers for each saved selection."""
    sales = Warehouse.open(spark, data_dir).located_sales
    return estimates.approx_distinct_customers(
        sales, _read_saved_selections(spark, data_dir)
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that account for at least 2% of all sales at a branch."""
    return estimates.frequent_customers(Warehouse.open(spark, data_dir).sales)


def dashboard_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a weighted sample of about 1% of sales, for quick previews."""
    sales = materialize_columns(
        shown_sales(spark, data_dir), *FILTER_COLUMNS, "amount", "profit", "rate"
    )
    return estimates.dashboard_sample(sales, seed)


def page_executive_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the executive summary page's measures for each saved selection."""
    return _build_saved_selection_pages(
        spark, data_dir, warehouse_dir, pages.executive_summary_page
    )


def page_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the products page's measures for each saved selection."""
    return _build_saved_selection_pages(
        spark, data_dir, warehouse_dir, pages.products_page
    )


def page_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the customers page's measures for each saved selection."""
    return _build_saved_selection_pages(
        spark, data_dir, warehouse_dir, pages.customers_page
    )


def page_geography(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the geography page's measures for each saved selection."""
    return _build_saved_selection_pages(
        spark, data_dir, warehouse_dir, pages.geography_page
    )


def page_branches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the branches page's measures for each saved selection."""
    return _build_saved_selection_pages(
        spark, data_dir, warehouse_dir, pages.branches_page
    )


def page_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the weekly history of all sales with its trend line, base weeks and projection."""
    return pages.forecast_page(
        _read_or_build_fact(spark, data_dir, warehouse_dir)
    ).tables()["series"]


def dashboard_from_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the measures of all six pages for each saved selection, from one snapshot of the stored fact table."""
    warehouse_dir = warehouse_dir or _build_temp_warehouse(spark, data_dir)
    return dashboard.Dashboard.open(
        spark, warehouse_dir, _read_saved_selections(spark, data_dir)
    ).long_form()


def extra_column_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate each saved selection's sales by the extra columns in the delivered files, such as sales channel."""
    if warehouse_dir is None:
        warehouse_dir = create_scratch_folder(spark, "warehouse")
        etl_delivered_files(spark, data_dir, warehouse_dir)
    fact = read_fact(spark, warehouse_dir, extras=True)
    return dashboard.extra_column_report(fact, _read_saved_selections(spark, data_dir))


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite all standard reports in ``report_dir`` from one fact table snapshot and return a summary of each."""
    fact = _read_or_build_fact(spark, data_dir, warehouse_dir)
    return publish.publish_reports(
        fact, report_dir or create_scratch_folder(spark, "reports")
    )


def _read_saved_selections(spark: SparkSession, data_dir: str) -> SavedSelections:
    return SavedSelections(read_source(spark, data_dir, "saved_filters"))


def _build_saved_selection_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    page: Callable[..., pages.Page],
) -> DataFrame:
    return page(
        _read_or_build_fact(spark, data_dir, warehouse_dir),
        _read_saved_selections(spark, data_dir),
    ).long_form()


def _read_or_build_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return read_fact(spark, warehouse_dir or _build_temp_warehouse(spark, data_dir))


def _build_temp_warehouse(spark: SparkSession, data_dir: str) -> str:
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    with Warehouse.open(spark, data_dir) as warehouse:
        store_fact(warehouse.fact, warehouse_dir)
    return warehouse_dir


def _get_sales_and_customers(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return with_sale_attributes(warehouse.sales), filter_visible_customers(
        warehouse.located_customers
    )
