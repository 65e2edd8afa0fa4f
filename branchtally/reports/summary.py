"""Bank-wide metrics: KPI cards, monthly trend, amount quartiles and the precomputed cube."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.functions.labels import (
    count_label,
    money_label,
    percent_label,
    whole_money_label,
)
from branchtally.operators.columns import union_all
from branchtally.operators.quantiles import exact_quantiles
from branchtally.reports.charts import MONTHLY_TREND
from branchtally.reports.measures import (
    build_measure_columns,
    build_subtotal_columns,
    compute_subtotals,
    summarize,
)
from branchtally.reports.selection import FILTER_COLUMNS, filter_visible_sales
from branchtally.session import run_concurrently

KPI_MEASURES = ("profit", "amount", "rate_pct", "strategic_sales")


def kpi_cards(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four KPIs and their display labels."""
    labels = {
        "profit_label": money_label(F.col("profit")),
        "amount_label": money_label(F.col("amount")),
        "rate_label": percent_label(F.col("rate_pct")),
        "strategic_label": count_label(F.col("strategic_sales")),
    }
    return summarize(sales, by, KPI_MEASURES).withColumns(labels)


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate profit and amount by month of the year, and flag the best and worst months."""
    return mark_best_and_worst(MONTHLY_TREND.figures(sales)).orderBy("month")


def mark_best_and_worst(monthly_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag the highest- and lowest-profit months in each group of at most twelve. Ties go to the earlier month."""

    def is_top_ranked(order: Column) -> Column:
        return F.row_number().over(Window.partitionBy(*by).orderBy(order, "month")) == 1

    return monthly_totals.withColumns(
        {
            "is_best": is_top_ranked(F.desc("profit")),
            "is_worst": is_top_ranked(F.asc("profit")),
        }
    )


def with_quartile_labels(quartiles: DataFrame) -> DataFrame:
    """Add display labels for ``q1`` and ``q3``."""
    return quartiles.withColumns(
        {f"{name}_label": whole_money_label(F.col(name)) for name in ("q1", "q3")}
    )


def amount_quartiles(fact: DataFrame) -> DataFrame:
    """Compute exact amount quartiles for all sales (used for the tiers) and visible sales (used in the caption)."""

    def compute_quartiles(scope: str, sales: DataFrame) -> DataFrame:
        return exact_quantiles(sales, "amount").selectExpr(
            f"'{scope}' AS scope", "n AS n_sales", "q1", "q3"
        )

    jobs = {
        "all": lambda: compute_quartiles("all", fact),
        "shown": lambda: compute_quartiles("shown", filter_visible_sales(fact)),
    }
    return with_quartile_labels(
        union_all(run_concurrently(fact.sparkSession, jobs).values())
    )


def dashboard_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of KPIs and exact customer counts over the filter columns, where null means all values.

    A distinct customer count in a cube would shuffle sixteen copies of the sales. A customer has one region
    and one segment, so double counting is possible only across years and product types. Flagging each customer's
    first row at each grain turns the distinct counts into sums, and the cube runs on a few hundred subtotals.
    """
    measures = ("amount", "profit", "strategic_sales", "mean_rate")
    customer_subtotals = compute_subtotals(
        sales,
        ["customer_id", "year", "product_type"],
        ["amount", "profit", "mean_rate"],
    )
    customer_subtotals = customer_subtotals.repartition("customer_id").join(
        customers, "customer_id"
    )

    def build_first_row_flag(*keys: str) -> Column:
        window = Window.partitionBy("customer_id", *keys).orderBy(
            "year", "product_type"
        )
        return (F.row_number().over(window) == 1).cast("long")

    first_row_flags = {
        "per_both": F.lit(1),
        "per_year": build_first_row_flag("year"),
        "per_type": build_first_row_flag("product_type"),
        "overall": build_first_row_flag(),
    }
    flagged_df = customer_subtotals.withColumns(
        {**first_row_flags, "_flags": F.expr("_sales * is_strategic")}
    )
    subtotals = flagged_df.groupBy(*FILTER_COLUMNS).agg(
        *build_subtotal_columns(flagged_df, measures),
        *[F.sum(name).alias(name) for name in first_row_flags],
    )
    n_customers = F.expr(
        "IF(grouping(year) = 0, IF(grouping(product_type) = 0, sum(per_both), sum(per_year)),"
        " IF(grouping(product_type) = 0, sum(per_type), sum(overall))) AS n_customers"
    )
    return subtotals.cube(*FILTER_COLUMNS).agg(
        *build_measure_columns(subtotals, ["n_sales"]),
        n_customers,
        *build_measure_columns(subtotals, measures),
    )
