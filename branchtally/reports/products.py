"""Product reports. Product names are free text and are matched exactly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.functions.arithmetic import change_pct
from branchtally.functions.classes import amount_tier, product_type
from branchtally.operators.lookup import lookup
from branchtally.operators.quantiles import exact_quantiles
from branchtally.operators.ranking import with_position
from branchtally.plans.fact import tier_edges, with_amount_tier
from branchtally.reports.charts import PROFIT_BY_PRODUCT, RATE_BY_PRODUCT
from branchtally.reports.measures import summarize
from branchtally.session import run_concurrently
from branchtally.sources.scratch import materialize


def product_ranking(sales: DataFrame) -> DataFrame:
    """Rank products by profit and by mean rate, both ascending."""
    products = summarize(sales, ["product"], ["profit", "rate_pct"])
    products = products.select(
        "product",
        product_type(F.col("product")).alias("product_type"),
        "profit",
        "rate_pct",
    )
    products = with_position(products, "profit_position", PROFIT_BY_PRODUCT.order())
    return with_position(products, "rate_position", RATE_BY_PRODUCT.order())


def product_monthly_growth(sales: DataFrame) -> DataFrame:
    """Return monthly profit per product with month-over-month growth, year-over-year growth and year-to-date totals."""
    month_window = Window.partitionBy("product").orderBy(F.expr("year * 12 + month"))

    def compute_growth(lag_months: int) -> Column:
        return change_pct(
            F.col("profit"),
            F.max("profit").over(month_window.rangeBetween(-lag_months, -lag_months)),
        )

    year_to_date = F.sum("profit").over(
        Window.partitionBy("product", "year").orderBy("month")
    )
    monthly_profit = summarize(sales, ["product", "year", "month"], ["profit"])
    return monthly_profit.withColumns(
        {
            "month_growth_pct": compute_growth(1),
            "year_growth_pct": compute_growth(12),
            "year_to_date": year_to_date,
        }
    )


def tiers_within_product(sales: DataFrame) -> DataFrame:
    """Compare tiers based on each product's exact quartiles with bank-wide tiers. ``sales`` should be materialized."""
    product_sales = sales.filter("product IS NOT NULL")
    jobs = {
        "bank": lambda: tier_edges(sales),
        "products": lambda: materialize(
            exact_quantiles(product_sales, "amount", by=["product"]),
            "product-quartiles",
        ),
    }
    boundaries = run_concurrently(sales.sparkSession, jobs)
    tiered = with_amount_tier(
        lookup(product_sales, boundaries["products"], "product"), boundaries["bank"]
    )
    tiered = tiered.withColumn(
        "product_tier", amount_tier(F.col("amount"), F.col("q1"), F.col("q3"))
    )
    return summarize(
        tiered,
        ["product", "product_tier", "amount_tier", "q1", "q3"],
        ["n_sales", "amount"],
    )


def rate_outliers(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return sales whose rate is more than ``threshold`` standard deviations from their product's mean.

    ``sales`` is scanned twice and should be materialized.
    """
    rated_sales = sales.select(
        "line_no", "customer_id", "branch_id", "product", "rate"
    ).dropna(subset=["product", "rate"])
    stddev = F.expr("IF(min(rate) < max(rate), stddev_samp(rate), NULL) AS spread")
    product_stats = materialize(
        rated_sales.groupBy("product").agg(F.avg("rate").alias("mean"), stddev),
        "product-rates",
    )
    scored = lookup(rated_sales, product_stats, "product").selectExpr(
        *rated_sales.columns,
        "rate - mean AS rate_diff",
        "try_divide(rate - mean, spread) AS z_score"
    )
    return scored.filter(F.abs("z_score") > threshold)
