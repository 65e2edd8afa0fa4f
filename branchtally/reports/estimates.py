"""Low-cost exploratory reports for very large tables: sketches, heavy hitters and weighted sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.operators.ranking import top_rows
from branchtally.operators.sampling import stratified_sample
from branchtally.reports.selection import FILTER_COLUMNS, Selections

# These give a quantile rank error of at most 1/5000 and a standard error of 0.8% on distinct counts.
_QUANTILE_ACCURACY = 5000
_HLL_LG_CONFIG_K = 14


def approx_tier_edges(sales: DataFrame) -> DataFrame:
    """Estimate the amount quartiles, overall and per year, in a single pass."""
    year_rollup = sales.select(F.year("sale_date").alias("year"), "amount").rollup(
        "year"
    )
    quartiles = year_rollup.agg(
        F.count("*").alias("n_sales"),
        F.percentile_approx("amount", [0.25, 0.75], _QUANTILE_ACCURACY).alias("edges"),
    )
    return quartiles.selectExpr(
        "coalesce(string(year), 'all') AS scope",
        "n_sales",
        "edges[0] AS q1",
        "edges[1] AS q3",
    )


def approx_distinct_customers(fact: DataFrame, selections: Selections) -> DataFrame:
    """Estimate distinct customers per selection and month of the year. Month 0 covers all months.

    One HyperLogLog sketch is built per filter combination and month, so each selection only merges sketches.
    """
    sketches = (
        selections.narrow(fact)
        .groupBy(*FILTER_COLUMNS, "month")
        .agg(
            F.count("*").alias("n_sales"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    period_sketches = selections.assign(sketches).withColumn(
        "month", F.expr("explode(array(month, 0))")
    )
    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("n_sales")
    )
    return period_sketches.groupBy(*selections.keys, "month").agg(
        F.sum("n_sales").alias("n_sales"), estimate.alias("approx_customers")
    )


def frequent_customers(sales: DataFrame, share_denominator: int = 50) -> DataFrame:
    """Return customers with at least ``1 / share_denominator`` of a branch's sales, using exact counts.

    At most ``share_denominator`` customers per branch can qualify, so each task emits only its top counts. The
    branch total is the row with a null ``customer_id``; it ranks first, so the top-N filter always retains it.
    """
    branch_sales = sales.filter("branch_id IS NOT NULL")
    counts = branch_sales.groupingSets(
        [["branch_id", "customer_id"], ["branch_id"]], "branch_id", "customer_id"
    ).count()
    top_counts = top_rows(
        counts,
        [F.desc("count"), "customer_id"],
        share_denominator + 1,
        by=["branch_id"],
    )
    with_totals = top_counts.withColumn(
        "branch_sales", F.max("count").over(Window.partitionBy("branch_id"))
    )
    heavy_hitters = with_totals.filter(
        f"customer_id IS NOT NULL AND count * {share_denominator} >= branch_sales"
    )
    return heavy_hitters.selectExpr(
        "branch_id", "customer_id", "count AS approx_sales", "branch_sales"
    )


def dashboard_sample(
    sales: DataFrame,
    seed: int = 0,
    downsample_factor: int = 100,
    min_per_stratum: int = 10,
) -> DataFrame:
    """Return a weighted stratified sample covering every filter combination. ``sales`` should be materialized."""

    def get_sample_size(stratum_size: Column) -> Column:
        return F.greatest(
            F.ceil(stratum_size / downsample_factor), F.lit(min_per_stratum)
        )

    return stratified_sample(sales, FILTER_COLUMNS, "line_no", get_sample_size, seed)
