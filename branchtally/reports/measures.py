"""Shared definitions of the report measures.

Every measure is derived from additive aggregates, so a report gives the same results from raw sales and from
the output of ``compute_subtotals``, and a mean is never computed as a mean of means.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUBTOTAL_EXPRS = {
    "sales": "count(*)",
    "amount": "sum(amount)",
    "profit": "sum(profit)",
    "flags": "sum(is_strategic)",
    "rates": "sum(rate)",
    "rated_sales": "count(rate)",
    "rate_diffs": "sum(rate_diff)",
    "compared_sales": "count(rate_diff)",
}

MEASURES = {
    "n_sales": "coalesce({sales}, 0)",
    "amount": "coalesce({amount}, 0)",
    "profit": "coalesce({profit}, 0)",
    "strategic_sales": "coalesce({flags}, 0)",
    "mean_rate": "try_divide({rates}, {rated_sales})",
    "rate_pct": "try_divide({rates}, {rated_sales}) * 100",
    "rate_diff_pct": "try_divide({rate_diffs}, {compared_sales}) * 100",
}


def build_measure_columns(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions for ``measures``. ``df`` may hold raw sales or subtotals."""
    subtotal_exprs = _get_subtotal_exprs(df)
    return [
        F.expr(f"{MEASURES[name].format(**subtotal_exprs)} AS {name}")
        for name in measures
    ]


def build_subtotal_columns(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Build the partial aggregates needed to compute ``measures`` later."""
    formulas = " ".join(MEASURES[name] for name in ("n_sales", *measures))
    return [
        F.expr(f"{expr} AS _{name}")
        for name, expr in _get_subtotal_exprs(df).items()
        if f"{{{name}}}" in formulas
    ]


def compute_subtotals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pre-aggregate to one row per combination of ``keys``, including null keys."""
    return df.groupBy(*keys).agg(*build_subtotal_columns(df, measures))


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, excluding rows with a null in any key."""
    filtered_df = (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)) if keys else df
    )
    return filtered_df.groupBy(*keys).agg(*build_measure_columns(df, measures))


def _get_subtotal_exprs(df: DataFrame) -> dict[str, str]:
    return (
        {name: f"sum(_{name})" for name in _SUBTOTAL_EXPRS}
        if "_sales" in df.columns
        else _SUBTOTAL_EXPRS
    )
