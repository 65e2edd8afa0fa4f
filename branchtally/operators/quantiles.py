"""Exact quantiles by iterative histogram refinement.

Spark's ``percentile`` collects every distinct value of a group in one task. Here a first pass counts the
values in logarithmic bands to find the bracket (value range) containing each target rank. Each further pass
subdivides only those brackets, until they are small enough to count per value. Only counts are shuffled, a
window partition holds at most one bounded histogram, and a trillion rows take three passes over one column.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchtally.operators.sizes import fits_broadcast, shuffle_width
from branchtally.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}

# The band index is monotonically non-decreasing in the value. About 91,000 bands cover all doubles.
_BAND = "floor(signum(_value) * log1p(abs(_value)) * 64)"
_SLOTS = 200_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
    *,
    assign: Callable[[DataFrame], DataFrame] | None = None,
    slots: int = _SLOTS,
) -> DataFrame:
    """Return each group's non-null count ``n`` and one quantile column per entry in ``probabilities``.

    Quantile p is interpolated linearly at zero-based sorted position p(n - 1). Values must be finite and group
    keys non-null. Without ``by`` the result always has one row. ``df`` is scanned more than once, so it should
    be materialized. ``slots`` caps the number of buckets that a bracket is split into.

    For overlapping groups, pass ``assign`` to derive ``by`` from the other columns, emitting a row once per group
    it belongs to. It is applied only to aggregated counts and to rows in the target bands, never to the full input.
    """
    keys = [name for name in df.columns if name != column] if assign else by
    values = df.select(*keys, F.col(column).cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    values = values.selectExpr("*", f"{_BAND} AS _band")

    bands = _bucket_stats(values, [*keys, "_band"])
    if assign:
        merge_exprs = (
            "sum(_size) AS _size",
            "min(_low) AS _low",
            "max(_high) AS _high",
        )
        bands = assign(bands).groupBy(*by, "_band").agg(*map(F.expr, merge_exprs))

    def refine(brackets: DataFrame) -> DataFrame:
        grouped = (
            assign(values.join(brackets.select("_band"), "_band", "left_semi"))
            if assign
            else values
        )
        return _narrow_brackets(grouped, brackets, by, slots)

    brackets = materialize(_initial_brackets(bands, by, probabilities), "brackets")
    while not brackets.filter(f"_size > {slots} AND _low < _high").isEmpty():
        brackets = materialize(refine(brackets), "brackets")

    quantiles = [
        F.expr(f"{_interpolation(probability)} AS {name}")
        for name, probability in probabilities.items()
    ]
    return (
        refine(brackets)
        .groupBy(*by)
        .agg(F.expr("coalesce(max(n), 0) AS n"), *quantiles)
    )


def _position(probability: float) -> str:
    return f"((n - 1) * {probability}D)"


def _interpolation(probability: float) -> str:
    lower, upper = (
        f"max(IF(_rank = {round_fn}{_position(probability)}, _low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({_position(probability)} % 1)"


def _bucket_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        *map(
            F.expr, ("count(*) AS _size", "min(_value) AS _low", "max(_value) AS _high")
        )
    )


def _find_slot(rank_col: str, histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the bucket containing the rank in ``rank_col``, with the offset into that bucket as ``_skip``."""
    matched = histogram.filter(
        f"{rank_col} >= _before AND {rank_col} < _before + _size"
    )
    return matched.selectExpr(
        *by,
        "n",
        "_rank",
        "_band",
        "_size",
        "_low",
        "_high",
        f"{rank_col} - _before AS _skip",
    )


def _values_before(keys: Sequence[str], bucket_col: str) -> Column:
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy(bucket_col)) - F.col(
        "_size"
    )


def _initial_brackets(
    bands: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    group_size = F.sum("_size").over(Window.partitionBy(*by))
    histogram = bands.withColumns(
        {"_before": _values_before(by, "_band"), "n": group_size}
    )
    ranks = ", ".join(
        f"floor{_position(p)}, ceil{_position(p)}" for p in probabilities.values()
    )
    return _find_slot(
        "_rank",
        histogram.selectExpr("*", f"explode(array_distinct(array({ranks}))) AS _rank"),
        by,
    )


def _with_brackets(
    values: DataFrame, brackets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join values to their brackets. The largest groups' brackets are always broadcast to avoid shuffling hot keys."""
    join_keys = [*by, "_band"]
    if not by or fits_broadcast(brackets):
        return values.join(F.broadcast(brackets), join_keys)
    groups = brackets.select(*by, "n").distinct().orderBy(F.desc("n"), *by)
    hot_keys = F.broadcast(groups.limit(2 * shuffle_width(values)).select(*by))
    hot_rows = values.join(
        F.broadcast(brackets.join(hot_keys, list(by), "left_semi")), join_keys
    )
    return hot_rows.unionByName(
        values.join(hot_keys, list(by), "left_anti").join(brackets, join_keys)
    )


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, by: Sequence[str], slots: int
) -> DataFrame:
    in_range = _with_brackets(values, brackets, by).filter(
        "_value BETWEEN _low AND _high"
    )
    bucket = f"IF(_size <= {slots} OR _low = _high, _value, floor((_value - _low) / (_high - _low) * {slots})) AS _slot"
    histogram = _bucket_stats(
        in_range.selectExpr("*", bucket), [*by, "n", "_rank", "_band", "_skip", "_slot"]
    )
    return _find_slot(
        "_skip",
        histogram.withColumn("_before", _values_before([*by, "_rank"], "_slot")),
        by,
    )
