"""Helpers for naming, transforming and adding columns."""

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column_expr(name: str, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` to column ``name``. Expressions are cached because they are large and every job needs them."""
    return _build_column_expr(SparkContext.getOrCreate(), name, steps)


@lru_cache(maxsize=1024)
def _build_column_expr(context: SparkContext, name: str, steps: tuple) -> Column:
    """Build the expression. ``context`` is only used in the cache key, since an expression cannot outlive its JVM."""
    return reduce(lambda expr, step: step(expr), steps, F.col(quoted(name)))


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim and lowercase header names, using the column position to name blanks and to suffix later duplicates."""
    normalized: list[str] = []
    for position, raw_name in enumerate(names, start=1):
        name = raw_name.strip().lower() or f"column_{position}"
        while name in normalized:
            name = f"{name}_{position}"
        normalized.append(name)
    return normalized


def text_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def map_text_columns(table: DataFrame, *steps: Callable[[Column], Column]) -> DataFrame:
    """Apply ``steps`` in order to every string column."""
    return table.withColumns(
        {name: column_expr(name, *steps) for name in text_columns(table)}
    )


def with_pushdown_barrier(table: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, for use in a subsequent filter.

    Spark pushes a filter below a projection by inlining the projection's expressions into it. It cannot
    do that for the output of a generator, so these columns are evaluated exactly once per row.
    """
    return table.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
