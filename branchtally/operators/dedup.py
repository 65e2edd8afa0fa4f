"""Deduplication. Partitions are reduced map-side, so even a heavily duplicated key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchtally.operators.columns import quoted


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. Null keys are treated as equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its minimum value. Nulls are treated as equal."""
    return df.groupBy(*[quoted(name) for name in df.columns if name != order_col]).agg(
        F.min(order_col).alias(order_col)
    )
