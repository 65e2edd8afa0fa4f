"""Arithmetic helpers shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage."""
    return fraction * 100


def change_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change, or null if the previous value is null or 0."""
    return to_percent(F.try_divide(current, previous) - 1)


def truncate(value: Column) -> Column:
    """Truncate a double of any magnitude toward zero."""
    return value - value % 1


def round_for_ranking(mean: Column | str) -> Column:
    """Round a mean to nine decimal places so floating-point summation order does not affect rankings."""
    return F.round(mean, 9)
