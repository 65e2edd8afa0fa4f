"""Display formatting for report metrics. Rounding is half-even, and null inputs produce null labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchtally.functions.arithmetic import to_percent, truncate

MILLION, BILLION = 1e6, 1e9


def _format_label(prefix: str, value: Column, pattern: str, suffix: str) -> Column:
    return F.concat(
        F.lit(prefix),
        F.call_function("format_number", value, F.lit(pattern)),
        F.lit(suffix),
    )


def money_label(value: Column) -> Column:
    """Format amounts of at least one billion as ``$1.5B`` and lower amounts, including losses, as ``$-2500.0M``."""
    in_billions = _format_label("$", value / BILLION, "0.0", "B")
    return F.when(value >= BILLION, in_billions).otherwise(
        _format_label("$", value / MILLION, "0.0", "M")
    )


def billions_label(value: Column) -> Column:
    """Format an amount in billions, e.g. ``$1.25B``."""
    return _format_label("$", value / BILLION, "0.00", "B")


def whole_money_label(value: Column) -> Column:
    """Format an amount truncated toward zero, e.g. ``$1,250,000``."""
    return _format_label("$", truncate(value), "#,##0", "")


def number_label(value: Column) -> Column:
    """Format a number with up to four decimal places, e.g. ``1,234.5``."""
    return _format_label("", value, "#,##0.####", "")


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)


def rate_label(rate: Column) -> Column:
    """Format a fraction as a percentage with one or two decimal places, e.g. ``12.34%``, ``12.5%``, ``12.0%``."""
    # Remove floating-point summation error first so a mean that is an exact tie rounds deterministically.
    basis_points = F.round(to_percent(rate) * 100, 7)
    return _format_label("", F.rint(basis_points) / 100, "0.0#", "%")


def percent_label(percent: Column) -> Column:
    """Format a percentage with two decimal places, e.g. ``7.30%``."""
    return _format_label("", percent, "0.00", "%")


def signed_percent_label(percent: Column) -> Column:
    """Format a percentage with an explicit sign, e.g. ``+3.10%``."""
    return _format_label("", percent, "+0.00;-0.00", "%")
