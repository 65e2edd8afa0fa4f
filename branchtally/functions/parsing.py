"""Parse string columns into numbers, dates, keys and flags. Invalid input yields null (0 for flags), never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '90d', '0x1p4', 'inf' and 'NaN', so validate the format first.
_PLAIN_NUMBER = r"^-?\d{1,18}+(?:\.\d++)?+\z"
_ANY_NUMBER = r"^[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+\z"

_DAY_FIRST = r"(\d\d?)([/-])(\d\d?)\2((?!0000)\d{4})"
_YEAR_FIRST = r"((?!0000)\d{4})-(\d\d?)-(\d\d?)"
_TIME_OF_DAY = r"([ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)"
_DATE = rf"^[ \t]*+(?:{_DAY_FIRST}|{_YEAR_FIRST}){_TIME_OF_DAY}?[ \t]*+\z"

# Key patterns: any signed 64-bit value, or digits only. Both accept spreadsheet-style values such as '1211.0'.
SIGNED_KEY = r"^\s*+([+-]?\d++)(?:\.0*+)?\s*+\z"
PLAIN_KEY = r"^(\d{1,18})(?:\.0)?\z"


def to_number(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and padding into a finite double."""
    number = text.try_cast("double")
    is_finite = F.abs(number) < float("inf")
    return F.when(
        text.rlike(_PLAIN_NUMBER) | (text.rlike(_ANY_NUMBER) & is_finite), number
    )


def to_datetime(text: Column) -> Column:
    """Parse a ``d/m/yyyy``, ``d-m-yyyy`` or ``yyyy-m-d`` date with an optional time into a ``timestamp_ntz``.

    A single regex rewrites supported formats to ISO and everything else to an empty string; the cast then
    returns null for invalid calendar dates.
    """
    return F.regexp_replace(text, rf"(?s){_DATE}|^.*", "$4$5-$3$6-$1$7$8").try_cast(
        "timestamp_ntz"
    )


def to_key(text: Column, pattern: str = SIGNED_KEY) -> Column:
    """Parse a 64-bit key without an intermediate cast to double, which would lose precision."""
    return F.regexp_extract(text, pattern, 1).try_cast("long")


def to_flag(text: Column) -> Column:
    """Parse a number and truncate it toward zero; return 0 if it is missing, invalid or overflows 32 bits."""
    return F.coalesce(to_number(text).try_cast("int"), F.lit(0))
