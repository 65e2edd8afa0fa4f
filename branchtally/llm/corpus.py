"""Column expressions shared by the text operators: word splitting, document sort keys and row structs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.operators.columns import quoted

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a non-null text column."""
    return F.size(split_words(text)).cast("long")


def id_order(col_name: str = "doc_id") -> Column:
    """Return a non-null sort key that orders null ids last."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(_MAX_ID))


def document_key() -> list[Column]:
    """Return ``id_order`` and ``text_hash``, which identify and order documents even with null or duplicate ids.

    Rows with the same id and text share a key and are treated as duplicates of one document.
    """
    return [
        id_order().alias("id_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


DOCUMENT_KEY_COLUMNS = ["id_order", "text_hash"]


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def integer_range(start: int, count: Column) -> Column:
    """Return ``count`` consecutive integers from ``start``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(start), count + (start - 1))).otherwise(
        F.array()
    )
