"""Packing of several string columns into one to reduce shuffle size.

Each string field in a shuffled row has an offset, a length and padding, which take more space than a short value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchtally.operators.columns import quoted

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
# Within a field the escape character is always followed by a letter, so a bare one can encode null.
_ESCAPES = ((_ESCAPE, _ESCAPE + "e"), (_SEPARATOR, _ESCAPE + "s"))


def pack_columns(names: Sequence[str]) -> Column:
    """Encode the named columns as one string. Two rows encode identically iff all fields are null-safe equal."""
    fields = [F.col(quoted(name)) for name in names]
    for raw, escaped in _ESCAPES:
        fields = [F.replace(field, F.lit(raw), F.lit(escaped)) for field in fields]
    return F.concat_ws(
        _SEPARATOR, *[F.coalesce(field, F.lit(_ESCAPE)) for field in fields]
    )


def unpack_columns(packed: Column, names: Sequence[str]) -> dict[str, Column]:
    """Decode the output of ``pack_columns`` into the original columns, keyed by name."""
    prefixes = [
        F.substring_index(packed, _SEPARATOR, index + 1) for index in range(len(names))
    ]
    fields = [
        F.nullif(F.substring_index(prefix, _SEPARATOR, -1), F.lit(_ESCAPE))
        for prefix in prefixes
    ]
    for raw, escaped in reversed(_ESCAPES):
        fields = [F.replace(field, F.lit(escaped), F.lit(raw)) for field in fields]
    return dict(zip(names, fields))
