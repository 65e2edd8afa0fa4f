"""Repair and normalize string columns with Spark's built-in expressions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Known corrupt spellings in the sources, mapped to their corrections.
LITERAL_CORRECTIONS = {"Bogot+a": "Bogotá"}
PATTERN_CORRECTIONS = {r"Rodri[^\n]guez": "Rodríguez"}

# Maps each character that Windows-1252 adds to Latin-1 to the Latin-1 character with the same byte value.
WINDOWS_1252_EXTRAS = {
    character: chr(byte)
    for byte in range(0x80, 0xA0)
    if (character := bytes([byte]).decode("cp1252", "ignore"))
}

_SINGLE_QUOTES = "‘’‚‛"
_DOUBLE_QUOTES = "“”„‟"
_CONTROL_CHARACTERS = r"[\x00-\x08\x0b\x0e-\x1f\x7f\ufeff]"
_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Matches a character outside printable Latin-1, or two consecutive non-ASCII characters. Other text needs no repair.
_MAY_NEED_REPAIR = r"[^ -~](?:(?<![\xa0-\xff])|[^ -~])"

# Matches if every character maps to one byte and the first non-ASCII one could start a UTF-8 sequence.
# Valid text fails at its first accented character, so long values are not scanned to the end.
_MAY_BE_UTF8 = rf"^[\x00-\x7f]*+[\xc2-\xf4](?=[^\x00-\x7f])[\x00-\xff{''.join(WINDOWS_1252_EXTRAS)}]*+\z"


def missing_as_null(text: Column) -> Column:
    """Replace empty strings and null placeholders such as ``NA`` with null, leaving other text unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def may_need_repair(text: Column) -> Column:
    """Cheaply flag values that may need repair. For all others, ``repair_text`` only converts placeholders to null."""
    return text.rlike(_MAY_NEED_REPAIR)


def _decode_once(text: Column) -> Column:
    as_latin1 = F.translate(
        text, "".join(WINDOWS_1252_EXTRAS), "".join(WINDOWS_1252_EXTRAS.values())
    )
    decoded = F.try_validate_utf8(F.encode(as_latin1, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(text.rlike(_MAY_BE_UTF8), decoded), text)


def _normalize_characters(text: Column) -> Column:
    normalized = F.translate(
        text,
        _SINGLE_QUOTES + _DOUBLE_QUOTES,
        "'" * len(_SINGLE_QUOTES) + '"' * len(_DOUBLE_QUOTES),
    )
    return F.regexp_replace(normalized, _CONTROL_CHARACTERS, "")


def repair_text(text: Column) -> Column:
    """Fix UTF-8 decoded as Latin-1, normalize quotes, drop control characters and convert placeholders to null.

    Each value is decoded as a whole, through any number of mojibake layers: every pass at least halves its
    non-ASCII characters, so ``log2(length)`` passes are always enough. Clean text, which is nearly
    every value, skips the repair.
    """
    passes = F.sequence(F.lit(1), F.log2(F.length(text) + 1).cast("int"))
    decoded = F.aggregate(
        passes, text, lambda acc, _: _decode_once(acc), _normalize_characters
    )
    return F.when(may_need_repair(text), _missing_as_null_once(decoded)).otherwise(
        missing_as_null(text)
    )


def correct_spellings(text: Column) -> Column:
    """Replace all occurrences of known corrupt spellings. Matching is case-sensitive."""
    for misspelling, replacement in LITERAL_CORRECTIONS.items():
        text = F.replace(text, F.lit(misspelling), F.lit(replacement))
    for pattern, replacement in PATTERN_CORRECTIONS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def has_known_misspelling(text: Column) -> Column:
    """Check whether the text contains a known corrupt spelling."""
    return reduce(
        or_,
        [
            *map(text.contains, LITERAL_CORRECTIONS),
            *map(text.rlike, PATTERN_CORRECTIONS),
        ],
    )


def fold_text(text: Column) -> Column:
    """Lowercase the text and strip leading and trailing Unicode whitespace, which ``trim`` would leave."""
    return F.lower(F.btrim(text, F.lit(_WHITE_SPACE)))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a categorical value, returning null if the result is empty or a null placeholder."""
    return _missing_as_null_once(fold_text(text))


def _missing_as_null_once(text: Column) -> Column:
    """Apply ``missing_as_null`` to an expensive expression, binding it to a lambda variable to evaluate it once."""
    return F.transform(F.array(text), missing_as_null)[0]
