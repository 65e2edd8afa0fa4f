"""Repair text corruption that whole-value decoding misses, and normalize spellings.

Spark has no built-in expressions for Unicode composition, HTML entities or legacy code pages, so these are small
Arrow UDFs. Filter with ``may_need_mending`` first so only candidate values are sent to Python workers.
"""

import html
import html.entities
import re
import sys
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from branchtally.functions.text import WINDOWS_1252_EXTRAS, may_need_repair

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Character-to-byte maps for the code pages that UTF-8 is wrongly decoded as. The first also covers Latin-1.
_WESTERN, *_OTHER_PAGES = (
    {
        bytes([byte]).decode(code_page, "ignore") or chr(byte): byte
        for byte in range(0x80, 0x100)
    }
    for code_page in (
        "cp1252",
        "mac_roman",
        "cp437",
        "cp1251",
        "cp850",
        "cp1250",
        "iso8859_2",
    )
)
_WESTERN |= {chr(byte): byte for byte in range(0x100)}

_CONTINUATION = rf"[\x80-\xbf{''.join(WINDOWS_1252_EXTRAS)}]"
_MOJIBAKE_CHARACTER = re.compile(
    rf"[\xc2-\xdf]{_CONTINUATION}|[\xe0-\xef]{_CONTINUATION}{{2}}|[\xf0-\xf4]{_CONTINUATION}{{3}}"
)
_NON_ASCII_RUN = re.compile(r"[^\x00-\x7f]{2,}")
_ENTITY = re.compile(
    r"&(#[0-9]{1,7};|#[xX][0-9A-Fa-f]{1,6};|[A-Za-z][A-Za-z0-9]{1,31};)"
)
_LIGATURE_OR_WIDE = re.compile(r"[\u0132\u0133\ufb00-\ufb06\uff01-\uff5e]")
# Valid Cyrillic can look like mojibake of Latin letters, but mojibake does not follow normal word capitalization.
_CYRILLIC_WORD = re.compile(
    r"(?<![A-Za-z0-9.])«?(?:[\u0400-\u042f]?[\u0430-\u045f]+|[\u0400-\u042f]+)»?(?![A-Za-z])"
)

# Accepted decoding results: Latin letters, accents, punctuation, symbols, emoji, or a Greek or Cyrillic word.
# Valid text such as 'JOSÉ»' also contains a UTF-8 byte pair, but it decodes to a letter that no source uses.
_PLAUSIBLE = re.compile(
    r"[\x80-\u017f\u0192\u02c6\u02dc\u0300-\u0328\u2000-\u24ff\u2600-\u27bf"
    r"\ufb00-\ufb06\ufe0f\ufeff-\uff5e\ufffd\U0001f000-\U0001faff]+"
    r"|[\u0300-\u0328\u0386-\u03ce]{3,}|[\u0300-\u0328\u0400-\u045f]{3,}"
)
_AS_WINDOWS_1252 = str.maketrans(
    {control: character for character, control in WINDOWS_1252_EXTRAS.items()}
)


def _read_as_utf8(text: str, code_page: dict[str, int]) -> str | None:
    try:
        return bytes(code_page[character] for character in text).decode()
    except (KeyError, UnicodeDecodeError):
        return None


def _find_plausible_decoding(text: str) -> str | None:
    """Try each code page recursively and return the first plausible decoding, or None if there is none."""
    for code_page in (_WESTERN, *_OTHER_PAGES):
        if decoded := _read_as_utf8(text, code_page):
            if result := _find_plausible_decoding(decoded) or (
                decoded if _PLAUSIBLE.fullmatch(decoded) else None
            ):
                return result
    return None


def _decode_run(match: re.Match) -> str:
    word = _CYRILLIC_WORD.match(match.string, match.start())
    return (
        match[0]
        if word and word.end() == match.end()
        else _find_plausible_decoding(match[0]) or match[0]
    )


def _decode_entity(match: re.Match) -> str:
    return (
        html.unescape(match[0])
        if match[1].startswith("#") or match[1] in html.entities.html5
        else match[0]
    )


def _repair_text(text: str) -> str:
    """Repeat each repair step until stable before trying the next, since mojibake can resemble other corruption."""
    steps = (
        lambda value: _ENTITY.sub(_decode_entity, value),
        lambda value: _NON_ASCII_RUN.sub(_decode_run, value),
        lambda value: _MOJIBAKE_CHARACTER.sub(_decode_run, value),
        lambda value: _LIGATURE_OR_WIDE.sub(
            lambda match: unicodedata.normalize("NFKC", match[0]), value
        ),
        lambda value: unicodedata.normalize("NFC", value.translate(_AS_WINDOWS_1252)),
    )
    while not text.isascii() and (decoded := _read_as_utf8(text, _WESTERN)):
        text = decoded
    while (
        repaired := next(
            (result for step in steps if (result := step(text)) != text), None
        )
    ) is not None:
        text = repaired
    return text


def _normalize_spelling(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return " ".join(
        "".join(
            letter for letter in decomposed if unicodedata.category(letter) != "Mn"
        ).split()
    )


def _map_distinct_values(transform: Callable[[str], str], text: Column) -> Column:
    @F.arrow_udf("string")
    def transform_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            map(transform, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    return transform_batch(text)


def may_need_mending(text: Column) -> Column:
    """Flag every value that ``mend_text`` would change, with few false positives."""
    return may_need_repair(text) | (text.contains("&") & text.contains(";"))


def mend_text(text: Column) -> Column:
    """Decode partial mojibake, other code pages and HTML entities; expand ligatures; compose accents.

    Apply this before ``repair_text``, whose quote normalization would make some mojibake unrecoverable.
    """
    return _map_distinct_values(_repair_text, text)


def normalize_spelling(text: Column) -> Column:
    """Lowercase the text, strip accents and collapse whitespace."""
    return _map_distinct_values(_normalize_spelling, text)
