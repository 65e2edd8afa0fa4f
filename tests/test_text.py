"""Tests for text repair. All corrupted text here is synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.functions.mixed_text import may_need_mending, mend_text
from branchtally.functions.text import (
    MISSING_TOKENS,
    correct_spellings,
    normalize_text,
    repair_text,
)
from branchtally.quality import queries
from tests.odd_sources import garble
from tests.support import evaluate


def compute_expected_repair(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        while not text.isascii():
            text = b"".join(
                char.encode("latin-1" if char < "Ā" else "cp1252") for char in text
            ).decode()
    except UnicodeError:
        pass
    text = re.sub("[‘-‛]", "'", re.sub("[“-‟]", '"', text))
    text = re.sub("[\x00-\x08\x0b\x0e-\x1f\x7f\ufeff]", "", text)
    return None if text in MISSING_TOKENS else text


def assert_cases(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_repair_text(spark):
    cases = {
        "Ã©lite": "élite",
        garble("é", 9, "cp1252"): "é",
        garble("“hola” \U0001f33f", 2, "cp1252"): '"hola" \U0001f33f',
        "élite": "élite",
        "Ã©lite y élite": "Ã©lite y élite",
        "Ã© 漢": "Ã© 漢",
        "Ã\x00©": "Ã©",
        "\xed\xa0\x80": "\xed\xa0\x80",
        "\xc0\x80": "\xc0\x80",
        " a\tb\r\n\x0c\x07": " a\tb\r\n\x0c",
        "ï»¿NULL": None,
        "\x1a": None,
        "#N/A N/A": None,
        "NA ": "NA ",
        "": None,
        None: None,
    }
    assert_cases(spark, repair_text, cases)


_VALID_TEXT = st.text(
    st.characters(codec="utf-8") | st.sampled_from("aNA Ãé©ñ€™‘„\ufeff\x00\x81"),
    max_size=8,
)
_GARBLED_TEXT = st.builds(
    garble, _VALID_TEXT, st.integers(0, 4), st.sampled_from(["latin-1", "cp1252"])
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        _GARBLED_TEXT | st.builds(str.__add__, _GARBLED_TEXT, _VALID_TEXT),
        min_size=60,
        max_size=60,
    )
)
def test_repair_text_matches_python_reference(spark, texts):
    assert evaluate(spark, repair_text, texts) == [
        compute_expected_repair(text) for text in texts
    ]


def test_corrects_known_misspellings(spark):
    cases = {
        "Bogot+a y Bogot+a": "Bogotá y Bogotá",
        "A. Rodri?guez": "A. Rodríguez",
        "Rodri\U0001f33fguez": "Rodríguez",
        "Rodri\rguez": "Rodríguez",
        **{
            text: text
            for text in (
                "Bogotta",
                "Rodriguez",
                "rodri?guez",
                "Rodri\nguez",
                "Rodríguez",
                None,
            )
        },
    }
    assert_cases(spark, correct_spellings, cases)


def test_normalize_text_lowercases_and_trims(spark):
    cases = {
        "\xa0 ÉLITE\t\u3000": "élite",
        "Pyme  Sur": "pyme  sur",
        " N/A ": None,
        " ": None,
        None: None,
    }
    assert_cases(spark, normalize_text, cases)


def test_mend_text_repairs_corrupted_text_and_preserves_valid_text(spark):
    corrupted_cases = {
        "PeÃ±a de Peña": "Peña de Peña",
        garble("“Ñ”", 3, "cp1252") + " é": "“Ñ” é",
        garble("Ibagué", code_page="mac_roman"): "Ibagué",
        garble("Nariño", code_page="cp437"): "Nariño",
        garble("Álvaro", code_page="cp1251"): "Álvaro",
        "S√£o Gon√ßalo": "São Gonçalo",
        "D‚ÄôAngelo": "D’Angelo",
        "N┬║ 5": "Nº 5",
        "¬øQu√©?": "¿Qué?",
        garble(garble("Łódź…", code_page="mac_roman"), code_page="cp437"): "Łódź…",
        garble("1.ª 🌿", code_page="cp1251"): "1.ª 🌿",
        "Pe&ntilde;a &amp;amp; Jos&#233; &#xE9;": "Peña & José é",
        "\x80 5 \x96 cuota": "€ 5 – cuota",
        "oﬁcina ＣＤＴ": "oficina CDT",
        "Jose\N{COMBINING ACUTE ACCENT} y "
        + garble("Pen\N{COMBINING TILDE}a"): "José y Peña",
    }
    valid_texts = [
        "«JOSÉ»",
        "AT&T; R&D",
        "a&notable;",
        "¿Qué? ½ m²",
        "Привет",
        "NIÑO\xa0",
        "",
        None,
    ]
    valid_texts += ["IRMÃOS", "√2 ≈ 1.4", "Вікторія", "Её", "Βασίλης"]
    assert_cases(
        spark, mend_text, {**corrupted_cases, **{text: text for text in valid_texts}}
    )
    assert all(evaluate(spark, may_need_mending, list(corrupted_cases)))


def test_repair_mixed_text_leaves_no_encoding_artifacts(spark, medium_dir):
    repaired_rows = queries.repair_mixed_text(spark, medium_dir).collect()
    assert repaired_rows
    assert not [
        row
        for row in repaired_rows
        if re.search("[ÃÂ\u0300-\u036f]|&\\w+;", row.new_value)
    ]
