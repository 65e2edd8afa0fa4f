"""Sentence-level license detection using only built-in expressions and no shuffle.

Each text is split into sentences, which are normalized and looked up among the known license sentences. The resulting
sequence of identifiers is matched against ordered rules (based on German, Manabe and Inoue, "A sentence-matching method
for automatic license identification of source code files", 2010). Only whole sentences match, so a text that
discusses or negates a license is not classified under it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.llm.corpus import let, text_or_empty
from branchtally.llm.license_rules import (
    CATEGORIES,
    PUBLIC_LICENSES,
    LicenseCatalogue,
    LicenseRule,
)
from branchtally.operators.columns import with_pushdown_barrier

# Terminal punctuation followed by whitespace (except in "v. 2.0" and SPDX tags), or a line with no words.
_SENTENCE_END = r"[.!?:](?=\s)(?<!\bv\.)(?<!-Identifier:)|\n[^\p{L}\p{N}\n]*+\n"

_WORK = "work|file|software|project|code|program|library|document|content|text|article|page|dataset"
_GRANTED = "licensed|released|distributed|published|made available|available"
# Regex replacements that canonicalize equivalent wordings. Applied after lowercasing and removing punctuation.
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (
        f"^(?:(?:this|the) (?:{_WORK}) is )?(?:{_GRANTED}) under (?:the terms of )?(?:the |an? )?",
        "under ",
    ),
    ("^spdx license identifier ", "under "),
    (r"\b(?:version |v ?)(?=\d)", ""),
    (r"(?<=\d) 0\b", ""),
    (r"(?<=\d) (?:only|or later)$", ""),
    (
        "^neither the name of .* nor the names of ",
        "neither the name of holder nor the names of ",
    ),
    ("^this software is provided by .*? as is ", "this software is provided as is "),
    (r"^(?:copyright|c|\d{4}) .*(?=all rights reserved$)", ""),
)
# Any sentence that needs the rules above to match a known sentence contains one of these substrings.
_NORMALIZATION_TRIGGERS = (
    "licen",
    "under ",
    "neither the name",
    "provided by",
    "rights reserved",
)

# A text's signature encodes each sentence as one character. Known sentences use private-use code points.
_UNKNOWN, _FIRST_CODE = ".", 0xE000


def scan_licenses(
    documents: DataFrame,
    catalogue: LicenseCatalogue = PUBLIC_LICENSES,
    max_gap: int = 2,
) -> DataFrame:
    """Return ``doc_id``, the matched ``sentences`` in order, the sorted ``licenses`` and their ``category`` per row.

    Up to ``max_gap`` other sentences may separate consecutive sentences of a rule. The category is the strictest among
    the matched licenses; "all rights reserved" sets it only if no license is granted. Texts without a license, including
    null and empty texts, get empty arrays and a null category. Rows are scanned independently, regardless of their ids.
    """
    codes = {
        name: chr(_FIRST_CODE + index) for index, name in enumerate(catalogue.sentences)
    }
    wording_map = _build_wording_map(documents.sparkSession, catalogue, codes)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    signatures = with_pushdown_barrier(
        texts, {"signature": _signature(F.col("text"), wording_map)}
    )

    def match_rule(rule: LicenseRule) -> Column:
        strictness = (
            -1 if rule.category == CATEGORIES[-1] else CATEGORIES.index(rule.category)
        )
        fields = {
            "strictness": strictness,
            "category": rule.category,
            "license": rule.license,
        }
        finding = F.struct(
            *[F.lit(value).alias(name) for name, value in fields.items()]
        )
        return F.when(
            F.col("signature").rlike(_build_rule_pattern(rule, codes, max_gap)), finding
        )

    findings = with_pushdown_barrier(
        signatures,
        {"findings": F.array_compact(F.array(*map(match_rule, catalogue.rules)))},
    )
    matched_codes = F.regexp_extract_all("signature", F.lit(f"[^{_UNKNOWN}]"), 0)
    return findings.select(
        "doc_id",
        F.transform(
            matched_codes, lambda code: F.lit(list(codes))[F.ascii(code) - _FIRST_CODE]
        ).alias("sentences"),
        F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
        F.array_max("findings")["category"].alias("category"),
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation and comment markers, and canonicalize equivalent wordings."""

    def apply_rules(cleaned: Column) -> Column:
        normalized = cleaned
        for pattern, replacement in _NORMALIZATION_RULES:
            normalized = F.regexp_replace(normalized, pattern, replacement)
        return F.when(
            F.greatest(*map(cleaned.contains, _NORMALIZATION_TRIGGERS)), normalized
        ).otherwise(cleaned)

    return let(
        F.trim(F.lower(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))), apply_rules
    )


def _build_wording_map(
    spark: SparkSession, catalogue: LicenseCatalogue, codes: dict[str, str]
) -> Column:
    """Build a literal map from normalized wordings to codes, using the same Spark normalization as the input texts."""
    entries = [
        (wording, codes[name])
        for name, wordings in catalogue.sentences.items()
        for wording in wordings
    ]
    normalized = F.transform(
        F.lit([wording for wording, _ in entries]), normalize_sentence
    )
    wording_to_code = dict(
        zip(spark.range(1).select(normalized).first()[0], (code for _, code in entries))
    )
    return F.map_from_arrays(
        F.lit(list(wording_to_code)), F.lit(list(wording_to_code.values()))
    )


def _signature(text: Column, wording_map: Column) -> Column:
    """Encode a text as sentence codes. A sentence may wrap across lines or adjoin a line with no terminal punctuation.

    An unmatched multiline sentence is therefore retried without its first line, and then line by line.
    """

    def lookup_code(sentence: Column) -> Column:
        return F.try_element_at(wording_map, normalize_sentence(sentence))

    def encode_sentence(sentence: Column) -> Column:
        without_first_line = F.concat(
            F.lit(_UNKNOWN), lookup_code(F.substr(sentence, F.instr(sentence, "\n")))
        )
        by_line = F.array_join(F.transform(F.split(sentence, "\n"), lookup_code), "")
        fallback = F.when(
            sentence.contains("\n"), F.coalesce(without_first_line, by_line)
        )
        codes = F.coalesce(lookup_code(sentence), fallback)
        return let(
            codes, lambda encoded: F.when(encoded != "", encoded).otherwise(_UNKNOWN)
        )

    sentences = F.transform(
        F.split(text, _SENTENCE_END),
        lambda sentence: F.btrim(sentence, F.lit(" \t\r\n")),
    )
    return F.array_join(
        F.transform(
            F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}")),
            encode_sentence,
        ),
        "",
    )


def _build_rule_pattern(rule: LicenseRule, codes: dict[str, str], max_gap: int) -> str:
    gap_pattern = (
        f"[^{''.join(codes[name] for name in rule.unless)}]" if rule.unless else "."
    )
    return f"{gap_pattern}{{0,{max_gap}}}".join(codes[name] for name in rule.sentences)
