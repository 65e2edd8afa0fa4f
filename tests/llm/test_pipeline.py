"""Tests for each corpus pipeline stage, and for every operator on empty input and with conflicting column names."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from branchtally.llm import queries
from branchtally.llm.exact_dedup import drop_exact_duplicates
from branchtally.llm.licenses import scan_licenses
from branchtally.llm.near_dedup import near_duplicates
from branchtally.llm.substring_dedup import drop_repeated_spans
from branchtally.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_prose,
    write_table,
)
from tests.support import create_df, get_physical_plan

DOCUMENTS_SCHEMA = {
    "doc_id": pa.int64(),
    **dict.fromkeys(["text", "lang", "source"], pa.string()),
    "n_chars": pa.int64(),
}

# Names of the operators' intermediate columns, plus some names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id_order",
        "text_hash",
        "digest",
        "node",
        "entry",
        "run",
        "length",
        "size",
        "copies",
        "coin",
        "rate",
    ),
    *(
        "KEPT",
        "votes",
        "n_words",
        "spans",
        "deleted",
        "signature",
        "path_id",
        "id",
        "offset",
        "_key",
        "a.b",
        "c`d",
    ),
)


def get_stage_operator(name: str):
    return lambda docs: dict(corpus_pipeline.STAGES)[name](docs.sparkSession, docs, "")


ROW_OPERATORS = {
    **{name: get_stage_operator(name) for name, _ in corpus_pipeline.STAGES[:-1]},
    "exact_dedup": drop_exact_duplicates,
    "substring_dedup": drop_repeated_spans,
    "toxicity": lambda docs: score_toxicity(docs, train_toxicity(docs, docs, 0.1)).drop(
        "score"
    ),
}
OPERATORS = {
    **ROW_OPERATORS,
    "best_fit_packing": get_stage_operator("best_fit_packing"),
    "near_duplicate_classes": near_duplicates,
    "license_scan": scan_licenses,
    "chat": lambda docs: queries.chat_digests(
        docs.selectExpr("*", "doc_id conv_id", "n_chars turn", "lang role")
    ),
}


@pytest.fixture(
    scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"]
)
def outcomes(request, spark):
    """Yield the input and a future per operator. Operators run concurrently because each leaves most cores idle."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in request.param]
    docs = create_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs = docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield docs, {
            name: pool.submit(lambda op: op(docs).toArrow(), op)
            for name, op in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_tolerate_and_preserve_conflicting_columns(outcomes, name):
    docs, futures = outcomes
    result = futures[name].result()
    assert (len(result) == 0) == docs.isEmpty()
    if name in ROW_OPERATORS:
        assert result.column_names == docs.columns
        assert all(
            set(result[column].to_pylist()) <= {column}
            for column in CONFLICTING_COLUMNS
        )
    if name in ("exact_dedup", "near_dedup") and len(result):
        assert Counter(result["doc_id"].to_pylist())[9006] == 1 and len(result) == 8


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_texts = {
        doc_id: generate_prose(doc_id, 150, words_per_line=150) for doc_id in range(30)
    }
    dirty_texts = {
        30: clean_texts[0].upper().replace(" ", "!! "),
        31: "too short",
        32: clean_texts[1],
        33: f"{clean_texts[2]}\n{generate_prose('own', 40)}",
        34: apply_random_edits(clean_texts[3], 1, 2),
    }
    rows = [
        (doc_id, text, "xx", f"source {doc_id % 3}", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    inputs = {}

    def with_input_capture(name, stage_fn):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == list(DOCUMENTS_SCHEMA) and docs.inputFiles()
            inputs[name] = docs.collect()
            return stage_fn(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [with_input_capture(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    ).collect()

    assert {row.doc_id for row in inputs["line_dedup"]} == {*clean_texts, 32, 33, 34}
    assert {row.doc_id: row.text for row in inputs["near_dedup"]} == {
        **clean_texts,
        33: generate_prose("own", 40),
        34: dirty_texts[34],
    }
    assert all(row.n_chars == len(row.text) for row in inputs["near_dedup"])
    assert sorted(row.doc_id for row in inputs["source_mixing"]) == [*clean_texts, 33]
    copy_counts = Counter(row.doc_id for row in inputs["best_fit_packing"])
    assert {copy_counts[doc_id] for doc_id in range(0, 30, 3)} == {2} and {
        copy_counts[doc_id] for doc_id in range(1, 30, 3)
    } == {0, 1}
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


@pytest.mark.parametrize(
    "name", ["quality_rules", "license_scan", "source_mixing", "exact_dedup"]
)
def test_native_operator_plans_contain_no_python_udfs(
    spark, small_dir, stored_plans, name
):
    final_plan = get_physical_plan(getattr(queries, name)(spark, small_dir))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        "".join([*stored_plans, final_plan]),
    )
