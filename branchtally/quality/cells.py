"""Cell-level audits of the source tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.functions.mixed_text import may_need_mending, mend_text
from branchtally.functions.text import (
    MISSING_TOKENS,
    correct_spellings,
    has_known_misspelling,
    may_need_repair,
    repair_text,
)
from branchtally.operators.columns import (
    column_expr,
    quoted,
    text_columns,
    union_all,
    with_pushdown_barrier,
)
from branchtally.operators.sizes import bounded_tasks, input_bytes
from branchtally.schemas import INGESTION_COLUMNS
from branchtally.sources.scratch import materialize

_CELL_KEY_COLUMNS = ("table_name", "line_no", "column_name")


def find_repaired_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the text cells that ``repair_text`` changes or converts to null."""
    cells = _repair_candidate_cells(tables, lambda value: value.isin(*MISSING_TOKENS))
    return _select_changed_cells(cells, "value", "repaired")


def find_corrected_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the text cells that contain a known misspelling after repair."""
    cells = _repair_candidate_cells(tables, has_known_misspelling)
    return _select_changed_cells(
        cells.withColumn("corrected", column_expr("repaired", correct_spellings)),
        "repaired",
        "corrected",
    )


def find_mixed_encoding_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the text cells that are still mis-encoded after ``repair_text``, with their fixed values."""
    candidates = _repair_candidate_cells(tables, may_need_mending)
    fixed_cells = with_pushdown_barrier(
        candidates, {"mended": mend_text(F.col("value"))}
    )
    return _select_changed_cells(
        fixed_cells.withColumn("mended", column_expr("mended", repair_text)),
        "repaired",
        "mended",
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's missing count, exact distinct count, maximum length and most frequent value.

    All columns share one shuffle of (column, value) counts, so a skewed value produces one row per task. Each task
    holds all of its distinct values, so the profile is materialized eagerly with a bounded task size.
    """
    group_keys = ("table_name", "column_name")
    values = _unpivot_cells(tables, _get_content_columns).select(
        *group_keys, column_expr("value", repair_text).alias("value")
    )
    counts = values.groupBy(*group_keys, "value").count()
    # Add a zero-count row per column so that empty tables still appear in the profile.
    column_structs = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(column_name).alias("column_name")
        )
        for name, table in tables.items()
        for column_name in _get_content_columns(table)
    ]
    zero_counts = counts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*column_structs)), F.lit(0).alias("count")
    )
    agg_exprs = (
        "sum(count) AS n_rows",
        "sum(IF(value IS NULL, count, 0)) AS n_missing",
        "count(value) AS n_distinct",
        "max(length(value)) AS max_length",
        "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value",
        "max(count) FILTER (WHERE value IS NOT NULL) AS top_count",
    )
    with bounded_tasks(counts.sparkSession, input_bytes(values)):
        return materialize(
            union_all([counts, zero_counts])
            .groupBy(*group_keys)
            .agg(*map(F.expr, agg_exprs)),
            "profile",
        )


def _get_content_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in INGESTION_COLUMNS]


def _unpivot_cells(
    tables: Mapping[str, DataFrame], column_selector: Callable[[DataFrame], list[str]]
) -> DataFrame:
    """Unpivot the selected columns of all tables into one row per cell, cast to string."""

    def unpivot(name: str, table: DataFrame) -> DataFrame:
        values = [
            F.col(quoted(column)).cast("string").alias(column)
            for column in column_selector(table)
        ]
        return table.unpivot("line_no", values, "column_name", "value").withColumn(
            "table_name", F.lit(name)
        )

    return union_all(unpivot(name, table) for name, table in tables.items())


def _repair_candidate_cells(
    tables: Mapping[str, DataFrame], extra_predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return ``value`` and ``repaired`` for text cells that may need repair or match ``extra_predicate``."""
    value = F.col("value")
    cells = _unpivot_cells(tables, text_columns).filter(
        may_need_repair(value) | extra_predicate(value)
    )
    return with_pushdown_barrier(cells, {"repaired": column_expr("value", repair_text)})


def _select_changed_cells(cells: DataFrame, old_col: str, new_col: str) -> DataFrame:
    return cells.filter(f"NOT {old_col} <=> {new_col}").selectExpr(
        *_CELL_KEY_COLUMNS, f"{old_col} AS old_value", f"{new_col} AS new_value"
    )
