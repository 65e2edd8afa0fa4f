"""File- and record-level audits: invalid files, rejected records, duplicates and unmatched keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchtally.functions.arithmetic import total
from branchtally.functions.classes import CREDIT_PRODUCTS
from branchtally.functions.mixed_text import normalize_spelling
from branchtally.functions.parsing import to_datetime, to_number
from branchtally.functions.text import repair_text
from branchtally.operators.columns import (
    column_expr,
    quoted,
    text_columns,
    union_all,
    with_pushdown_barrier,
)
from branchtally.operators.lookup import lookup, sample_for_skew
from branchtally.operators.sieve import sieve
from branchtally.operators.sizes import bounded_tasks, fits_broadcast, input_bytes
from branchtally.plans.cleaning import (
    SALE_COLUMNS,
    build_cleaning_exprs,
    deduplicate_records,
    sales_with_record_text,
)
from branchtally.schemas import INGESTION_COLUMNS, RAW_SALE_COLUMNS
from branchtally.sources import deliveries
from branchtally.sources.csv_grammar import split_fields
from branchtally.sources.scratch import materialize

NAME_COLUMNS = (
    "product",
    "segment",
    "region",
    "department",
    "city",
    "branch",
    "manager",
)


def validate_files(sales_files: DataFrame) -> DataFrame:
    """Report each delivered file's header status, field count mismatches and the file it duplicates, if any.

    Duplicates are detected by SHA-256 to avoid shuffling file contents.
    """
    field_count_diffs = F.transform(
        "records", lambda record: F.size(split_fields(record)) - F.size("header")
    )
    extra_columns = F.filter("header", lambda name: ~name.isin(*RAW_SALE_COLUMNS))
    parsed = deliveries.parse_files(sales_files)
    file_checks = parsed.withColumns(
        {
            "surplus": F.when(F.col("status") == "ok", field_count_diffs),
            "extras": extra_columns,
        }
    ).selectExpr(
        "file_id",
        "status",
        "array_join(missing, ',') AS missing_columns",
        "array_join(extras, ',') AS extra_columns",
        "bigint(array_size(surplus)) AS n_records",
        "bigint(array_size(filter(surplus, fields -> fields < 0))) AS n_short",
        "bigint(array_size(filter(surplus, fields -> fields > 0))) AS n_long",
        "sha2(csv_bytes, 256) AS digest",
    )
    file_checks = materialize(file_checks, "file-checks")
    digest_counts = file_checks.groupBy("digest").agg(
        F.min("file_id").alias("first_id"), F.count("*").alias("sent")
    )
    joined = lookup(
        file_checks, digest_counts.filter("sent > 1"), "digest", spread_by="file_id"
    )
    return joined.selectExpr(
        "* EXCEPT (digest, first_id, sent)", "nullif(first_id, file_id) AS copy_of"
    )


def find_rejected_records(raw_sales: DataFrame) -> DataFrame:
    """Return the raw sales records that cleaning drops, with a ``reason`` and, for duplicates, ``first_line_no``.

    Records are aggregated to find the few duplicate or invalid ones, and only those are joined back. A window
    partitioned by record content would send every copy of a heavily duplicated record to one task.
    """
    text_cols = text_columns(raw_sales)
    content_cols = [name for name in raw_sales.columns if name not in INGESTION_COLUMNS]
    repair_exprs = [
        (
            column_expr(name, repair_text) if name in text_cols else column_expr(name)
        ).alias(name)
        for name in content_cols
    ]

    groups = raw_sales.select("line_no", *repair_exprs).groupBy(
        *map(quoted, content_cols)
    )
    groups = groups.agg(F.min("line_no").alias("_first"), F.count("*").alias("_copies"))
    rejection_reason = (
        F.when(F.col("id_cliente").isNull(), "no_customer")
        .when(column_expr("fecha", to_datetime).isNull(), "bad_date")
        .when(column_expr("monto", to_number).isNull(), "bad_amount")
    )
    candidates = with_pushdown_barrier(groups, {"_fault": rejection_reason}).filter(
        "_copies > 1 OR _fault IS NOT NULL"
    )
    candidates = candidates.select(
        F.struct(*map(quoted, content_cols)).alias("_record"), "_first", "_fault"
    )
    with bounded_tasks(raw_sales.sparkSession, input_bytes(raw_sales)):
        candidates = materialize(candidates, "suspects")

    def prefilter_records(df: DataFrame) -> DataFrame:
        records = df.withColumn("_record", F.struct(*repair_exprs))
        return (
            records
            if fits_broadcast(candidates)
            else sieve(records, candidates, ["_record"])[0]
        )

    rejected = lookup(
        prefilter_records(raw_sales),
        candidates,
        "_record",
        key_sample=prefilter_records(sample_for_skew(raw_sales)),
    )
    return rejected.filter("line_no > _first OR _fault IS NOT NULL").selectExpr(
        *map(quoted, raw_sales.columns),
        "IF(line_no > _first, 'repeat', _fault) AS reason",
        "IF(line_no > _first, _first, NULL) AS first_line_no",
    )


def double_counted_sales(raw_sales: DataFrame) -> DataFrame:
    """Return sales that duplicate an earlier sale after cleaning, with the source columns whose text differs."""
    sales = materialize(sales_with_record_text(deduplicate_records(raw_sales)), "sales")
    sales = sales.withColumn("values", F.struct(*SALE_COLUMNS))
    groups = sales.groupBy("values").agg(
        F.min(F.struct("line_no", "spelling")).alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup(
        sales, materialize(groups.filter("n > 1"), "originals"), "values"
    ).filter("line_no > first.line_no")
    source_cols = sales.schema["spelling"].dataType.names
    diff_sql = ", ".join(
        f"IF(spelling.{name} <=> first.spelling.{name}, NULL, '{name}')"
        for name in source_cols
    )
    output_cols = "customer_id", "branch_id", "sale_date", "amount", "profit"
    return duplicates.selectExpr(
        "line_no",
        "first.line_no AS first_line_no",
        *output_cols,
        f"concat_ws(',', {diff_sql}) AS differing",
    )


def spelling_variants(sales: DataFrame) -> DataFrame:
    """Return names that differ from another in their column only by case, accents or spacing, with sales totals.

    A product is flagged ``mistyped``, and always included, if its spelling misclassifies a credit as an investment.
    """
    cells = sales.unpivot("profit", list(NAME_COLUMNS), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    values = cells.groupBy("column_name", "value").agg(
        F.count("*").alias("n_sales"), total("profit").alias("profit")
    )
    values = materialize(
        values.withColumn("folded", normalize_spelling(F.col("value"))), "spellings"
    )
    most_frequent = F.expr("min_by(value, struct(-n_sales, value)) AS usual_value")
    groups = values.groupBy("column_name", "folded").agg(
        most_frequent, F.count("*").alias("spellings")
    )
    is_misspelled_credit = F.col("folded").isin(*CREDIT_PRODUCTS) & ~F.col(
        "value"
    ).isin(*CREDIT_PRODUCTS)
    flagged = values.withColumn(
        "mistyped", (F.col("column_name") == "product") & is_misspelled_credit
    )
    variants = flagged.join(groups, ["column_name", "folded"]).filter(
        "mistyped OR spellings > 1"
    )
    return variants.select(
        "column_name", "value", "folded", "usual_value", "mistyped", "n_sales", "profit"
    )


def find_key_conflicts(
    raw_dimension: DataFrame, columns: Mapping[str, tuple]
) -> DataFrame:
    """Return the duplicate keys of a raw dimension, with the cleaned columns whose values conflict.

    ``columns`` is the dimension's column cleaning specification, with the key column first.
    """
    key, *value_cols = columns
    versions = raw_dimension.select("line_no", *build_cleaning_exprs(columns)).groupBy(
        *columns
    )
    versions = versions.agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("n_rows")
    )
    diff_exprs = [
        F.expr(
            f"IF(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in sorted(value_cols)
    ]
    per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
        F.min("line_no").alias("kept_line_no"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.concat_ws(",", *diff_exprs).alias("differing"),
    )
    return per_key.filter("n_rows > 1").select(
        "kept_line_no", "key_value", "n_rows", "n_versions", "differing"
    )


def unmatched_keys(
    sales_with_customer: DataFrame, cities: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return unmatched foreign keys with their sales totals. ``is_strategic`` is never null for a matched customer."""
    foreign_keys = sales_with_customer.selectExpr(
        "amount",
        "profit",
        "sale_date",
        "stack(3, 'customer', IF(is_strategic IS NULL, customer_id, NULL), 'city', city_id, 'branch', branch_id)"
        " AS (lookup, key_value)",
    )
    key_totals = (
        foreign_keys.filter("key_value IS NOT NULL")
        .groupBy("lookup", "key_value")
        .agg(
            *_build_sales_aggregates(),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    dimension_keys = union_all(
        dimension.selectExpr(f"'{name}' AS lookup", f"{name}_id AS key_value")
        for name, dimension in {"city": cities, "branch": branches}.items()
    )
    return key_totals.join(dimension_keys, ["lookup", "key_value"], "left_anti")


def hidden_sales(fact: DataFrame) -> DataFrame:
    """Aggregate sales by year and status: ``shown``, or the reason they are excluded even with no filters set."""
    status = F.expr(
        "CASE WHEN is_strategic IS NULL THEN 'unknown_customer' WHEN segment IS NULL THEN 'no_segment'"
        " WHEN region IS NULL THEN 'no_region' ELSE 'shown' END"
    )
    totals = fact.groupBy("year", status.alias("status")).agg(
        *_build_sales_aggregates()
    )
    return totals.withColumn(
        "sales_share",
        F.col("n_sales") / F.sum("n_sales").over(Window.partitionBy("year")),
    )


def _build_sales_aggregates() -> list:
    return [
        F.count("*").alias("n_sales"),
        total("amount").alias("amount"),
        total("profit").alias("profit"),
    ]
