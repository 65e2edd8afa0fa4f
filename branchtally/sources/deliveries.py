"""Parsing of sales files delivered as binary rows, each with its own encoding and header.

Spark's CSV reader takes paths and assumes a shared header, so these files are split into records and
fields with the ``csv_grammar`` expressions instead. All parsing runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.functions.parsing import PLAIN_KEY, to_key
from branchtally.functions.text import fold_text, repair_text
from branchtally.operators.columns import column_expr, with_pushdown_barrier
from branchtally.schemas import KEY, RAW_SALE_COLUMNS, SOURCE_SCHEMAS
from branchtally.sources import SourceError
from branchtally.sources.csv_grammar import is_blank, split_fields, split_records


def read_deliveries(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the CSV files in ``landing_dir`` into the ``sales_files`` schema. ``file_id`` is a hash of the path."""
    reader = (
        (spark.readStream if streaming else spark.read)
        .format("binaryFile")
        .option("pathGlobFilter", "*.csv")
    )
    binary_files = reader.load(
        landing_dir,
        schema="path string, modificationTime timestamp, length long, content binary",
    )
    return binary_files.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "content AS csv_bytes",
    )


def parse_files(sales_files: DataFrame, skip_blank: bool = False) -> DataFrame:
    """Add each file's ``header_text``, parsed ``header``, ``missing`` columns, ``status`` and ``records``.

    Empty lines are always skipped. ``skip_blank`` also skips lines containing only spaces and tabs.
    """
    lines = split_records(F.decode("csv_bytes", "ISO-8859-1"))
    lines = F.filter(lines, lambda line: ~is_blank(line)) if skip_blank else lines
    header = F.when(
        F.size("_lines") > 0, F.coalesce(split_fields(F.get("_lines", 0)), F.array())
    )
    parsed_files = with_pushdown_barrier(sales_files, {"_lines": lines})
    parsed_files = with_pushdown_barrier(
        parsed_files, {"header": F.transform(header, fold_text)}
    )
    return parsed_files.withColumn(
        "missing", F.array_except(F.lit(list(RAW_SALE_COLUMNS)), "header")
    ).selectExpr(
        "* EXCEPT (_lines)",
        "CASE WHEN header IS NULL THEN 'empty' WHEN size(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status",
        "get(_lines, 0) AS header_text",
        "slice(_lines, 2, size(_lines)) AS records",
    )


def parse_file_records(sales_files: DataFrame, skip_blank: bool = False) -> DataFrame:
    """Return one row per data record and one per rejected file. Materialize it to parse once for several outputs.

    ``problem`` is null for a valid record, ``empty`` or ``missing_columns`` for a rejected file, and ``broken_quote``
    or ``overlong`` (more fields than the header) for a rejected record. Only rejected rows keep their raw text.
    """
    records = with_pushdown_barrier(
        _explode_records(sales_files, skip_blank),
        {"fields": split_fields(F.col("record"))},
    )
    reject_reason = F.when(F.col("status") != "ok", F.col("status")).when(
        F.col("fields").isNull(), "broken_quote"
    )
    return records.withColumn(
        "problem", reject_reason.when(F.size("fields") > F.col("width"), "overlong")
    ).selectExpr(
        "file_id",
        "file_name",
        "index + 1L AS record_no",
        "problem",
        "IF(problem IS NULL, NULL, record) AS record",
        "refused_header",
        "fields",
        "places",
        "extra_places",
    )


def extract_valid_sales(
    records: DataFrame,
    extras: bool = False,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Extract the seven sales fields of each valid record, repairing text and casting keys.

    Missing trailing fields are null. ``extras`` adds the other non-null fields as sorted name/value pairs.
    ``prepare`` is applied to the raw string fields first.
    """
    fields = [
        F.expr(f"get(fields, places[{index}]) AS {name}")
        for index, name in enumerate(RAW_SALE_COLUMNS)
    ]
    raw_sales = records.filter("problem IS NULL").select(
        "file_id", "record_no", *fields, *([_build_extras_column()] if extras else [])
    )
    is_key = {
        field.name: field.dataType == KEY for field in SOURCE_SCHEMAS["raw_sales"]
    }
    parsed_columns = {
        name: column_expr(name, _repair_and_parse_key if is_key[name] else repair_text)
        for name in RAW_SALE_COLUMNS
    }
    return (prepare(raw_sales) if prepare else raw_sales).withColumns(parsed_columns)


def get_rejections(records: DataFrame) -> DataFrame:
    """Return the rejected files and records with their rejection reasons."""
    return records.filter("problem IS NOT NULL").selectExpr(
        "file_id", "file_name", "record_no", "problem AS reason", "record"
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return each rejection with its raw text. A rejected file is represented by its header, as record 0."""
    return records.filter("problem IS NOT NULL").selectExpr(
        "file_id",
        "coalesce(record_no, 0) AS record_no",
        "IF(record_no IS NULL, 'bad_header', problem) AS reason",
        "coalesce(record, refused_header) AS raw_text",
    )


def require_well_formed(records: DataFrame) -> None:
    """Raise ``SourceError`` for the first rejected file or record, if any."""
    if rejection := get_rejections(records).orderBy("file_id", "record_no").first():
        raise SourceError(
            f"File {rejection.file_id} ({rejection.file_name}), record {rejection.record_no or 0}: {rejection.reason}."
        )


def _explode_records(sales_files: DataFrame, skip_blank: bool) -> DataFrame:
    """Explode files into records, with the header's field count and the indexes of the sales and extra columns."""
    required_columns_sql = ", ".join(f"'{name}'" for name in RAW_SALE_COLUMNS)
    index_sql = "int(array_position(header, name)) - 1"
    extra_columns_sql = f"array_except(header, array('', {required_columns_sql}))"
    parsed_files = parse_files(sales_files, skip_blank).selectExpr(
        "file_id",
        "file_name",
        "status",
        "records",
        "size(header) AS width",
        "IF(status = 'ok', NULL, header_text) AS refused_header",
        f"transform(array({required_columns_sql}), name -> {index_sql}) AS places",
        f"IF(status = 'ok', transform({extra_columns_sql}, name -> struct(name, {index_sql} AS place)), NULL) AS extra_places",
    )
    explode_sql = (
        "posexplode_outer(IF(status = 'ok', records, NULL)) AS (index, record)"
    )
    return parsed_files.selectExpr("* EXCEPT (records)", explode_sql).filter(
        "record IS NOT NULL OR status <> 'ok'"
    )


def _build_extras_column() -> Column:
    def build_entry(extra: Column) -> Column:
        return F.struct(
            extra["name"].alias("name"),
            repair_text(F.get("fields", extra["place"])).alias("value"),
        )

    non_null_entries = F.filter(
        F.transform("extra_places", build_entry),
        lambda extra: extra["value"].isNotNull(),
    )
    return F.sort_array(non_null_entries).alias("extras")


def _repair_and_parse_key(text: Column) -> Column:
    return to_key(repair_text(text), PLAIN_KEY)
