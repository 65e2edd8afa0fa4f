"""Entry points for running the audits on a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.operators.columns import union_all
from branchtally.operators.sizes import bounded_tasks, input_bytes
from branchtally.plans.cleaning import BRANCH_COLUMNS, CITY_COLUMNS, CUSTOMER_COLUMNS
from branchtally.plans.warehouse import Warehouse
from branchtally.quality import cells, records
from branchtally.schemas import RAW_TABLES
from branchtally.sources import deliveries
from branchtally.sources.scratch import create_scratch_folder
from branchtally.sources.tables import read_source, replace_table


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for source text cells that are mis-encoded or hold a missing-value token."""
    return cells.find_repaired_cells(_read_raw_sources(spark, data_dir))


def repair_mixed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text cells with encoding errors that whole-value repair misses, before and after mixed-encoding repair."""
    return cells.find_mixed_encoding_repairs(_read_raw_sources(spark, data_dir))


def known_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for source text cells with a known misspelling."""
    return cells.find_corrected_cells(_read_raw_sources(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four source tables."""
    return cells.profile_columns(_read_raw_sources(spark, data_dir))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered sales file, for review before loading."""
    return records.validate_files(read_source(spark, data_dir, "sales_files"))


def malformed_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the ``malformed_records`` quarantine table with files and records that cannot be parsed safely.

    With ``strict``, fail on the first malformed file or record instead.
    """
    parsed = deliveries.parse_file_records(
        read_source(spark, data_dir, "sales_files"), skip_blank=True
    )
    if strict:
        deliveries.require_well_formed(parsed)
    output_dir = output_dir or create_scratch_folder(spark, "quarantine")
    return replace_table(
        deliveries.get_malformed_records(parsed), output_dir, "malformed_records"
    )


def double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales counted twice because a resent record formatted a date, number or product differently."""
    return records.double_counted_sales(read_source(spark, data_dir, "raw_sales"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants that split one product, segment, location, branch or manager across report rows."""
    warehouse = Warehouse.open(spark, data_dir)
    return records.spelling_variants(warehouse.star_join(warehouse.sales))


def rejected_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``rejected_sales`` quarantine table with the records that cleaning drops, and return them."""
    raw_sales = read_source(spark, data_dir, "raw_sales")
    with bounded_tasks(spark, input_bytes(raw_sales)):
        rejected = records.find_rejected_records(raw_sales)
        quarantine = replace_table(
            rejected,
            output_dir or create_scratch_folder(spark, "quarantine"),
            "rejected_sales",
        )
    return quarantine.select(
        "line_no", "reason", "first_line_no", "id_cliente", "fecha", "monto"
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer, city and branch keys, and the columns where keeping the first record loses data."""
    dimensions = {
        "raw_customers": CUSTOMER_COLUMNS,
        "raw_cities": CITY_COLUMNS,
        "raw_branches": BRANCH_COLUMNS,
    }
    return union_all(
        records.find_key_conflicts(read_source(spark, data_dir, name), columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in dimensions.items()
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, city and branch keys with no matching dimension row, with their sales totals."""
    warehouse = Warehouse.open(spark, data_dir)
    return records.unmatched_keys(
        warehouse.with_customer(warehouse.sales), warehouse.cities, warehouse.branches
    )


def hidden_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales included in the forecast but excluded from the report pages."""
    return records.hidden_sales(Warehouse.open(spark, data_dir).located_sales)


def _read_raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, data_dir, name) for name in RAW_TABLES}
