"""Build the warehouse from delivered sales files, preserving any extra columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.functions.text import correct_spellings
from branchtally.operators.columns import quoted
from branchtally.plans.etl import EtlResult, store_tables
from branchtally.plans.fact import FACT_TABLE, FILE_KEY, HEADER_NAME, extra_columns
from branchtally.plans.warehouse import Warehouse
from branchtally.schemas import FACT_SCHEMA
from branchtally.sources import deliveries
from branchtally.sources.tables import replace_table


def load_deliveries(
    sales_files: DataFrame, dimensions: Mapping[str, DataFrame], warehouse_dir: str
) -> EtlResult:
    """Overwrite the fact table, the three dimensions and the ``malformed_records`` quarantine in ``warehouse_dir``.

    Sales are keyed by ``file_id`` and ``record_no`` and deduplicated on all data columns, including extra ones,
    keeping the lowest key. Every output is fully overwritten, so rerunning recovers from an interrupted run.
    """
    sources = dict(dimensions)
    with Warehouse.of(sources) as warehouse:
        records = warehouse.scratch.store(
            deliveries.parse_file_records(sales_files, skip_blank=True), "records"
        )
        sales = deliveries.extract_valid_sales(records, extras=True).withColumn(
            "line_no", F.struct(*FILE_KEY)
        )
        sources["raw_sales"] = sales.drop(*FILE_KEY)
        tables = warehouse.tables()
        extra_headers = sorted(
            row.name
            for row in records.select(F.inline("extra_places"))
            .select("name")
            .distinct()
            .collect()
        )
        tables[FACT_TABLE] = tables[FACT_TABLE].select(
            "line_no.*", *FACT_SCHEMA.names[1:], *_extras_as_columns(extra_headers)
        )
        tables = store_tables(tables, warehouse_dir)
        replace_table(
            deliveries.get_malformed_records(records),
            warehouse_dir,
            "malformed_records",
        )
        read_count, rejected_count = (
            records.filter("record_no IS NOT NULL")
            .agg(F.count("*"), F.count("problem"))
            .first()
        )
    stored_count = tables[FACT_TABLE].count()
    counts = {
        "read": read_count,
        "refused": rejected_count,
        "dropped": read_count - rejected_count - stored_count,
        "stored": stored_count,
    }
    return EtlResult.logged(tables, counts)


def with_extras_listed(fact: DataFrame) -> DataFrame:
    """Collapse the extra columns into one ``extras`` string of pipe-delimited ``name=value`` pairs, sorted by name."""
    extras = extra_columns(fact)
    pairs = [
        F.concat(F.lit(f"{name}="), quoted(extras[name])) for name in sorted(extras)
    ]
    declared_columns = [
        column for column in fact.columns if column not in extras.values()
    ]
    return fact.select(*declared_columns, F.concat_ws("|", *pairs).alias("extras"))


def _extras_as_columns(headers: list[str]) -> list[Column]:
    """Build one column per extra header, prefixing its name with ``raw_sales_`` until it no longer collides."""
    reserved_names = {*FACT_SCHEMA.names, *FILE_KEY}
    columns = []
    for header in headers:
        column_name = header
        while column_name in reserved_names or (
            column_name != header and column_name in headers
        ):
            column_name = f"raw_sales_{column_name}"
        value = F.try_element_at(F.map_from_entries("extras"), F.lit(header))
        columns.append(
            correct_spellings(value).alias(column_name, metadata={HEADER_NAME: header})
        )
    return columns
