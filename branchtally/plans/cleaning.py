"""Clean the four sources: repair text, deduplicate, cast values and rename columns to the warehouse schema.

Columns outside the declared schema are passed through, with text repair and spelling correction applied.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.functions.mixed_text import may_need_mending, mend_text
from branchtally.functions.parsing import to_datetime, to_flag, to_number
from branchtally.functions.text import correct_spellings, normalize_text, repair_text
from branchtally.operators.columns import (
    column_expr,
    map_text_columns,
    quoted,
    text_columns,
    with_pushdown_barrier,
)
from branchtally.operators.dedup import deduplicate_rows, keep_first
from branchtally.schemas import INGESTION_COLUMNS, FACT_SCHEMA, SOURCE_SCHEMAS

_NAME_CLEANING_STEPS = (repair_text, correct_spellings)

# Column specs: each output column maps to its source column, followed by the transforms to apply in order.
CUSTOMER_COLUMNS = {
    "customer_id": ("id",),
    "customer_name": ("nombre", *_NAME_CLEANING_STEPS),
    "segment": ("segmento", repair_text, normalize_text),
    "is_strategic": ("cliente_estrategico", repair_text, to_flag),
    "city_id": ("ciudad",),
}
CITY_COLUMNS = {
    "city_id": ("id_ciudad",),
    "city": ("ciudad", *_NAME_CLEANING_STEPS),
    "department": ("departamento", *_NAME_CLEANING_STEPS),
    "region": ("region", *_NAME_CLEANING_STEPS),
}
BRANCH_COLUMNS = {
    "branch_id": ("id_sucursal",),
    "branch": ("sucursal", *_NAME_CLEANING_STEPS),
    "branch_city_id": ("ciudad",),
    "manager": ("gerente", *_NAME_CLEANING_STEPS),
}
# Sales text is repaired before deduplication, so these specs expect repaired input.
SALE_COLUMNS = {
    "customer_id": ("id_cliente",),
    "sale_date": ("fecha", to_datetime),
    "product": ("producto", correct_spellings),
    "amount": ("monto", to_number),
    "profit": ("ganancia", to_number),
    "rate": ("rentabilidad_tasa", to_number),
    "branch_id": ("sucursal_venta",),
}


def build_cleaning_exprs(column_specs: Mapping[str, tuple]) -> list[Column]:
    """Build one expression per column spec, aliased to its output name."""
    return [column_expr(*spec).alias(name) for name, spec in column_specs.items()]


def mended(raw: DataFrame) -> DataFrame:
    """Fix garbled text in a stored raw table. Only rows with a suspect value are processed in Python."""
    is_suspect = may_need_mending(F.concat_ws(" ", *map(quoted, text_columns(raw))))
    fixed_rows = raw.filter(is_suspect).withColumns(
        {name: mend_text(column_expr(name)) for name in text_columns(raw)}
    )
    return raw.filter(~is_suspect).unionByName(fixed_rows)


def repair_records(raw_sales: DataFrame) -> DataFrame:
    """Prepare sales records for comparison by dropping ``received_at`` and repairing the text columns."""
    return map_text_columns(raw_sales.drop("received_at"), repair_text)


def deduplicate_records(raw_sales: DataFrame) -> DataFrame:
    """Repair and deduplicate sales records, keeping the lowest ``line_no`` of each.

    Records are compared as text, so '3/1/2024' and '03/01/2024' count as distinct sales.
    """
    return deduplicate_rows(repair_records(raw_sales), "line_no")


def parse_valid_sales(records: DataFrame) -> DataFrame:
    """Parse repaired sales records and keep those that have a customer, a date and an amount."""
    required_exprs = {
        f"_{name}": column_expr(*SALE_COLUMNS[name]) for name in ("sale_date", "amount")
    }
    valid_records = with_pushdown_barrier(records, required_exprs).filter(
        "id_cliente IS NOT NULL AND _sale_date IS NOT NULL AND _amount IS NOT NULL"
    )
    column_specs = {
        **SALE_COLUMNS,
        "sale_date": ("_sale_date",),
        "amount": ("_amount",),
    }
    return valid_records.select(
        "line_no",
        *build_cleaning_exprs(
            {
                **column_specs,
                **_extra_column_specs(records, "raw_sales", correct_spellings),
            }
        ),
    )


def sales_with_record_text(records: DataFrame) -> DataFrame:
    """Apply ``parse_valid_sales``, keeping each record's text in ``spelling`` to detect later duplicates."""
    return parse_valid_sales(
        records.withColumn("spelling", F.struct(*map(quoted, text_columns(records))))
    )


def record_digest(records: DataFrame) -> Column:
    """Return the SHA-256 of a repaired record's values, excluding ``line_no``, for duplicate detection."""
    payload = F.struct(*map(quoted, sorted(set(records.columns) - {"line_no"})))
    return F.unhex(F.sha2(F.to_json(payload), 256))


def sales_with_digest(records: DataFrame) -> DataFrame:
    """Deduplicate and parse repaired records into valid sales, adding a ``digest`` to detect later duplicates."""
    return parse_valid_sales(
        deduplicate_rows(records, "line_no").withColumn(
            "digest", record_digest(records)
        )
    )


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Return one typed row per valid sale."""
    return parse_valid_sales(deduplicate_records(raw_sales))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the first record per customer id, with a normalised segment and a non-null ``is_strategic`` flag."""
    return _clean_dimension(raw_customers, "raw_customers", "id", CUSTOMER_COLUMNS)


def clean_cities(raw_cities: DataFrame) -> DataFrame:
    """Return the first record per city id, cleaned."""
    return _clean_dimension(raw_cities, "raw_cities", "id_ciudad", CITY_COLUMNS)


def clean_branches(raw_branches: DataFrame) -> DataFrame:
    """Return the first record per branch id, cleaned."""
    return _clean_dimension(raw_branches, "raw_branches", "id_sucursal", BRANCH_COLUMNS)


def _clean_dimension(
    raw: DataFrame, source: str, key: str, column_specs: Mapping[str, tuple]
) -> DataFrame:
    return keep_first(raw, [key], "line_no").select(
        "line_no",
        *build_cleaning_exprs(
            {**column_specs, **_extra_column_specs(raw, source, *_NAME_CLEANING_STEPS)}
        ),
    )


def _extra_column_specs(
    raw: DataFrame, source: str, *text_transforms: Callable[[Column], Column]
) -> dict[str, tuple]:
    """Build specs for undeclared columns, prefixing the source name to any that collide with a warehouse column."""
    declared_columns = {*SOURCE_SCHEMAS[source].names, *INGESTION_COLUMNS}
    reserved_names = {*FACT_SCHEMA.names, *BRANCH_COLUMNS}
    string_columns = text_columns(raw)
    extra_specs = {
        name: (name, *text_transforms) if name in string_columns else (name,)
        for name in raw.columns
        if name not in declared_columns
    }
    return {
        f"{source}_{name}" if name in reserved_names else name: spec
        for name, spec in extra_specs.items()
    }
