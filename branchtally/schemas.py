"""Declared schemas of the source tables and of the fact table.

Source tables keep their upstream column names; columns are named in English from the cleaning step onwards.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "raw_sales": _build_schema(
        line_no=KEY,
        id_cliente=KEY,
        fecha=TEXT,
        producto=TEXT,
        monto=TEXT,
        ganancia=TEXT,
        rentabilidad_tasa=TEXT,
        sucursal_venta=KEY,
        received_at=TIME,
    ),
    "raw_customers": _build_schema(
        line_no=KEY,
        id=KEY,
        nombre=TEXT,
        segmento=TEXT,
        cliente_estrategico=TEXT,
        ciudad=KEY,
    ),
    "raw_cities": _build_schema(
        line_no=KEY, id_ciudad=KEY, ciudad=TEXT, departamento=TEXT, region=TEXT
    ),
    "raw_branches": _build_schema(
        line_no=KEY, id_sucursal=KEY, sucursal=TEXT, ciudad=KEY, gerente=TEXT
    ),
    "sales_files": _build_schema(
        file_id=KEY, file_name=TEXT, received_at=TIME, csv_bytes=BinaryType()
    ),
    "customer_updates": _build_schema(
        update_no=KEY,
        changed_at=TIME,
        id=KEY,
        nombre=TEXT,
        segmento=TEXT,
        cliente_estrategico=TEXT,
        ciudad=KEY,
    ),
    "saved_filters": _build_schema(
        filter_id=KEY,
        sel_years=ArrayType(INT),
        sel_regions=ArrayType(TEXT),
        sel_segments=ArrayType(TEXT),
        sel_types=ArrayType(TEXT),
    ),
}

# Legacy system exports use the same schemas, plus a free-text notes column for customers.
SOURCE_SCHEMAS["legacy_sales"] = SOURCE_SCHEMAS["raw_sales"]
SOURCE_SCHEMAS["legacy_customers"] = StructType(
    [*SOURCE_SCHEMAS["raw_customers"], StructField("observaciones", TEXT)]
)

# The sources of the fact table.
RAW_TABLES = ("raw_sales", "raw_customers", "raw_cities", "raw_branches")

# Ingestion metadata: a record's position in the source and its arrival time.
INGESTION_COLUMNS = ("line_no", "received_at")

# The payload columns of a raw sales record.
RAW_SALE_COLUMNS = tuple(
    name for name in SOURCE_SCHEMAS["raw_sales"].names if name not in INGESTION_COLUMNS
)

FACT_SCHEMA = _build_schema(
    line_no=KEY,
    customer_id=KEY,
    sale_date=TIME,
    product=TEXT,
    amount=NUMBER,
    profit=NUMBER,
    rate=NUMBER,
    branch_id=KEY,
    customer_name=TEXT,
    segment=TEXT,
    is_strategic=INT,
    city_id=KEY,
    city=TEXT,
    department=TEXT,
    region=TEXT,
    branch=TEXT,
    manager=TEXT,
    product_type=TEXT,
    amount_tier=TEXT,
    rate_diff=NUMBER,
    year=INT,
    month=INT,
    quarter=INT,
    week=INT,
)
