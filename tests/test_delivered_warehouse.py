"""Tests for warehouses built from delivered files and multiple feeds. All records and their corruption are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from branchtally.functions.mixed_text import _repair_text
from branchtally.plans.delivered import load_deliveries, with_extras_listed
from branchtally.plans.fact import read_fact
from branchtally.plans.queries import etl_delivered_files
from branchtally.quality.queries import malformed_records
from branchtally.reports import dashboard, queries
from branchtally.schemas import RAW_TABLES, RAW_SALE_COLUMNS, SOURCE_SCHEMAS
from branchtally.sources import SourceError
from branchtally.sources.tables import read_source
from branchtally.statements import build_statement
from branchtally.streaming.queries import mended_warehouse_load
from tests.support import assert_same_rows, run_sql, collect_tuples, write_source
from tests.test_deliveries import compute_expected_ingested_rows, parse_files_in_python
from tests.test_text import compute_expected_repair

HEADER = ",".join(RAW_SALE_COLUMNS)
NOW = datetime(2024, 2, 1)
FILES = [
    f'{HEADER}, Canal ,year,,canal\r\n1,3/1/2024,cdt,100,10,0.1,1,"Bogot+a\r\nweb",bisiesto,x,y\r\n \t\r\n'
    "1,3/1/2024,cdt,100,10,0.1,1,app\r\n1,3/1/2024,cdt,100,10,0.1,1,NA\r\n",
    f'{HEADER}\n1,3/1/2024,cdt,100,10,0.1,1\n1,4/1/2024,cdt,2,400,000,10,0.1,7\n1,"5/1\n/2024","cdt"x,1\n'
    '1,6/1/2024,"open,1\n1,7/1/2024,cr├®dito,300,30,0.3,1\n,8/1/2024,cdt,1,1,1,1',
    "\n  \n",
    f'\N{ZERO WIDTH NO-BREAK SPACE}"{HEADER}\n1,3/1/2024,cdt,100,10,0.1,1\n',
]
TABLES = {
    "sales_files": [
        (number, f"{number}.csv", NOW, text.encode())
        for number, text in enumerate([*FILES, FILES[0]], 1)
    ],
    "raw_sales": [(7, 1, "3/1/2024", "cdt", "100", "10", "0.1", 1, NOW)],
    "legacy_sales": [
        (1, 1, "3&#47;1&#47;2024", "cdt", "100", "10", "0.1", 1, NOW),
        (3, 1, "7/1/2024", "cr√©dito", "300", "30", "0.3", 1, NOW),
        (2, 1, "7/1/2024", "crГ©dito", "300", "30", "0.3", 1, datetime(2025, 1, 1)),
    ],
    "raw_customers": [(1, 1, "Ana", "joven", "1", 1)],
    "legacy_customers": [(5, 1, "Ana D‚ÄôAngelo", "├⌐lite", "1", 1, "nota")],
    "raw_cities": [(1, 1, "Cali", "Valle", "Sur")],
    "saved_filters": [(1, None, None, None, None), (2, [2023], None, None, None)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("delivered")
    for name in SOURCE_SCHEMAS:
        write_source(source_dir, name, TABLES.get(name, []))
    return str(source_dir)


def test_malformed_records_are_quarantined_or_raise_in_strict_mode(
    spark, data_dir, tmp_path
):
    malformed_records(spark, data_dir, str(tmp_path))
    assert sorted(
        collect_tuples(malformed_records(spark, data_dir, str(tmp_path)))
    ) == [
        (2, 2, "overlong", "1,4/1/2024,cdt,2,400,000,10,0.1,7"),
        (2, 3, "broken_quote", '1,"5/1\n/2024","cdt"x,1'),
        (2, 4, "broken_quote", '1,6/1/2024,"open,1'),
        (3, 0, "bad_header", None),
        (4, 0, "bad_header", f'"{HEADER}'),
    ]
    with pytest.raises(SourceError, match=r"File 2 \(2.csv\), record 2: overlong"):
        malformed_records(spark, data_dir, strict=True)


def test_extra_columns_propagate_to_warehouse_and_report(spark, data_dir, tmp_path):
    dimensions = {name: read_source(spark, data_dir, name) for name in RAW_TABLES[1:]}
    result = load_deliveries(
        read_source(spark, data_dir, "sales_files"), dimensions, str(tmp_path)
    )
    assert result.row_counts == {"read": 12, "refused": 3, "dropped": 5, "stored": 4}
    assert sorted(
        collect_tuples(
            with_extras_listed(result.fact).select(
                "file_id", "record_no", "amount_tier", "extras"
            )
        )
    ) == [
        (1, 1, "Bajo", "canal=Bogotá\r\nweb|year=bisiesto"),
        (1, 2, "Bajo", "canal=app"),
        (1, 3, "Bajo", ""),
        (2, 5, "Alto", ""),
    ]
    extras = [("canal", "Bogotá\r\nweb"), ("canal", "app"), ("year", "bisiesto")]
    expected = [(*extra, 1, 100.0, 10.0, 0.1, 0.25) for extra in extras]
    report_df = queries.extra_column_report(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_tuples(report_df), [(1, *row) for row in expected])
    assert_same_rows(
        collect_tuples(
            dashboard.extra_column_report(read_fact(spark, str(tmp_path), extras=True))
        ),
        expected,
    )


def test_extra_column_report_is_empty_without_files(spark, empty_dir):
    assert queries.extra_column_report(spark, empty_dir).isEmpty()


def test_deduplicates_encoding_variants_across_feeds_and_reruns(
    spark, data_dir, tmp_path
):
    mended_warehouse_load(spark, data_dir, str(tmp_path))
    fact_df = mended_warehouse_load(spark, data_dir, str(tmp_path))
    columns = (
        "feed",
        "source_no",
        "record_no",
        "product",
        "customer_name",
        "segment",
        "amount_tier",
    )
    assert sorted(collect_tuples(fact_df.select(*columns))) == [
        ("legacy_sales", 2, 0, "crédito", "Ana D'Angelo", "élite", "Alto"),
        ("raw_sales", 7, 0, "cdt", "Ana D'Angelo", "élite", "Bajo"),
    ]
    assert spark.read.parquet(str(tmp_path / "refused")).count() == 5


def read_source_rows(data_dir: str, name: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    )


def compute_expected_fact(
    work_dir, sales: list[tuple], dimensions: dict[str, list[tuple]]
) -> list[tuple]:
    """Compute the fact table from seven-field sales using the reference SQL. line_no is the index into `sales`."""
    tables = {
        **dimensions,
        "raw_sales": [(index, *fields, None) for index, fields in enumerate(sales)],
    }
    for name in SOURCE_SCHEMAS:
        write_source(work_dir, name, tables.get(name, []))
    return [
        tuple(row.values())
        for row in run_sql(build_statement("enriched_fact"), work_dir).to_pylist()
    ]


def test_delivered_files_etl_matches_reference(spark, medium_dir, tmp_path):
    extras = {}
    for file, header, records in parse_files_in_python(medium_dir):
        for record_no, record in enumerate(records, start=1):
            fields = [
                (name, compute_expected_repair(value))
                for name, value in zip(header, record)
                if name not in RAW_SALE_COLUMNS
            ]
            extras[file["file_id"], record_no] = "|".join(
                f"{name}={value}" for name, value in sorted(fields) if value
            )
    records, distinct_extras = sorted(
        compute_expected_ingested_rows(medium_dir)
    ), sorted(set(extras.values()))
    # The reference SQL has no extra columns, so pad the dates to keep records with different extras distinct.
    sales = [
        (
            row[2],
            row[3] and row[3] + " " * distinct_extras.index(extras[row[:2]]),
            *row[4:],
        )
        for row in records
    ]
    fact_rows = compute_expected_fact(
        tmp_path,
        sales,
        {name: read_source_rows(medium_dir, name) for name in RAW_TABLES[1:]},
    )
    expected = [
        (*records[index][:2], *values, extras[records[index][:2]])
        for index, *values in fact_rows
    ]
    assert_same_rows(collect_tuples(etl_delivered_files(spark, medium_dir)), expected)


def test_repaired_warehouse_matches_full_rebuild_from_all_feeds(
    spark, small_dir, tmp_path
):
    def repair_row(row: tuple) -> tuple:
        return tuple(
            _repair_text(value) if isinstance(value, str) else value for value in row
        )

    feeds = ("raw_sales", "legacy_sales")
    records = [
        (feed, row[0], 0, *row[1:8])
        for feed in feeds
        for row in read_source_rows(small_dir, feed)
    ]
    records += [
        ("sales_files", *row)
        for row in sorted(compute_expected_ingested_rows(small_dir))
    ]
    customers = [
        *read_source_rows(small_dir, "legacy_customers"),
        *read_source_rows(small_dir, "raw_customers"),
    ]
    dimensions = {
        name: [*map(repair_row, read_source_rows(small_dir, name))]
        for name in RAW_TABLES[2:]
    }
    dimensions["raw_customers"] = [
        (index, *repair_row(row[1:6])) for index, row in enumerate(customers)
    ]
    fact_rows = compute_expected_fact(
        tmp_path, [repair_row(row[3:]) for row in records], dimensions
    )
    expected = [(*records[index][:3], *values) for index, *values in fact_rows]
    assert_same_rows(collect_tuples(mended_warehouse_load(spark, small_dir)), expected)
