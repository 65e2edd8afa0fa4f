"""Tests for sales file ingestion, using Python's CSV reader as the reference."""

import csv
import io
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.cli import main
from branchtally.plans.queries import csv_ingest
from branchtally.quality.queries import csv_file_validation
from branchtally.schemas import RAW_SALE_COLUMNS, SOURCE_SCHEMAS
from branchtally.sources.deliveries import extract_valid_sales, parse_file_records
from branchtally.statements import build_statement
from branchtally.streaming.queries import stream_file_load
from tests import odd_sources
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    run_sql,
    collect_tuples,
    write_source,
)
from tests.test_text import compute_expected_repair

csv.field_size_limit(10**7)


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def parse_files_in_python(data_dir):
    for file in pq.read_table(f"{data_dir}/sales_files.parquet").to_pylist():
        text = file["csv_bytes"].removeprefix(b"\xef\xbb\xbf").decode("latin-1")
        header, *records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ] or [[]]
        yield file, [name.strip().lower() for name in header], records


def compute_expected_ingested_rows(data_dir) -> list[tuple]:
    def parse_key(text: str | None) -> int | None:
        return (
            int(text.removesuffix(".0"))
            if re.fullmatch(r"[0-9]{1,18}(\.0)?", text or "")
            else None
        )

    rows = []
    for file, header, records in parse_files_in_python(data_dir):
        for record_no, record in enumerate(records, start=1):
            if set(RAW_SALE_COLUMNS) <= set(header) and len(record) <= len(header):
                padded = record + [None] * len(header)
                customer, *fields, branch = [
                    compute_expected_repair(padded[header.index(name)])
                    for name in RAW_SALE_COLUMNS
                ]
                rows.append(
                    (
                        file["file_id"],
                        record_no,
                        parse_key(customer),
                        *fields,
                        parse_key(branch),
                    )
                )
    return rows


def test_csv_ingest_matches_reference(spark, data_dir):
    assert_same_rows(
        collect_tuples(csv_ingest(spark, data_dir)),
        compute_expected_ingested_rows(data_dir),
    )


def test_invalid_files_and_records_are_quarantined(spark, odd_dir, tmp_path):
    for _ in range(2):
        csv_ingest(spark, odd_dir, str(tmp_path))
    assert sorted(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "refused_deliveries")).drop("file_name")
        )
    ) == [
        (43, 5, "overlong", ",,,,,,,"),
        (44, None, "missing_columns", None),
        (46, None, "missing_columns", None),
        (48, None, "empty", None),
        (49, None, "empty", None),
    ]


def test_csv_file_validation_matches_reference(spark, data_dir):
    files = list(parse_files_in_python(data_dir))
    expected = []
    for file, header, records in files:
        missing = ",".join(name for name in RAW_SALE_COLUMNS if name not in header)
        extra = ",".join(name for name in header if name not in RAW_SALE_COLUMNS)
        field_count_diffs = [len(record) - len(header) for record in records]
        counts = (
            len(records),
            sum(n < 0 for n in field_count_diffs),
            sum(n > 0 for n in field_count_diffs),
        )
        first_file_id = min(
            other["file_id"]
            for other, _, _ in files
            if other["csv_bytes"] == file["csv_bytes"]
        )
        header_result = (
            ("missing_columns" if missing else "ok", missing, extra)
            if header
            else ("empty", None, None)
        )
        duplicate_of = first_file_id if first_file_id != file["file_id"] else None
        expected.append(
            (
                file["file_id"],
                *header_result,
                *((None,) * 3 if missing else counts),
                duplicate_of,
            )
        )
    assert_same_rows(collect_tuples(csv_file_validation(spark, data_dir)), expected)


def compute_expected_clean_sales(data_dir, work_dir):
    for name in SOURCE_SCHEMAS:
        write_source(work_dir, name, [])
    write_source(
        work_dir,
        "raw_sales",
        [
            (line_no, *row[2:], None)
            for line_no, row in enumerate(compute_expected_ingested_rows(data_dir))
        ],
    )
    return run_sql(build_statement("clean_sales"), work_dir).drop_columns("line_no")


def test_stream_writes_each_clean_sale_once(spark, data_dir, tmp_path):
    assert_same_table(
        stream_file_load(spark, data_dir),
        compute_expected_clean_sales(data_dir, tmp_path),
    )


def test_watch_ingests_files_from_landing_directory(spark, odd_dir, tmp_path):
    (tmp_path / "drop").mkdir()
    for index, content in enumerate(odd_sources.FILES):
        (tmp_path / "drop" / f"lote_{index}.csv").write_bytes(content)
    main(["watch", str(tmp_path / "drop"), str(tmp_path / "job")])
    stored_df = spark.read.parquet(str(tmp_path / "job" / "table")).drop("batch")
    assert_same_table(stored_df, compute_expected_clean_sales(odd_dir, tmp_path))


def test_stream_resumes_and_ignores_redelivered_files(spark, odd_dir, tmp_path):
    files = odd_sources.tables()["sales_files"]
    for part, batch in enumerate([files[6:], files[:6], files[::2]]):
        write_source(tmp_path / "feed", "sales_files", batch, part=f"part-{part}")
        stored_df = stream_file_load(
            spark, str(tmp_path / "feed"), str(tmp_path / "job")
        )
    assert_same_table(stored_df, compute_expected_clean_sales(odd_dir, tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "job" / "refused" / "table"))
    assert {row.reason for row in rejected_df.collect()} == {
        "empty",
        "missing_columns",
        "overlong",
    }


_CELLS = st.lists(st.text(',"\r\n \\a1é', max_size=4), min_size=2, max_size=8)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(_CELLS, min_size=40, max_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip_preserves_fields(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([RAW_SALE_COLUMNS, *records])
    content = buffer.getvalue().encode("latin-1")
    files_df = create_df(
        spark,
        [(1, "lote.csv", content)],
        "file_id long, file_name string, csv_bytes binary",
    )
    assert sorted(
        collect_tuples(
            extract_valid_sales(parse_file_records(files_df)).select(
                "record_no", *RAW_SALE_COLUMNS[1:-1]
            )
        )
    ) == [
        (record_no, *[value or None for value in (record + [""] * 7)[1:6]])
        for record_no, record in enumerate(records, start=1)
        if len(record) <= 7
    ]
