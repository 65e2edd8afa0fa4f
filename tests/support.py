"""Helpers shared by the tests."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from branchtally.schemas import SOURCE_SCHEMAS


def write_source(
    data_dir: Path, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write rows to Parquet as a source table, or as one of its part files if ``part`` is given."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    path = (
        data_dir / f"{name}.parquet" / f"{part}.parquet"
        if part
        else data_dir / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value, evaluating it in Spark tasks rather than by constant folding."""
    df = create_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    ).repartition(2)
    return [row[1] for row in sorted(df.select("place", column_fn(df.value)).collect())]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *[list(zip(*table.to_pydict().values())) for table in (actual, expected)]
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
