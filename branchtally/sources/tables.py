"""Readers and writers for Parquet source and output tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from branchtally.operators.columns import quoted
from branchtally.schemas import SOURCE_SCHEMAS
from branchtally.sources import SourceError, files
from branchtally.sources.scratch import HIGH_COMPRESSION_CODEC

# Readers rely on the _SUCCESS marker, so it is written even on clusters that turn it off.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    source_df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    require_columns(
        path,
        files.read_parquet_column_names(source_df) or source_df.columns,
        source_df.columns,
    )
    return source_df


def stream_source(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a source table as a file stream. ``options`` such as ``maxBytesPerTrigger`` control the batch size."""
    # A file stream requires a directory unless its path is a glob, hence the single-item brace pattern.
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name])
        .options(**options)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def replace_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>``, overwriting any existing or partial output, and return a scan of it."""
    path = f"{output_dir}/{name}"
    writer = df.write.options(**SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static")
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by),
        compression=HIGH_COMPRESSION_CODEC,
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def require_complete_table(spark: SparkSession, path: str) -> None:
    """Raise ``SourceError`` if the table is missing or only partially written."""
    if not files.exists(spark, path):
        raise SourceError(f"{path} does not exist; run the job that writes it first.")
    if not files.exists(spark, f"{path}/_SUCCESS"):
        raise SourceError(f"{path} is incomplete; run the job that writes it again.")


def require_columns(
    path: str, actual_columns: Collection[str], expected_columns: Sequence[str]
) -> None:
    """Raise ``SourceError`` if an expected column is missing, since Spark would silently read it as null."""
    if missing := [
        name for name in expected_columns if name not in map(str.lower, actual_columns)
    ]:
        raise SourceError(f"{path} lacks the columns {', '.join(missing)}.")
