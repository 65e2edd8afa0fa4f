"""File utilities built on the Hadoop FileSystem API, so that paths resolve as they do for Spark's readers."""

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or directory to ``path``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)


def publish_line(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a single-line file."""
    staging_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(line.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/branchtally-{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a file, such as one written by ``publish_line``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine()
    finally:
        reader.close()


def read_parquet_column_names(df: DataFrame) -> list[str] | None:
    """Read column names from the first input file's footer without a Spark job. Return ``None`` if there is no file."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if not len(paths):
        return None
    apache = spark._jvm.org.apache
    hadoop_path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(paths[0]))
    input_file = apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = apache.parquet.hadoop.ParquetFileReader.open(input_file)
    try:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]
    finally:
        reader.close()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers expand wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
