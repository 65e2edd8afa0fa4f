"""Intermediate tables in the cluster's shared checkpoint directory.

A result read by several passes is materialized once as Parquet. Unlike a cache, it survives executor
loss, later passes benefit from column pruning, and the planner has accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from branchtally.session import default_setting
from branchtally.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Compression codec for tables with one row per sale.
HIGH_COMPRESSION_CODEC = "zstd"

_RESULTS_SCRATCH: ContextVar["Scratch | None"] = ContextVar("results", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark), label).path


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to the scratch space from ``get_results_scratch`` and return a scan of the result."""
    return get_results_scratch().store(df, label, compression)


def get_results_scratch() -> "Scratch":
    """Return the scratch space backing lazy results. It lasts until ``temporary_results`` or the application exits."""
    return _RESULTS_SCRATCH.get() or Scratch()


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the tables backing results computed in this context. Write anything needed later elsewhere."""
    with Scratch() as scratch:
        token = _RESULTS_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _RESULTS_SCRATCH.reset(token)


class Scratch:
    """Scratch space for one job's intermediate tables. As a context manager, it deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.free(*self._folders)

    def store(
        self, df: DataFrame, label: str, compression: str | None = None
    ) -> DataFrame:
        """Eagerly write ``df`` and return a scan of the result. ``compression`` overrides the session's codec."""
        spark = df.sparkSession
        temp_dir = TemporaryFolder(spark, _get_checkpoint_root(spark), label)
        df.write.parquet(f"{temp_dir.path}/rows", compression=compression)
        materialized_df = spark.read.schema(df.schema).parquet(f"{temp_dir.path}/rows")
        self._folders[materialized_df] = temp_dir
        return materialized_df

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They cannot be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete each query's shuffle files on completion instead of at a later garbage collection.

    A job that materializes every step then needs disk for its largest step only. Cluster settings take precedence.
    """
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
