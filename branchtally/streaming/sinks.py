"""Checkpointed streaming sinks that resume after a restart without losing or duplicating rows.

Each job has its own directory, with streaming progress in ``checkpoint`` and output in ``table``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from branchtally.operators.columns import union_all
from branchtally.operators.dedup import keep_first
from branchtally.operators.sizes import bounded_tasks
from branchtally.session import default_setting
from branchtally.sources.versioned import VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a ``read`` callable that returns the output written so far."""

    stream: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        try:
            self.stream.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the query. Restarting the job with the same directory resumes from its checkpoint."""
        self.stream.stop()


@dataclass(frozen=True)
class Sink:
    """Output location, trigger and shuffle settings for a streaming job.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes the available
    data and terminates. Shuffles use ``spark.sql.shuffle.partitions`` if the session sets it, or else ``partitions``.
    In either case, the partition count is increased if micro-batches of ``batch_bytes`` would make tasks too large.
    """

    folder: str
    interval: str | None = None
    partitions: int = 200
    batch_bytes: int = 0

    @property
    def table_path(self) -> str:
        """Path to the output table."""
        return f"{self.folder}/table"

    def start(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``write_fn``. A restart may replay the last one."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).foreachBatch(write_fn).trigger(**trigger)
        )
        with (
            default_setting(
                df.sparkSession, "spark.sql.shuffle.partitions", str(self.partitions)
            ),
            bounded_tasks(df.sparkSession, self.batch_bytes),
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def stored(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the versioned output table, or return an empty DataFrame if nothing has been committed."""
        table = VersionedTable(spark, self.table_path)
        return table.read() if table.version else create_empty_df(spark, schema)

    def upsert(self, agg_df: DataFrame, keys: Sequence[str]) -> LiveTable:
        """Upsert the changed rows of a small streaming aggregate on ``keys`` in each micro-batch."""

        def merge(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = target_df.selectExpr("*", "1 AS _age").unionByName(
                updates_df.selectExpr("*", "0 AS _age")
            )
            return keep_first(combined_df, keys, "_age").drop("_age")

        return self._commit_batches(agg_df, "update", agg_df.schema, merge)

    def reduce(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        preprocess_fn: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> LiveTable:
        """Merge each preprocessed micro-batch into the table with ``reduce_fn``, which must ignore duplicate rows."""

        def merge(target_df: DataFrame, batch: DataFrame) -> DataFrame:
            return reduce_fn(union_all([preprocess_fn(batch), target_df]))

        schema = reduce_fn(
            preprocess_fn(create_empty_df(df.sparkSession, df.schema))
        ).schema
        return self._commit_batches(df, "append", schema, merge)

    def _commit_batches(
        self,
        df: DataFrame,
        mode: str,
        schema: StructType,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> LiveTable:
        """Overwrite the table with ``merge(target_df, batch)``. Commits are idempotent if a batch is replayed."""

        def commit(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            VersionedTable(spark, self.table_path).commit(
                merge(self.stored(spark, schema), batch), f"batch-{batch_id}"
            )

        return LiveTable(
            self.start(df, commit, mode), lambda: self.stored(df.sparkSession, schema)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
