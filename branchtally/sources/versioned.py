"""Parquet tables that a job can update while reading them.

Overwriting a directory while reading it destroys the data, and a failure mid-write loses the old rows. So each change
is written to a new directory and becomes visible only after an atomic commit. Nothing is deleted.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchtally.session import default_setting
from branchtally.sources import SourceError, files
from branchtally.sources.scratch import HIGH_COMPRESSION_CODEC

# Maximum concurrent partition writers per task. Only rows beyond this limit are sorted, which may spill.
_MAX_OPEN_FILES = 8


class VersionedTable:
    """A table whose commits overwrite or append to partitions.

    An instance sees the snapshot at which it was opened, plus its own commits. Each commit marker is named
    only by its version number and lists the current data directories of every partition::

        <path>/000002.<attempt>/_part=20241/*.parquet
        <path>/_commits/000002

    ``partition`` is a low-cardinality integer SQL expression. It is fixed when the table is created.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None):
        self.spark, self.path = spark, path
        self.version = self._latest_version()
        self.partition = (
            self._marker(self.version)["partition"] if self.version else partition
        )

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [
            self._marker(version)["label"] for version in range(1, self.version + 1)
        ]

    def last_label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        return self._marker(self.version)["label"] if self.version else None

    def commit(self, df: DataFrame, label: str) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Raises ``FileExistsError`` and leaves the table unchanged if another writer has committed since it was opened.
        """
        data_dir, written_partitions = self._write(df)
        base_dirs, appends = self._contents(self.version)
        retained_appends = [
            (part, append_dir)
            for part, append_dir in appends
            if part not in written_partitions
        ]
        self._publish(
            df,
            label,
            base_dirs | dict.fromkeys(written_partitions, data_dir),
            retained_appends,
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Like ``commit``, but keep the existing rows. They read as null in any new columns that ``df`` adds."""
        data_dir, written_partitions = self._write(df)
        base_dirs, appends = self._contents(self.version)
        schema_df = self.read() if self.version and not written_partitions else df
        self._publish(
            schema_df,
            label,
            base_dirs,
            [*appends, *[(part, data_dir) for part in written_partitions]],
        )

    def has_appended_rows(self) -> bool:
        """Return whether any partition has been appended to since it was last overwritten."""
        return bool(self._contents(self.version)[1])

    def read(
        self, partitions: Collection[int] | None = None, commits: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or as of version ``commits``."""
        if not self.version:
            raise SourceError(f"{self.path} has not been written yet.")
        version = commits or self.version
        partition_dirs = self._pieces(version)
        selected_partitions = (
            dict(partition_dirs)
            if partitions is None
            else {f"_part={part}" for part in partitions}
        )
        paths = [
            f"{self.path}/{data_dir}/{part}"
            for part, data_dir in partition_dirs
            if part in selected_partitions
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._marker(version)["schema"])
        ).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct non-null partition values in ``df``."""
        return {
            row[0] for row in df.selectExpr(self.partition).distinct().collect()
        } - {None}

    def superseded(self) -> list[str]:
        """List paths a retention job may delete: overwritten partitions and directories orphaned by failed commits."""
        snapshot = set(self._pieces(self.version))
        partitions = {part for part, _ in snapshot}
        active_dirs = {data_dir for _, data_dir in snapshot}
        stale_dirs = []
        for data_dir in files.list_entry_names(self.spark, self.path):
            if data_dir in active_dirs:
                parts = files.list_entry_names(self.spark, f"{self.path}/{data_dir}")
                stale_dirs += [
                    f"{data_dir}/{part}"
                    for part in parts
                    if part in partitions and (part, data_dir) not in snapshot
                ]
            elif (
                data_dir[0].isdigit()
                and int(data_dir.partition(".")[0]) <= self.version
            ):
                stale_dirs.append(data_dir)
        return [f"{self.path}/{stale_dir}" for stale_dir in stale_dirs]

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        """Write the next commit's data files and return the new directory and the partitions written."""
        data_dir = f"{self.version + 1:06d}.{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/{data_dir}"
        if not self.partition:
            df.write.parquet(path)
            return data_dir, [""]
        with default_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        ):
            df.withColumn("_part", F.expr(self.partition)).write.parquet(
                path, partitionBy="_part", compression=HIGH_COMPRESSION_CODEC
            )
        return data_dir, [
            name
            for name in files.list_entry_names(self.spark, path)
            if name.startswith("_part=")
        ]

    def _publish(
        self,
        df: DataFrame,
        label: str,
        base_dirs: dict[str, str],
        appends: list[tuple[str, str]],
    ) -> None:
        marker = {
            "label": label,
            "partition": self.partition,
            "schema": df.schema.jsonValue(),
        }
        marker |= {"folders": base_dirs, "appended": appends}
        files.publish_line(
            self.spark, self._marker_path(self.version + 1), json.dumps(marker)
        )
        self.version += 1

    def _contents(self, version: int) -> tuple[dict[str, str], list[tuple[str, str]]]:
        """Return the directory of each partition's last overwrite, and later appends as (partition, directory)."""
        marker = self._marker(version) if version else {"folders": {}}
        return marker["folders"], [tuple(entry) for entry in marker.get("appended", [])]

    def _pieces(self, version: int) -> list[tuple[str, str]]:
        base_dirs, appends = self._contents(version)
        return [*base_dirs.items(), *appends]

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:06d}"

    def _marker(self, version: int) -> dict:
        return json.loads(files.read_first_line(self.spark, self._marker_path(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._marker_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one ``batch=<batch_id>`` directory per batch. Any Parquet reader can open it."""

    spark: SparkSession
    path: str

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self.spark, f"{self.path}/batch={batch_id}")

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a batch idempotently, skipping it if an interrupted run has already committed it."""
        if not self.has(batch_id):
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            df.write.parquet(staging_path, partitionBy=list(partition_by))
            files.publish(self.spark, staging_path, f"{self.path}/batch={batch_id}")

    def read(self, schema: StructType) -> DataFrame:
        """Read all committed batches."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(schema).parquet(*paths).drop("batch")
