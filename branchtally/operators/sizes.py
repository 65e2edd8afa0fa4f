"""Size checks that let an operator choose a plan before it runs any job."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Rows expand to 10-20 times their on-disk size when a task sorts or groups them.
_TASK_BYTES = 16 * 1024**2
_MAX_TASKS = 20_000
_UNKNOWN_SIZE = 2**63 - 1

_BOUNDS_LOCK = Lock()
_bounded_jobs: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the inputs to ``df``, an upper bound on its size unless rows fan out.

    An input of unknown size is treated as unbounded.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        input_bytes(df) <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def fits_one_task(df: DataFrame) -> bool:
    """Whether all of the input is within one task's share, ``spark.sql.files.maxPartitionBytes``."""
    return input_bytes(df) <= _get_sql_conf(df.sparkSession).filesMaxPartitionBytes()


def shuffle_width(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(df.sparkSession).numShufflePartitions()


@contextmanager
def bounded_tasks(spark: SparkSession, size: int = 0) -> Iterator[None]:
    """Temporarily limit partition sizes so that jobs reading ``size`` on-disk bytes run without spilling.

    Larger inputs produce more tasks rather than larger ones. Settings that are already stricter are kept,
    and the session's original settings are restored when its last active context exits.
    """
    size = size if size < _UNKNOWN_SIZE else 0
    task_bytes = max(_TASK_BYTES, size // _MAX_TASKS)
    sql_conf = _get_sql_conf(spark)
    n_partitions = 2 * size // task_bytes
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _BOUNDS_LOCK:
        saved_settings = _original_settings.setdefault(spark, {})
        for name, value, is_stricter in (
            (
                "spark.sql.files.maxPartitionBytes",
                task_bytes,
                task_bytes < sql_conf.filesMaxPartitionBytes(),
            ),
            (
                advisory_size_key,
                task_bytes,
                task_bytes < parse_bytes(spark.conf.get(advisory_size_key)),
            ),
            (
                "spark.sql.shuffle.partitions",
                n_partitions,
                n_partitions > sql_conf.numShufflePartitions(),
            ),
        ):
            if is_stricter:
                saved_settings.setdefault(name, spark.conf.get(name, None))
                spark.conf.set(name, str(value))
        _bounded_jobs[spark] += 1
    try:
        yield
    finally:
        with _BOUNDS_LOCK:
            _bounded_jobs[spark] -= 1
            if not _bounded_jobs[spark]:
                del _bounded_jobs[spark]
                _restore_settings(spark, _original_settings.pop(spark))


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
