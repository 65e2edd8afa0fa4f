"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Performance tuning only: results do not depend on these, and cluster settings take precedence.
_SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}
_SETTINGS_LOCK = Lock()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the given ``settings``."""
    builder = SparkSession.builder.appName("branchtally").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for name in _SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, _SQL_DEFAULTS[name])
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily apply a tuning setting, unless the session already sets it."""
    with _SETTINGS_LOCK:
        was_unset = spark.conf.get(name, None) is None
        if was_unset:
            spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently, so that small jobs do not leave the cluster underutilized."""
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
