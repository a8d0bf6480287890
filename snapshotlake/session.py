"""SparkSession configuration and job execution helpers."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys in an object, and the last value wins. Without this setting, such
    # a document is quarantined as unreadable wherever it has to be parsed as a variant.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Compressed JSON is small but costly to parse, so small shuffles should stay parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Allow a history table bucketed by a subset of its key to be joined without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Skip the sort before writing when a task writes to only a few date partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Jobs run many small plans repeatedly, including in sessions cloned by streaming queries.
    # These two settings keep the generated code for all of them cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("snapshotlake")
    builder = builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block, and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a new session, so that ``settings`` do not affect concurrent jobs."""
    session = df.sparkSession.newSession()
    defaults = session.conf.getAll
    for key, value in {**df.sparkSession.conf.getAll, **settings}.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    return session.read.schema(df.schema).parquet().limit(0).union(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def pickle_package_by_value(module_name: str) -> None:
    """Register a module's package for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])
