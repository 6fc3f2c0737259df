"""SparkSession setup and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# None of these settings affects results, so every job can also run on an externally created session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A full pipeline run generates several hundred codegen classes, which the next month or batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job ships jars or files to the executors, so streaming sessions can share those classes too.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    # A task writes few month partitions, so it can keep a writer open for each instead of sorting by month.
    # Spark falls back to sorting as soon as this limit is reached, so a full year needs 12 + 1.
    OPEN_FILES_SETTING: "13",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# AQE coalesces small shuffle partitions but cannot add more, so start with a high count on a cluster.
CLUSTER_DEFAULTS = {**SQL_DEFAULTS, SHUFFLE_PARTITIONS_SETTING: "4000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``.

    ``settings`` take highest precedence. Defaults apply only to keys that are not set in the Spark configuration.
    """
    builder = SparkSession.builder.appName("meterlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (SQL_DEFAULTS if is_local(spark) else CLUSTER_DEFAULTS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets its own limit.

    By default, a task buffers and sorts all its rows by partition before writing any of them.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, SQL_DEFAULTS[OPEN_FILES_SETTING])


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, to request explicitly before a fan-out so AQE does not coalesce it."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def clone_session_with_partition_limit(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Return a session with the same catalog and SQL config but capped shuffle partitions, for small-state streams."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            cloned_session.conf.set(key, value)
    cloned_session.conf.set(
        SHUFFLE_PARTITIONS_SETTING, min(get_shuffle_partitions(spark), max_partitions)
    )
    return cloned_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
