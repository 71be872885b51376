"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correct results: dates use UTC, and timestamps keep microsecond precision.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# One customer or flight can account for a third of a table, so skew join optimization is worth an
# extra shuffle. AQE only applies it when both join sides come directly from a shuffle, so unions
# must not propagate their output partitioning. Existing session values take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.unionOutputPartitioning": "false",
}

MAX_CONCURRENT_ACTIONS = 8
HEAP_GC_THRESHOLD = 0.5


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        prefer_setting(spark, key, value)
    return spark


def prefer_setting(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_heap(spark: SparkSession) -> None:
    """Trigger garbage collection if the driver heap exceeds `HEAP_GC_THRESHOLD` of its maximum.

    Spark cleans up a finished job's task binaries and shuffle metadata only after a JVM GC finds
    them unreachable, and the JVM tends to grow the heap instead of collecting. Skipped in local
    mode, where task execution already triggers GC.
    """
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if (
        not is_local(spark)
        and runtime.totalMemory() > HEAP_GC_THRESHOLD * runtime.maxMemory()
    ):
        gc.collect()
        runtime.gc()


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't leave the cluster idle."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap the action per item, as each thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_in_parallel(spark, lambda action: action(), actions)
