"""Helpers to create a SparkSession and run jobs concurrently. The library works with any session."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A build generates more classes than the default cache of 100 holds, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing comes from `options` and the cluster defaults."""
    builder = SparkSession.builder.appName("termwise").config(
        map={**_DEFAULT_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so that independent Spark jobs share the cluster.

    Waits for all calls to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
