"""Helpers for creating Spark sessions and sharing them between concurrent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for a single machine. No job depends on these settings."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        # Small row groups and input splits let a scan of a few megabytes use all cores.
        "spark.hadoop.parquet.block.size": str(2 << 20),
        "spark.sql.files.openCostInBytes": "1m",
        # Iterative jobs repeat the same stages, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the call site of every column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("starcast").master(f"local[{cores}]")
    return builder.config(map={**defaults, **(overrides or {})}).getOrCreate()


def copy_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config plus `overrides`. The original is not modified."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that deletes shuffle files as soon as each action completes.

    Otherwise cleanup waits for driver garbage collection, and the files accumulate in long jobs.
    """
    return copy_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to a few independent items in parallel, so their Spark jobs share the cluster.

    Each thread inherits the caller's context and job group, so cancellation propagates to it.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
