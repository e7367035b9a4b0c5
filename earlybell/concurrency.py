"""Helpers for concurrent Spark actions, thread-safe caching and partition sizing."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.earlybell.taskRows"
DEFAULT_TASK_ROWS = 500_000

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the actions concurrently so that one action's small stages do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, so no writes are left in progress.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def once(compute: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize like ``functools.cache``, but make concurrent calls with the same arguments share one computation."""
    cached_func, locks = cache(compute), {}

    def wrapper(*args: Hashable) -> Result:
        with locks.setdefault(args, Lock()):
            return cached_func(*args)

    return wrapper


def task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return a task count that uses every core and is at least the configured number of shuffle partitions."""
    return max(
        tasks_per_core * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys``, deriving the partition count from ``row_count`` to limit the rows per task.

    Spark sizes partitions by compressed bytes, so a single task can end up sorting or hashing millions of short,
    similar rows. Downstream aggregations, windows and joins on the same keys reuse this partitioning.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        df.repartition(max(num_partitions, task_count(spark)), *keys)
        if num_partitions > 1
        else df.repartition(*keys)
    )
