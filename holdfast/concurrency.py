"""Helpers for choosing partition counts and submitting independent Spark jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
_MIN_TASK_ROWS, MAX_TASK_ROWS = 5_000, 1_000_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for ``n_rows``: one per core, adjusted to avoid very small or very large tasks."""
    target_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_TASK_ROWS)
    )
    return max(target_tasks, math.ceil(n_rows / MAX_TASK_ROWS), 1)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on each item concurrently and return results keyed by item. Jobs inherit the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run distinct callables with ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
