"""SparkSession configuration and helpers for partition sizing and parallelism."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size. Less input than this per core leaves cores idle.
_SMALL_BYTES_PER_CORE = 4 * 2**20
_LEAST_BYTES_PER_TASK = 2**20
_LARGE_FILE_BYTES = 64 * 2**20

# During a sort, rows take about 15 times their Parquet size in memory.
_BYTES_PER_SORT = 2 * 2**20
_MAX_SORT_TASKS = 2000
_SORT_TASKS_PER_BUCKET = 4
_SCAN_PARTITION_BYTES = 16 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with adaptive query execution enabled, which the joins rely on to handle skewed keys.

    Omit ``master`` under ``spark-submit``. No job depends on the session's time zone or ANSI mode. The Spark UI
    is disabled unless enabled in ``settings``.
    """
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("seriescast").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Lower the maximum partition size for subsequent file scans, unless it is already set on the session.

    Each task sorts its whole partition to deduplicate readings or write them by month, which takes gigabytes by default.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, _SCAN_PARTITION_BYTES)


def get_task_count(df: DataFrame) -> int:
    """Return the partition count for CPU-bound work: at least one per core, regardless of input size."""
    spark = df.sparkSession
    n_tasks_by_size = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _estimate_size_bytes(df) // _LEAST_BYTES_PER_TASK,
    )
    return max(spark.sparkContext.defaultParallelism, n_tasks_by_size)


def is_tiny(df: DataFrame) -> bool:
    """Return whether the estimated size is so small that shuffling is cheaper than checking if a shuffle is needed."""
    return _estimate_size_bytes(df) < _SMALL_BYTES_PER_CORE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work. Large inputs already have enough splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if _estimate_size_bytes(df) < n_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def coalesce_for_large_files(df: DataFrame) -> DataFrame:
    """Coalesce scan partitions, without a shuffle, so each task has enough rows to write one large file."""
    return df.coalesce(1 + _estimate_size_bytes(df) // _LARGE_FILE_BYTES)


def get_sort_task_count(df: DataFrame, scale: int = 1) -> int | None:
    """Return a partition count that keeps per-task sorts small for large file inputs, or None to let Spark decide.

    Adaptive execution coalesces partitions by compressed size, which underestimates sort memory. Sizes are only
    estimates, so the count is capped at the larger of ``_MAX_SORT_TASKS`` and ``spark.sql.shuffle.partitions``.
    ``scale`` multiplies the target bytes per task.
    """
    spark = df.sparkSession
    max_tasks = max(
        _MAX_SORT_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_tasks = min(max_tasks, _estimate_size_bytes(df) // (scale * _BYTES_PER_SORT))
    return (
        n_tasks
        if n_tasks > spark.sparkContext.defaultParallelism and df.inputFiles()
        else None
    )


def get_bucket_count(df: DataFrame) -> int:
    """Return a bucket count that lets one task sort each bucket. Buckets are large because each adds a file per month."""
    return max(get_task_count(df), get_sort_task_count(df, _SORT_TASKS_PER_BUCKET) or 0)


def round_up_to_core_multiple(spark: SparkSession, n_tasks: int) -> int:
    """Round a count of equal-duration tasks up to a multiple of the core count, so the last wave uses every core."""
    return n_tasks + -n_tasks % spark.sparkContext.defaultParallelism


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any exception."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
