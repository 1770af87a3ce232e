"""Skew-resistant joins and sorts for data in which one key holds a large share of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.session import get_sort_task_count

# Row count at which a key is hot, and the maximum number of hot keys joined separately, which bounds the broadcast.
_HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 1000
# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLE_SIZE = 200


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on any key, to ``lookup_df``, which has one row per key.

    No broadcast hint is used: Spark broadcasts ``lookup_df`` only if it is below the size threshold. Otherwise,
    adaptive query execution splits skewed partitions of ``df`` across tasks, but only if both sides come directly
    from a shuffle and no downstream step relies on their partitioning. Adding a hash of the keys to the join keys
    ensures both.

    Partition sizes are measured in compressed bytes, which understates exact duplicates. Callers that aggregate
    afterwards should pre-aggregate duplicates; those that must keep them should use :func:`skewed_lookup_join`.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, in_small_tasks: bool = False
) -> DataFrame:
    """Left join like :func:`lookup_join`, for input that may contain any number of exact duplicates.

    Keys are counted first. Rows with the most frequent keys avoid a shuffle because their few lookup rows are
    broadcast. Unless more hot keys remain, the other rows are joined on the keys alone, which reuses any existing
    partitioning of ``lookup_df``. If ``df`` is much larger than ``lookup_df``, set ``in_small_tasks`` to derive
    that join's partition count from ``df`` instead.
    """
    hot_hashes = _get_hot_key_hashes(df, *keys)

    def join_on_keys(non_hot_df: DataFrame) -> DataFrame:
        if in_small_tasks and (n_tasks := get_sort_task_count(non_hot_df)):
            return non_hot_df.repartition(n_tasks, *keys).join(
                lookup_df.repartition(n_tasks, *keys), list(keys), "left"
            )
        return non_hot_df.join(lookup_df, list(keys), "left")

    if not hot_hashes:
        return join_on_keys(df)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), list(keys), "left"
    )
    if len(hot_hashes) == _MAX_HOT_KEYS:
        return lookup_join(df.filter(~is_hot), lookup_df, *keys).unionByName(hot_joined)
    return join_on_keys(df.filter(~is_hot)).unionByName(hot_joined)


def hot_key_condition(df: DataFrame, *keys: str) -> Column:
    """Count rows per key and return a predicate matching hot keys, or all rows if there are too many hot keys."""
    hot_hashes = _get_hot_key_hashes(df, *keys)
    return (
        F.xxhash64(*keys).isin(hot_hashes)
        if 0 < len(hot_hashes) < _MAX_HOT_KEYS
        else F.lit(bool(hot_hashes))
    )


def _get_hot_key_hashes(df: DataFrame, *keys: str) -> list[int]:
    counts = (
        df.groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
        .filter(F.col("count") >= _HOT_KEY_ROWS)
    )
    return [
        row.hash
        for row in counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]


def may_have_hot_keys(df: DataFrame, *keys: str) -> bool:
    """Estimate from a sample whether any key reaches half the hot-key threshold, to choose between equivalent plans."""
    counts = (
        df.sample(min(1.0, _SAMPLE_SIZE / _HOT_KEY_ROWS), seed=0).groupBy(*keys).count()
    )
    return not counts.filter(F.col("count") >= _SAMPLE_SIZE / 2).isEmpty()


def sort_skewed(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys``, breaking ties by input partition ID so that a hot key can be split across tasks."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*keys, "_origin")
        .drop("_origin")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result replaces a chain of outer joins with a single shuffle of partial aggregates.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
