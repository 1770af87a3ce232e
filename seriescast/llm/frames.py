"""DataFrame utilities shared by the corpus operators. All of them tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.sources.parquet import materialize

_SALTS = 32
# A key below this share of the rows loads a task no more than one salt bucket of a key with a sixth of the rows.
_HOT_SHARE = 1 / 200
# About 100 MB of narrow rows in one task's hash table.
_MOST_HASHED_ROWS = 1_000_000
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(*content: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, which identifies documents even with null or reused ids."""
    digest = F.xxhash64(*(F.xxhash64(name) for name in content))
    # Match the nullability of a key read from Parquet; otherwise a join casts it and reshuffles pre-partitioned rows.
    return F.struct("doc_id", F.nullifzero(digest).alias("content")).alias("row_key")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the :func:`pack_row` struct and append ``results``, replacing any input columns with the same names."""
    pending = dict(results)
    input_cols = [
        pending.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *input_cols, *(column.alias(name) for name, column in pending.items())
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on any key, to a much smaller ``lookup`` that is still too large to broadcast.

    Rows are salted by the hash of ``spread_by``. Both sides then come directly from a shuffle, so adaptive query
    execution can split any partitions that are still too large.
    """
    return _join_on_salts(df, lookup, key, spread_by, how, F.lit(_SALTS))


def hot_key_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`salted_join`, but replicate only hot keys, for a ``lookup`` that grows with the corpus.

    A first pass over ``df`` finds the hot keys using a frequent-items sketch of at most 200 keys, which has no false
    negatives.
    """
    key_hash = F.xxhash64(key)
    [hot_hashes] = (
        df.select(key_hash.alias("hash")).freqItems(["hash"], _HOT_SHARE).first()
    )
    return _join_on_salts(
        df,
        lookup,
        key,
        spread_by,
        how,
        F.when(key_hash.isin(hot_hashes), _SALTS).otherwise(1),
    )


def _join_on_salts(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str,
    n_salts: Column,
) -> DataFrame:
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def hint_hash_join_if_small(
    build_side: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Hint a shuffle hash join if the narrow ``build_side`` fits in memory, to avoid sorting the other side's texts.

    A hash table cannot spill, so if partitioning by ``row_key`` gives any task too many rows, Spark is left to use a
    sort-merge join. Rows are counted per partition unless ``max_rows``, an upper bound on the row count, is given.
    Pass it only when the keys are distinct.
    """
    n_partitions = int(build_side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max_rows is None:
        partition_counts = build_side.groupBy(
            F.pmod(F.hash("row_key"), F.lit(n_partitions))
        ).count()
        max_partition_rows = partition_counts.agg(F.zeroifnull(F.max("count"))).first()[
            0
        ]
    else:
        max_partition_rows = max_rows / n_partitions
    return (
        build_side.hint("shuffle_hash")
        if max_partition_rows <= _MOST_HASHED_ROWS
        else build_side
    )


def with_prefix_sums(
    df: DataFrame, key: str, block_id: Column, order_by: list, **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum per ``key`` for each column in ``values``.

    Rows are ordered by ``block_id`` (nulls last), then by ``order_by``. For any key, a task processes at most one
    block's rows or one total per block. ``df`` is read twice.
    """
    df = df.withColumn(
        "_part", F.struct(F.col(key).alias("key"), block_id.alias("block"))
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("_part.key")
        .orderBy(F.asc_nulls_last("_part.block"))
        .rowsBetween(*frame_bounds)
    )
    row_window = (
        Window.partitionBy("_part").orderBy(*order_by).rowsBetween(*frame_bounds)
    )

    block_totals = df.groupBy("_part").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    block_offsets = F.struct(
        *(F.zeroifnull(F.sum(name).over(block_window)).alias(name) for name in values)
    )
    joined = df.join(
        block_totals.select("_part", block_offsets.alias("_base")), "_part"
    )
    prefix_sums = {
        name: F.col("_base")[name] + F.zeroifnull(F.sum(value).over(row_window))
        for name, value in values.items()
    }
    return joined.withColumns(prefix_sums).drop("_part", "_base")


def with_row_index(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add ``place``, a zero-based global row index by ``order_by``. Each task sorts only its own range partition."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are resampled on every evaluation, so materialize the partitions before counting their rows.
    partitioned = materialize(partitioned).withColumn("_all", F.lit(0))
    return with_prefix_sums(
        partitioned, "_all", F.col("_range"), list(order_by), place=F.lit(1)
    ).drop("_all", "_range")


def split_into_broadcast_blocks(
    df: DataFrame, key: str, size: Column, budget: int
) -> Iterator[DataFrame]:
    """Split ``df``, whose ``key`` must be unique, into one or more blocks small enough to broadcast.

    Each block's total ``size``, excluding its last row, is at most ``budget``.
    """
    total_size = df.agg(F.sum(size)).first()[0] or 0
    if total_size <= budget:
        yield df
        return
    bucket = F.pmod(F.xxhash64(key), F.lit(total_size // budget + 1))
    with_offsets = with_prefix_sums(
        df.withColumn("_all", F.lit(0)), "_all", bucket, [key], _before=size
    )
    blocks = materialize(
        with_offsets.select(
            *df.columns, F.floor(F.col("_before") / budget).alias("_block")
        )
    )
    for (block_id,) in blocks.select("_block").distinct().collect():
        yield blocks.filter(F.col("_block") == block_id).drop("_block")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    A chain of materialized steps then needs only the disk space of its largest step, not the total of all steps.
    """
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)
