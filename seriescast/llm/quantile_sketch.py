"""A mergeable quantile sketch, stored as rows of value counts in logarithmically spaced buckets.

Based on Masson, Rim and Lee, "DDSketch" (2019). Each estimate is within :data:`RELATIVE_ERROR` of a true quantile.
Merging sums the bucket counts, so results are independent of partitioning and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, including zero, are clamped to the lowest bucket, so a sketch of values up to 1e9 has < 1,800 rows.
_MIN_POSITIVE_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` per key, as rows of ``bucket`` and ``n``. Nulls are skipped."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(_MIN_POSITIVE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: list[str], **quantiles: float
) -> DataFrame:
    """Return each key's value count ``n`` and one estimate column per named quantile (between 0 and 1)."""
    window = Window.partitionBy(*keys)
    cumulative = sketches.withColumns(
        {
            "seen": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    bucket_value = (
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(F.when(F.col("seen") >= q * F.col("total"), bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
