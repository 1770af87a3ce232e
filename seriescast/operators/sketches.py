"""Approximate aggregations. Sketches are built per partition and merged, so no group is collected or sorted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import month_start, week_end
from seriescast.operators.errors import filter_has_stored_error

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def _approx_percentiles(
    column: str, percentiles: tuple[int, ...], accuracy: int
) -> list[Column]:
    """Return one column per percentile, all from one sketch with a relative rank error of at most 1/accuracy."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def estimate_error_quantiles(ledger: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of stored errors per month, across all locations."""
    return (
        filter_has_stored_error(ledger)
        .groupBy(month_start("target_date").alias("month_start"))
        .agg(
            F.count("*").alias("n_forecasts"),
            *_approx_percentiles("abs_error_c", (50, 90, 99), accuracy),
            F.max("abs_error_c").alias("max_error_c"),
        )
    )


def estimate_temperature_bands(log: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the p10, p50 and p90 temperatures per location and month."""
    return (
        log.filter(F.col("temperature_c").isNotNull())
        .groupBy("location", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("n_values"),
            *_approx_percentiles("temperature_c", (10, 50, 90), accuracy),
        )
    )


def estimate_active_locations(log: DataFrame) -> DataFrame:
    """Count readings and estimate distinct locations per day, week and month by merging daily sketches."""
    daily_sketches = log.groupBy("date").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64("location"), _REGISTER_BITS).alias("sketch"),
    )
    periods = {
        "day": F.col("date"),
        "week": week_end("date"),
        "month": month_start("date"),
    }
    return (
        daily_sketches.withColumns(periods)
        .unpivot(["n", "sketch"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("n").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_locations"),
        )
    )
