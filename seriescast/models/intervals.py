"""Prediction intervals for each forecast, based on its location's errors as of the run date.

This is conformal prediction (Vovk, Gammerman and Shafer, "Algorithmic Learning in a Random World", 2005): given ``n``
prior errors, the one at rank ``ceil(percent * (n + 1) / 100)`` bounds the next error with that probability.

A regular location is shuffled once and processed in one task. A skewed location is never collected into one task: its
errors are range-partitioned into bands by value, counts per band and day identify the band that contains each requested
rank, and only that band is searched.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.models import forest_tasks, order_statistics
from seriescast.operators.errors import filter_has_stored_error
from seriescast.operators.joins import lookup_join, skewed_lookup_join, union_by_name
from seriescast.session import get_task_count
from seriescast.sources.parquet import materialize

cloudpickle.register_pickle_by_value(forest_tasks)
cloudpickle.register_pickle_by_value(order_statistics)

# Stored errors have two decimals, so as a double, an actual on an interval's boundary may fall this far outside it.
_EDGE_TOLERANCE = 1e-6

_FORECAST = [
    "location",
    "predicted_on",
    "target_date",
    "predicted_temp_c",
    "actual_temp_c",
]


def forecast_ranges(
    ledger: DataFrame, percent: int = 90, task_rows: int = 500_000
) -> DataFrame:
    """Return every forecast with ``n_errors``, ``half_width_c``, ``lower_c``, ``upper_c`` and ``is_covered``.

    A forecast is calibrated on its location's stored errors whose target date is on or before its run date, and before
    its own target date. The interval is null if there are too few errors for ``percent``. A location with more than
    ``task_rows`` ledger rows is treated as skewed, which changes the query plan but never the result.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    skewed_counts = (
        ledger.groupBy("location")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > task_rows)
    )
    if n_skewed_rows := skewed_counts.agg(F.sum("n_rows")).first()[0]:
        flagged = lookup_join(ledger, materialize(skewed_counts), "location")
        regular_widths = _widths_single_pass(flagged.filter("n_rows IS NULL"), percent)
        skewed_widths = _widths_by_band(
            flagged.filter("n_rows IS NOT NULL"),
            percent,
            -(-n_skewed_rows // task_rows),
        )
        widths = union_by_name(regular_widths, skewed_widths)
    else:
        widths = _widths_single_pass(ledger, percent)
    predicted = F.col("predicted_temp_c")
    half_width = F.col("value")
    return widths.select(
        *_FORECAST,
        "n_errors",
        half_width.alias("half_width_c"),
        (predicted - half_width).alias("lower_c"),
        (predicted + half_width).alias("upper_c"),
        (
            F.abs(F.col("actual_temp_c") - predicted) <= half_width + _EDGE_TOLERANCE
        ).alias("is_covered"),
    )


def coverage(intervals: DataFrame, *keys: str) -> DataFrame:
    """Return the count, coverage rate and mean half width of the intervals that have an actual."""
    grouped = intervals.filter(F.col("is_covered").isNotNull()).groupBy(*keys)
    coverage_rate = F.avg(F.col("is_covered").cast("int")).alias("share_held")
    return grouped.agg(
        F.count("*").alias("n_ranges"),
        coverage_rate,
        F.avg("half_width_c").alias("half_width_c"),
    )


def _select_forecasts(ledger: DataFrame) -> DataFrame:
    """Select the forecasts and add ``day``, the last target date whose errors each one may use."""
    cutoff_date = F.least("predicted_on", F.date_sub("target_date", 1))
    return ledger.filter(F.col("predicted_temp_c").isNotNull()).select(
        *_FORECAST, cutoff_date.alias("day")
    )


def _select_errors(ledger: DataFrame) -> DataFrame:
    errors = filter_has_stored_error(ledger)
    return errors.selectExpr(
        "location", "target_date AS day", "abs_error_c AS value", "1L AS copies"
    )


def _rank(percent: int) -> Column:
    return F.call_function("div", percent * (F.col("n_errors") + 1) + 99, F.lit(100))


def _answered(rows: DataFrame, group: str) -> DataFrame:
    """For each row with a ``rank``, set ``value`` to the error of that rank in its group, as of its ``day``.

    All rows of a group must be in the same partition.
    """
    sorted_rows = rows.sortWithinPartitions(group, "day", F.asc_nulls_first("rank"))
    return sorted_rows.mapInArrow(
        partial(order_statistics.answer_ranks, group=group), rows.schema
    )


def _widths_single_pass(ledger: DataFrame, percent: int) -> DataFrame:
    timeline = union_by_name(
        _select_errors(ledger), _select_forecasts(ledger)
    ).repartition(get_task_count(ledger), "location")
    n_errors = F.count("copies").over(Window.partitionBy("location").orderBy("day"))
    with_counts = timeline.withColumn("n_errors", n_errors)
    return _answered(
        with_counts.withColumn(
            "rank", F.when(F.col("copies").isNull(), _rank(percent))
        ),
        "location",
    )


def _widths_by_band(ledger: DataFrame, percent: int, n_bands: int) -> DataFrame:
    error_counts = (
        _select_errors(ledger)
        .groupBy("location", "value", "day")
        .agg(F.sum("copies").alias("copies"))
    )
    # repartitionByRange resamples its bounds on every evaluation, so materialize the bands before reusing them.
    banded = error_counts.repartitionByRange(
        n_bands, "location", "value", "day"
    ).withColumn("band", F.spark_partition_id())
    errors = materialize(banded)
    forecasts = _select_forecasts(ledger)

    query_days = forecasts.groupBy("location").agg(F.collect_set("day").alias("days"))
    grid = lookup_join(
        errors.select("location", "band").distinct(), query_days, "location"
    )
    grid = grid.select(
        "location",
        "band",
        F.explode("days").alias("day"),
        F.lit(True).alias("is_asked"),
    )
    daily_counts = union_by_name(errors, grid).groupBy("location", "band", "day")
    daily_counts = daily_counts.agg(
        F.zeroifnull(F.sum("copies")).alias("n"),
        F.bool_or("is_asked").alias("is_asked"),
    )
    cumulative = daily_counts.withColumn(
        "n", F.sum("n").over(Window.partitionBy("location", "band").orderBy("day"))
    )

    by_day = Window.partitionBy("location", "day")
    totals = {
        "n_errors": F.sum("n").over(by_day),
        "n_below": F.sum("n").over(by_day.orderBy("band")) - F.col("n"),
    }
    # A rank above the error count is routed to the band with the largest error, where the lookup returns null.
    contains_rank = (F.least(_rank(percent), "n_errors") - F.col("n_below")).between(
        1, F.col("n")
    )
    queries = cumulative.filter("is_asked").withColumns(totals).filter(contains_rank)
    queries = queries.withColumn("rank", _rank(percent) - F.col("n_below")).drop(
        "n", "n_below", "is_asked"
    )

    rows = union_by_name(errors, queries).withColumn(
        "part", F.concat_ws(":", "band", "location")
    )
    widths = _answered(rows.repartition("part"), "part").select(
        "location", "day", "n_errors", "value"
    )
    return skewed_lookup_join(forecasts, materialize(widths), "location", "day").fillna(
        0, "n_errors"
    )
