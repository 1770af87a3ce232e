"""Deduplicate the log, which may have any number of readings per day, to one row per location and day.

This step bounds the data per location: however skewed the log, a daily series has at most one row per calendar
day. Per-location windows and models only ever see daily rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.operators.joins import hot_key_condition, lookup_join
from seriescast.session import get_sort_task_count


def first_row_per_key(
    df: DataFrame, keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key. Spark also applies the limit before the shuffle, which reduces skew.

    List the highest-cardinality key first: sorting is fastest when the first key decides most comparisons.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_readings(log: DataFrame) -> DataFrame:
    """Return the earliest reading per location and day, unchanged even if its measures are null.

    Ties within a second are broken by ``ingest_seq``, or by the row's values if the log lacks that column.
    Readings with a null time sort last.
    """
    tiebreakers = ["ingest_seq"] if "ingest_seq" in log.columns else log.columns
    return first_row_per_key(
        log, ["location", "date"], *map(F.asc_nulls_last, ["time_utc", *tiebreakers])
    )


def daily_series(log: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Apply :func:`first_readings` for per-series processing, repartitioning a large log by location.

    The partition count grows with the log. Deduplication and all later windows reuse that one shuffle. Only hot
    locations are sorted before it.
    """
    if n_tasks := n_tasks or get_sort_task_count(log):
        is_hot = hot_key_condition(log, "location")
        log = (
            log.filter(~is_hot)
            .unionByName(first_readings(log.filter(is_hot)))
            .repartition(n_tasks, "location")
        )
    return first_readings(log)


def reading_sort_key() -> Column:
    """Return a sort key whose minimum is a day's first reading, matching :func:`first_readings`."""
    return F.struct(F.isnull("time_utc").alias("is_untimed"), "time_utc", "ingest_seq")


def readings_to_upsert(readings: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the readings to upsert into ``daily``, at most one per location and day. ``displaces`` flags updates."""
    existing = daily.select("location", "date", reading_sort_key().alias("held_by"))
    candidates = first_readings(readings).join(existing, ["location", "date"], "left")
    upserts = candidates.filter(
        F.col("held_by").isNull() | (reading_sort_key() < F.col("held_by"))
    )
    return upserts.select(
        *readings.columns, F.col("held_by").isNotNull().alias("displaces")
    )


def latest_date(log: DataFrame) -> date | None:
    """Return the latest date in the log, or None if it is empty."""
    return log.agg(F.max("date")).first()[0]


def readings_for_join(daily: DataFrame, date_col: str, *columns: str) -> DataFrame:
    """Select daily rows to join on ``location`` and ``date_col``. After a left join, ``is_logged`` is true or null."""
    return daily.select(
        "location",
        F.col("date").alias(date_col),
        *columns,
        F.lit(True).alias("is_logged"),
    )


def with_temperature_on(df: DataFrame, date_col: str, daily: DataFrame) -> DataFrame:
    """Add ``temperature_c`` and ``is_logged`` for the date in ``date_col``; ``df`` may have duplicate join keys."""
    return lookup_join(
        df, readings_for_join(daily, date_col, "temperature_c"), "location", date_col
    )


def with_merge_action(merged: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``action``: whether each row was 'inserted', 'replaced' or 'kept' relative to the daily table ``before``."""
    previous = before.select(
        "location", "date", F.col("ingest_seq").alias("earlier_seq")
    )
    action = (
        F.when(F.col("earlier_seq").isNull(), "inserted")
        .when(F.col("earlier_seq") != F.col("ingest_seq"), "replaced")
        .otherwise("kept")
    )
    return merged.join(previous, ["location", "date"], "left").select(
        *merged.columns, action.alias("action")
    )
