"""Forecast lifecycle operations: finding due forecasts, scoring pending ones and auditing the ledger."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import month_start
from seriescast.functions.numbers import absolute_error
from seriescast.operators.daily import (
    first_row_per_key,
    first_readings,
    latest_date,
    readings_for_join,
    with_temperature_on,
)
from seriescast.operators.joins import skewed_lookup_join

# Stored errors are rounded to two decimal places, so they may differ from the exact error by this much.
_ERROR_TOLERANCE = 0.006


def is_pending() -> Column:
    """Return a predicate matching forecasts that have no actual temperature yet."""
    return F.col("actual_temp_c").isNull()


def score_pending(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Score pending forecasts against the daily row for their exact target date, and add ``newly_scored``.

    Scored forecasts make up most of the ledger and are never rescored, so they bypass the join.
    """
    already_scored = ledger.filter(~is_pending()).withColumn(
        "newly_scored", F.lit(False)
    )
    updated = _score_against_actuals(ledger.filter(is_pending()), daily).withColumn(
        "newly_scored", ~is_pending()
    )
    return already_scored.unionByName(updated.select(already_scored.columns))


def get_readings_for_pending(
    ledger: DataFrame, daily: DataFrame, end_date: date
) -> DataFrame:
    """Return the daily rows for dates through ``end_date`` that have a pending forecast.

    The distinct dates are few enough to broadcast. If ``daily`` is partitioned by ``month``, Spark reuses the
    broadcast for dynamic partition pruning.
    """
    due = ledger.filter(is_pending() & (F.col("target_date") <= end_date))
    due_dates = (
        due.select(F.col("target_date").alias("date"))
        .distinct()
        .withColumn("month", month_start("date"))
    )
    return daily.join(F.broadcast(due_dates), ["month", "date"], "left_semi")


def is_unsettled() -> Column:
    """Return a predicate matching forecasts still awaiting the first reading for their target date."""
    return is_pending() & ~F.col("is_settled")


def settle_on_arrival(ledger: DataFrame, readings: DataFrame) -> DataFrame:
    """Score pending forecasts against the first reading ingested for their target date, and set ``is_settled``.

    A settled forecast is never rescored, even if that reading had a null temperature.
    """
    needs_settling = is_unsettled()
    first_arrivals = first_row_per_key(readings, ["location", "date"], "ingest_seq")
    updated = _score_against_actuals(
        ledger.filter(needs_settling), first_arrivals
    ).withColumn("is_settled", F.col("is_logged").isNotNull())
    return ledger.filter(~needs_settling).unionByName(updated.select(*ledger.columns))


def _score_against_actuals(pending: DataFrame, daily: DataFrame) -> DataFrame:
    error = absolute_error(F.col("predicted_temp_c"), F.col("temperature_c"))
    actuals = readings_for_join(daily, "target_date", "temperature_c")
    return skewed_lookup_join(pending, actuals, "location", "target_date").withColumns(
        {
            "actual_temp_c": F.col("temperature_c"),
            "abs_error_c": F.when(F.col("is_logged"), error).otherwise(
                F.col("abs_error_c")
            ),
        }
    )


def get_served_run_dates(
    ledger: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Collect into ``served`` each location's run dates in the inclusive range that have a next-day forecast."""
    is_in_range = F.col("target_date").between(
        start_date + timedelta(days=1), end_date + timedelta(days=1)
    )
    return (
        ledger.filter(is_in_range)
        .groupBy("location")
        .agg(F.collect_set(F.date_sub("target_date", 1)).alias("served"))
    )


def get_due_locations(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return logged locations with no forecast for the day after the log's latest date, regardless of readiness."""
    run_date = F.lit(latest_date(log)).cast("date")
    target_date = F.date_add(run_date, 1)
    already_forecast = (
        ledger.filter(F.col("target_date") == target_date).select("location").distinct()
    )
    return (
        log.groupBy("location")
        .agg(F.max("date").alias("last_date"))
        .join(already_forecast, "location", "left_anti")
        .select(
            "location",
            run_date.alias("predicted_on"),
            target_date.alias("target_date"),
            "last_date",
            F.datediff(run_date, "last_date").alias("days_stale"),
        )
    )


def summarize_backlog(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Count pending forecasts by location and the reason they are still pending."""
    reason = (
        F.when(F.col("target_date") > F.lit(latest_date(log)), "not_due")
        .when(F.col("is_logged").isNull(), "no_reading")
        .when(F.col("temperature_c").isNull(), "no_temperature")
        .otherwise("scorable")
    )
    return (
        ledger.filter(is_pending())
        .groupBy("location", "target_date")
        .count()
        .join(
            readings_for_join(first_readings(log), "target_date", "temperature_c"),
            ["location", "target_date"],
            "left",
        )
        .groupBy("location", reason.alias("reason"))
        .agg(
            F.sum("count").alias("n_forecasts"),
            F.min("target_date").alias("oldest_target"),
            F.max("target_date").alias("newest_target"),
        )
    )


def audit_ledger(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row per location, target date and violated rule, with the number of violating ledger rows."""
    stored_error = F.col("abs_error_c")
    exact_error = F.abs(F.col("predicted_temp_c") - F.col("actual_temp_c"))
    row_violations = {
        "not_next_day": F.datediff("target_date", "predicted_on") != 1,
        "no_prediction": F.col("predicted_temp_c").isNull(),
        "bad_error": (stored_error.isNull() != exact_error.isNull())
        | (F.abs(stored_error - exact_error) > _ERROR_TOLERANCE),
    }
    counts = ledger.groupBy("location", "target_date", "actual_temp_c").agg(
        F.count("*").alias("n"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in row_violations.items()
        ),
    )
    actual_differs = ~is_pending() & ~F.col("actual_temp_c").eqNullSafe(
        F.col("temperature_c")
    )
    violation_counts = {
        "repeated_key": F.when(F.sum("n") > 1, F.sum("n")),
        "actual_differs": F.sum(F.when(actual_differs, F.col("n"))),
        **{name: F.sum(name) for name in row_violations},
    }
    return (
        with_temperature_on(counts, "target_date", daily)
        .groupBy("location", "target_date")
        .agg(*(count.alias(name) for name, count in violation_counts.items()))
        .unpivot(
            ["location", "target_date"], list(violation_counts), "problem", "n_rows"
        )
        .filter("n_rows > 0")
    )
