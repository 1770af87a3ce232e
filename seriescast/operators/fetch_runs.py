"""Fetch diagnostics from validated responses: run failures, locations to retry, and statistics on the API's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import utc_date
from seriescast.operators.daily import first_row_per_key
from seriescast.operators.joins import lookup_join
from seriescast.operators.responses import (
    UNKNOWN_CONDITIONS,
    check_responses,
    is_rejected,
)


def with_first_failure(validated: DataFrame) -> DataFrame:
    """Treat each UTC day's responses for configured locations as one run that ends at its first rejected response.

    Adds that ``failure`` (null for a successful run) and ``is_reached``, which is true for responses before it.
    The failure is aggregated and joined back to avoid sorting a whole run in a single task.
    """
    responses = validated.filter(~F.col("reason").eqNullSafe("unknown_location"))
    sort_key = F.struct("fetched_at", "response_id", "location", "reason")
    failures = responses.groupBy("date").agg(
        F.min(F.when(is_rejected(), sort_key)).alias("failure")
    )
    is_reached = F.col("failure").isNull() | (sort_key < F.col("failure"))
    return lookup_join(responses, failures, "date").withColumn("is_reached", is_reached)


def summarize_run_stops(runs: DataFrame) -> DataFrame:
    """Summarize each run's response counts and first failure, given the output of :func:`with_first_failure`."""
    return (
        runs.groupBy(
            F.col("date").alias("run_date"),
            F.col("failure.response_id").alias("failed_response_id"),
            F.col("failure.location").alias("failed_location"),
            F.col("failure.reason").alias("failed_reason"),
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if("is_reached").alias("n_logged"),
            F.count_if(
                ~F.col("is_reached")
                & (F.col("response_id") != F.col("failure.response_id"))
            ).alias("n_unreached"),
        )
        .select(
            "run_date",
            "n_responses",
            "n_logged",
            "n_unreached",
            "failed_response_id",
            "failed_location",
            F.col("failed_reason").alias("reason"),
        )
    )


def get_locations_to_retry(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the configured locations with no valid response on the latest fetch date."""
    run_date = F.lit(responses.agg(utc_date(F.max("fetched_at"))).first()[0]).cast(
        "date"
    )
    is_run_date = F.col("date") == run_date
    attempts = (
        check_responses(responses, locations)
        .groupBy("location")
        .agg(
            F.count_if(is_run_date).alias("n_attempts"),
            F.max_by(
                "reason", F.when(is_run_date, F.struct("fetched_at", "response_id"))
            ).alias("last_reason"),
            F.max(F.when(~is_rejected(), F.col("date"))).alias("last_good_date"),
        )
    )
    return (
        locations.withColumn("run_date", run_date)
        .join(attempts, "location", "left")
        .filter(run_date.isNotNull() & ~F.col("last_good_date").eqNullSafe(run_date))
        .fillna({"n_attempts": 0})
    )


def count_weather_code_usage(
    validated: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Count accepted responses per weather code, including unused codes and codes without a label."""
    code_counts = (
        validated.filter(~is_rejected())
        .groupBy("weather_code")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct("location").alias("n_locations"),
        )
    )
    return code_counts.join(
        weather_codes.withColumnRenamed("code", "weather_code"), "weather_code", "full"
    ).select(
        "weather_code",
        F.coalesce("label", F.lit(UNKNOWN_CONDITIONS)).alias("conditions"),
        F.col("label").isNotNull().alias("is_listed"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_responses", "n_locations")
        ),
    )


def compute_outlook_errors(validated: DataFrame) -> DataFrame:
    """Compute the API's own forecast error by lead time, using its same-day value as the actual.

    Responses are deduplicated to the first valid one per location and day.
    """
    deduped = first_row_per_key(
        validated.filter(~is_rejected()),
        ["location", "date"],
        "fetched_at",
        "response_id",
    )
    outlooks = deduped.select(
        "location",
        "date",
        F.col("min_outlook").alias("min"),
        F.col("max_outlook").alias("max"),
    )
    forecasts = (
        outlooks.unpivot(["location", "date"], ["min", "max"], "measure", "outlook")
        .select(
            "location",
            "date",
            "measure",
            F.posexplode("outlook").alias("lead_days", "value"),
        )
        .filter(F.col("value").isNotNull())
        .withColumn("date", F.date_add("date", F.col("lead_days")))
    )
    actuals = forecasts.filter("lead_days = 0").select(
        "location", "date", "measure", F.col("value").alias("outcome")
    )
    error = F.col("value") - F.col("outcome")
    return (
        forecasts.filter("lead_days > 0")
        .join(actuals, ["location", "date", "measure"])
        .groupBy("measure", "lead_days")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )
