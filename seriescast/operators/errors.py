"""Forecast error metrics: by location, over time, against a naive baseline, and by properties of the input data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import month_start
from seriescast.functions.numbers import format_two_decimals
from seriescast.operators.daily import readings_for_join, with_temperature_on
from seriescast.operators.joins import may_have_hot_keys, union_by_name
from seriescast.operators.ledger import is_pending
from seriescast.operators.responses import UNKNOWN_CONDITIONS
from seriescast.session import is_tiny


def filter_has_stored_error(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with a stored error, whether or not they have an actual temperature."""
    return ledger.filter(F.col("abs_error_c").isNotNull())


def error_totals(ledger: DataFrame, *prior_totals: DataFrame) -> DataFrame:
    """Return the count and sum of stored errors per location, added to any ``prior_totals``."""
    errors = filter_has_stored_error(ledger).selectExpr(
        "location", "1L AS n_forecasts", "abs_error_c AS error_sum"
    )
    sums = [F.sum(name).alias(name) for name in ("n_forecasts", "error_sum")]
    return union_by_name(errors, *prior_totals).groupBy("location").agg(*sums)


def location_mae(ledger: DataFrame, *prior_totals: DataFrame) -> DataFrame:
    """Compute each location's MAE from :func:`error_totals`, as a number and as text with two decimals."""
    mae = F.col("error_sum") / F.col("n_forecasts")
    return (
        error_totals(ledger, *prior_totals)
        .withColumns({"mae": mae, "mae_text": format_two_decimals(mae)})
        .drop("error_sum")
    )


def running_mae(ledger: DataFrame) -> DataFrame:
    """Compute each location's cumulative MAE by target date. Pre-aggregating by day keeps the windows small."""
    daily_totals = (
        filter_has_stored_error(ledger)
        .groupBy("location", "target_date")
        .agg(F.count("*").alias("n"), F.sum("abs_error_c").alias("total"))
    )
    count, total = (_cumulative(F.sum(name), "target_date") for name in ("n", "total"))
    return daily_totals.select(
        "location",
        "target_date",
        count.alias("n_forecasts"),
        (total / count).alias("mae"),
    )


def monthly_accuracy(ledger: DataFrame) -> DataFrame:
    """Compute the mean prediction, actual and stored error of scored forecasts, per location and month."""
    return (
        ledger.filter(~is_pending())
        .groupBy("location", month_start("target_date").alias("month_start"))
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg("predicted_temp_c").alias("mean_predicted_c"),
            F.avg("actual_temp_c").alias("mean_actual_c"),
            F.avg("abs_error_c").alias("mae"),
        )
    )


def largest_errors(ledger: DataFrame, daily: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each location's ``top_n`` target dates by stored error, with the reading logged on each date."""
    by_error_desc = Window.partitionBy("location").orderBy(
        F.desc("abs_error_c"), "target_date"
    )
    top_errors = (
        filter_has_stored_error(ledger)
        .groupBy("location", "target_date")
        .agg(F.max("abs_error_c").alias("abs_error_c"))
        .withColumn("miss_rank", F.row_number().over(by_error_desc))
        .filter(F.col("miss_rank") <= top_n)
    )
    reading_cols = ["time_utc", "temperature_c", "conditions"]
    enriched = top_errors.join(
        readings_for_join(daily, "target_date", *reading_cols),
        ["location", "target_date"],
        "left",
    )
    return enriched.select(
        "location", "miss_rank", "target_date", "abs_error_c", *reading_cols
    )


def skill_score(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each location's relative MAE reduction over a persistence baseline (the run date's temperature)."""
    return (
        with_temperature_on(
            _error_sums(ledger, "location", "predicted_on", "actual_temp_c"),
            "predicted_on",
            daily,
        )
        .filter(F.col("temperature_c").isNotNull())
        .groupBy("location")
        .agg(
            F.sum("n").alias("n_forecasts"),
            _mean_per_forecast("absolute").alias("model_mae"),
            _mean_per_forecast(
                F.col("n") * F.abs(F.col("temperature_c") - F.col("actual_temp_c"))
            ).alias("naive_mae"),
        )
        .withColumn("skill", 1 - F.try_divide("model_mae", "naive_mae"))
    )


def by_conditions(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by the weather conditions on the run date."""
    return (
        _error_sums(ledger, "location", "predicted_on")
        .join(
            readings_for_join(daily, "predicted_on", "conditions"),
            ["location", "predicted_on"],
        )
        .fillna({"conditions": UNKNOWN_CONDITIONS})
        .groupBy("conditions")
        .agg(
            F.sum("n").alias("n_forecasts"),
            F.count_distinct("location").alias("n_locations"),
            _mean_per_forecast("signed").alias("bias"),
            _mean_per_forecast("absolute").alias("mae"),
            F.sqrt(_mean_per_forecast("squared")).alias("rmse"),
        )
    )


def by_history_length(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the mean stored error by the number of days the location had logged as of the run date."""
    return (
        _join_log_as_of_run_date(filter_has_stored_error(ledger), log)
        .groupBy("history_days")
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            F.count_distinct("location").alias("n_locations"),
            (F.sum("error_sum") / F.sum("n_scored")).alias("mae"),
        )
    )


def by_input_age(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the mean stored error by the age of the location's latest reading as of the run date (-1 if none)."""
    return (
        _join_log_as_of_run_date(ledger, log)
        .groupBy(
            F.coalesce(F.datediff("date", "input_date"), F.lit(-1)).alias("age_days")
        )
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            F.sum("n_scored").alias("n_scored"),
            F.try_divide(F.sum("error_sum"), F.sum("n_scored")).alias("mae"),
        )
    )


def error_by_target_date(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per target date, count all forecasts and those matched to an actual temperature, and compute the MAE.

    Pre-aggregating duplicates adds a second shuffle of all forecasts, which only pays off if there is a hot key.
    For small inputs it is cheaper than checking for hot keys.
    """
    keys = ["location", "target_date"]
    if is_tiny(forecasts) or may_have_hot_keys(forecasts, *keys):
        matched = with_temperature_on(
            forecasts.groupBy(*keys, "predicted_temp_c").count(), "target_date", daily
        )
    else:
        actuals = readings_for_join(daily, "target_date", "temperature_c")
        matched = forecasts.join(actuals, keys, "left").withColumn("count", F.lit(1))
    error = F.abs(F.col("predicted_temp_c") - F.col("temperature_c"))
    n_matched = F.sum(F.when(error.isNotNull(), F.col("count")).otherwise(0))
    return matched.groupBy("target_date").agg(
        F.sum("count").alias("n_forecasts"),
        n_matched.alias("n_matched"),
        F.try_divide(F.sum(F.col("count") * error), n_matched).alias("mae"),
    )


def backtest_scores(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the MAE of holdout predictions and of the persistence baseline, per key or overall."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_examples"),
        F.avg(F.abs(F.col("predicted_temp_c") - F.col("target"))).alias("model_mae"),
        F.avg(F.abs(F.col("temperature_c") - F.col("target"))).alias("naive_mae"),
    )


def _cumulative(aggregate: Column, date_col: str) -> Column:
    return aggregate.over(
        Window.partitionBy("location")
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _error_sums(ledger: DataFrame, *keys: str) -> DataFrame:
    """Per key, count the forecasts with both a prediction and an actual (``n``) and sum their unrounded errors."""
    error = F.col("predicted_temp_c") - F.col("actual_temp_c")
    return (
        ledger.filter(error.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )


def _mean_per_forecast(total: Column | str) -> Column:
    return F.sum(total) / F.sum("n")


def _join_log_as_of_run_date(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return forecast and error totals per location and run date, with the history length and latest logged date.

    This is an as-of join. Both sides are unioned and aggregated by day, which avoids a many-to-many range join.
    """
    timeline = union_by_name(
        ledger.select(
            "location",
            F.col("predicted_on").alias("date"),
            "abs_error_c",
            F.lit(True).alias("is_forecast"),
        ),
        log.select("location", "date", F.lit(False).alias("is_forecast")),
    )
    days = timeline.groupBy("location", "date").agg(
        F.count_if("is_forecast").alias("n_forecasts"),
        F.count("abs_error_c").alias("n_scored"),
        F.sum("abs_error_c").alias("error_sum"),
        F.max(F.when(~F.col("is_forecast"), F.col("date"))).alias("logged_date"),
    )
    as_of_aggs = {
        "history_days": F.count("logged_date"),
        "input_date": F.max("logged_date"),
    }
    return days.withColumns(
        {name: _cumulative(agg, "date") for name, agg in as_of_aggs.items()}
    ).filter("n_forecasts > 0")
