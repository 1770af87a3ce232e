"""Data quality checks for the completeness and plausibility of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.operators.daily import latest_date
from seriescast.operators.features import LAGS, series_window, with_features
from seriescast.operators.joins import lookup_join, union_by_name
from seriescast.schemas import MEASURES
from seriescast.session import get_sort_task_count

# Prevents floating-point error from flagging a temperature that is exactly at the threshold.
_ANOMALY_MARGIN = 1e-6


def compute_coverage(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize date range, missing/duplicate days and incomplete/late readings per logged or configured location."""
    has_null_measure = F.array_contains(
        F.array(*(F.col(name).isNull() for name in MEASURES)), True
    )
    readings = with_late_flag(
        log.select(
            "location", "date", "ingest_seq", has_null_measure.alias("is_incomplete")
        )
    )
    daily_counts = readings.groupBy("location", "date").agg(
        F.count("*").alias("n"),
        F.count_if("is_incomplete").alias("incomplete"),
        F.count_if("is_late").alias("late"),
    )
    configured = locations.select("location", F.lit(True).alias("configured"))
    span_days = F.datediff(F.max("date"), F.min("date"))
    return (
        union_by_name(daily_counts, configured)
        .groupBy("location")
        .agg(
            (F.count("configured") > 0).alias("is_configured"),
            F.sum("n").alias("n_readings"),
            F.count("date").alias("n_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            span_days.alias("span_days"),
            (span_days + 1 - F.count("date")).alias("n_missed_days"),
            F.count_if(F.col("n") > 1).alias("n_doubled_days"),
            F.sum("incomplete").alias("n_incomplete"),
            F.sum("late").alias("n_late"),
        )
        .fillna(0, ["n_readings", "n_missed_days", "n_incomplete", "n_late"])
    )


def with_late_flag(log: DataFrame) -> DataFrame:
    """Add ``is_late``, which is true if a reading arrived after one with a later date for the same location.

    A running maximum in ingestion order would sort all of a location's readings in one task. Instead, compute for
    each date the minimum ``ingest_seq`` of all later dates, and join it back only for dates with late readings.
    """
    later_days_window = (
        Window.partitionBy("location")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_days = (
        log.groupBy("location", "date")
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
        .withColumn("overtaken_at", F.min("first_seq").over(later_days_window))
        .filter("last_seq > overtaken_at")
    )
    is_late = F.coalesce(F.col("ingest_seq") > F.col("overtaken_at"), F.lit(False))
    return lookup_join(log, out_of_order_days, "location", "date").select(
        *log.columns, is_late.alias("is_late")
    )


def find_gaps(log: DataFrame) -> DataFrame:
    """Find runs of missing days per location. An open gap extends to the latest date in the whole log."""
    max_date = F.lit(latest_date(log)).cast("date")
    next_date = F.lead("date").over(series_window())
    candidate_gaps = (
        log.select("location", "date")
        .distinct()
        .select(
            "location",
            F.date_add("date", 1).alias("gap_start"),
            F.coalesce(F.date_sub(next_date, 1), max_date).alias("gap_end"),
        )
    )
    return candidate_gaps.filter("gap_start <= gap_end").withColumns(
        {
            "n_days": F.datediff("gap_end", "gap_start") + 1,
            "is_open": F.col("gap_end") == max_date,
        }
    )


def compute_same_day_spread(log: DataFrame) -> DataFrame:
    """Summarize temperature variation on days with multiple readings, aggregating by second and then by day."""
    per_second = log.groupBy("location", "date", "time_utc").agg(
        F.count("*").alias("n"),
        F.min_by("temperature_c", "ingest_seq").alias("first"),
        F.max_by("temperature_c", "ingest_seq").alias("last"),
        F.min("temperature_c").alias("low"),
        F.max("temperature_c").alias("high"),
        F.sum("temperature_c").alias("total"),
        F.count("temperature_c").alias("n_values"),
    )
    per_day = per_second.groupBy("location", "date").agg(
        F.sum("n").alias("n_readings"),
        F.count("time_utc").alias("n_times"),
        F.min_by("first", "time_utc").alias("first_temp_c"),
        F.max_by("last", "time_utc").alias("last_temp_c"),
        F.min("low").alias("min_temp_c"),
        F.max("high").alias("max_temp_c"),
        F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean_temp_c"),
    )
    return per_day.filter("n_readings > 1")


def find_anomalies(daily: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Find temperatures more than ``z_threshold`` standard deviations from the mean of the previous seven rows."""
    deviation = F.col("temperature_c") - F.col("rolling_mean_7")
    rolling_std = F.col("rolling_std_7")
    return (
        with_features(daily)
        .filter(
            (rolling_std > 0)
            & (F.abs(deviation) > z_threshold * rolling_std + _ANOMALY_MARGIN)
        )
        .withColumn("z_score", deviation / rolling_std)
        .select(
            "location",
            "date",
            "temperature_c",
            "rolling_mean_7",
            "rolling_std_7",
            "z_score",
        )
    )


def find_stuck_runs(daily: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive identical daily temperatures.

    Such runs pass every readiness check but train the forest to predict a constant. Days without a temperature
    neither count towards a run nor end it.
    """
    if n_tasks := get_sort_task_count(daily):
        daily = daily.repartition(n_tasks, "location")
    has_changed = ~F.col("temperature_c").eqNullSafe(
        F.lag("temperature_c").over(series_window())
    )
    return (
        daily.filter(F.col("temperature_c").isNotNull())
        .withColumns(
            {
                "changes": has_changed,
                "is_last": F.lead("date").over(series_window()).isNull(),
            }
        )
        .withColumn("run", F.count_if("changes").over(series_window()))
        .groupBy("location", "run", "temperature_c")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.bool_or("is_last").alias("is_ongoing"),
        )
        .filter(F.col("n_days") >= min_rows)
        .drop("run")
    )


def compute_autocorrelation(daily: DataFrame) -> DataFrame:
    """Compute the temperature autocorrelation per location for each lag used by the model."""
    lag_stats = []
    for lag in LAGS:
        is_pair = F.col("temperature_c").isNotNull() & F.col(f"lag_{lag}").isNotNull()
        current = F.when(is_pair, F.col("temperature_c"))
        lagged = F.when(is_pair, F.col(f"lag_{lag}"))
        is_defined = (
            (F.count(current) >= 3)
            & (F.min(current) < F.max(current))
            & (F.min(lagged) < F.max(lagged))
        )
        correlation = F.try_divide(
            F.covar_pop(current, lagged), F.stddev_pop(current) * F.stddev_pop(lagged)
        )
        lag_stats.append(
            F.struct(
                F.lit(lag).alias("lag_rows"),
                F.count(current).alias("n_pairs"),
                F.when(is_defined, correlation).alias("correlation"),
            )
        )
    per_location = (
        with_features(daily).groupBy("location").agg(F.array(*lag_stats).alias("lags"))
    )
    return per_location.select("location", F.inline("lags"))
