"""Queries for deduplicating and profiling the observation log, including gap and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators import log_quality, sketches
from seriescast.operators.daily import first_readings
from seriescast.queries.shared_sql import DAILY_CTE, FEATURES_CTE, LOG_CTE
from seriescast.schemas import MEASURES
from seriescast.sources.inputs import Inputs


def daily_first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, keeping the earliest reading per location and day."""
    return first_readings(Inputs(spark, data_dir).observations())


DAILY_FIRST_READING_SQL = f"WITH {LOG_CTE}, {DAILY_CTE} SELECT * FROM daily"


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per location: date range, missing and duplicate days, null measures and late-arriving rows."""
    inputs = Inputs(spark, data_dir)
    return log_quality.compute_coverage(inputs.observations(), inputs.locations())


LOG_COVERAGE_SQL = f"""
WITH {LOG_CTE}, flagged AS (
    SELECT *, date < max(date) OVER (PARTITION BY location ORDER BY ingest_seq) AS is_late,
        count(*) OVER (PARTITION BY location, date) > 1 AS is_doubled
    FROM log
)
SELECT location, count(latitude) > 0 AS is_configured, count(date) AS n_readings, count(DISTINCT date) AS n_days,
    min(date) AS first_date, max(date) AS last_date, (last_date - first_date)::INT AS span_days,
    coalesce(span_days + 1 - n_days, 0) AS n_missed_days, count(DISTINCT date) FILTER (is_doubled) AS n_doubled_days,
    count(date) FILTER ({" + ".join(MEASURES)} IS NULL) AS n_incomplete, count(*) FILTER (is_late) AS n_late
FROM flagged FULL JOIN locations USING (location) GROUP BY location
"""


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing days per location, which row-based lags and targets silently skip."""
    return log_quality.find_gaps(Inputs(spark, data_dir).observations())


LOG_GAPS_SQL = """
WITH starts AS (
    SELECT location, min(date) AS first_date, max(max(date)) OVER () AS today FROM observations GROUP BY location
), calendar AS (SELECT location, today, first_date + unnest(range(today - first_date + 1))::INT AS date FROM starts),
missed AS (
    SELECT *, date - row_number() OVER (PARTITION BY location ORDER BY date)::INT AS run
    FROM calendar ANTI JOIN observations USING (location, date)
)
SELECT location, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days, gap_end = today AS is_open
FROM missed GROUP BY location, run, today
"""


def same_day_reading_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of same-day readings to show what is lost by keeping only the first."""
    return log_quality.compute_same_day_spread(Inputs(spark, data_dir).observations())


SAME_DAY_READING_SPREAD_SQL = f"""
WITH {LOG_CTE}
SELECT location, date, count(*) AS n_readings, count(DISTINCT time_utc) AS n_times,
    first(temperature_c ORDER BY time_utc, ingest_seq) AS first_temp_c,
    last(temperature_c ORDER BY time_utc, ingest_seq) AS last_temp_c,
    min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c, avg(temperature_c) AS mean_temp_c
FROM log GROUP BY location, date HAVING count(*) > 1
"""


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature autocorrelation per location at each lag used by the model."""
    return log_quality.compute_autocorrelation(daily_first_reading(spark, data_dir))


LAG_AUTOCORRELATION_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {FEATURES_CTE}, lagged AS (
    SELECT location, temperature_c, unnest([1, 2, 3, 5, 7]) AS lag_rows,
        unnest([lag_1, lag_2, lag_3, lag_5, lag_7]) AS earlier
    FROM features
), pairs AS (SELECT *, temperature_c + 0 * earlier AS x, earlier + 0 * temperature_c AS y FROM lagged)
SELECT location, lag_rows, count(x) AS n_pairs,
    CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY location, lag_rows
"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose temperature is more than three standard deviations from the mean of the previous seven rows."""
    return log_quality.find_anomalies(daily_first_reading(spark, data_dir))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {FEATURES_CTE}
SELECT location, date, temperature_c, rolling_mean_7, rolling_std_7,
    (temperature_c - rolling_mean_7) / rolling_std_7 AS z_score
FROM features
WINDOW seven AS (PARTITION BY location ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY min(temperature_c) OVER seven < max(temperature_c) OVER seven
    AND abs(temperature_c - rolling_mean_7) > 3 * rolling_std_7 + 0.000001
"""


def stuck_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more daily readings in which a location reported an identical temperature."""
    return log_quality.find_stuck_runs(daily_first_reading(spark, data_dir))


STUCK_THERMOMETERS_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, runs AS (
    SELECT *, max(date) OVER (PARTITION BY location) AS newest, row_number() OVER (PARTITION BY location ORDER BY date)
        - row_number() OVER (PARTITION BY location, temperature_c ORDER BY date) AS run
    FROM daily WHERE temperature_c IS NOT NULL
)
SELECT location, temperature_c, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    last_date = newest AS is_ongoing
FROM runs GROUP BY location, temperature_c, run, newest HAVING count(*) >= 5
"""


def approx_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, middle and upper temperature quantiles per location and month, for bands around the trend."""
    return sketches.estimate_temperature_bands(Inputs(spark, data_dir).observations())


def approx_active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations with readings per day, week and month."""
    return sketches.estimate_active_locations(Inputs(spark, data_dir).observations())
