"""Forecast error metrics and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators import errors, sketches
from seriescast.operators.daily import first_readings
from seriescast.plans.intervals import publish_ranges
from seriescast.plans.store import Store
from seriescast.queries.shared_sql import DAILY_CTE, LEDGER_CTE, LOG_CTE
from seriescast.sources.inputs import Inputs


def mae_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative mean absolute error (MAE) and forecast count per location."""
    return errors.location_mae(Inputs(spark, data_dir).ledger())


def running_mae_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's running MAE by target date."""
    return errors.running_mae(Inputs(spark, data_dir).ledger())


RUNNING_MAE_HISTORY_SQL = f"""
WITH {LEDGER_CTE}
SELECT DISTINCT ON (location, target_date) location, target_date,
    count(*) OVER so_far AS n_forecasts, avg(abs_error_c) OVER so_far AS mae
FROM ledger WHERE abs_error_c IS NOT NULL WINDOW so_far AS (PARTITION BY location ORDER BY target_date)
"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with a 90% prediction interval based on its location's past errors, and a coverage flag."""
    return publish_ranges(
        Store.scratch(spark, ledger=Inputs(spark, data_dir).path("forecast_ledger"))
    ).read()


FORECAST_INTERVALS_SQL = f"""
WITH {LEDGER_CTE}, forecasts AS (FROM ledger WHERE predicted_temp_c IS NOT NULL),
widths AS (
    SELECT f.*, count(e.abs_error_c) AS n_errors,
        list_sort(list(e.abs_error_c))[(9 * (n_errors + 1) + 9) // 10] AS half_width_c
    FROM (SELECT DISTINCT location, predicted_on, target_date FROM forecasts) f
    LEFT JOIN ledger e ON e.location = f.location AND e.target_date <= f.predicted_on AND e.target_date < f.target_date
    GROUP BY f.location, f.predicted_on, f.target_date
)
SELECT * EXCLUDE (abs_error_c), predicted_temp_c - half_width_c AS lower_c, predicted_temp_c + half_width_c AS upper_c,
    abs(actual_temp_c - predicted_temp_c) <= half_width_c + 0.000001 AS is_covered
FROM forecasts JOIN widths USING (location, predicted_on, target_date)
"""


def accuracy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean predicted and actual temperatures per location and month, regardless of the ledger's date range."""
    return errors.monthly_accuracy(Inputs(spark, data_dir).ledger())


ACCURACY_MONTHLY_SQL = f"""
WITH {LEDGER_CTE}
SELECT location, date_trunc('month', target_date)::DATE AS month_start, count(*) AS n_forecasts,
    avg(predicted_temp_c) AS mean_predicted_c, avg(actual_temp_c) AS mean_actual_c, avg(abs_error_c) AS mae
FROM ledger WHERE actual_temp_c IS NOT NULL GROUP BY ALL
"""


def worst_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three days with the largest absolute error per location, with each day's reading."""
    inputs = Inputs(spark, data_dir)
    return errors.largest_errors(inputs.ledger(), first_readings(inputs.observations()))


WORST_FORECAST_MISSES_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {LEDGER_CTE}, misses AS (
    SELECT location, row_number() OVER (PARTITION BY location ORDER BY max(abs_error_c) DESC, target_date) AS place,
        target_date AS date, max(abs_error_c) AS worst
    FROM ledger WHERE abs_error_c IS NOT NULL GROUP BY location, target_date
)
SELECT location, place::INT AS miss_rank, date AS target_date, worst AS abs_error_c, time_utc, temperature_c, conditions
FROM misses LEFT JOIN daily USING (location, date) WHERE place <= 3
"""


def skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's skill score against a persistence baseline, which repeats the run date's temperature."""
    inputs = Inputs(spark, data_dir)
    return errors.skill_score(inputs.ledger(), first_readings(inputs.observations()))


SKILL_VS_PERSISTENCE_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {LEDGER_CTE}
SELECT l.location, count(*) AS n_forecasts, avg(abs(actual_temp_c - predicted_temp_c)) AS model_mae,
    avg(abs(actual_temp_c - temperature_c)) AS naive_mae, 1 - model_mae / nullif(naive_mae, 0) AS skill
FROM ledger l JOIN daily d ON l.location = d.location AND predicted_on = date
WHERE predicted_temp_c + actual_temp_c + temperature_c IS NOT NULL GROUP BY l.location
"""


def error_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast bias, MAE and RMSE grouped by the weather conditions on the run date."""
    inputs = Inputs(spark, data_dir)
    return errors.by_conditions(inputs.ledger(), first_readings(inputs.observations()))


ERROR_BY_CONDITIONS_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {LEDGER_CTE}, misses AS (SELECT *, predicted_temp_c - actual_temp_c AS miss FROM ledger)
SELECT coalesce(conditions, 'Unknown') AS conditions, count(*) AS n_forecasts,
    count(DISTINCT m.location) AS n_locations, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM misses m JOIN daily d ON m.location = d.location AND predicted_on = date WHERE miss IS NOT NULL GROUP BY 1
"""

_AS_OF_RUN_DATE = f"""{LEDGER_CTE}, days AS (
    SELECT location, date, row_number() OVER (PARTITION BY location ORDER BY date) AS day_no
    FROM observations GROUP BY location, date
), known AS (
    SELECT l.*, date, day_no FROM ledger l ASOF LEFT JOIN days d ON l.location = d.location AND predicted_on >= date
)"""


def error_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE grouped by the days of history a location had when the forecast was made."""
    inputs = Inputs(spark, data_dir)
    return errors.by_history_length(inputs.ledger(), inputs.observations())


ERROR_BY_HISTORY_LENGTH_SQL = f"""
WITH {_AS_OF_RUN_DATE}
SELECT coalesce(day_no, 0) AS history_days, count(*) AS n_forecasts, count(DISTINCT location) AS n_locations,
    avg(abs_error_c) AS mae
FROM known WHERE abs_error_c IS NOT NULL GROUP BY 1
"""


def error_by_input_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast counts and MAE grouped by the age of the latest reading when the forecast was made."""
    inputs = Inputs(spark, data_dir)
    return errors.by_input_age(inputs.ledger(), inputs.observations())


ERROR_BY_INPUT_AGE_SQL = f"""
WITH {_AS_OF_RUN_DATE}
SELECT coalesce(predicted_on - date, -1)::INT AS age_days, count(*) AS n_forecasts, count(abs_error_c) AS n_scored,
    avg(abs_error_c) AS mae
FROM known GROUP BY 1
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate forecast error quantiles per month across all locations."""
    return sketches.estimate_error_quantiles(Inputs(spark, data_dir).ledger())
