"""Queries for scoring and auditing the forecast ledger and finding due or pending forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators.daily import first_readings
from seriescast.operators.ledger import (
    audit_ledger,
    summarize_backlog,
    get_due_locations,
    score_pending,
)
from seriescast.queries.shared_sql import DAILY_CTE, LEDGER_CTE, LOG_CTE, SCORED_CTE
from seriescast.sources.inputs import Inputs


def score_pending_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with actuals and errors filled in for pending forecasts whose target date has a reading."""
    inputs = Inputs(spark, data_dir)
    return score_pending(inputs.ledger(), first_readings(inputs.observations()))


SCORE_PENDING_FORECASTS_SQL = (
    f"WITH {LOG_CTE}, {DAILY_CTE}, {LEDGER_CTE}, {SCORED_CTE} SELECT * FROM scored"
)


def locations_due_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with no next-day forecast yet, so a rerun computes only the missing forecasts."""
    inputs = Inputs(spark, data_dir)
    return get_due_locations(inputs.observations(), inputs.ledger())


LOCATIONS_DUE_FORECAST_SQL = """
WITH logged AS (
    SELECT location, max(max(date)) OVER () AS predicted_on, predicted_on + 1 AS target_date, max(date) AS last_date
    FROM observations GROUP BY location
)
SELECT *, (predicted_on - last_date)::INT AS days_stale
FROM logged ANTI JOIN forecast_ledger USING (location, target_date)
"""


def pending_forecast_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unscored forecasts by location and reason."""
    inputs = Inputs(spark, data_dir)
    return summarize_backlog(inputs.ledger(), inputs.observations())


PENDING_FORECAST_BACKLOG_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {LEDGER_CTE}
SELECT l.location,
    CASE WHEN target_date > (SELECT max(date) FROM log) THEN 'not_due' WHEN date IS NULL THEN 'no_reading'
        WHEN temperature_c IS NULL THEN 'no_temperature' ELSE 'scorable' END AS reason,
    count(*) AS n_forecasts, min(target_date) AS oldest_target, max(target_date) AS newest_target
FROM ledger l LEFT JOIN daily d ON l.location = d.location AND target_date = date
WHERE actual_temp_c IS NULL GROUP BY 1, 2
"""


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger keys that fail integrity checks or no longer match the observation log."""
    inputs = Inputs(spark, data_dir)
    return audit_ledger(inputs.ledger(), first_readings(inputs.observations()))


LEDGER_AUDIT_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {LEDGER_CTE}, tested AS (
    SELECT l.location, target_date, [
        CASE WHEN count(*) OVER (PARTITION BY l.location, target_date) > 1 THEN 'repeated_key' END,
        CASE WHEN target_date <> predicted_on + 1 THEN 'not_next_day' END,
        CASE WHEN predicted_temp_c IS NULL THEN 'no_prediction' END,
        CASE WHEN if(predicted_temp_c + actual_temp_c IS NULL, abs_error_c IS NOT NULL,
            coalesce(abs(abs_error_c - abs(predicted_temp_c - actual_temp_c)) > 0.006, true)) THEN 'bad_error' END,
        CASE WHEN actual_temp_c IS NOT NULL AND actual_temp_c IS DISTINCT FROM temperature_c THEN 'actual_differs' END
    ] AS problems
    FROM ledger l LEFT JOIN daily d ON l.location = d.location AND target_date = date
)
SELECT *, count(*) AS n_rows FROM (SELECT location, target_date, unnest(problems) AS problem FROM tested)
WHERE problem IS NOT NULL GROUP BY ALL
"""
