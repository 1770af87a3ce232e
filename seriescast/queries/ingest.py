"""Queries for building API requests and validating and ingesting the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators import fetch_runs
from seriescast.operators.responses import check_responses
from seriescast.plans.ingest import (
    ingest,
    ingest_strictly,
    quarantine_responses,
    write_requests,
)
from seriescast.plans.store import Store
from seriescast.queries.shared_sql import (
    CHECKED_CTE,
    INGESTED_CTE,
    json_number_sql,
    nan_to_null_sql,
)
from seriescast.schemas import READING
from seriescast.sources.inputs import Inputs


def request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weather API request list, with one query string per configured location."""
    return write_requests(
        Store.scratch(spark), Inputs(spark, data_dir).locations()
    ).read()


REQUEST_LIST_SQL = f"""
SELECT location,
    'latitude=' || latitude || '&longitude=' || longitude
    || '&current=temperature_2m%2Crelative_humidity_2m%2Capparent_temperature%2Cprecipitation%2Cweather_code'
    || '%2Cwind_speed_10m&daily=temperature_2m_max%2Ctemperature_2m_min%2Cweather_code&timezone=auto' AS query
FROM (SELECT location, {nan_to_null_sql("latitude", "longitude")} FROM locations)
"""


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid responses as readings, quarantine invalid ones, and return the resulting log."""
    inputs = Inputs(spark, data_dir)
    log = ingest(
        Store.scratch(spark),
        inputs.responses(),
        inputs.locations(),
        inputs.weather_codes(),
    )
    return log.read().select("response_id", *READING.names)


INGEST_OBSERVATIONS_SQL = f"WITH {CHECKED_CTE}, {INGESTED_CTE} SELECT * FROM ingested"


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that fail validation and return each with its rejection reason."""
    inputs = Inputs(spark, data_dir)
    quarantine_table = quarantine_responses(
        Store.scratch(spark), check_responses(inputs.responses(), inputs.locations())
    )
    return quarantine_table.read().select("response_id", "location", "status", "reason")


REJECTED_RESPONSES_SQL = f"""
WITH {CHECKED_CTE} SELECT response_id, location, status, reason FROM checked WHERE reason IS NOT NULL
"""


def strict_ingest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each day's responses up to the first failure and report where each daily run stopped."""
    inputs = Inputs(spark, data_dir)
    return ingest_strictly(
        Store.scratch(spark),
        inputs.responses(),
        inputs.locations(),
        inputs.weather_codes(),
    )


STRICT_INGEST_STOPS_SQL = f"""
WITH {CHECKED_CTE}, runs AS (
    SELECT *, count(reason) OVER (PARTITION BY date ORDER BY fetched_at, response_id) AS failures,
        failures = 1 AND reason IS NOT NULL AS is_stop
    FROM checked WHERE reason IS DISTINCT FROM 'unknown_location'
)
SELECT date AS run_date, count(*) AS n_responses, count(*) FILTER (failures = 0) AS n_logged,
    count(*) FILTER (failures > 0 AND NOT is_stop) AS n_unreached,
    max(response_id) FILTER (is_stop) AS failed_response_id, max(location) FILTER (is_stop) AS failed_location,
    max(reason) FILTER (is_stop) AS reason
FROM runs GROUP BY date
"""


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with no successful fetch on the latest run date, so a stopped or partly failed run can resume."""
    inputs = Inputs(spark, data_dir)
    return fetch_runs.get_locations_to_retry(inputs.responses(), inputs.locations())


FETCH_RETRY_LIST_SQL = f"""
WITH {CHECKED_CTE}, configured AS (SELECT *, (SELECT max(date) FROM checked) AS run_date FROM locations)
SELECT location, {nan_to_null_sql("latitude", "longitude")}, run_date,
    count(*) FILTER (date = run_date) AS n_attempts,
    last(reason ORDER BY fetched_at, response_id) FILTER (date = run_date) AS last_reason,
    max(date) FILTER (reason IS NULL) AS last_good_date
FROM configured LEFT JOIN checked USING (location)
GROUP BY ALL HAVING run_date IS NOT NULL AND last_good_date IS DISTINCT FROM run_date
"""


def weather_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each weather code and flag codes missing from the lookup table."""
    inputs = Inputs(spark, data_dir)
    return fetch_runs.count_weather_code_usage(
        check_responses(inputs.responses(), inputs.locations()), inputs.weather_codes()
    )


WEATHER_CODE_USAGE_SQL = f"""
WITH {CHECKED_CTE},
numbers AS (SELECT location, {json_number_sql("'$.current.weather_code'")} AS number FROM checked WHERE reason IS NULL),
used AS (SELECT location, if(number = floor(number), try_cast(number AS BIGINT), NULL) AS code FROM numbers)
SELECT code AS weather_code, coalesce(label, 'Unknown') AS conditions, label IS NOT NULL AS is_listed,
    count(location) AS n_responses, count(DISTINCT location) AS n_locations
FROM used FULL JOIN weather_codes USING (code) GROUP BY ALL
"""


def outlook_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather service's own forecast error by lead time, as a baseline for the model's forecasts."""
    inputs = Inputs(spark, data_dir)
    return fetch_runs.compute_outlook_errors(
        check_responses(inputs.responses(), inputs.locations())
    )


OUTLOOK_ERROR_BY_LEAD_SQL = f"""
WITH {CHECKED_CTE}, kept AS (
    SELECT * FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY fetched_at, response_id) = 1
), outlooks AS (
    SELECT location, date, 'min' AS measure, doc -> '$.daily.temperature_2m_min' AS outlook FROM kept
    UNION ALL SELECT location, date, 'max', doc -> '$.daily.temperature_2m_max' FROM kept
), leads AS (SELECT *, unnest(range(1, json_array_length(outlook)::INT))::INT AS lead_days FROM outlooks),
pairs AS (
    SELECT a.measure, lead_days,
        {json_number_sql("'$[' || lead_days || ']'", "a.outlook")} - {json_number_sql("'$[0]'", "b.outlook")} AS difference
    FROM leads a JOIN outlooks b ON a.location = b.location AND a.measure = b.measure AND b.date = a.date + lead_days
)
SELECT measure, lead_days, count(*) AS n_pairs, avg(abs(difference)) AS mae, avg(difference) AS bias
FROM pairs WHERE difference IS NOT NULL GROUP BY ALL
"""
