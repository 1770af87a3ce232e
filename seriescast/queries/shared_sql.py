"""Common table expressions and SQL helpers shared by the DuckDB queries."""

from __future__ import annotations

from seriescast.operators.features import BASE_FEATURES
from seriescast.schemas import MEASURES


def nan_to_null_sql(*column_names: str) -> str:
    """Build a SQL select list that replaces NaN with null in the given columns."""
    return ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in column_names
    )


MEASURE_LIST = ", ".join(MEASURES)
READING_LIST = f"date, time_utc, location, {MEASURE_LIST}, conditions"
FEATURE_LIST = ", ".join(BASE_FEATURES)

# Defines `log`: observations with NaN replaced by null.
LOG_CTE = f"log AS (SELECT * REPLACE ({nan_to_null_sql(*MEASURES)}) FROM observations)"

# Defines `ledger`: the forecast ledger with NaN replaced by null.
LEDGER_CTE = f"""ledger AS (
    SELECT * REPLACE ({nan_to_null_sql("predicted_temp_c", "actual_temp_c", "abs_error_c")}) FROM forecast_ledger
)"""

# Defines `daily`: the earliest reading per location and day. Requires `log`.
DAILY_CTE = """daily AS (
    SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY time_utc, ingest_seq) = 1
)"""

# Defines `features`: model features and the target. Requires `daily`.
FEATURES_CTE = f"""windowed AS (
    SELECT *,
        sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
        cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
        lag(temperature_c, 1) OVER w AS lag_1,
        lag(temperature_c, 2) OVER w AS lag_2,
        lag(temperature_c, 3) OVER w AS lag_3,
        lag(temperature_c, 5) OVER w AS lag_5,
        lag(temperature_c, 7) OVER w AS lag_7,
        if(count(temperature_c) OVER three = 3, avg(temperature_c) OVER three, NULL) AS rolling_mean_3,
        if(count(temperature_c) OVER seven = 7, avg(temperature_c) OVER seven, NULL) AS rolling_mean_7,
        if(count(temperature_c) OVER seven = 7, stddev_samp(temperature_c) OVER seven, NULL) AS rolling_std_7,
        lead(temperature_c) OVER w AS target
    FROM daily
    WINDOW w AS (PARTITION BY location ORDER BY date),
        three AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        seven AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), features AS (SELECT *, {" + ".join(BASE_FEATURES)} IS NOT NULL AS is_complete FROM windowed)"""

# Defines `scored`: the ledger after scoring pending forecasts. Requires `ledger` and `daily`.
SCORED_CTE = """scored AS (
    SELECT l.location, predicted_on, target_date, predicted_temp_c,
        coalesce(l.actual_temp_c, temperature_c) AS actual_temp_c,
        CASE WHEN l.actual_temp_c IS NULL AND date IS NOT NULL
            THEN round_even(abs(predicted_temp_c - temperature_c) * 100, 0) / 100
            ELSE abs_error_c END AS abs_error_c,
        l.actual_temp_c IS NULL AND temperature_c IS NOT NULL AS newly_scored
    FROM ledger l LEFT JOIN daily d ON l.location = d.location AND target_date = date
)"""


def json_number_sql(path_expr: str, json_expr: str = "doc") -> str:
    """Build SQL that extracts the number at a JSON path, or null if it is not numeric. Both arguments are SQL."""
    is_number = (
        f"json_type({json_expr}, {path_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return (
        f"CASE WHEN {is_number} THEN json_extract({json_expr}, {path_expr})::DOUBLE END"
    )


def week_end_sql(date_expr: str) -> str:
    """Build SQL that returns the week-ending Sunday for a date."""
    return f"({date_expr} + (7 - isodow({date_expr}))::INT)"


def grain_sql(span_expr: str) -> str:
    """Build SQL that selects the reporting grain for a span in days."""
    return f"CASE WHEN {span_expr} <= 60 THEN 'daily' WHEN {span_expr} <= 400 THEN 'weekly average' ELSE 'monthly average' END"


# Defines `checked`: deduplicated responses with a rejection reason, which is null for valid rows.
CHECKED_CTE = """documents AS (
    SELECT *, timezone('UTC', fetched_at)::DATE AS date, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM api_responses)
), checked AS (
    SELECT *, CASE
        WHEN location NOT IN (SELECT location FROM locations) THEN 'unknown_location'
        WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN NOT coalesce(
            list_has_all(json_keys(doc, '$.current'), ['temperature_2m', 'apparent_temperature',
                'relative_humidity_2m', 'wind_speed_10m', 'precipitation', 'weather_code'])
            AND list_has_all(json_keys(doc, '$.daily'), ['temperature_2m_min', 'temperature_2m_max']), false
        ) THEN 'missing_key'
        WHEN json_array_length(doc, '$.daily.temperature_2m_min') = 0
            OR json_array_length(doc, '$.daily.temperature_2m_max') = 0 THEN 'empty_daily'
    END AS reason
    FROM documents
)"""

# Defines `ingested`: valid responses parsed into readings. Requires `checked`.
INGESTED_CTE = f"""ingested AS (
    SELECT response_id, date, strftime(timezone('UTC', fetched_at), '%H:%M:%S') AS time_utc, location,
        {json_number_sql("'$.current.temperature_2m'")} AS temperature_c,
        {json_number_sql("'$.current.apparent_temperature'")} AS feels_like_c,
        {json_number_sql("'$.current.relative_humidity_2m'")} AS humidity_pct,
        {json_number_sql("'$.current.wind_speed_10m'")} AS wind_speed_kmh,
        {json_number_sql("'$.current.precipitation'")} AS precipitation_mm,
        {json_number_sql("'$.daily.temperature_2m_min[0]'")} AS day_min_c,
        {json_number_sql("'$.daily.temperature_2m_max[0]'")} AS day_max_c,
        coalesce(label, 'Unknown') AS conditions
    FROM checked LEFT JOIN weather_codes ON code = {json_number_sql("'$.current.weather_code'")}
    WHERE reason IS NULL
)"""

# Defines `log` after the responses are ingested, with `is_new` marking the appended rows.
LOG_AFTER_INGEST_CTE = f"""{CHECKED_CTE}, {INGESTED_CTE}, log AS (
    SELECT * REPLACE ({nan_to_null_sql(*MEASURES)}), false AS is_new FROM observations
    UNION ALL BY NAME
    SELECT {READING_LIST}, true AS is_new,
        (SELECT coalesce(max(ingest_seq), 0) FROM observations) + row_number() OVER (ORDER BY response_id) AS ingest_seq
    FROM ingested
)"""
