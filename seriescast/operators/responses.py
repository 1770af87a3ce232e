"""Build weather service requests and parse the responses into readings or rejected records."""

from __future__ import annotations

from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import utc_date, utc_time
from seriescast.functions.json_values import (
    json_first_element,
    json_number,
    json_as_double_array,
    json_as_long,
    with_json_object,
)
from seriescast.functions.numbers import plain_decimal
from seriescast.operators.daily import first_row_per_key
from seriescast.operators.joins import lookup_join
from seriescast.schemas import READING
from seriescast.session import repartition_if_small

UNKNOWN_CONDITIONS = "Unknown"

# Query parameters appended to every request, after the coordinates.
REQUEST_PARAMS = {
    "current": "temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,weather_code,wind_speed_10m",
    "daily": "temperature_2m_max,temperature_2m_min,weather_code",
    "timezone": "auto",
}

# Map each measure to its source field in the response's "current" object, or source array in its "daily" object.
CURRENT_FIELDS = {
    "temperature_c": "temperature_2m",
    "feels_like_c": "apparent_temperature",
    "humidity_pct": "relative_humidity_2m",
    "wind_speed_kmh": "wind_speed_10m",
    "precipitation_mm": "precipitation",
}
DAILY_FIELDS = {"day_min_c": "temperature_2m_min", "day_max_c": "temperature_2m_max"}

_REQUIRED_FIELDS = {
    "current": [*CURRENT_FIELDS.values(), "weather_code"],
    "daily": [*DAILY_FIELDS.values()],
}
# A VARIANT field is SQL null only if its key is absent, and a type mismatch does not affect other fields.
_PAYLOAD_FIELDS = ", ".join(
    f"{section}: struct<{', '.join(f'{key}: variant' for key in keys)}>"
    for section, keys in _REQUIRED_FIELDS.items()
)


def build_request_queries(locations: DataFrame) -> DataFrame:
    """Build the request query string for each location, or null if a coordinate is missing."""
    query = F.concat(
        F.lit("latitude="),
        plain_decimal(F.col("latitude")),
        F.lit("&longitude="),
        plain_decimal(F.col("longitude")),
        F.lit(f"&{urlencode(REQUEST_PARAMS)}"),
    )
    return locations.select("location", query.alias("query"))


def check_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per ``response_id`` with its parsed values and rejection ``reason``, which is null if valid.

    Bodies are parsed and rows partially deduplicated before any shuffle by key, and only rejected rows keep their
    body. Spark prunes unused columns, so bodies are not shuffled unless the caller needs them.
    """
    parsed = with_json_object(
        repartition_if_small(responses), "payload", F.col("body"), _PAYLOAD_FIELDS
    )
    current = F.col("payload.current")
    daily = F.col("payload.daily")
    extracted = parsed.select(
        *responses.columns,
        utc_date("fetched_at").alias("date"),
        utc_time("fetched_at").alias("time_utc"),
        *(
            json_number(current[key]).alias(name)
            for name, key in CURRENT_FIELDS.items()
        ),
        *(
            json_number(json_first_element(daily[key])).alias(name)
            for name, key in DAILY_FIELDS.items()
        ),
        json_as_long(current["weather_code"]).alias("weather_code"),
        json_as_double_array(daily[DAILY_FIELDS["day_min_c"]]).alias("min_outlook"),
        json_as_double_array(daily[DAILY_FIELDS["day_max_c"]]).alias("max_outlook"),
        _rejection_reason().alias("reason"),
    )
    deduplicated = first_row_per_key(extracted, ["response_id"], "fetched_at")
    return (
        lookup_join(
            deduplicated,
            locations.select("location", F.lit(True).alias("is_known")),
            "location",
        )
        .withColumn(
            "reason",
            F.when(F.col("is_known"), F.col("reason")).otherwise("unknown_location"),
        )
        .withColumn("body", F.when(is_rejected(), F.col("body")))
        .drop("is_known")
    )


def _rejection_reason() -> Column:
    missing_key_flags = F.array(
        *(
            F.col("payload")[section][key].isNull()
            for section, keys in _REQUIRED_FIELDS.items()
            for key in keys
        )
    )
    empty_daily_flags = F.array(
        *(
            json_first_element(F.col("payload.daily")[key]).isNull()
            for key in _REQUIRED_FIELDS["daily"]
        )
    )
    return (
        F.when(
            F.col("status").isNull() | F.col("status").between(400, 599), "http_error"
        )
        .when(F.col("payload").isNull(), "bad_json")
        .when(F.array_contains(missing_key_flags, True), "missing_key")
        .when(F.array_contains(empty_daily_flags, True), "empty_daily")
    )


def is_rejected() -> Column:
    """Return a predicate matching responses or CSV lines that failed validation."""
    return F.col("reason").isNotNull()


def readings(validated: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Convert accepted responses to log rows, keeping their ``response_id``."""
    labels = weather_codes.select(
        F.col("code").alias("weather_code"), F.col("label").alias("conditions")
    )
    labelled = lookup_join(validated.filter(~is_rejected()), labels, "weather_code")
    return labelled.fillna({"conditions": UNKNOWN_CONDITIONS}).select(
        "response_id", *READING.names
    )
