"""Builders for small test inputs. All names, readings and responses are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriescast import schemas
from seriescast.sources.parquet import without_nan

NAN = math.nan


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_reading(
    location: str,
    on: int,
    temperature: float | None,
    at: str | None = "06:00:00",
    **overrides,
) -> dict:
    defaults = dict.fromkeys(schemas.MEASURES, 1.0) | {"conditions": "Fair"}
    return (
        defaults
        | {
            "location": location,
            "date": day(on),
            "time_utc": at,
            "temperature_c": temperature,
        }
        | overrides
    )


def make_series(
    location: str, temperatures: Iterable[float | None], first_day: int = 0
) -> list[dict]:
    return [
        make_reading(location, first_day + i, temperature)
        for i, temperature in enumerate(temperatures)
    ]


def make_temperatures(count: int) -> list[float]:
    """Generate varying temperatures with no short repeating cycle."""
    return [round(10 + 6 * math.sin(i * 0.9) + i % 4, 1) for i in range(count)]


def with_ingest_seq(readings: Iterable[dict]) -> list[dict]:
    """Assign ``ingest_seq`` to readings in input order."""
    return [{"ingest_seq": seq} | row for seq, row in enumerate(readings, 1)]


def make_forecast(
    location: str,
    target_day: int,
    predicted: float | None,
    actual=None,
    error=None,
    made=None,
) -> dict:
    return {
        "location": location,
        "predicted_on": day(target_day - 1 if made is None else made),
        "target_date": day(target_day),
        "predicted_temp_c": predicted,
        "actual_temp_c": actual,
        "abs_error_c": error,
    }


def body(
    temperature=10.5,
    code=3,
    lows=(4.0, 5.0),
    highs=(14.0, 15.0),
    without: str | None = None,
) -> str:
    current = {
        "temperature_2m": temperature,
        "apparent_temperature": 9.0,
        "relative_humidity_2m": 60,
        "wind_speed_10m": 12.5,
        "precipitation": 0.0,
        "weather_code": code,
    }
    daily = {"temperature_2m_min": lows, "temperature_2m_max": highs}
    payload = {
        "current_units": dict.fromkeys(current, "unit"),
        "current": current,
        "daily": daily,
    }
    for section in (payload, current, daily):
        section.pop(without, None)
    return json.dumps(payload)


def make_response(
    response_id: int,
    location: str = "A",
    on: int = 0,
    at: str = "06:00:00",
    **overrides,
) -> dict:
    fetched_at = datetime.combine(day(on), time.fromisoformat(at), UTC)
    defaults = {"status": 200, "body": body()}
    return (
        defaults
        | {"response_id": response_id, "location": location, "fetched_at": fetched_at}
        | overrides
    )


def make_daily_responses(location: str, days: range, first_id: int) -> list[dict]:
    temperatures = make_temperatures(days.stop)
    return [
        make_response(
            first_id + offset, location, offset, body=body(temperatures[offset])
        )
        for offset in days
    ]


def make_locations(*names: str) -> list[dict]:
    return [{"location": name, "latitude": 1.5, "longitude": -2.0} for name in names]


def make_files(*contents: str) -> list[dict]:
    return [
        {"file_id": i, "file_name": f"{i}.csv", "content": content}
        for i, content in enumerate(contents, 1)
    ]


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return without_nan(spark.createDataFrame(make_arrow_table(schema, rows), schema))


def make_log_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    return make_df(spark, schemas.OBSERVATIONS, with_ingest_seq(readings))


def make_ledger_df(spark: SparkSession, forecasts: list[dict]) -> DataFrame:
    return make_df(spark, schemas.LEDGER, forecasts)


def make_config_dfs(spark: SparkSession, *names: str) -> tuple[DataFrame, DataFrame]:
    """Return a DataFrame of the named locations and a weather code lookup table with one entry."""
    codes = [{"code": 3, "label": "Grey"}]
    return make_df(spark, schemas.LOCATIONS, make_locations(*names)), make_df(
        spark, schemas.WEATHER_CODES, codes
    )


def log_schema_without(*names: str) -> StructType:
    return StructType(
        [field for field in schemas.OBSERVATIONS if field.name not in names]
    )


def write_parquet(path: Path, schema: StructType, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)
