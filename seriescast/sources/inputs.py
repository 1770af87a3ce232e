"""Readers for the service's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriescast import schemas
from seriescast.sources.parquet import absent_columns, read_parquet, without_nan

# Standard WMO weather code labels, for deployments without their own lookup table.
STANDARD_WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Severe thunderstorm",
}


def standard_weather_codes(spark: SparkSession) -> DataFrame:
    """Return :data:`STANDARD_WEATHER_CODES` as a lookup table."""
    values_sql = ", ".join(
        f"({code}L, '{label}')" for code, label in STANDARD_WEATHER_CODES.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS weather_codes(code, label)")


def read_input(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a table with an explicit schema, as JSON Lines or CSV based on the extension, or as Parquet by default.

    The read fails if a record or CSV header does not match the schema.
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if path.endswith((".json", ".jsonl")):
        return without_nan(reader.option("timeZone", "UTC").json(path))
    if path.endswith(".csv"):
        return without_nan(
            reader.option("timeZone", "UTC").csv(
                path, header=True, escape='"', enforceSchema=False
            )
        )
    return read_parquet(spark, schema, path)


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder of input tables, each stored as a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def locations(self) -> DataFrame:
        """Read the configured locations, one row per location."""
        return read_parquet(self.spark, schemas.LOCATIONS, self.path("locations"))

    def weather_codes(self) -> DataFrame:
        """Read the lookup table of weather code labels."""
        return read_parquet(
            self.spark, schemas.WEATHER_CODES, self.path("weather_codes")
        )

    def responses(self) -> DataFrame:
        """Read the raw weather API responses. Rows with the same ``response_id`` are duplicates."""
        return read_parquet(self.spark, schemas.RESPONSES, self.path("api_responses"))

    def observations(self) -> DataFrame:
        """Read the append-only observation log."""
        return read_parquet(self.spark, schemas.OBSERVATIONS, self.path("observations"))

    def observations_as_stored(self) -> DataFrame:
        """Read observations without columns missing from every file, to distinguish missing from all-null measures."""
        return self.observations().drop(
            *absent_columns(self.spark, schemas.OBSERVATIONS, self.path("observations"))
        )

    def ledger(self) -> DataFrame:
        """Read the pending and scored forecasts from previous runs."""
        return read_parquet(self.spark, schemas.LEDGER, self.path("forecast_ledger"))

    def history_files(self) -> DataFrame:
        """Read the CSV logs from standalone loggers, one row per file."""
        return read_parquet(self.spark, schemas.FILES, self.path("history_files"))

    def ledger_files(self) -> DataFrame:
        """Read the CSV ledgers from standalone loggers, one row per file."""
        return read_parquet(self.spark, schemas.FILES, self.path("ledger_files"))
