"""Schema definitions and column groups for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def double_columns(*column_names: str) -> dict[str, DataType]:
    """Map column names to ``DoubleType``, for use as keyword arguments to :func:`schema`."""
    return dict.fromkeys(column_names, DOUBLE)


# The seven measure columns of a reading, in the log's column order.
MEASURES = (
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "day_min_c",
    "day_max_c",
)

LOCATIONS = schema(location=STRING, latitude=DOUBLE, longitude=DOUBLE)
WEATHER_CODES = schema(code=LONG, label=STRING)
RESPONSES = schema(
    response_id=LONG, location=STRING, fetched_at=TIMESTAMP, status=INT, body=STRING
)
FILES = schema(file_id=LONG, file_name=STRING, content=STRING)

READING = schema(
    date=DATE,
    time_utc=STRING,
    location=STRING,
    **double_columns(*MEASURES),
    conditions=STRING,
)
OBSERVATIONS = schema(schema(ingest_seq=LONG), READING)

LEDGER = schema(
    location=STRING,
    predicted_on=DATE,
    target_date=DATE,
    **double_columns("predicted_temp_c", "actual_temp_c", "abs_error_c"),
)
