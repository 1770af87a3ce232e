"""Tests comparing column expressions with plain Python equivalents."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.functions import csv_text, dates, numbers
from seriescast.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from tests.builders import NAN, make_arrow_table


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column_fn, data_type, inputs):
        df = spark.createDataFrame(
            make_arrow_table(schema(x=data_type), [{"x": value} for value in inputs])
        )
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return evaluate_column


def test_forecast_and_error_rounding_differ_on_ties(evaluate):
    inputs = [thousandths / 1000 for thousandths in range(-3000, 3000)] + [1234567.891]
    assert evaluate(numbers.round_forecast, DOUBLE, inputs) == [
        round(value, 2) for value in inputs
    ]
    errors = evaluate(lambda x: numbers.absolute_error(x, F.lit(0.0)), DOUBLE, inputs)
    assert errors == np.abs(inputs).round(2).tolist()
    assert (round(2.675, 2), errors[inputs.index(2.675)]) == (2.67, 2.68)


def test_plain_decimal_returns_shortest_round_trip_string(evaluate):
    rng = random.Random(1)
    inputs = [0.0, -0.0, 45.0, 0.1 + 0.2, 0.001, 0.0005, -1e-7, 1e7, 12345678.9]
    inputs += [1e22, 2e23, 2.82879384806159e17, 5e-324]
    inputs += [
        round(rng.uniform(-200, 200), rng.randrange(18)) * 10.0 ** rng.randrange(-9, 9)
        for _ in range(3000)
    ]
    texts = [f"{Decimal(repr(value)):f}" for value in inputs]
    assert evaluate(numbers.plain_decimal, DOUBLE, inputs) == [
        text if "." in text else f"{text}.0" for text in texts
    ]
    assert evaluate(numbers.plain_decimal, DOUBLE, [None, NAN]) == [None, None]


def test_utc_date_and_time_ignore_session_timezone(evaluate):
    dst_cases = ["2024-09-29T03:00:00", "2024-04-06T13:30:00", "2024-04-06T14:30:00"]
    texts = [
        "2024-12-31T23:59:59.999999",
        "1969-12-31T23:59:59.5",
        "2024-02-29T00:00:00",
        *dst_cases,
    ]
    timestamps = [datetime.fromisoformat(text).replace(tzinfo=UTC) for text in texts]
    assert evaluate(dates.utc_date, TIMESTAMP, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]
    assert evaluate(dates.utc_time, TIMESTAMP, timestamps) == [
        text[11:19] for text in texts
    ]


def test_week_end_returns_sunday(evaluate):
    days = [date(2024, 1, 7), date(2024, 1, 8), date(2024, 12, 30)]
    assert evaluate(dates.week_end, DATE, days) == [
        date(2024, 1, 7),
        date(2024, 1, 14),
        date(2025, 1, 5),
    ]


def test_grain_limits_are_inclusive(evaluate):
    expected = ["daily", "daily", "weekly average", "weekly average", "monthly average"]
    assert evaluate(dates.grain_for, INT, [0, 60, 61, 400, 401]) == expected


def test_seasonal_terms_on_last_day_of_leap_year(evaluate):
    [terms] = evaluate(
        lambda x: F.array(*dates.seasonal_terms(x).values()), DATE, [date(2024, 12, 31)]
    )
    assert terms == pytest.approx(
        [math.sin(2 * math.pi * 366 / 365.25), math.cos(2 * math.pi * 366 / 365.25)]
    )


def test_split_fields_parses_csv_module_output(evaluate):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a,"\\ \u2028', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['",' * 100_000, "x" * 100_000])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        lines.append(buffer.getvalue())
    fields = evaluate(
        lambda x: F.transform(csv_text.split_fields(x), csv_text.unquote), STRING, lines
    )
    assert fields == [[field or None for field in record] for record in records]


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {"1": 1.0, "-1.50": -1.5, "+.5": 0.5, "2.": 2.0, "1e2": 100.0, " 3 ": 3.0}
    invalid = [
        "NA",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "--",
        "1d",
        "2f",
        "0x1p3",
        "1,5",
        "1_0",
        "",
        None,
    ]
    assert evaluate(csv_text.parse_number, STRING, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_day_accepts_only_valid_iso_dates(evaluate):
    texts = [
        "2024-02-29",
        "2024-02-29 00:00:00",
        "2023-02-29",
        "2024-2-9",
        "29/02/2024",
        " 2024-02-29",
        "0000-01-01",
    ]
    assert (
        evaluate(csv_text.parse_day, STRING, texts) == [date(2024, 2, 29)] + [None] * 6
    )
    assert (
        evaluate(lambda x: csv_text.parse_day(x, True), STRING, texts)
        == [date(2024, 2, 29)] * 2 + [None] * 5
    )
