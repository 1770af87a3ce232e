"""Tests comparing sketch-based approximations with exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.operators import sketches
from seriescast.queries.errors import approx_error_quantiles
from seriescast.queries.log import approx_active_locations, approx_temperature_bands
from seriescast.queries.shared_sql import week_end_sql
from tests.builders import NAN, day, make_log_df, make_reading
from tests.support import run_duckdb_sql, values


def assert_near_in_rank(
    estimate: float, samples: list[float], quantile: float, tolerance: float
) -> None:
    assert estimate in samples
    assert np.less(samples, estimate).sum() <= (quantile + tolerance) * len(samples) + 1
    assert (
        np.less_equal(samples, estimate).sum()
        >= (quantile - tolerance) * len(samples) - 1
    )


def test_error_quantiles(spark, medium):
    sql = """SELECT date_trunc('month', target_date)::DATE AS month, list(abs_error_c) AS errors
        FROM forecast_ledger WHERE NOT isnan(abs_error_c) GROUP BY month"""
    errors_by_month = {
        row["month"]: row["errors"]
        for row in run_duckdb_sql(medium.folder, sql).to_pylist()
    }
    for row in approx_error_quantiles(spark, medium.folder).collect():
        errors = errors_by_month.pop(row.month_start)
        assert (row.n_forecasts, row.max_error_c) == (len(errors), max(errors))
        for percentile in (50, 90, 99):
            assert_near_in_rank(row[f"p{percentile}"], errors, percentile / 100, 0.002)
    assert not errors_by_month


def test_temperature_bands(spark, medium):
    sql = """SELECT location, date_trunc('month', date)::DATE AS month, list(temperature_c) AS temperatures
        FROM observations WHERE NOT isnan(temperature_c) GROUP BY ALL"""
    groups = {
        (row["location"], row["month"]): row["temperatures"]
        for row in run_duckdb_sql(medium.folder, sql).to_pylist()
    }
    for row in approx_temperature_bands(spark, medium.folder).collect():
        temperatures = groups.pop((row.location, row.month_start))
        assert row.n_values == len(temperatures)
        for percentile in (10, 50, 90):
            assert_near_in_rank(
                row[f"p{percentile}"], temperatures, percentile / 100, 0.01
            )
    assert not groups


def test_active_locations(spark, medium):
    sql = f"""SELECT grain, period, count(*) AS readings, count(DISTINCT location) AS locations FROM (
        SELECT location, unnest(['day', 'week', 'month']) AS grain,
            unnest([date, {week_end_sql("date")}, date_trunc('month', date)::DATE]) AS period FROM observations
    ) GROUP BY ALL"""
    counts_by_period = {
        (row["grain"], row["period"]): row
        for row in run_duckdb_sql(medium.folder, sql).to_pylist()
    }
    for row in approx_active_locations(spark, medium.folder).collect():
        exact = counts_by_period.pop((row.grain, row.period))
        assert row.n_readings == exact["readings"]
        assert row.approx_locations == pytest.approx(
            exact["locations"], rel=0.05, abs=2
        )
    assert not counts_by_period


def test_active_locations_at_high_cardinality(spark):
    log_df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("location"),
        F.date_add(F.lit(day(0)), (F.col("id") % 3).cast("int")).alias("date"),
    )
    estimates = [
        row.approx_locations
        for row in sketches.estimate_active_locations(log_df).collect()
    ]
    assert estimates == pytest.approx([200_000] * 5, rel=0.05)


def test_sketches_handle_missing_temperatures_and_empty_location_name(spark):
    log_df = make_log_df(
        spark,
        [
            make_reading("", 0, 1.5),
            make_reading("", 0, NAN),
            make_reading("B", 0, None),
        ],
    )
    assert values(sketches.estimate_temperature_bands(log_df)) == [
        ("", day(0), 1, 1.5, 1.5, 1.5)
    ]
    assert (
        values(
            sketches.estimate_active_locations(log_df), "n_readings", "approx_locations"
        )
        == [(3, 2)] * 3
    )
