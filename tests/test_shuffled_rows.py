"""Tests for shuffle volume during table writes and maintenance, with size thresholds scaled down to the test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriescast.operators.daily import first_readings
from seriescast.operators.ledger import settle_on_arrival
from seriescast.plans.refresh import refresh_daily
from seriescast.plans.upkeep import compact
from seriescast.streaming.scoring import _settle
from tests.builders import (
    make_forecast,
    make_ledger_df,
    make_log_df,
    make_reading,
    make_series,
    make_temperatures,
)
from tests.support import count_shuffled_rows, values

READINGS = [
    row
    for location in "ABCDEFGH"
    for row in make_series(location, make_temperatures(240))
]


@pytest.fixture(autouse=True)
def scaled_down(monkeypatch):
    monkeypatch.setattr("seriescast.session._SMALL_BYTES_PER_CORE", 1)
    monkeypatch.setattr("seriescast.sources.table._FULL_FILE_ROWS", 20, raising=False)


def test_append_skips_shuffle_when_output_files_are_large(spark, store):
    readings_df = make_log_df(spark, READINGS)
    assert (
        count_shuffled_rows(spark, lambda: store.table("log").append(readings_df))
        < len(READINGS) / 10
    )
    assert values(store.table("log").read(), *readings_df.columns) == values(
        readings_df
    )


def test_append_repartitions_by_month_to_avoid_small_files(spark, store):
    log = store.table("log").append(make_log_df(spark, READINGS[:60]).repartition(8))
    assert len(log.read().inputFiles()) == 2


@pytest.mark.parametrize("n_polled", [0, 400])
def test_daily_refresh_shuffles_once_and_preaggregates_hot_keys(
    spark, store, monkeypatch, n_polled
):
    monkeypatch.setattr("seriescast.operators.joins._HOT_KEY_ROWS", 300)
    readings_df = make_log_df(
        spark,
        READINGS + [make_reading("polled", i % 2, float(i)) for i in range(n_polled)],
    )
    store.table("log").append(readings_df)
    assert count_shuffled_rows(spark, lambda: refresh_daily(store)) < 1.1 * len(
        READINGS
    )
    assert values(store.table("daily").read_bucketed()) == values(
        first_readings(readings_df)
    )


@pytest.mark.parametrize(("unit", "is_shuffled"), [("day", False), ("week", True)])
def test_compaction_shuffles_only_if_a_folder_spans_months(
    spark, store, unit, is_shuffled
):
    rows = [
        row
        for location_id in range(40)
        for row in make_series(str(location_id), make_temperatures(10), first_day=26)
    ]
    readings_df, log = make_log_df(spark, rows), store.table("log")
    log = log.commit(
        log.stage_apart(readings_df, unit, F.date_trunc(unit, "date").cast("date"))
    )
    assert (
        count_shuffled_rows(spark, lambda: compact(log)) > len(rows) / 10
    ) == is_shuffled
    compacted = store.table("log")
    assert (
        len(compacted.read().inputFiles()) == 2
        and compacted.added_since(log.version).isEmpty()
    )
    for month in 1, 2:
        partition_df = compacted.read([f"2024-0{month}-01"])
        assert (
            values(partition_df, *readings_df.columns)
            == values(readings_df.filter(F.month("date") == month))
            != []
        )


def test_late_readings_across_months_do_not_shuffle_scored_forecasts(spark, store):
    late_days = range(5, 240, 30)
    scored = [
        make_forecast(location, offset, 1.0, 2.0, 1.0)
        for location in "ABCDEFGH"
        for offset in range(240)
    ]
    ledger_df = make_ledger_df(
        spark,
        scored
        + [
            make_forecast(location, offset, 1.0)
            for location in ("late", "silent")
            for offset in late_days
        ],
    )
    live_ledger = store.table("live_ledger").replace(
        ledger_df.withColumn("is_settled", F.lit(False))
    )
    readings_df = make_log_df(
        spark, [make_reading("late", offset, 3.0) for offset in late_days]
    )
    assert (
        count_shuffled_rows(spark, lambda: _settle(live_ledger, readings_df))
        < len(scored) / 10
    )
    assert values(store.table("live_ledger").read()) == values(
        settle_on_arrival(live_ledger.read(), readings_df)
    )
