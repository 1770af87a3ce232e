"""Streaming tests covering late data, duplicates, interruptions and replayed batches."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest

from seriescast.operators.daily import first_readings
from seriescast.plans.store import Store
from seriescast.plans.versions import RetentionPolicy, count_data_files
from seriescast.queries.shared_sql import (
    CHECKED_CTE,
    DAILY_CTE,
    FEATURES_CTE,
    INGESTED_CTE,
)
from seriescast.queries.streams import stream_forecast_cycle
from seriescast.schemas import LEDGER, OBSERVATIONS, RESPONSES
from seriescast.streaming import readings, responses, scoring
from seriescast.streaming.feeds import FileFeed
from tests.builders import (
    make_config_dfs,
    day,
    make_forecast,
    make_ledger_df,
    with_ingest_seq,
    make_reading,
    make_response,
    make_series,
    make_temperatures,
    write_parquet,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    stop_at_commit,
    unreadable,
    values,
)


class ManualFeed:
    """A streaming file source that tests populate one Parquet file at a time."""

    def __init__(self, folder: Path, schema, files_per_batch: int | None = None):
        folder.mkdir()
        self.feed = FileFeed(str(folder), files_per_batch)
        self._schema = schema
        self._paths = (folder / f"{i}.parquet" for i in count())

    def land(self, *rows: dict) -> None:
        write_parquet(next(self._paths), self._schema, list(rows))


def test_daily_stream_merges_only_changed_days_and_skips_scan_when_unchanged(
    store, tmp_path, monkeypatch
):
    source = ManualFeed(tmp_path / "feed", OBSERVATIONS)
    merged_batches = []
    original_merge = readings.merge_daily

    def merge_spy(table, changes_df):
        merged_batches.append(values(changes_df, "ingest_seq"))
        return original_merge(table, changes_df)

    def run_batch(*rows: dict):
        source.land(*rows)
        query = readings.start_daily(store, source.feed)
        query.awaitTermination()
        return store.table("daily"), query.lastProgress.stateOperators[0]

    monkeypatch.setattr(readings, "merge_daily", merge_spy)
    initial_rows = with_ingest_seq(
        [
            make_reading("A", 0, 1.0),
            make_reading("A", 40, 2.0),
            make_reading("B", 40, 3.0, None),
            make_reading("A", 0, 4.0),
        ]
    )
    initial, _ = run_batch(*initial_rows)
    with unreadable(initial, initial.folders):
        unchanged, _ = run_batch(
            initial_rows[0],
            make_reading("A", 40, 5.0, ingest_seq=5),
            make_reading("A", 0, 6.0, None, ingest_seq=6),
        )
    updated, state = run_batch(
        make_reading("B", 40, None, "23:00:00", ingest_seq=7),
        make_reading("A", 1, 8.0, ingest_seq=8),
        initial_rows[1],
    )

    assert (
        merged_batches == [[(1,), (2,), (3,)], [(7,), (8,)]]
        and unchanged.version == initial.version
    )
    assert values(updated.read(), "ingest_seq") == [(1,), (2,), (7,), (8,)]
    assert [folder in updated.folders for folder in initial.folders] == [True, False]
    assert state.numRowsTotal == 4 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )


def test_stream_retention_policy_limits_table_versions(spark, store, tmp_path):
    source = ManualFeed(tmp_path / "feed", OBSERVATIONS, files_per_batch=1)
    for row in with_ingest_seq(make_series("A", [1.0, 2.0, 3.0, 6.0])):
        source.land(row)
    readings.start_weekly(
        Store(spark, store.root, RetentionPolicy(versions=2)), source.feed
    ).awaitTermination()
    weekly_means = store.table("weekly_means")
    assert (
        values(weekly_means.read(), "mean_temp_c"),
        count_data_files(weekly_means),
    ) == ([(3.0,)], 2)


def test_running_stream_processes_new_files(store, tmp_path):
    source = ManualFeed(tmp_path / "feed", OBSERVATIONS)
    query = readings.start_weekly(store, source.feed, every="100 milliseconds")
    try:
        for ingest_seq, expected_mean in ((1, 1.0), (2, 1.5)):
            source.land(make_reading("A", 0, float(ingest_seq), ingest_seq=ingest_seq))
            query.processAllAvailable()
            assert values(store.table("weekly_means").read(), "mean_temp_c") == [
                (expected_mean,)
            ]
    finally:
        query.stop()


def test_ingest_deduplicates_across_batches(spark, store, tmp_path):
    source = ManualFeed(tmp_path / "feed", RESPONSES, files_per_batch=1)
    source.land(make_response(5, on=400), make_response(6, status=500))
    source.land(
        make_response(5, on=400), make_response(6, status=500), make_response(1)
    )
    source.land(make_response(1), make_response(2))
    with stop_at_commit("log", after=True):
        responses.start_ingest(
            store, *make_config_dfs(spark, "A"), source.feed
        ).awaitTermination()
    responses.start_ingest(
        store, *make_config_dfs(spark, "A"), source.feed
    ).awaitTermination()
    assert values(store.table("log").read(), "response_id") == [(1,), (2,), (5,)]
    assert values(store.table("rejected_responses").read(), "response_id") == [(6,)]


def test_stream_forecast_cycle_covers_every_ready_location_on_each_run_date(
    spark, small
):
    sql = f"""
        WITH {CHECKED_CTE}, {INGESTED_CTE}, log AS (SELECT response_id AS ingest_seq, * FROM ingested), {DAILY_CTE}, {FEATURES_CTE},
        seen AS (
            SELECT *, date = max(date) OVER (PARTITION BY location, run) AS is_last
            FROM features JOIN (SELECT DISTINCT date AS run FROM log) ON date <= run
        ), ready AS (
            SELECT location, run FROM seen GROUP BY ALL
            HAVING count(target) FILTER (is_complete AND NOT is_last) >= 5 AND bool_or(is_complete AND is_last)
        )
        SELECT r.location, run AS predicted_on, run + 1 AS target_date, temperature_c AS actual_temp_c
        FROM ready r LEFT JOIN daily d ON r.location = d.location AND date = run + 1"""
    ledger_df = stream_forecast_cycle(spark, small.folder)
    assert_same_rows(
        ledger_df.drop("predicted_temp_c", "abs_error_c"),
        run_duckdb_sql(small.folder, sql),
    )


def test_forecast_is_scored_only_against_first_arriving_reading(spark, store, tmp_path):
    pending = [
        make_forecast("A", 1, 5.0),
        make_forecast("A", 2, 5.0, error=9.9),
        make_forecast("A", 3, 5.0),
    ]
    store.table("ledger").replace(
        make_ledger_df(spark, [*pending, make_forecast("A", 4, 5.0, actual=1.0)])
    )
    first_batch = [
        make_reading("A", 1, 7.0, "09:00:00"),
        make_reading("A", 2, None),
        make_reading("A", 400, 0.0),
    ]
    rows = with_ingest_seq(
        first_batch
        + [make_reading("A", offset, 2.0, "01:00:00") for offset in (1, 2, 3, 4)]
    )
    source = ManualFeed(tmp_path / "feed", OBSERVATIONS)
    for batch in (rows[:3], rows[3:]):
        source.land(*batch)
        scoring.start_ledger_scoring(store, source.feed).awaitTermination()
    scored = values(
        store.table("live_ledger").read(), "target_date", "actual_temp_c", "abs_error_c"
    )
    assert scored == [
        (day(1), 7.0, 2.0),
        (day(2), None, None),
        (day(3), 2.0, 3.0),
        (day(4), 1.0, None),
    ]


def test_live_errors_handle_either_arrival_order_and_late_corrections(store, tmp_path):
    forecasts = ManualFeed(tmp_path / "forecasts", LEDGER)
    actuals = ManualFeed(tmp_path / "readings", OBSERVATIONS)

    def run_live_errors() -> list[tuple]:
        scoring.start_live_errors(
            store, forecasts.feed, actuals.feed
        ).awaitTermination()
        return values(store.table("live_errors").read())

    forecasts.land(make_forecast("A", 1, 5.0, 99.0, 94.0), make_forecast("A", 2, None))
    actuals.land(make_reading("A", 50, 1.0, ingest_seq=1))
    assert run_live_errors() == [(day(1), 1, 0, None)]

    forecasts.land(make_forecast("A", 50, 4.0), make_forecast("A", 50, 4.0))
    actuals.land(make_reading("A", 1, 7.0, ingest_seq=2))
    with stop_at_commit("live_errors"):
        run_live_errors()
    assert run_live_errors() == [(day(1), 1, 1, 2.0), (day(50), 2, 2, 3.0)]

    actuals.land(make_reading("A", 1, 5.5, "01:00:00", ingest_seq=3))
    assert run_live_errors() == [(day(1), 1, 1, 0.5), (day(50), 2, 2, 3.0)]

    forecasts.land(make_forecast("A", 1, None))
    assert run_live_errors() == [(day(1), 1, 1, 0.5), (day(50), 2, 2, 3.0)]

    live_forecasts = store.table("live_forecasts")
    january_folder, _ = live_forecasts.folders
    for path in Path(live_forecasts.locate(january_folder)).glob("part-*"):
        # Corrupt January's files to verify that a February batch reads no other partition.
        path.write_text("not Parquet at all")
    forecasts.land(make_forecast("A", 50, 1.0))
    assert run_live_errors() == [(day(1), 1, 1, 0.5), (day(50), 3, 3, 2.0)]


def test_bounded_daily_stream_snapshots_state_without_changelog_to_replay(
    store, tmp_path
):
    source = ManualFeed(tmp_path / "feed", OBSERVATIONS)
    source.land(*with_ingest_seq(make_series("A", make_temperatures(3))))
    readings.start_daily(store, source.feed).awaitTermination()
    state_file_suffixes = {
        path.suffix
        for path in tmp_path.glob("store/streams/first_readings/state/*/*/1.*")
    }
    assert state_file_suffixes - {".crc"} == {".zip"}
