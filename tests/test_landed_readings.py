"""Tests for streaming readings from a landing zone: exactly-once processing and state scoped to each folder."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from seriescast.plans.store import Store
from seriescast.schemas import LEDGER, OBSERVATIONS
from seriescast.sources.landing import close_folder
from seriescast.streaming import readings, scoring
from seriescast.streaming.landing import LandingZone
from tests.builders import (
    day,
    make_forecast,
    make_ledger_df,
    make_reading,
    write_parquet,
)
from tests.support import stop_at_commit, values


def make_landing_zone(store: Store, root: Path) -> LandingZone:
    return LandingZone(store, "readings", str(root))


def land(
    zone: LandingZone, path: str, *rows: dict, close: bool = False, schema=OBSERVATIONS
) -> None:
    file_path = Path(zone.root, f"{path}.parquet")
    write_parquet(file_path, schema, list(rows))
    if close:
        close_folder(zone.store.spark, str(file_path.parent))


@pytest.fixture
def area(store, tmp_path) -> LandingZone:
    return make_landing_zone(store, tmp_path / "area")


def test_batch_replay_after_another_folder_commits_is_idempotent(store, area):
    start_query = partial(readings.start_weekly, store)
    land(area, "day-1/a", make_reading("A", 0, 1.0))
    land(area, "day-2/a", make_reading("A", 1, 10.0), close=True)
    with stop_at_commit("weekly_means", after=True):
        area.trigger(start_query)
    with stop_at_commit("weekly_means", after=True):
        area.trigger(start_query)

    land(area, "day-1/b", make_reading("A", 0, 100.0), close=True)
    area.trigger(start_query)
    weekly_means = store.table("weekly_means")
    assert (values(weekly_means.read(), "n_values", "sum_temp_c"), area.retired()) == (
        [(3, 111.0)],
        ["day-1", "day-2"],
    )

    land(area, "day-3/a", make_reading("A", 2, 1000.0))
    area.trigger(start_query)
    assert [
        Path(checkpoint).name
        for checkpoint in store.table("weekly_means").marks["batches"]
    ] == ["day-3"]


def test_state_is_scoped_per_folder_and_late_reading_is_upserted(store, area):
    queries = []

    def land_and_process(path: str, *rows: dict):
        land(area, path, *rows, close=True)
        area.trigger(
            lambda source: queries.append(readings.start_daily(store, source))
            or queries[-1]
        )
        return store.table("daily")

    initial = land_and_process(
        "day-1/a",
        *(
            make_reading(location, 0, 1.0, ingest_seq=i)
            for i, location in enumerate("ABC")
        ),
    )
    unchanged = land_and_process(
        "day-2/a", make_reading("A", 0, 2.0, "23:00:00", ingest_seq=3)
    )
    updated = land_and_process(
        "day-3/a", make_reading("B", 0, 3.0, "01:00:00", ingest_seq=4)
    )
    assert unchanged.version == initial.version and values(
        updated.read(), "ingest_seq"
    ) == [(0,), (2,), (4,)]
    assert [query.lastProgress.stateOperators[0].numRowsTotal for query in queries] == [
        3,
        1,
        1,
    ]


def test_forecast_is_scored_from_first_folder_containing_target_date(
    spark, store, area
):
    store.table("ledger").replace(
        make_ledger_df(spark, [make_forecast("A", 1, 5.0), make_forecast("A", 2, 5.0)])
    )
    land(area, "day-1/a", make_reading("A", 1, 7.0, ingest_seq=1), close=True)
    land(
        area,
        "day-2/a",
        make_reading("A", 1, 0.0, "01:00:00", ingest_seq=2),
        make_reading("A", 2, 4.0, ingest_seq=3),
    )
    area.trigger(partial(scoring.start_ledger_scoring, store))
    assert values(store.table("live_ledger").read(), "target_date", "abs_error_c") == [
        (day(1), 2.0),
        (day(2), 1.0),
    ]


def test_live_errors_join_forecasts_and_readings_from_separate_landing_zones(
    store, area, tmp_path
):
    forecast_zone = make_landing_zone(store, tmp_path / "forecasts")
    land(
        forecast_zone, "day-1/a", make_forecast("A", 1, 5.0), close=True, schema=LEDGER
    )
    land(area, "day-1/a", make_reading("A", 1, 7.0, ingest_seq=1), close=True)
    with stop_at_commit("live_errors"):
        forecast_zone.trigger(partial(scoring.start_errors_of_forecasts, store))
    area.trigger(partial(scoring.start_errors_of_readings, store))
    forecast_zone.trigger(partial(scoring.start_errors_of_forecasts, store))
    assert values(store.table("live_errors").read()) == [(day(1), 1, 1, 2.0)]


def test_recheck_processes_only_new_files_and_fails_after_checkpoint_is_archived(
    store, area, tmp_path
):
    start_query = partial(readings.start_weekly, store)
    land(area, "day-1/a", make_reading("A", 0, 1.0), close=True)
    area.trigger(start_query)
    land(area, "day-1/b", make_reading("A", 0, 10.0))
    area.trigger(start_query, recheck=True)

    [checkpoint] = area.retired_checkpoints()
    Path(checkpoint).rename(tmp_path / "archived")
    with pytest.raises(LookupError, match="day-1"):
        area.trigger(start_query, recheck=True)
    area.trigger(start_query)
    assert (
        values(store.table("weekly_means").read(), "sum_temp_c"),
        area.retired_checkpoints(),
    ) == ([(11.0,)], [])
