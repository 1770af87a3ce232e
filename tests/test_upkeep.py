"""Tests that compaction preserves rows, recovers from interruptions and deletes only files written by the current run."""

from __future__ import annotations

from pathlib import Path

import pytest
from seriescast.plans.upkeep import compact_store
from seriescast.plans.versions import count_data_files
from seriescast.schemas import OBSERVATIONS, RESPONSES
from tests.builders import make_forecast, make_ledger_df
from tests.support import stop_at_commit, values


@pytest.mark.parametrize("name", ["ledger", "live_forecasts"])
def test_interrupted_compaction_preserves_rows_and_rerun_cleans_up(spark, store, name):
    for predicted in 1.0, 2.0, 3.0:
        scored_and_pending = [
            make_forecast("A", 1, predicted, 5.0),
            make_forecast("A", 40, predicted),
        ]
        table = store.table(name).append(make_ledger_df(spark, scored_and_pending))
    expected = values(table.read())
    for after_commit in False, True:
        with stop_at_commit(name, after_commit):
            compact_store(store)
        assert values(store.table(name).read()) == expected
    compact_store(store)
    assert (values(store.table(name).read()), count_data_files(store.table(name))) == (
        expected,
        2,
    )


def test_compaction_lists_but_does_not_delete_files_from_previous_runs(
    spark, store, monkeypatch
):
    first_version = store.table("ledger").replace(
        make_ledger_df(spark, [make_forecast("A", 1, 1.0)])
    )
    first_version.replace(first_version.read())
    monkeypatch.setattr("seriescast.sources.files._made_here", set())
    [superseded_path] = compact_store(store)
    assert Path(superseded_path).exists() and first_version.read().count() == 1
