"""Tests that old versions can be read and restored until they expire, and that expiry affects only table-owned files."""

from __future__ import annotations

import time
from pathlib import Path
from unittest import mock

import pytest

from seriescast.plans.refresh import refresh_weekly
from seriescast.plans.store import Store
from seriescast.plans.versions import (
    RetentionPolicy,
    expire_versions,
    iter_versions,
    restore_version,
    count_data_files,
    list_unused_folders,
    get_version,
)
from seriescast.schemas import LEDGER
from seriescast.sources.table import Table
from tests.builders import (
    make_forecast,
    make_ledger_df,
    make_log_df,
    make_reading,
    write_parquet,
)
from tests.support import simulate_new_process, stop_at_commit, values


def write_ledger_versions(store: Store, *predictions: float) -> Table:
    for predicted in predictions:
        store.table("ledger").replace(
            make_ledger_df(store.spark, [make_forecast("A", 1, predicted)])
        )
    return store.table("ledger")


def read_predictions_by_version(store: Store) -> list[float]:
    return [
        version.read().first().predicted_temp_c
        for version in iter_versions(store.table("ledger"))
    ]


def test_expiry_retains_latest_versions_and_is_idempotent(store):
    write_ledger_versions(store, 1.0, 2.0, 3.0)
    for _ in range(2):
        assert expire_versions(store.table("ledger"), RetentionPolicy(versions=2)) == []
        assert (
            read_predictions_by_version(store),
            count_data_files(store.table("ledger")),
        ) == ([3.0, 3.0, 2.0], 2)
    with pytest.raises(LookupError, match="expired"):
        get_version(store.table("ledger"), 1)


def test_expiry_retains_recently_superseded_version_for_active_readers(store):
    with mock.patch(
        "seriescast.sources.table.time", **{"time.return_value": time.time() - 7200}
    ):
        write_ledger_versions(store, 1.0, 2.0)
    expire_versions(write_ledger_versions(store, 3.0), RetentionPolicy(hours=1))
    assert read_predictions_by_version(store) == [3.0, 3.0, 2.0]


def test_expiry_in_new_process_lists_only_unused_table_folders_and_deletes_nothing(
    spark, store, tmp_path
):
    store.table("ledger").adopt(
        write_parquet(tmp_path / "old.parquet", LEDGER, [make_forecast("A", 1, 1.0)])
    )
    superseded = write_ledger_versions(store, 2.0)
    [orphaned_folder] = superseded.stage(superseded.read())
    current = write_ledger_versions(store, 3.0)
    [in_flight_folder] = current.stage(current.read())
    write_parquet(
        Path(current.path, "data", "someone-elses", "rows.parquet"), LEDGER, []
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    with simulate_new_process():
        unused_folders = expire_versions(current)
    write_folders = [
        str(Path(current.locate(folder)).parent)
        for folder in (*superseded.folders, orphaned_folder, in_flight_folder)
    ]
    assert (
        unused_folders == write_folders[:2]
        and set(tmp_path.rglob("*.parquet")) == files_before
    )
    # The expiry commit took the version number targeted by the in-flight write, so that write is now orphaned too.
    assert list_unused_folders(store.table("ledger")) == write_folders


def test_interrupted_expiry_preserves_files_of_readable_versions(store):
    write_ledger_versions(store, 1.0, 2.0)
    for after_commit, expected in ((False, [2.0, 1.0]), (True, [2.0, 2.0])):
        with stop_at_commit("ledger", after_commit):
            expire_versions(store.table("ledger"))
        assert read_predictions_by_version(store) == expected
    assert (
        expire_versions(store.table("ledger")),
        count_data_files(store.table("ledger")),
    ) == ([], 1)


def test_restore_is_zero_copy_survives_expiry_and_propagates_to_derived_tables(
    spark, store
):
    restore_point = store.table("log").append(
        make_log_df(spark, [make_reading("A", 0, 1.0)])
    )
    restore_point.append(make_log_df(spark, [make_reading("A", 1, 99.0)]))
    assert values(refresh_weekly(store).read(), "mean_temp_c") == [(50.0,)]
    expire_versions(restore_version(store.table("log"), restore_point.version))
    assert store.table("log").folders == restore_point.folders
    assert values(refresh_weekly(store).read(), "mean_temp_c") == [(1.0,)]
    with pytest.raises(ValueError, match="derived"):
        restore_version(store.table("weekly_means"), 1)
