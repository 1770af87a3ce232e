"""Tests that table writes are atomic."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from seriescast.plans.versions import expire_versions
from seriescast.schemas import LEDGER
from seriescast.sources.files import create_scratch_folder
from tests.builders import (
    NAN,
    day,
    make_forecast,
    make_ledger_df,
    make_log_df,
    make_reading,
    write_parquet,
)
from tests.support import simulate_new_process, values


def test_missing_table_reads_as_empty_without_creating_files(store):
    ledger = store.table("ledger")
    assert not ledger.exists
    assert (ledger.read().columns, ledger.read().count()) == (LEDGER.names, 0)
    assert not Path(store.root).exists()


def test_failed_write_leaves_table_unchanged(spark, store):
    ledger = store.table("ledger").replace(
        make_ledger_df(spark, [make_forecast("A", offset, 1.0) for offset in range(50)])
    )
    failing_expr = F.when(
        F.col("target_date") == day(49), F.raise_error("made-up failure")
    ).otherwise(2.0)
    with pytest.raises(Exception, match="made-up failure"):
        ledger.replace(ledger.read().withColumn("predicted_temp_c", failing_expr))
    assert values(store.table("ledger").read(), "predicted_temp_c") == [(1.0,)] * 50

    ledger.replace(ledger.read().withColumn("predicted_temp_c", F.lit(3.0)))
    assert values(store.table("ledger").read(), "predicted_temp_c") == [(3.0,)] * 50
    assert values(ledger.read(), "predicted_temp_c") == [(1.0,)] * 50
    with simulate_new_process():
        assert len(expire_versions(store.table("ledger"))) == 2


def test_conflicting_commit_is_rejected(spark, store):
    first_writer = store.table("ledger")
    second_writer = store.table("ledger")
    first_writer.append(make_ledger_df(spark, [make_forecast("first", 1, 1.0)]))
    with pytest.raises(FileExistsError):
        second_writer.append(make_ledger_df(spark, [make_forecast("second", 1, 1.0)]))
    assert values(store.table("ledger").read(), "location") == [("first",)]


def test_replace_months_preserves_files_in_other_partitions(spark, store):
    before = store.table("daily").replace(
        make_log_df(spark, [make_reading("A", 0, 1.0), make_reading("A", 40, 2.0)]),
        note="kept",
    )
    february_df = make_log_df(spark, [make_reading("A", 41, 3.0)])
    before.replace_months(before.months_of(february_df), february_df)
    after = store.table("daily")
    assert values(after.read(), "date", "temperature_c") == [
        (day(0), 1.0),
        (day(41), 3.0),
    ]
    assert (
        after.read_days([day(0)]).inputFiles()
        == before.read(["2024-01-01"]).inputFiles()
    )
    with simulate_new_process():
        assert (after.marks, expire_versions(after)) == (
            {"note": "kept"},
            [before.locate(before.folders[1])],
        )


def test_table_opens_at_latest_version(store):
    for version in range(20):
        assert store.table("ledger").version == version
        store.table("ledger").commit([])


def test_adopted_data_is_read_in_place(store, tmp_path):
    path = write_parquet(tmp_path / "old.parquet", LEDGER, [make_forecast("A", 1, NAN)])
    assert values(
        store.table("ledger").adopt(path).read(), "location", "predicted_temp_c"
    ) == [("A", None)]
    assert not list(Path(store.root).rglob("*.parquet"))
    with pytest.raises(ValueError):
        store.table("ledger").adopt(path)
    with pytest.raises(AnalysisException):
        store.table("log").adopt(str(tmp_path / "absent"))


def test_corrupt_file_raises_instead_of_reading_as_empty(store, tmp_path):
    path = write_parquet(tmp_path / "old.parquet", LEDGER, [make_forecast("A", 1, 1.0)])
    store.table("ledger").adopt(path)
    # Deliberately corrupt the data file.
    Path(path).write_text("not Parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.table("ledger").read().collect()


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        assert Path(create_scratch_folder(spark)).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)
