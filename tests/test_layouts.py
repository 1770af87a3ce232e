"""Tests for storage layout: monthly partition pruning and bucketing by location to avoid shuffles."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from seriescast.operators.daily import first_readings
from seriescast.plans.ingest import ingest
from seriescast.plans.refresh import refresh_daily
from seriescast.plans.store import Store
from seriescast.plans.upkeep import compact
from seriescast.schemas import OBSERVATIONS, RESPONSES
from seriescast.sources.table import Table
from tests.builders import (
    make_config_dfs,
    day,
    make_df,
    make_log_df,
    with_ingest_seq,
    make_reading,
    make_response,
    make_series,
    make_temperatures,
    write_parquet,
)
from tests.support import get_executed_plan, unreadable, values

NAMES = "ABCDEFGHIJ"


@pytest.fixture
def large(spark, store) -> Store:
    """Return the store in a session with auto-broadcast disabled and more shuffle partitions than buckets."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return Store(session, store.root)


def append_log_and_refresh_daily(store: Store, n_days: int, first_day: int) -> Table:
    rows = [
        row
        for location in NAMES
        for row in make_series(location, make_temperatures(n_days), first_day)
    ]
    store.table("log").append(make_log_df(store.spark, rows))
    return refresh_daily(store)


def assert_physically_bucketed(daily: Table, log: Table) -> None:
    df = daily.read_bucketed()
    assert values(df) == values(first_readings(log.read()), *df.columns)
    file_bucket_id = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c000", 1).cast(
        "int"
    )
    assert df.filter(
        file_bucket_id != F.pmod(F.hash("location"), F.lit(daily.n_buckets))
    ).isEmpty()
    for path in df.inputFiles():
        keys = pq.ParquetFile(Path(path.removeprefix("file:"))).read(
            ["location", "date"]
        )
        assert keys == keys.sort_by([("location", "ascending"), ("date", "ascending")])


def test_log_date_filter_prunes_partitions_and_includes_adopted_rows(
    spark, store, tmp_path
):
    adopted_rows = with_ingest_seq(
        [make_reading("old", offset, 1.0) for offset in (5, 45)]
    )
    store.table("log").adopt(
        write_parquet(tmp_path / "old.parquet", OBSERVATIONS, adopted_rows)
    )
    for day_offsets in (5, 39, 40, 70), (50, 51):
        log = store.table("log").append(
            make_log_df(
                spark, [make_reading("A", offset, 1.0) for offset in day_offsets]
            )
        )
    with unreadable(
        log, [folder for folder in log.folders if folder.endswith(("01-01", "03-01"))]
    ):
        df = log.read_between(day(40), day(50))
        assert (df.columns, values(df, "date")) == (
            log.schema.names,
            [(day(40),), (day(45),), (day(50),)],
        )
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ >= 2024-02-01", get_executed_plan(df)
    )


def test_ingest_deduplication_scans_only_affected_months(spark, store):
    log = ingest(
        store,
        make_df(spark, RESPONSES, [make_response(2, on=5), make_response(1, on=40)]),
        *make_config_dfs(spark, "A"),
    )
    with unreadable(log, log.folders[:1]):
        ingest(
            store,
            make_df(
                spark, RESPONSES, [make_response(1, on=40), make_response(3, on=41)]
            ),
            *make_config_dfs(spark, "A"),
        )
    assert values(store.table("log").read(), "response_id") == [(1,), (2,), (3,)]


def test_bucketing_survives_upserts_and_compaction_and_scales_with_table_size(
    large, monkeypatch
):
    initial = append_log_and_refresh_daily(large, 3, 29)
    large.table("log").append(
        make_log_df(
            large.spark,
            [make_reading("A", 30, 9.0, "01:00:00"), make_reading("B", 30, 9.0, None)],
        )
    )
    compacted = compact(append_log_and_refresh_daily(large, 2, 32))
    assert compacted.n_buckets == initial.n_buckets and len(compacted.folders) == 2
    assert_physically_bucketed(compacted, large.table("log"))

    monkeypatch.setattr("seriescast.session._LEAST_BYTES_PER_TASK", 1)
    rebucketed = append_log_and_refresh_daily(large, 1, 34)
    assert rebucketed.n_buckets == 16
    assert_physically_bucketed(rebucketed, large.table("log"))


def test_bucket_count_can_exceed_shuffle_partitions(store, monkeypatch):
    initial = append_log_and_refresh_daily(store, 3, 0)
    monkeypatch.setattr("seriescast.session._BYTES_PER_SORT", 400)
    rebucketed = append_log_and_refresh_daily(store, 1, 3)
    assert (
        rebucketed.n_buckets
        > initial.n_buckets
        == int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert_physically_bucketed(rebucketed, store.table("log"))


def test_bucket_count_rounds_up_to_multiple_of_core_count(large, monkeypatch):
    n_cores = large.spark.sparkContext.defaultParallelism
    large.spark.conf.set("spark.sql.shuffle.partitions", n_cores + 1)
    monkeypatch.setattr("seriescast.session._LEAST_BYTES_PER_TASK", 1)
    daily = append_log_and_refresh_daily(large, 3, 0)
    assert daily.n_buckets == 2 * n_cores
    assert_physically_bucketed(daily, large.table("log"))
