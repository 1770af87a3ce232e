"""Tests that date predicates on views prune monthly partitions without dropping matching rows."""

from __future__ import annotations

import re

import pytest

from seriescast.plans.store import Store
from seriescast.plans.views import register_views, build_view
from seriescast.schemas import OBSERVATIONS
from seriescast.sources.table import Table, part_of
from tests.builders import (
    day,
    make_forecast,
    make_ledger_df,
    make_log_df,
    with_ingest_seq,
    make_reading,
    write_parquet,
)
from tests.support import get_executed_plan, unreadable, values


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory) -> Store:
    """Build a store with a partly scored ledger and a January-April log including adopted, duplicate and null-date rows."""
    folder = tmp_path_factory.mktemp("views")
    store = Store(spark.newSession(), str(folder / "store"))
    store.table("log").adopt(
        write_parquet(
            folder / "old.parquet",
            OBSERVATIONS,
            with_ingest_seq([make_reading("old", 45, 1.0)]),
        )
    )
    dated_rows = [
        make_reading("A", offset, float(offset))
        for offset in (0, 30, 31, 59, 59, 60, 90, 91)
    ]
    for rows in dated_rows, [
        make_reading("B", 45, None),
        make_reading("B", 0, 1.0, date=None),
    ]:
        store.table("log").append(make_log_df(store.spark, rows))
    forecasts = [
        make_forecast("A", 30, 1.0),
        make_forecast("A", 31, 30.0),
        make_forecast("A", 59, 57.0, actual=59.0),
    ]
    store.table("ledger").append(make_ledger_df(store.spark, forecasts))
    return store


def folders_outside(table: Table, *months: int) -> list[str]:
    other_partitions = {
        f"2024-{month:02d}-01" for month in range(1, 13) if month not in months
    }
    return [folder for folder in table.folders if part_of(folder) in other_partitions]


@pytest.mark.parametrize("name", ["log", "ledger", "daily", "trend"])
def test_view_matches_table_schema_and_rows(deployment, name):
    table = deployment.table(name)
    assert (build_view(table).dtypes, values(build_view(table))) == (
        table.read().dtypes,
        values(table.read()),
    )


@pytest.mark.parametrize(
    "condition, months",
    [
        ("date = '2024-02-29'", [2]),
        ("date BETWEEN '2024-01-31' AND '2024-02-15' AND location != 'B'", [1, 2]),
        ("date < '2024-01-02' OR date > '2024-03-31'", [1, 4]),
        ("year(date) = 2024 AND month(date) IN (2, 3)", [2, 3]),
    ],
)
def test_date_predicate_prunes_monthly_partitions(deployment, condition, months):
    log = deployment.table("log")
    expected = values(log.read().filter(condition))
    with unreadable(log, folders_outside(log, *months)):
        df = build_view(log).filter(condition)
        assert expected and values(df) == expected
    assert re.search(
        r"PartitionFilters: \[[^]]*dynamicpruningexpression\(month#",
        get_executed_plan(df),
    )


def test_sql_join_prunes_each_side_by_its_own_predicate(deployment):
    assert register_views(deployment) == ["log", "ledger"]
    log = deployment.table("log")
    ledger = deployment.table("ledger")
    errors_sql = """SELECT date, temperature_c - predicted_temp_c AS miss
        FROM log JOIN ledger ON log.location = ledger.location AND date = target_date
        WHERE date BETWEEN '2024-02-01' AND '2024-02-29' AND month(target_date) = 2"""
    with unreadable(log, folders_outside(log, 2)), unreadable(
        ledger, folders_outside(ledger, 2)
    ):
        assert values(deployment.spark.sql(errors_sql)) == [
            (day(31), 1.0),
            (day(59), 2.0),
            (day(59), 2.0),
        ]
