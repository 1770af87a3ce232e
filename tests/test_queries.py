"""Test every catalog query on realistic, edge-case and empty tables, against DuckDB reference SQL where available."""

from __future__ import annotations

import inspect

import pytest

from seriescast.queries.catalog import get_all_queries
from tests.builders import write_parquet
from tests.odd_tables import make_edge_case_tables
from tests.support import INPUT_SCHEMAS, assert_same_rows, run_duckdb_sql

QUERIES = get_all_queries()

# Streaming queries mapped to the batch query their final output must match.
EQUIVALENT_QUERIES = {
    "stream_ingest": "ingest_observations",
    "stream_daily_first_reading": "daily_first_reading",
    "stream_latest_features": "latest_feature_row",
}


def get_reference_sql(name: str) -> str | None:
    name = EQUIVALENT_QUERIES.get(name, name)
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def uses_log_and_ledger(name: str) -> bool:
    return all(
        table in (get_reference_sql(name) or "")
        for table in ("observations", "forecast_ledger")
    )


def write_input_tables(folder, tables: dict[str, list[dict]]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def data_dir(request, small, tmp_path_factory) -> str:
    return (
        small.folder
        if request.param == "realistic"
        else write_input_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_has_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if uses_log_and_ledger(name)]
)
def test_ledger_query_matches_reference_sql_without_observations(spark, tmp_path, name):
    folder = write_input_tables(
        tmp_path, make_edge_case_tables() | {"observations": []}
    )
    assert_same_rows(
        QUERIES[name](spark, folder), run_duckdb_sql(folder, get_reference_sql(name))
    )


def test_mae_by_location_values_and_formatting(spark, data_dir):
    mae_df = QUERIES["mae_by_location"](spark, data_dir)
    sql = """SELECT location, count(*) AS n_forecasts, avg(abs_error_c) AS mae
        FROM forecast_ledger WHERE NOT isnan(abs_error_c) GROUP BY location"""
    assert_same_rows(mae_df.drop("mae_text"), run_duckdb_sql(data_dir, sql))
    assert all(row.mae_text == f"{row.mae:.2f}" for row in mae_df.collect())
