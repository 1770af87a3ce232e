"""Test helpers for comparing results, running DuckDB reference queries and injecting failures."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from seriescast import schemas
from seriescast.plans.store import TABLES, Store
from seriescast.sources.table import Table

INPUT_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "weather_codes": schemas.WEATHER_CODES,
    "api_responses": schemas.RESPONSES,
    "observations": schemas.OBSERVATIONS,
    "forecast_ledger": schemas.LEDGER,
    "history_files": schemas.FILES,
    "ledger_files": schemas.FILES,
}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def snapshot_store(store: Store) -> dict[str, list[tuple]]:
    """Return the rows of every existing table, keyed by table name."""
    tables = {name: store.table(name) for name in TABLES}
    return {
        name: values(table.read()) for name, table in tables.items() if table.exists
    }


@contextmanager
def stop_at_commit(table: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after the table's next commit and assert that the block raises it."""
    original_commit = Table.commit

    def commit_with_failure(self: Table, folders: list[str], **metadata) -> Table:
        if not self.path.endswith(f"/{table}"):
            return original_commit(self, folders, **metadata)
        if after:
            original_commit(self, folders, **metadata)
        raise InterruptedError("made-up stop")

    with mock.patch.object(Table, "commit", commit_with_failure), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield


def simulate_new_process() -> AbstractContextManager:
    """Temporarily clear the library's record of the folders it created, simulating a process restart."""
    return mock.patch("seriescast.sources.files._made_here", set())


@contextmanager
def unreadable(
    table: Table, folders: Iterable[str], keep_footers: bool = False
) -> Iterator[None]:
    """Temporarily corrupt the files in the given table folders to verify that the block does not read them.

    With ``keep_footers``, the Parquet footer statistics stay readable but the row data does not.
    """
    folder_paths = [
        Path(table.locate(folder).removeprefix("file:")) for folder in folders
    ]
    contents = {
        path: path.read_bytes()
        for folder_path in folder_paths
        for path in (list(folder_path.glob("*.parquet")) or [folder_path])
    }
    assert contents
    for path, content in contents.items():
        footer_size = (
            8 + int.from_bytes(content[-8:-4], "little") if keep_footers else 0
        )
        path.write_bytes(
            bytes(len(content) - footer_size) + content[len(content) - footer_size :]
        )
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pylist()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
