"""Import CSV files from standalone loggers into the store. Every job quarantines invalid lines.

``files`` is either a DataFrame with one row per file, or the path to a file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.operators.csv_lines import (
    HISTORY_CSV,
    LEDGER_CSV,
    CsvFormat,
    accepted_lines,
    validate_files,
)
from seriescast.operators.ledger import is_pending
from seriescast.operators.merges import merge_forecasts, get_new_readings
from seriescast.operators.responses import is_rejected
from seriescast.plans.ingest import get_max_ingest_seq
from seriescast.plans.store import Store
from seriescast.session import run_concurrently
from seriescast.sources.csv_files import read_csv
from seriescast.sources.parquet import materialize, materialized_briefly
from seriescast.sources.table import Table

_Result = TypeVar("_Result")


def import_history(store: Store, files: DataFrame | str) -> Table:
    """Overwrite the ``imported_readings`` table with typed rows parsed from CSV logs."""
    return import_lines(
        store, files, HISTORY_CSV, store.table("imported_readings").replace
    )


def import_ledgers(store: Store, files: DataFrame | str) -> Table:
    """Overwrite the ``imported_forecasts`` table with typed rows parsed from CSV ledgers."""

    def replace(lines: DataFrame) -> Table:
        return store.table("imported_forecasts").replace(
            lines.withColumn("is_pending", is_pending())
        )

    return import_lines(store, files, LEDGER_CSV, replace)


def merge_history(store: Store, files: DataFrame | str) -> DataFrame:
    """Append new readings from CSV files to the log in file and line order, and return the appended rows."""
    log = store.table("log")

    def append(lines: DataFrame) -> DataFrame:
        ingest_seq = (
            F.monotonically_increasing_id() + (get_max_ingest_seq(log) or 0) + 1
        )
        with materialized_briefly(get_new_readings(lines, log.read())) as new_readings:
            staged = log.stage(
                new_readings.orderBy("file_id", "line_no").withColumn(
                    "ingest_seq", ingest_seq
                )
            )
        last_seq = log.scan(staged).agg(F.max("ingest_seq")).first()[0]
        if last_seq is not None:
            log.commit(log.folders + staged, last_seq=last_seq)
        return log.scan(staged)

    return import_lines(store, files, HISTORY_CSV, append)


def merge_ledgers(store: Store, files: DataFrame | str) -> DataFrame:
    """Upsert CSV forecasts into the ledger, keeping one per key, and return the merged rows with their ``file_id``."""
    ledger = store.table("ledger")

    def upsert(lines: DataFrame) -> DataFrame:
        merged = materialize(
            merge_forecasts(ledger.read(), lines.drop("missing_columns"))
        )
        ledger.replace(merged)
        return merged

    return import_lines(store, files, LEDGER_CSV, upsert)


def import_lines(
    store: Store,
    files: DataFrame | str,
    csv_format: CsvFormat,
    handler: Callable[[DataFrame], _Result],
) -> _Result:
    """Parse files once, pass the accepted lines to ``handler`` and quarantine the rest."""
    rejects_table = store.table(
        "rejected_history_lines"
        if csv_format is HISTORY_CSV
        else "rejected_ledger_lines"
    )
    lines = (
        read_csv(store.spark, csv_format, files)
        if isinstance(files, str)
        else validate_files(files, csv_format)
    )
    with materialized_briefly(lines) as validated:
        accepted = accepted_lines(validated)
        result, _ = run_concurrently(
            store.spark,
            lambda: handler(accepted),
            lambda: _quarantine(rejects_table, validated),
        )
    return result


def _quarantine(table: Table, validated: DataFrame) -> None:
    new_rejects = validated.filter(is_rejected()).join(
        table.read(), ["file_id", "line_no", "line"], "left_anti"
    )
    if not (table.exists and new_rejects.isEmpty()):
        table.append(new_rejects)
