"""Tests for CSV import and export. All lines are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from seriescast.operators.csv_lines import HISTORY_CSV, LEDGER_CSV, validate_files
from seriescast.plans import exports, imports
from seriescast.plans.ingest import ingest
from seriescast.queries.csv_exchange import ledger_csv_round_trip
from seriescast.schemas import FILES, LEDGER, READING, RESPONSES
from seriescast.sources.csv_files import read_csv
from tests.builders import (
    NAN,
    make_config_dfs,
    day,
    make_forecast,
    make_df,
    make_files,
    make_ledger_df,
    make_log_df,
    make_reading,
    make_response,
    write_parquet,
)
from tests.odd_tables import NAMES, make_edge_case_tables
from tests.support import stop_at_commit, snapshot_store, values


def make_files_df(spark, *contents):
    return make_df(spark, FILES, make_files(*contents))


def read_part_files(*folders: str) -> list[str]:
    return [
        path.read_bytes().decode()
        for folder in folders
        for path in sorted(Path(folder).glob("part-*"))
    ]


def test_invalid_lines_are_quarantined_once_with_line_number_and_reason(spark, store):
    lines = [
        "date,location",
        "2024-01-01,NA",
        "",
        '2024-01-01,"cut',
        "2024-01-01",
        '2024-01-01,""',
        "date,location",
    ]
    for _ in range(2):
        imported = imports.import_history(
            store, make_files_df(spark, "\r\n".join(lines))
        )
    assert values(imported.read(), "line_no", "location") == [(2, "NA")]
    assert values(
        store.table("rejected_history_lines").read(),
        "file_name",
        "line_no",
        "line",
        "reason",
    ) == [
        ("1.csv", 4, lines[3], "open_quote"),
        ("1.csv", 5, lines[4], "field_count"),
        ("1.csv", 6, lines[5], "no_location"),
        ("1.csv", 7, lines[6], "bad_date"),
    ]


def test_log_round_trip_preserves_rows_and_quarantines_empty_locations(spark, store):
    log_df = make_log_df(
        spark,
        [
            make_reading(name, 0, value)
            for name in NAMES
            for value in (1e-5, -3.125, NAN)
        ],
    )
    store.table("log").append(log_df)
    imported = imports.import_history(store, *exports.export_history(store))
    invalid_rows = values(log_df, *READING.names)[:3]
    valid_rows = values(log_df, *READING.names)[3:]
    assert values(imported.read(), *READING.names) == valid_rows
    assert values(store.table("rejected_history_lines").read(), "reason") == [
        ("no_location",)
    ] * len(invalid_rows)


def test_ledger_round_trip_reconciles_row_counts(spark, tmp_path):
    outcomes = [(None, None), (8.4, 0.07)]
    rows = [
        make_forecast(name, 1, 8.33, *outcome)
        for name in [*NAMES, "North\nGate"]
        for outcome in outcomes
    ]
    write_parquet(
        tmp_path / "forecast_ledger.parquet",
        LEDGER,
        [*rows, make_forecast("boundless", 1, float("inf"))],
    )
    counts_by_location = {
        name: tuple(counts)
        for name, *counts in values(ledger_csv_round_trip(spark, str(tmp_path)))
    }
    expected_mismatches = {
        "": (2, 0, 2, 0),
        "North\nGate": (2, 0, 2, 0),
        "boundless": (1, 1, 0, 1),
    }
    assert (
        counts_by_location == dict.fromkeys(NAMES, (2, 2, 0, 0)) | expected_mismatches
    )


def test_history_export_matches_csv_module_byte_for_byte(spark, store):
    names = [*NAMES, "two\nlines", "two\r\nlines"]
    store.table("log").append(
        make_log_df(spark, [make_reading(name, 0, 1.0) for name in names]).repartition(
            3
        )
    )
    exported_names = []
    for content in read_part_files(*exports.export_history(store)):
        header, *records = csv.reader(io.StringIO(content, newline=""))
        rewritten = io.StringIO(newline="")
        csv.writer(rewritten).writerows([header, *records])
        assert (header, content) == (READING.names, rewritten.getvalue())
        exported_names += [record[2] for record in records]
    assert sorted(exported_names) == sorted(names)


def test_incremental_export_appends_only_new_readings(spark, store):
    store.table("log").append(make_log_df(spark, [make_reading("A", 0, 1.0)]))
    initial_folders = exports.export_history(store)
    initial_contents = read_part_files(*initial_folders)
    assert exports.export_history(store) == initial_folders

    ingest(
        store,
        make_df(spark, RESPONSES, [make_response(1, on=1)]),
        *make_config_dfs(spark, "A"),
    )
    with stop_at_commit("history_csv"):
        exports.export_history(store)
    contents = read_part_files(*exports.export_history(store))
    assert contents[: len(initial_contents)] == initial_contents
    assert "".join(contents).replace(f"{HISTORY_CSV.header}\r\n", "").splitlines() == [
        "2024-01-01,06:00:00,A,1.0,1.0,1.0,1.0,1.0,1.0,1.0,Fair",
        "2024-01-02,06:00:00,A,10.5,9.0,60.0,12.5,0.0,4.0,14.0,Grey",
    ]


def test_ledger_export_overwrites_previous_and_writes_header_when_empty(spark, store):
    store.table("ledger").replace(
        make_ledger_df(spark, [make_forecast("#1", 1, 13.32)])
    )
    assert (
        f"{LEDGER_CSV.header}\n#1,2024-01-01,2024-01-02,13.32,,\n"
        in read_part_files(exports.export_ledger(store))
    )
    store.table("ledger").replace(make_ledger_df(spark, []))
    assert read_part_files(exports.export_ledger(store)) == [f"{LEDGER_CSV.header}\n"]


def test_split_reads_match_whole_file_reads(spark, small, tmp_path):
    contents = [
        row["content"]
        for row in [
            *make_edge_case_tables()["history_files"],
            *small.history_files().collect(),
        ]
    ]
    for file in make_files(*contents):
        (tmp_path / file["file_name"]).write_bytes(file["content"].encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    split_df = read_csv(session, HISTORY_CSV, str(tmp_path))
    split_df = split_df.withColumn("file_name", F.substring_index("file_name", "/", -1))
    whole_file_df = validate_files(make_files_df(spark, *contents), HISTORY_CSV)
    assert values(split_df.drop("file_id")) == values(whole_file_df.drop("file_id"))


def test_read_csv_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, HISTORY_CSV, str(tmp_path / "absent.csv"))


def test_merge_history_inserts_each_new_reading_once(spark, store):
    store.table("log").append(make_log_df(spark, [make_reading("A", 0, 1.0)]))
    header = "date,time_utc,location,temperature_c\n"
    lines = ["2024-01-01,06:00:00,A,2", "2024-01-01,,A,3", "2024-01-01,05:00:00,A,4"]
    files_df = make_files_df(
        spark, header + "\n".join(lines), header + "2024-01-01,,A,5"
    )
    assert imports.merge_history(store, files_df).count() == 2
    assert [
        value
        for _, value in values(store.table("log").read(), "ingest_seq", "temperature_c")
    ] == [1.0, 3.0, 4.0]
    assert imports.merge_history(store, files_df).count() == 0
    assert store.table("log").version == 2


def test_merge_ledgers_preserves_scored_forecasts_and_is_idempotent(spark, store):
    existing_rows = [
        make_forecast("A", 1, 1.0, 1.5, 0.5),
        make_forecast("A", 2, 2.0),
        make_forecast("A", 3, 3.0),
        make_forecast("A", 3, None),
    ]
    initial_ledger = store.table("ledger").replace(make_ledger_df(spark, existing_rows))
    lines = [
        f"A,{day(target_day - 1)},{day(target_day)},9.0,{outcome}"
        for target_day, outcome in ((1, "9,0"), (2, "9,0"), (3, ","), (4, ","))
    ]
    files_df = make_files_df(spark, "\n".join([LEDGER_CSV.header, *lines]))
    with stop_at_commit("ledger"):
        imports.merge_ledgers(store, files_df)
    assert values(store.table("ledger").read()) == values(initial_ledger.read())

    merged_rows = values(
        imports.merge_ledgers(store, files_df),
        "target_date",
        "predicted_temp_c",
        "file_id",
    )
    assert merged_rows == [
        (day(1), 1.0, None),
        (day(2), 9.0, 1),
        (day(3), 3.0, None),
        (day(4), 9.0, 1),
    ]
    snapshot = snapshot_store(store)
    imports.merge_ledgers(store, files_df)
    assert snapshot_store(store) == snapshot
