"""Import legacy CSV logs as is. Each file remains a separate log with its own run date and ledger."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.models.location_forests import (
    FULL_FOREST,
    READINESS_COLUMNS,
    ForestSettings,
    by_location,
    predict_rows,
)
from seriescast.operators.csv_lines import HISTORY_CSV
from seriescast.operators.daily import first_readings
from seriescast.operators.features import STATUS_READY, with_readiness
from seriescast.operators.joins import lookup_join
from seriescast.plans.imports import import_lines
from seriescast.plans.store import Store
from seriescast.sources.table import Table


def adopt_logs(store: Store, files: DataFrame | str) -> Table:
    """Append new lines to ``adopted_logs``, recording the measure columns missing from each line's source file."""
    logs = store.table("adopted_logs")

    def append(lines: DataFrame) -> Table:
        new_lines = lines.join(logs.read(), ["file_id", "line_no"], "left_anti")
        return logs if new_lines.isEmpty() else logs.append(new_lines)

    return import_lines(store, files, HISTORY_CSV, append)


def forecast_adopted(store: Store, settings: ForestSettings = FULL_FOREST) -> Table:
    """Forecast the day after each adopted log's latest date and return the ``adopted_outcomes`` table.

    The table has one row per file and location, with the forecast or the reason it was skipped. New forecasts are
    then appended to ``adopted_ledgers`` as pending rows. Steps that have already completed are skipped.
    """
    logs, outcomes, ledgers = map(
        store.table, ("adopted_logs", "adopted_outcomes", "adopted_ledgers")
    )
    run_inputs = {"logs": logs.version, "settings": asdict(settings)}
    if outcomes.marks.get("cycle") != run_inputs:
        outcomes = outcomes.replace(
            _compute_outcomes(logs.read(), settings), cycle=run_inputs
        )
    if ledgers.marks.get("cycle") != run_inputs:
        forecasts = outcomes.read().filter(F.col("status") == STATUS_READY)
        forecasts = forecasts.withColumn("predicted_on", F.date_sub("target_date", 1))
        ledgers.append(
            forecasts.join(
                ledgers.read(), ["file_id", "location", "target_date"], "left_anti"
            ),
            cycle=run_inputs,
        )
    return outcomes


def _compute_outcomes(logs: DataFrame, settings: ForestSettings) -> DataFrame:
    """Run the standard forecast steps on all logs at once, prefixing each location with its file ID."""
    series_columns = {
        "name": F.col("location"),
        "location": F.concat_ws(":", "file_id", "location"),
    }
    daily = first_readings(
        logs.withColumns(series_columns).withColumnRenamed("line_no", "ingest_seq")
    )
    is_ready = F.col("status") == STATUS_READY
    predictions = predict_rows(
        with_readiness(
            by_location(daily), settings.min_days, settings.min_training_rows
        ),
        is_asked=F.col("next_date").isNull(),
        fit_before=F.when(is_ready, F.col("date")),
        keep=["file_id", "name", *READINESS_COLUMNS],
        settings=settings,
    )
    run_dates = logs.groupBy("file_id").agg(F.max("date").alias("run_date"))
    return lookup_join(predictions, run_dates, "file_id").withColumns(
        {
            "location": F.col("name"),
            "target_date": F.when(is_ready, F.date_add("run_date", 1)),
        }
    )
