"""Publish prediction intervals for all forecasts in the stored ledger, along with their empirical coverage."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame

from seriescast.models.intervals import coverage, forecast_ranges
from seriescast.plans.store import Store
from seriescast.session import run_concurrently
from seriescast.sources.table import Table

_logger = logging.getLogger(__name__)


def publish_ranges(store: Store, coverage_pct: int = 90) -> Table:
    """Overwrite the ``forecast_ranges``, ``location_coverage`` and ``overall_coverage`` tables.

    Tables already built from the current ledger version with the same ``coverage_pct`` are left unchanged.
    """
    ledger, intervals = store.table("ledger"), store.table("forecast_ranges")
    run_inputs = {"ledger": ledger.version, "percent": coverage_pct}
    if intervals.marks.get("basis") != run_inputs:
        intervals = intervals.replace(
            forecast_ranges(ledger.read(), coverage_pct), basis=run_inputs
        )
    _, overall_coverage = run_concurrently(
        store.spark,
        lambda: _replace_if_stale(
            store.table("location_coverage"),
            coverage(intervals.read(), "location"),
            run_inputs,
        ),
        lambda: _replace_if_stale(
            store.table("overall_coverage"), coverage(intervals.read()), run_inputs
        ),
    )
    _logger.info(
        "%d%% ranges: %s", coverage_pct, overall_coverage.read().first().asDict()
    )
    return intervals


def _replace_if_stale(table: Table, df: DataFrame, run_inputs: dict[str, Any]) -> Table:
    return (
        table
        if table.marks.get("basis") == run_inputs
        else table.replace(df, basis=run_inputs)
    )
