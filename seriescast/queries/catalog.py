"""Query lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seriescast.queries import (
    csv_exchange,
    errors,
    features,
    ingest,
    ledger,
    log,
    models,
    refresh,
    reports,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    csv_exchange,
    log,
    features,
    ledger,
    errors,
    reports,
    runs,
    refresh,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
