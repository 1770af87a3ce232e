"""Streaming jobs that score forecasts against incoming readings."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.operators.errors import error_by_target_date
from seriescast.operators.joins import union_by_name
from seriescast.operators.ledger import is_unsettled, settle_on_arrival
from seriescast.plans.refresh import merge_daily
from seriescast.plans.store import TABLES, Store
from seriescast.schemas import LEDGER, OBSERVATIONS, schema
from seriescast.session import run_concurrently
from seriescast.sources.table import Table
from seriescast.streaming.feeds import BatchId, FileFeed, apply_once, start
from seriescast.streaming.readings import start_readings_merge

_UNION_SCHEMA = schema(
    **{
        field.name: field.dataType
        for field in [*TABLES["live_forecasts"], *TABLES["live_actuals"]]
    }
)


def start_ledger_scoring(
    store: Store, feed: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Settle each pending forecast with the first reading to arrive for its date. The feed must be in log order.

    The daily cycle instead waits for the day's earliest reading, so this job writes to a separate table,
    ``live_ledger``, which is initialized as a copy of the ledger.
    """
    live_ledger = store.table("live_ledger")
    if not live_ledger.exists:
        live_ledger.append(
            store.table("ledger").read().withColumn("is_settled", F.lit(False))
        )
    return start_readings_merge(store, "live_ledger", _settle, feed, every)


def _settle(table: Table, readings: DataFrame, **marks: Any) -> Table:
    """Settle pending forecasts and overwrite the affected month partitions.

    Already settled forecasts make up most of a month, so they are copied without repartitioning unless that would
    produce small files.
    """
    months = table.months_of(readings.withColumnRenamed("date", "target_date"))
    existing_df = table.read(months)
    settled_df = existing_df.filter(~is_unsettled())
    if table.layout.would_scatter(settled_df):
        return table.replace_months(
            months, settle_on_arrival(existing_df, readings), **marks
        )
    updated_df = table.layout.regrouped(
        settle_on_arrival(existing_df.filter(is_unsettled()), readings)
    )
    return table.replace_months(
        months, settled_df.unionByName(updated_df), regroup=False, **marks
    )


def start_live_errors(
    store: Store, forecasts: FileFeed, readings: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Match streamed forecasts with streamed readings and maintain the error per target date in ``live_errors``.

    Either side may arrive first, and an earlier reading that arrives late corrects the result. A stream-stream join
    cannot retract its output, so both sides are persisted and the dates affected by each batch are recomputed.
    """
    return _start_matching(
        store,
        "live_errors",
        union_by_name(
            _read_forecast_stream(store, forecasts),
            _read_observation_stream(store, readings),
        ),
        every,
    )


def start_errors_of_forecasts(
    store: Store, feed: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Start the forecasts side of :func:`start_live_errors` for a landing zone. Never run both sides concurrently."""
    return _start_matching(
        store,
        "live_forecasts",
        _read_forecast_stream(store, feed),
        every,
        feed.checkpoint,
    )


def start_errors_of_readings(
    store: Store, feed: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Start the readings side of :func:`start_live_errors` for a landing zone. Never run both sides concurrently."""
    return _start_matching(
        store,
        "live_actuals",
        _read_observation_stream(store, feed),
        every,
        feed.checkpoint,
    )


def _read_forecast_stream(store: Store, feed: FileFeed) -> DataFrame:
    forecasts = feed.read(store.spark, LEDGER).filter(
        F.col("predicted_temp_c").isNotNull()
    )
    return forecasts.to(_UNION_SCHEMA)


def _read_observation_stream(store: Store, feed: FileFeed) -> DataFrame:
    return feed.read(store.spark, OBSERVATIONS).to(_UNION_SCHEMA)


def _start_matching(
    store: Store,
    name: str,
    stream_df: DataFrame,
    every: str | None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> list[str]:
        is_forecast = F.col("target_date").isNotNull()
        forecasts_table, actuals_table, affected_dates = run_concurrently(
            store.spark,
            lambda: apply_once(
                store.table("live_forecasts"),
                batch_df.filter(is_forecast),
                batch_id,
                Table.append,
            ),
            lambda: apply_once(
                store.table("live_actuals"),
                batch_df.filter(~is_forecast),
                batch_id,
                merge_daily,
            ),
            lambda: [
                row[0]
                for row in batch_df.select(F.coalesce("target_date", "date"))
                .distinct()
                .collect()
            ],
        )
        errors_df = error_by_target_date(
            forecasts_table.read_days(affected_dates),
            actuals_table.read_days(affected_dates),
        )
        errors_table = store.table("live_errors")
        errors_table.replace(
            errors_table.read()
            .filter(~F.col("target_date").isin(affected_dates))
            .unionByName(errors_df)
        )
        return ["live_actuals", "live_errors"]

    return start(store, name, stream_df, process_batch, every, checkpoint)
