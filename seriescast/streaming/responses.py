"""Streaming jobs that process landed responses. Restart a job to pick up changed locations or labels.

Responses are deduplicated by id rather than by batch, so a duplicate counts once even if it arrives in another folder
of a :class:`seriescast.streaming.landing.LandingZone`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.models.location_forests import FULL_FOREST, ForestSettings
from seriescast.plans.forecast import run_cycles
from seriescast.plans.ingest import ingest
from seriescast.plans.refresh import get_unprocessed_readings
from seriescast.plans.store import Store
from seriescast.schemas import RESPONSES
from seriescast.streaming.feeds import BatchId, FileFeed, start


def start_ingest(
    store: Store,
    locations: DataFrame,
    weather_codes: DataFrame,
    feed: FileFeed,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest responses into the log as they land, deduplicating across batches and quarantining rejected ones."""

    def process_batch(batch_df: DataFrame, _batch_id: BatchId) -> list[str]:
        ingest(store, batch_df, locations, weather_codes)
        return []

    return start(
        store,
        "ingest",
        feed.read(store.spark, RESPONSES),
        process_batch,
        every,
        feed.checkpoint,
    )


def start_forecast_cycle(
    store: Store,
    locations: DataFrame,
    weather_codes: DataFrame,
    feed: FileFeed,
    every: str | None = None,
    settings: ForestSettings = FULL_FOREST,
) -> StreamingQuery:
    """Ingest responses, then run a forecast cycle for every date that received new readings from them.

    The feed should deliver complete days in ascending order, because stored forecasts and scores are never revised.
    The ledger tracks its offset in the log, so no run date is lost if the job stops between the two steps.
    """

    def process_batch(batch_df: DataFrame, _batch_id: BatchId) -> list[str]:
        ingest(store, batch_df, locations, weather_codes)
        if unprocessed := get_unprocessed_readings(store, store.table("ledger")):
            dates_df = (
                unprocessed.readings.filter(F.col("response_id").isNotNull())
                .select("date")
                .distinct()
            )
            if run_dates := [row.date for row in dates_df.collect()]:
                run_cycles(
                    store, run_dates, settings, through_seq=unprocessed.through_seq
                )
        return ["daily", "ledger"]

    return start(
        store,
        "forecast_cycle",
        feed.read(store.spark, RESPONSES),
        process_batch,
        every,
        feed.checkpoint,
    )
