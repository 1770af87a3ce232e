"""Queries that replay full tables through the streaming jobs in three batches, stopping the job after each."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast import schemas
from seriescast.functions.dates import utc_date
from seriescast.operators.ledger import is_pending
from seriescast.plans.store import Store
from seriescast.queries.features import LATEST_ROW_COLUMNS
from seriescast.queries.shared_sql import (
    DAILY_CTE,
    LEDGER_CTE,
    LOG_CTE,
    SCORED_CTE,
    week_end_sql,
)
from seriescast.sources.inputs import Inputs
from seriescast.streaming.readings import (
    start_daily,
    start_latest_features,
    start_weekly,
)
from seriescast.streaming.replay import Replay, run_replays, run_landing_replay
from seriescast.streaming.responses import start_forecast_cycle, start_ingest
from seriescast.streaming.scoring import start_ledger_scoring, start_live_errors


def _run_on_replayed_log(
    inputs: Inputs, start_job: Callable[..., StreamingQuery], **table_paths: str
) -> Store:
    store = Store.scratch(inputs.spark, **table_paths)
    run_replays(
        partial(start_job, store), Replay(inputs.observations(), F.col("ingest_seq"))
    )
    return store


def _run_on_landed_log(
    inputs: Inputs, start_job: Callable[..., StreamingQuery]
) -> Store:
    store = Store.scratch(inputs.spark)
    run_landing_replay(
        store,
        partial(start_job, store),
        Replay(inputs.observations(), F.col("ingest_seq")),
    )
    return store


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses as they arrive, exactly once across restarts, and return the resulting log."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    response_replay = Replay(inputs.responses(), F.col("response_id"))
    run_landing_replay(
        store,
        partial(start_ingest, store, inputs.locations(), inputs.weather_codes()),
        response_replay,
    )
    return store.table("log").read().select("response_id", *schemas.READING.names)


def stream_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, scoring and forecasting day by day on the response stream and return the ledger."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay_by_date = Replay(inputs.responses(), F.unix_date(utc_date("fetched_at")))
    start_job = partial(
        start_forecast_cycle, store, inputs.locations(), inputs.weather_codes()
    )
    run_landing_replay(store, start_job, replay_by_date)
    return store.table("ledger").read()


def stream_daily_first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings to one row per location and day."""
    return (
        _run_on_replayed_log(Inputs(spark, data_dir), start_daily).table("daily").read()
    )


def stream_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's weekly mean temperature, updated incrementally from the stream of readings."""
    return (
        _run_on_landed_log(Inputs(spark, data_dir), start_weekly)
        .table("weekly_means")
        .read()
        .drop("sum_temp_c")
    )


STREAM_WEEKLY_TREND_SQL = f"""
WITH {LOG_CTE}
SELECT location, {week_end_sql("date")} AS week_end, count(*) AS n_values, avg(temperature_c) AS mean_temp_c
FROM log WHERE temperature_c IS NOT NULL GROUP BY ALL
"""


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest feature row, updated incrementally from the stream of readings."""
    store = _run_on_landed_log(Inputs(spark, data_dir), start_latest_features)
    return store.table("latest_features").read().select(LATEST_ROW_COLUMNS)


def stream_ledger_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pending forecast against the first reading to arrive for its target date and return the ledger."""
    inputs = Inputs(spark, data_dir)
    ledger = _run_on_replayed_log(
        inputs, start_ledger_scoring, ledger=inputs.path("forecast_ledger")
    ).table("live_ledger")
    return ledger.read().select(
        *schemas.LEDGER.names,
        (F.col("is_settled") & ~is_pending()).alias("newly_scored"),
    )


STREAM_LEDGER_SCORING_SQL = f"""
WITH {LOG_CTE}, daily AS (SELECT * FROM log QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY location, date)),
{LEDGER_CTE}, {SCORED_CTE} SELECT * FROM scored
"""


def stream_live_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAE per target date, updated incrementally by matching the forecast and reading streams."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    forecast_replay = Replay(inputs.ledger(), F.unix_date("predicted_on"))
    reading_replay = Replay(inputs.observations(), F.col("ingest_seq"))
    run_replays(partial(start_live_errors, store), forecast_replay, reading_replay)
    return store.table("live_errors").read()


STREAM_LIVE_MAE_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {LEDGER_CTE}
SELECT target_date, count(*) AS n_forecasts, count(temperature_c) AS n_matched,
    avg(abs(predicted_temp_c - temperature_c)) AS mae
FROM ledger l LEFT JOIN daily d ON l.location = d.location AND target_date = date
WHERE predicted_temp_c IS NOT NULL GROUP BY target_date
"""
