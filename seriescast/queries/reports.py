"""Queries for the temperature trend and forecast accuracy reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.dates import DAILY_UP_TO_DAYS, WEEKLY_UP_TO_DAYS
from seriescast.operators.joins import union_by_name
from seriescast.operators.trends import accuracy_series, temperature_trend
from seriescast.plans.ingest import ingest
from seriescast.plans.reports import ACCURACY, TREND, publish, publish_all
from seriescast.plans.scoring import score_ledger
from seriescast.plans.store import Store
from seriescast.queries.shared_sql import (
    DAILY_CTE,
    LOG_AFTER_INGEST_CTE,
    LEDGER_CTE,
    LOG_CTE,
    SCORED_CTE,
    grain_sql,
    week_end_sql,
)
from seriescast.session import run_concurrently
from seriescast.sources.inputs import Inputs

_TEMPERATURES = f"WITH {LOG_CTE} SELECT location, date, temperature_c AS value FROM log"
_SCORED_TEMPERATURES = f"""
    WITH {LEDGER_CTE} SELECT location, target_date AS date, unnest(['predicted', 'actual']) AS series,
        unnest([predicted_temp_c, actual_temp_c]) AS value
    FROM ledger WHERE actual_temp_c IS NOT NULL
"""
_OVERALL_MAE = f"(WITH {LEDGER_CTE} SELECT avg(abs_error_c) FROM ledger WHERE actual_temp_c IS NOT NULL)"
_SHARED_GRAIN = grain_sql("max(date) OVER () - min(date) OVER ()")
_OWN_GRAIN = grain_sql(
    "max(date) OVER (PARTITION BY location) - min(date) OVER (PARTITION BY location)"
)


def _resampled_sql(source_sql: str, group_keys: str, grain: str, value: str) -> str:
    return f"""
    WITH points AS (SELECT *, {grain} AS grain FROM ({source_sql}))
    SELECT {group_keys}, grain, date AS period, value AS {value} FROM points WHERE grain = 'daily'
    UNION ALL
    SELECT {group_keys}, grain, if(grain = 'weekly average', {week_end_sql("date")}, date_trunc('month', date)::DATE), avg(value)
    FROM points WHERE grain <> 'daily' AND value IS NOT NULL GROUP BY ALL
    """


def temperature_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each location's temperature trend at a daily, weekly or monthly grain based on the log's date range."""
    store = Store.scratch(spark, log=Inputs(spark, data_dir).path("observations"))
    publish(store, TREND)
    return store.table("trend").read()


TEMPERATURE_TREND_REPORT_SQL = _resampled_sql(
    _TEMPERATURES, "location", _SHARED_GRAIN, "temperature_c"
)


def forecast_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the predicted and actual series at a grain based on the scored date range, with the overall MAE."""
    store = Store.scratch(spark, ledger=Inputs(spark, data_dir).path("forecast_ledger"))
    publish(store, ACCURACY)
    return store.table("accuracy").read()


FORECAST_ACCURACY_REPORT_SQL = f"""
SELECT location, series, location || ' (' || series || ')' AS label, grain, period, value, {_OVERALL_MAE} AS overall_mae
FROM ({_resampled_sql(_SCORED_TEMPERATURES, "location, series", _SHARED_GRAIN, "value")})
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports in one run and return a summary of each."""
    inputs = Inputs(spark, data_dir)
    return publish_all(
        Store.scratch(
            spark,
            log=inputs.path("observations"),
            ledger=inputs.path("forecast_ledger"),
        )
    )


PUBLISH_REPORTS_SQL = f"""
WITH reports AS (
    SELECT 'trend' AS report, 'Temperature over time' AS subject,
        (SELECT max(date) - min(date) FROM observations)::INT AS span_days,
        count(DISTINCT location) AS n_series, count(*) AS n_points, NULL AS mae
    FROM ({TEMPERATURE_TREND_REPORT_SQL})
    UNION ALL
    SELECT 'accuracy', 'Predicted vs. actual temperature',
        (SELECT max(date) - min(date) FROM ({_SCORED_TEMPERATURES}))::INT,
        count(DISTINCT (location, series)), count(*), {_OVERALL_MAE}
    FROM ({FORECAST_ACCURACY_REPORT_SQL})
), grained AS (SELECT *, {grain_sql("span_days")} AS grain FROM reports WHERE span_days IS NOT NULL)
SELECT report, subject || ' (' || grain || ')' AS title, grain, span_days, n_series, n_points, mae FROM grained
"""


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot both reports after each of four batches: two months, a year, the remaining history, and new responses."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)

    def publish_snapshot(batch_number: int) -> DataFrame:
        publish_all(store)
        trend_df = (
            store.table("trend").read().withColumnRenamed("temperature_c", "value")
        )
        trend_df = trend_df.withColumns(
            {"report": F.lit("trend"), "series": F.lit("temperature")}
        )
        reports_df = union_by_name(
            trend_df,
            store.table("accuracy").read().withColumn("report", F.lit("accuracy")),
        )
        return reports_df.withColumn("delivery", F.lit(batch_number))

    snapshots = []
    for readings_df, forecasts_df in zip(
        _split_by_grain(inputs.observations(), "date"),
        _split_by_grain(inputs.ledger(), "target_date"),
    ):
        log = store.table("log")
        ledger = store.table("ledger")
        run_concurrently(
            spark,
            partial(log.append, readings_df),
            partial(ledger.append, forecasts_df),
        )
        snapshots.append(publish_snapshot(len(snapshots) + 1))
    ingest(store, inputs.responses(), inputs.locations(), inputs.weather_codes())
    score_ledger(store)
    combined_df = union_by_name(*snapshots, publish_snapshot(len(snapshots) + 1))
    return combined_df.select(
        "delivery",
        "report",
        "location",
        "series",
        "grain",
        "period",
        "value",
        "overall_mae",
    )


def _split_by_grain(df: DataFrame, day: str) -> list[DataFrame]:
    """Split rows into three batches at the daily and weekly grain thresholds, measured from the earliest date."""
    day_offset = F.datediff(day, F.lit(df.agg(F.min(day)).first()[0]))
    is_weekly = day_offset.between(DAILY_UP_TO_DAYS + 1, WEEKLY_UP_TO_DAYS)
    return [
        df.filter(condition)
        for condition in (
            day_offset <= DAILY_UP_TO_DAYS,
            is_weekly,
            day_offset > WEEKLY_UP_TO_DAYS,
        )
    ]


def _both_reports_sql(batch_number: int, log: str, ledger: str) -> str:
    return f"""
    SELECT {batch_number} AS delivery, 'trend' AS report, location, 'temperature' AS series, grain, period,
        temperature_c AS value, NULL::DOUBLE AS overall_mae
    FROM ({TEMPERATURE_TREND_REPORT_SQL.replace(LOG_CTE, log)})
    UNION ALL
    SELECT {batch_number}, 'accuracy', * EXCLUDE (label) FROM ({FORECAST_ACCURACY_REPORT_SQL.replace(LEDGER_CTE, ledger)})
    """


def _first_days_sql(days: int) -> tuple[str, str]:
    def add_date_filter(cte: str, table: str, day: str) -> str:
        return cte.replace(
            table, f"{table} WHERE {day} <= (SELECT min({day}) FROM {table}) + {days}"
        )

    return add_date_filter(LOG_CTE, "observations", "date"), add_date_filter(
        LEDGER_CTE, "forecast_ledger", "target_date"
    )


REPORT_REFRESH_SQL = " UNION ALL ".join(
    [
        _both_reports_sql(1, *_first_days_sql(60)),
        _both_reports_sql(2, *_first_days_sql(400)),
        _both_reports_sql(3, LOG_CTE, LEDGER_CTE),
        _both_reports_sql(
            4,
            LOG_AFTER_INGEST_CTE,
            f"ledger AS (WITH {LOG_AFTER_INGEST_CTE}, {DAILY_CTE}, {LEDGER_CTE}, {SCORED_CTE} FROM scored)",
        ),
    ]
)


def trend_own_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's temperature trend at a grain chosen independently from its own date range."""
    return temperature_trend(Inputs(spark, data_dir).observations())


TREND_OWN_GRAIN_SQL = _resampled_sql(
    _TEMPERATURES, "location", _OWN_GRAIN, "temperature_c"
)


def accuracy_own_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's predicted and actual series at a grain based on its own scored date range."""
    return accuracy_series(Inputs(spark, data_dir).ledger())


ACCURACY_OWN_GRAIN_SQL = _resampled_sql(
    _SCORED_TEMPERATURES, "location, series", _OWN_GRAIN, "value"
)
