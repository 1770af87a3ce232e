"""Incremental refresh queries: each builds a derived table from the log, ingests responses, and refreshes the table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.operators.daily import with_merge_action
from seriescast.operators.features import HISTORY_FEATURES
from seriescast.plans.ingest import ingest
from seriescast.plans.refresh import refresh_daily, refresh_features, refresh_weekly
from seriescast.plans.reports import TREND, refresh_totals
from seriescast.plans.store import Store
from seriescast.queries.shared_sql import (
    DAILY_CTE,
    FEATURES_CTE,
    LOG_AFTER_INGEST_CTE,
    READING_LIST,
    week_end_sql,
)
from seriescast.sources.inputs import Inputs
from seriescast.sources.table import Table


def _refresh_before_and_after_ingest(
    inputs: Inputs, refresh_fn: Callable[[Store], Table]
) -> tuple[Table, Table]:
    store = Store.scratch(inputs.spark, log=inputs.path("observations"))
    before = refresh_fn(store)
    ingest(store, inputs.responses(), inputs.locations(), inputs.weather_codes())
    return before, refresh_fn(store)


def _read_unchanged_partitions(before: Table, after: Table) -> DataFrame:
    """Read the monthly partitions the refresh did not rewrite, which need no comparison with the previous version."""
    return after.scan(sorted(set(after.folders).intersection(before.folders)))


def daily_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and late-arriving readings into the daily table and return each row with its merge action."""
    before, after = _refresh_before_and_after_ingest(
        Inputs(spark, data_dir), refresh_daily
    )
    rewritten_df = with_merge_action(
        after.read_except(before.folders), before.read_except(after.folders)
    )
    return rewritten_df.unionByName(
        _read_unchanged_partitions(before, after).withColumn("action", F.lit("kept"))
    ).drop("ingest_seq")


DAILY_TABLE_UPSERT_SQL = f"""
WITH {LOG_AFTER_INGEST_CTE}, {DAILY_CTE}
SELECT {READING_LIST}, CASE WHEN NOT is_new THEN 'kept'
    WHEN EXISTS (FROM observations o WHERE o.location = d.location AND o.date = d.date) THEN 'replaced'
    ELSE 'inserted' END AS action
FROM daily d
"""


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table and return the rows recomputed because of new or late-arriving readings."""
    before, after = _refresh_before_and_after_ingest(
        Inputs(spark, data_dir), refresh_features
    )
    recomputed_df = after.read().filter(F.col("revision") > before.version)
    return recomputed_df.select(
        "location", "date", "temperature_c", *HISTORY_FEATURES, "target"
    )


FEATURE_TABLE_REFRESH_SQL = f"""
WITH {LOG_AFTER_INGEST_CTE}, {DAILY_CTE}, {FEATURES_CTE}
SELECT location, date, temperature_c, {", ".join(HISTORY_FEATURES)}, target FROM features
QUALIFY bool_or(is_new) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 FOLLOWING)
"""


def weekly_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly means refreshed with new and late-arriving readings, with the number of values added per week."""
    before, after = _refresh_before_and_after_ingest(
        Inputs(spark, data_dir), refresh_weekly
    )
    previous_counts_df = before.read_except(after.folders).select(
        "location", "week_end", F.col("n_values").alias("n_before")
    )
    rewritten_df = after.read_except(before.folders).join(
        previous_counts_df, ["location", "week_end"], "left"
    )
    weekly_df = rewritten_df.unionByName(
        _read_unchanged_partitions(before, after).withColumn(
            "n_before", F.col("n_values")
        )
    )
    n_new = F.col("n_values") - F.coalesce("n_before", F.lit(0))
    return weekly_df.select(
        "location", "week_end", "n_values", n_new.alias("n_new"), "mean_temp_c"
    )


WEEKLY_TREND_REFRESH_SQL = f"""
WITH {LOG_AFTER_INGEST_CTE}
SELECT location, {week_end_sql("date")} AS week_end, count(*) AS n_values, count(*) FILTER (is_new) AS n_new,
    avg(temperature_c) AS mean_temp_c
FROM log WHERE temperature_c IS NOT NULL GROUP BY ALL
"""


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly temperature counts and sums per location, refreshed with new and late-arriving readings."""
    _, totals = _refresh_before_and_after_ingest(
        Inputs(spark, data_dir), partial(refresh_totals, report=TREND)
    )
    return totals.read()


TEMPERATURE_ROLLUP_SQL = f"""
WITH {LOG_AFTER_INGEST_CTE}
SELECT location, grain, period, min(date) AS first_day, max(date) AS last_day,
    count(temperature_c) AS n_temperature_c, sum(temperature_c) AS sum_temperature_c
FROM (SELECT *, unnest(['weekly average', 'monthly average']) AS grain,
    unnest([{week_end_sql("date")}, date_trunc('month', date)::DATE]) AS period FROM log)
GROUP BY location, grain, period
"""
