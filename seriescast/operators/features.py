"""Feature engineering on daily rows, and checks that a location has enough data to forecast.

Offsets are in rows, not days, so lags and targets skip over missing days.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from seriescast.functions.dates import seasonal_terms
from seriescast.operators.daily import first_readings
from seriescast.operators.joins import union_by_name
from seriescast.schemas import MEASURES, READING

# Lag offsets in rows, and the maximum number of preceding rows that a feature can depend on.
LAGS = (1, 2, 3, 5, 7)
LOOKBACK_ROWS = 7
ALL_LAGS = tuple(f"lag_{offset}" for offset in range(1, LOOKBACK_ROWS + 1))

# The model's 17 base features, in order.
HISTORY_FEATURES = (
    *(f"lag_{offset}" for offset in LAGS),
    "rolling_mean_3",
    "rolling_mean_7",
    "rolling_std_7",
)
BASE_FEATURES = ("doy_sin", "doy_cos", *MEASURES, *HISTORY_FEATURES)

# Minimum daily rows and training rows required to forecast a location.
MIN_DAYS, MIN_TRAINING_ROWS = 10, 5
STATUS_READY = "ok"


def series_window() -> WindowSpec:
    """Return a window partitioned by location and ordered by date."""
    return Window.partitionBy("location").orderBy("date")


def with_features(daily: DataFrame) -> DataFrame:
    """Add the base features, the intermediate lags, ``target`` (the next row's temperature) and three metadata columns.

    ``is_complete`` means no base feature is null, ``is_training`` means the target is also known, and
    ``next_date`` is null on a location's latest row. Rolling statistics exclude the current row and are null
    unless every row in their window has a temperature. Columns missing from ``daily`` are treated as null.
    """
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in READING
        if field.name not in daily.columns
    }
    by_date = series_window()
    lag_cols = {
        name: F.lag("temperature_c", offset).over(by_date)
        for offset, name in enumerate(ALL_LAGS, 1)
    }
    lead_cols = {
        "target": F.lead("temperature_c").over(by_date),
        "next_date": F.lead("date").over(by_date),
    }
    lags = [F.col(name) for name in lag_cols]
    squared_deviations = [(value - F.col("rolling_mean_7")) ** 2 for value in lags]
    return (
        daily.withColumns(null_cols)
        .withColumns(lag_cols | lead_cols)
        .withColumns(
            seasonal_terms("date")
            | {"rolling_mean_3": _mean(lags[:3]), "rolling_mean_7": _mean(lags)}
        )
        .withColumn(
            "rolling_std_7", F.sqrt(reduce(add, squared_deviations) / (len(lags) - 1))
        )
        .withColumn(
            "is_complete",
            reduce(and_, (F.col(name).isNotNull() for name in BASE_FEATURES)),
        )
        .withColumn("is_training", F.col("is_complete") & F.col("target").isNotNull())
    )


def _mean(values: list[Column]) -> Column:
    """Compute the mean relative to the first value, so identical values give an exact mean and zero deviation."""
    return values[0] + reduce(add, (value - values[0] for value in values[1:])) / len(
        values
    )


def latest_feature_rows(features: DataFrame) -> DataFrame:
    """Return each location's latest feature row, complete or not."""
    return features.filter(F.col("next_date").isNull())


def with_missing_columns(daily: DataFrame, missing_cols: Collection[str]) -> DataFrame:
    """Add ``missing_columns``: the comma-separated measures that are null in a row and absent from its log's schema."""
    names = [
        F.when(F.col(name).isNull(), name) for name in MEASURES if name in missing_cols
    ]
    return daily.withColumn("missing_columns", F.concat_ws(",", *names))


def with_readiness(
    daily: DataFrame,
    min_days: int = MIN_DAYS,
    min_training_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Add the features, plus point-in-time ``n_days``, ``n_train`` and ``status`` as of each row's date.

    The status is the first failed readiness check, or 'ok'. A row's own target was not yet known on its date, so
    only preceding rows count as training rows. A single pass therefore covers any number of past run dates.

    ``missing_columns`` lists the measures missing at the start of the location's history. It comes from the input
    column of that name, or else from the schema of ``daily``. It is the reported status until newer, complete readings
    provide enough training rows.
    """
    features = with_features(daily)
    if "missing_columns" not in daily.columns:
        features = with_missing_columns(
            features, set(MEASURES).difference(daily.columns)
        )
    history_cols = {
        "n_days": F.row_number().over(series_window()).cast("long"),
        "n_train": F.count_if("is_training").over(
            series_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        "missing_columns": F.first("missing_columns").over(series_window()),
    }
    lacks_training_rows = F.col("n_train") < min_training_rows
    status = (
        F.when(F.col("n_days") < min_days, "short_history")
        .when(lacks_training_rows & (F.col("missing_columns") != ""), "missing_columns")
        .when(lacks_training_rows, "few_training_rows")
        .when(~F.col("is_complete"), "incomplete_latest")
        .otherwise(STATUS_READY)
    )
    return features.withColumns(history_cols).withColumn("status", status)


def current_readiness(daily: DataFrame) -> DataFrame:
    """Report whether each location can be forecast now, and if not, why."""
    latest = latest_feature_rows(with_readiness(daily))
    return latest.select(
        "location", "n_days", "n_train", F.col("date").alias("last_date"), "status"
    )


def compute_affected_features(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Recompute the feature rows affected by upserting ``candidates``, at most one per day, into ``stored``.

    These are each upserted row, the seven rows after it and the one before it. The last stored row before a
    location's first candidate has all the required history in its lags, however long the gaps. Older rows are
    therefore not shuffled, and are not read either where Parquet statistics allow skipping them.
    """
    start_dates = candidates.groupBy("location").agg(F.min("date").alias("start"))
    min_date = F.lit(candidates.agg(F.min("date")).first()[0])
    is_latest = F.col("next_date").isNull()
    next_date = F.col("next_date")
    tail_rows = stored.filter(is_latest | (next_date >= min_date)).join(
        start_dates, "location"
    )
    tail_rows = tail_rows.filter(is_latest | (next_date >= F.col("start")))

    # Explode the lags of the last row before the start date into synthetic preceding rows for the window functions.
    lags = F.when(F.col("date") < F.col("start"), F.array(*ALL_LAGS)).otherwise(
        F.array()
    )
    history = tail_rows.select(
        "*",
        F.posexplode(F.array_prepend(lags, F.col("temperature_c"))).alias(
            "back", "value"
        ),
    )
    history = history.withColumns(
        {"date": F.date_sub("date", F.col("back")), "temperature_c": F.col("value")}
    )
    combined = union_by_name(
        history.select(candidates.columns), candidates.withColumn("is_new", F.lit(True))
    )
    is_affected = F.bool_or("is_new").over(
        series_window().rowsBetween(-LOOKBACK_ROWS, 1)
    )
    features = with_features(first_readings(combined.repartition("location")))
    return (
        features.withColumn("is_affected", is_affected)
        .filter("is_affected")
        .drop("is_new", "is_affected")
    )
