"""Feature queries for model training and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators.conditions import indicators, vocabulary, with_labels
from seriescast.operators.daily import daily_series
from seriescast.operators.features import (
    BASE_FEATURES,
    latest_feature_rows,
    current_readiness,
    with_features,
)
from seriescast.plans.refresh import write_training_inputs
from seriescast.plans.store import Store
from seriescast.queries.log import daily_first_reading
from seriescast.queries.shared_sql import DAILY_CTE, FEATURE_LIST, FEATURES_CTE, LOG_CTE
from seriescast.sources.inputs import Inputs

LATEST_ROW_COLUMNS = ["location", "date", *BASE_FEATURES, "conditions", "is_complete"]

_VOCABULARIES = """vocabularies AS (
    SELECT location, list_sort(list_distinct(list(conditions))) AS labels FROM daily GROUP BY location
)"""


def _load_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(Inputs(spark, data_dir).observations())


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal, lag and rolling features per location and day, with the next row's temperature as the target."""
    return with_features(_load_daily_series(spark, data_dir)).select(
        "location", "date", *BASE_FEATURES, "target"
    )


FEATURE_TABLE_SQL = f"WITH {LOG_CTE}, {DAILY_CTE}, {FEATURES_CTE} SELECT location, date, {FEATURE_LIST}, target FROM features"


def condition_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's distinct weather labels and their one-hot feature names."""
    return vocabulary(daily_first_reading(spark, data_dir))


CONDITION_VOCABULARY_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {_VOCABULARIES}
SELECT location, conditions, list_position(labels, conditions) - 1 AS label_index,
    'cond_' || conditions AS feature_name, count(*) AS n_days
FROM daily JOIN vocabularies USING (location) WHERE conditions IS NOT NULL GROUP BY ALL
"""


def condition_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each day's weather label using its location's vocabulary."""
    labelled = with_labels(_load_daily_series(spark, data_dir))
    return labelled.select(
        "location", "date", "conditions", indicators().alias("cond_onehot")
    )


CONDITION_ONE_HOT_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {_VOCABULARIES}
SELECT location, date, conditions, [(name IS NOT DISTINCT FROM conditions)::DOUBLE FOR name IN labels] AS cond_onehot
FROM daily JOIN vocabularies USING (location)
"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model inputs of all complete examples, and return the examples with their targets."""
    examples = write_training_inputs(
        Store.scratch(spark, log=Inputs(spark, data_dir).path("observations"))
    )
    return examples.read().drop("cond_onehot")


TRAINING_SET_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {FEATURES_CTE}, {_VOCABULARIES}
SELECT location, date, {FEATURE_LIST},
    if(conditions IS NULL, NULL, list_position(labels, conditions) - 1) AS label_index,
    17 + len(labels)::INT AS n_features, target
FROM features JOIN vocabularies USING (location) WHERE is_complete AND target IS NOT NULL
"""


def latest_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest feature row, the input for its next-day forecast."""
    return latest_feature_rows(
        with_features(_load_daily_series(spark, data_dir))
    ).select(LATEST_ROW_COLUMNS)


LATEST_FEATURE_ROW_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {FEATURES_CTE}
SELECT location, date, {FEATURE_LIST}, conditions, is_complete
FROM features QUALIFY date = max(date) OVER (PARTITION BY location)
"""


def forecast_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each location is ready for forecasting, with the reason if it is not."""
    return current_readiness(
        daily_series(Inputs(spark, data_dir).observations_as_stored())
    )


FORECAST_READINESS_SQL = f"""
WITH {LOG_CTE}, {DAILY_CTE}, {FEATURES_CTE}
SELECT location, count(*) AS n_days, count(target) FILTER (is_complete) AS n_train, max(date) AS last_date,
    CASE WHEN n_days < 10 THEN 'short_history' WHEN n_train < 5 THEN 'few_training_rows'
        WHEN NOT arg_max(is_complete, date) THEN 'incomplete_latest' ELSE 'ok' END AS status
FROM features GROUP BY location
"""
