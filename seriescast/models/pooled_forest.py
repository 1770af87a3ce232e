"""One random forest for all locations: a single distributed fit on the base features of all training rows."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.numbers import round_forecast
from seriescast.models import binned_forest
from seriescast.operators.features import BASE_FEATURES, with_features
from seriescast.session import get_task_count
from seriescast.sources.parquet import materialize

cloudpickle.register_pickle_by_value(binned_forest)

# Replaces infinite features, which MLlib rejects. Trees only compare values, so any value beyond the real range works.
_MAX_ABS_VALUE = 1e30
# MLlib caches over a kilobyte per row for a 300-tree forest. Larger training sets are fitted column by column.
_MAX_MLLIB_ROWS = 100_000


@dataclass(frozen=True)
class PooledSettings:
    """Pooled forest hyperparameters. Tree count and depth bound the size of the model sent to executors on any data."""

    trees: int = 300
    max_depth: int = 7
    seed: int = 42
    max_bins: int = 64
    feature_share: float = 0.5
    min_leaf_rows: int = 5

    def learner(self) -> RandomForestRegressor:
        """Build an MLlib estimator with these hyperparameters."""
        return RandomForestRegressor(
            numTrees=self.trees,
            seed=self.seed,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy=str(self.feature_share),
            minInstancesPerNode=self.min_leaf_rows,
        )


DEFAULT_POOLED_SETTINGS = PooledSettings()


def forecast_next_day(
    daily: DataFrame,
    run_date: date | None,
    settings: PooledSettings = DEFAULT_POOLED_SETTINGS,
) -> DataFrame:
    """Forecast the day after ``run_date`` for each location whose latest row is complete, however short its history."""
    should_predict = F.col("next_date").isNull() & F.col("is_complete")
    return _fit_and_predict(with_features(daily), should_predict, settings).select(
        "location",
        F.col("date").alias("input_date"),
        F.date_add(F.lit(run_date), 1).alias("target_date"),
        "temperature_c",
        "n_train",
        "predicted_temp_c",
    )


def holdout_predictions(
    daily: DataFrame,
    end_date: date | None,
    holdout_days: int = 28,
    settings: PooledSettings = DEFAULT_POOLED_SETTINGS,
) -> DataFrame:
    """Predict the examples in the holdout period ending on ``end_date``, using a forest fitted on all earlier ones."""
    is_holdout = F.col("is_training") & (
        F.datediff(F.lit(end_date), "date") < holdout_days
    )
    predictions = _fit_and_predict(with_features(daily), is_holdout, settings)
    return predictions.select(
        "location", "date", "temperature_c", "target", "n_train", "predicted_temp_c"
    )


def _fit_and_predict(
    features: DataFrame, should_predict: Column, settings: PooledSettings
) -> DataFrame:
    """Predict the rows matching ``should_predict`` from the remaining training rows; return no rows if none remain.

    MLlib samples by row position, so the rows are materialized first: a task retried after an executor is lost
    then draws the same sample. They are sorted by temperature so that adjacent rows take the same branches and
    the statistics being updated stay in the CPU cache.

    Both implementations use the same hyperparameters, but each does its own random sampling.

    No rows are dropped. An infinite target is clamped to the range of the finite targets, or to 0 if there are none.
    """
    selected = features.filter(should_predict | F.col("is_training"))
    selected = selected.select(
        "location", "date", *BASE_FEATURES, "target", should_predict.alias("is_asked")
    )
    repartitioned = selected.repartition(get_task_count(selected), "location", "date")
    inputs = F.array(
        *(_clamp(name, -_MAX_ABS_VALUE, _MAX_ABS_VALUE) for name in BASE_FEATURES)
    )
    rows = materialize(
        repartitioned.sortWithinPartitions("temperature_c", "date", "location")
    )
    training = rows.filter("NOT is_asked")
    to_predict = rows.filter("is_asked")

    finite_target = F.when(F.abs("target") < _MAX_ABS_VALUE, F.col("target"))
    target_stats = map(
        F.zeroifnull,
        (F.min(finite_target), F.round(F.avg(finite_target), 3), F.max(finite_target)),
    )
    n_train, min_target, mean_target, max_target = training.agg(
        F.count("*"), *target_stats
    ).first()
    to_predict = to_predict.withColumn("n_train", F.lit(n_train).cast("long"))
    if not n_train:
        return to_predict.withColumn(
            "predicted_temp_c", F.lit(None).cast("double")
        ).limit(0)

    # A tree with an empty bootstrap sample predicts 0, so center the targets on their mean.
    training = training.withColumn(
        "label", _clamp("target", min_target, max_target) - mean_target
    )
    if n_train <= _MAX_MLLIB_ROWS:
        vector = {"features": array_to_vector(inputs)}
        predictions = (
            settings.learner()
            .fit(training.withColumns(vector))
            .transform(to_predict.withColumns(vector))
        )
        return predictions.withColumn(
            "predicted_temp_c", round_forecast(mean_target + F.col("prediction"))
        )
    examples = training.withColumns(
        {"inputs": inputs, "key": F.xxhash64("location", "date")}
    )
    forest = binned_forest.fit(examples, n_train, **asdict(settings))
    predictions = to_predict.withColumn(
        "prediction", mean_target + forest.predict(inputs)
    )
    return predictions.withColumn(
        "predicted_temp_c", round_forecast(_clamp("prediction", min_target, max_target))
    )


def _clamp(name: str, lower: float, upper: float) -> Column:
    return F.least(F.greatest(name, F.lit(lower)), F.lit(upper))
