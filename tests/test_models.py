"""Model tests: check exact values against SQL, and predictions for bounds, invariance and holdout accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from seriescast.models import pooled_forest, seasonal
from seriescast.queries.features import (
    FORECAST_READINESS_SQL,
    LATEST_FEATURE_ROW_SQL,
    TRAINING_SET_SQL,
)
from seriescast.schemas import OBSERVATIONS
from tests.builders import day, make_log_df, make_series, make_temperatures
from tests.support import values

TOMORROW = "(SELECT max(date) + 1 FROM observations)"


def assert_within_targets(forecasts: pd.DataFrame) -> None:
    assert forecasts.predicted_temp_c.between(
        forecasts.target_min - 0.005, forecasts.target_max + 0.005
    ).all()
    assert forecasts.predicted_temp_c.equals(forecasts.predicted_temp_c.round(2))


def reference_tree_predict(x_train, y_train, x_test, rng) -> np.ndarray:
    """Recursively fit a reference regression tree and return its predictions for ``x_test``."""
    columns = rng.permutation(np.flatnonzero(np.ptp(x_train, axis=0) > 1e-6))
    if not (len(x_test) and len(columns) and np.ptp(y_train)):
        return np.full(len(x_test), y_train.mean())
    sorted_values = np.sort(x_train[:, columns], axis=0)
    n_left = np.arange(1, len(y_train))[:, None]
    left_sums = y_train[x_train[:, columns].argsort(axis=0)].cumsum(axis=0)[:-1]
    split_scores = (
        left_sums**2 / n_left
        + (y_train.sum() - left_sums) ** 2 / (len(y_train) - n_left)
    ).round(7)
    column_idx, split_idx = divmod(
        np.where(np.diff(sorted_values, axis=0) > 1e-9, split_scores, -1).T.argmax(),
        len(n_left),
    )
    threshold = sorted_values[split_idx : split_idx + 2, column_idx].mean()
    predictions = np.empty(len(x_test))
    for compare in (np.less_equal, np.greater):
        train_mask = compare(x_train[:, columns[column_idx]], threshold)
        test_mask = compare(x_test[:, columns[column_idx]], threshold)
        predictions[test_mask] = reference_tree_predict(
            x_train[train_mask], y_train[train_mask], x_test[test_mask], rng
        )
    return predictions


def test_pooled_forest_forecasts_new_location_only_when_training_data_exists(spark):
    short_series = make_series("young", make_temperatures(8))
    assert (
        pooled_forest.forecast_next_day(
            make_log_df(spark, short_series), day(8)
        ).collect()
        == []
    )
    forecasts_df = pooled_forest.forecast_next_day(
        make_log_df(spark, short_series + make_series("old", [4.5] * 9)), day(8)
    )
    assert values(forecasts_df, "location", "n_train", "predicted_temp_c") == [
        ("old", 1, 4.5),
        ("young", 1, 4.5),
    ]


def test_pooled_forest_trains_on_rows_with_infinite_values(spark):
    readings = make_series("A", [*make_temperatures(19), float("inf")]) + make_series(
        "B", make_temperatures(9)
    )
    readings[10]["humidity_pct"] = -float("inf")
    forecasts = values(
        pooled_forest.forecast_next_day(make_log_df(spark, readings), day(19)),
        "n_train",
        "predicted_temp_c",
    )
    assert [n_train for n_train, _ in forecasts] == [13, 13]
    assert all(
        min(make_temperatures(19)) <= predicted <= max(make_temperatures(19))
        for _, predicted in forecasts
    )


def test_yearly_curve_fit_recovers_coefficients_and_requires_90_days(spark):
    angles = 2 * np.pi * np.arange(1, 91) / 365.25
    curve = (12 + 3 * np.sin(angles) - 8 * np.cos(angles)).tolist()
    [fit] = seasonal.fit_yearly_curves(
        make_log_df(
            spark, make_series("A", curve) + make_series("B", [*curve[:89], None])
        )
    ).collect()
    assert fit == pytest.approx(("A", 90, 12, 3, -8, 0), abs=1e-6)
