"""Tests comparing prediction intervals with a brute-force sort of prior errors, with and without location skew."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.models import intervals
from seriescast.models.intervals import forecast_ranges
from seriescast.models.order_statistics import kth_smallest
from seriescast.plans.intervals import publish_ranges
from tests.builders import day, make_forecast, make_ledger_df
from tests.support import get_executed_plan, stop_at_commit, values

COMPARED_COLUMNS = "location", "predicted_on", "target_date", "n_errors", "half_width_c"


def brute_force_intervals(ledger: list[dict], percent: int) -> Counter:
    row_counts = Counter()
    for forecast in (row for row in ledger if row["predicted_temp_c"] is not None):
        prior_errors = sorted(
            row["abs_error_c"]
            for row in ledger
            if row["location"] == forecast["location"]
            and row["abs_error_c"] is not None
            if row["target_date"] <= forecast["predicted_on"]
            and row["target_date"] < forecast["target_date"]
        )
        rank = math.ceil(Fraction(percent, 100) * (len(prior_errors) + 1))
        row_counts[
            *map(forecast.get, COMPARED_COLUMNS[:3]),
            len(prior_errors),
            prior_errors[rank - 1] if rank <= len(prior_errors) else None,
        ] += 1
    return row_counts


def test_kth_smallest_matches_sorted_slice_for_every_rank():
    rng = np.random.default_rng(0)
    numbers = rng.integers(-9, 8, 40) / 2
    counts = rng.integers(1, 4, 40)
    for start, end in np.sort(rng.integers(0, 41, (50, 2))):
        expected = np.sort(np.repeat(numbers[start:end], counts[start:end]))
        ranges = np.repeat([[start], [end]], len(expected), axis=1)
        assert (
            kth_smallest(numbers, counts, ranges, np.arange(len(expected)) + 1).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize(("percent", "task_rows"), [(90, 10_000), (90, 40), (50, 40)])
def test_intervals_are_unaffected_by_skew_and_batch_boundaries(
    spark, percent, task_rows
):
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    ledger = [
        make_forecast("never scored", target_day, 1.0) for target_day in range(50)
    ]
    for _ in range(400):
        location, target_day = rng.choice(["hot"] * 12 + ["a", "b", ""]), rng.randrange(
            40
        )
        error = rng.choice([None, 0.5, round(rng.uniform(0, 3), 1)])
        ledger.append(
            make_forecast(
                location,
                target_day,
                rng.choice([None, 1.0, 1.0]),
                2.0,
                error,
                target_day - rng.randrange(-1, 4),
            )
        )
    ledger += ledger[-30:]
    intervals_df = forecast_ranges(make_ledger_df(session, ledger), percent, task_rows)
    assert Counter(values(intervals_df, *COMPARED_COLUMNS)) == brute_force_intervals(
        ledger, percent
    )


def test_skewed_location_is_split_across_tasks(spark, monkeypatch):
    max_group_sizes = []
    original_fn = intervals._answered

    def record_max_group_size(df, group_key):
        max_group_sizes.append(
            df.groupBy(group_key).count().agg(F.max("count")).first()[0]
        )
        return original_fn(df, group_key)

    monkeypatch.setattr(intervals, "_answered", record_max_group_size)
    predicted_on = F.date_add(F.lit(day(0)), (F.col("id") % 50).cast("int"))
    ledger_df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") % 499)
        .cast("string")
        .alias("location"),
        predicted_on.alias("predicted_on"),
        F.date_add(predicted_on, 1).alias("target_date"),
        *(
            F.rand(1).alias(name)
            for name in ("predicted_temp_c", "actual_temp_c", "abs_error_c")
        ),
    )
    forecast_ranges(ledger_df, task_rows=1000)
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < 1500


def test_non_skewed_locations_are_shuffled_once(small):
    assert get_executed_plan(forecast_ranges(small.ledger())).count("Exchange") == 1


def test_publish_recovers_from_failure_and_coverage_is_near_90_percent(store, medium):
    store.table("ledger").adopt(medium.path("forecast_ledger"))
    with stop_at_commit("overall_coverage"):
        publish_ranges(store)
    assert publish_ranges(store).version == 1
    overall = store.table("overall_coverage").read().first()
    by_location_df = store.table("location_coverage").read()
    assert 0.88 < overall.share_held < 0.93
    n_intervals, n_covered = by_location_df.selectExpr(
        "sum(n_ranges)", "sum(n_ranges * share_held)"
    ).first()
    assert (n_intervals, n_covered / n_intervals) == (
        overall.n_ranges,
        pytest.approx(overall.share_held),
    )
