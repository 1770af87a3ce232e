"""Tests that query results are unchanged when executor loss removes shuffle outputs mid-job."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from seriescast.queries.catalog import get_all_queries
from tests.support import assert_same_rows


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle outputs whenever a new stage starts."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    seen_stage_ids = set()

    def drop_outputs_on_new_stage() -> None:
        while not stop_event.wait(0.005):
            if (
                new_stage_ids := set(
                    spark.sparkContext.statusTracker().getActiveStageIds()
                )
                - seen_stage_ids
            ):
                seen_stage_ids.update(new_stage_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    watcher = threading.Thread(target=drop_outputs_on_new_stage)
    watcher.start()
    try:
        yield
    finally:
        stop_event.set()
        watcher.join()
    assert seen_stage_ids


@pytest.mark.parametrize("name", ["history_merge_imports", "ledger_csv_round_trip"])
def test_result_is_unchanged_after_shuffle_output_loss(spark, small, name):
    multi_wave_session = spark.newSession()
    multi_wave_session.conf.set("spark.sql.shuffle.partitions", "10")
    multi_wave_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    expected = get_all_queries()[name](spark, small.folder).toArrow()
    with losing_shuffle_outputs(spark):
        actual = get_all_queries()[name](multi_wave_session, small.folder).toArrow()
    assert_same_rows(actual, expected)
