"""Tests for splitting a table into batches for stream replay."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seriescast.streaming.replay import Replay


@pytest.mark.parametrize(
    "deliveries",
    [
        [[1, 2], [3, 4], [5, 6]],
        [[1, 1, 1, 1, 1], [2]],
        [[None, 1], [2], [3]],
        [[None]],
        [],
    ],
)
def test_replay_delivers_each_row_once_and_avoids_partitioned_write_sort(
    spark, deliveries
):
    df = spark.createDataFrame(
        [(position,) for batch in reversed(deliveries) for position in batch],
        "position long",
    )
    with mock.patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        replay = Replay(df, F.col("position"))
    for batch_id, expected in enumerate(deliveries):
        replay.deliver()
        batch_df = spark.read.parquet(f"{replay.feed.folder}/{batch_id:04d}").sort(
            "position"
        )
        assert [row.position for row in batch_df.collect()] == expected
    assert not replay.due
