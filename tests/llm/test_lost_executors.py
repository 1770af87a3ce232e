"""Tests that operators that number, position or write rows return the same result after shuffle output loss."""

from __future__ import annotations

import pytest

from seriescast.llm import queries
from tests.support import assert_same_rows
from tests.test_lost_executors import losing_shuffle_outputs


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.packed_pieces,
        queries.curriculum_mix,
        queries.near_duplicate_groups,
        queries.best_matching_documents,
        queries.importance_draw,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small, query):
    multi_wave_session = spark.newSession()
    multi_wave_session.conf.set("spark.sql.shuffle.partitions", "6")
    multi_wave_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    expected = query(spark, small.folder).toArrow()
    with losing_shuffle_outputs(spark):
        actual = query(multi_wave_session, small.folder).toArrow()
    assert_same_rows(actual, expected)
