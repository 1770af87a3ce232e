"""Tests that incrementally refreshed reports match a full recompute."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriescast.functions.dates import grain_for, grain_for_span
from seriescast.operators.errors import location_mae
from seriescast.schemas import LEDGER, OBSERVATIONS, RESPONSES
from tests.builders import (
    body,
)
from tests.support import values


def test_spark_and_python_grain_selection_match(spark):
    grains_df = spark.range(500).select("id", grain_for(F.col("id")).alias("grain"))
    assert values(grains_df) == [(span, grain_for_span(span)) for span in range(500)]
