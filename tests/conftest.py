"""Shared fixtures: the Spark session, input datasets and a temporary store."""

from __future__ import annotations

import os

import pytest

from seriescast.plans.store import Store
from seriescast.session import build_session
from seriescast.sources.inputs import Inputs

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small(spark) -> Inputs:
    """Return a dataset with about 20 locations."""
    return Inputs(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def medium(spark) -> Inputs:
    """Return a dataset with about 200 locations, enough to measure accuracy."""
    return Inputs(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
