"""Fixtures that provide the test corpus as Parquet tables and as Python collections."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return a mapping of document id to text, sorted by id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def benchmark_items(corpus_dir) -> list[tuple[int, str]]:
    """Return the id and text of each benchmark item."""
    return [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that simulates large data by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
