"""Completion markers that producers write to landing folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

from seriescast.sources import files

# Empty file that marks a folder as closed. Spark's _SUCCESS marker is unsuitable because every append writes one.
CLOSED_MARKER = "_CLOSED"


def close_folder(spark: SparkSession, folder: str) -> None:
    """Mark a folder as closed, signaling that no more files will be added."""
    if not is_closed(spark, folder):
        files.write_bytes(spark, f"{folder}/{CLOSED_MARKER}", b"")


def is_closed(spark: SparkSession, folder: str) -> bool:
    """Return whether the producer has marked the folder as closed."""
    return files.exists(spark, f"{folder}/{CLOSED_MARKER}")
