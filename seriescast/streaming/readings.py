"""Streaming jobs that update tables from readings. Results do not depend on arrival order or batch boundaries.

Each job can consume a single feed, or a :class:`seriescast.streaming.landing.LandingZone` one folder at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.operators.daily import first_readings, reading_sort_key
from seriescast.operators.features import (
    LOOKBACK_ROWS,
    latest_feature_rows,
    with_features,
)
from seriescast.plans.refresh import merge_daily, merge_weekly
from seriescast.plans.store import Store
from seriescast.schemas import OBSERVATIONS
from seriescast.session import default_settings
from seriescast.sources.parquet import materialized_briefly
from seriescast.sources.table import Table
from seriescast.streaming.feeds import BatchId, FileFeed, apply_once, start

# State never expires, so use RocksDB to keep it off the JVM heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_LOG_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def start_readings_merge(
    store: Store,
    name: str,
    merge: Callable[..., Table],
    feed: FileFeed,
    every: str | None,
) -> StreamingQuery:
    """Merge each micro-batch of readings into the named table exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> list[str]:
        apply_once(store.table(name), batch_df, batch_id, merge)
        return [name]

    return start(
        store,
        name,
        feed.read(store.spark, OBSERVATIONS),
        process_batch,
        every,
        feed.checkpoint,
    )


def stream_first_reading_updates(readings: DataFrame) -> DataFrame:
    """Emit each reading that becomes the earliest for its location and date. Intended for update output mode.

    The state store holds the earliest reading seen per key. There is no watermark, since an earlier reading can arrive
    at any time. Update mode emits every key in a batch, even if its earliest reading is unchanged. Readings are
    therefore tagged with the batch timestamp, which is stable across replays, and filtered to the current batch.
    """
    value_columns = readings.drop("location", "date").columns
    candidate = F.struct(
        reading_sort_key().alias("precedence"),
        "batch_time",
        F.struct(*value_columns).alias("reading"),
    )
    timestamped_df = readings.withColumn("batch_time", F.current_timestamp())
    earliest_df = timestamped_df.groupBy("location", "date").agg(
        F.min(candidate).alias("first")
    )
    updates_df = earliest_df.filter(F.col("first.batch_time") == F.current_timestamp())
    return updates_df.select("location", "date", "first.reading.*").select(
        readings.columns
    )


def start_daily(
    store: Store, feed: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Upsert each day's earliest reading into the ``daily`` table, regardless of how late it arrives.

    Only rows from :func:`stream_first_reading_updates` are merged, so a batch without updates neither reads nor writes
    the table. The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first run.

    In a landing zone, each folder has its own state that is retired with it, so state does not grow with history.
    A reading superseded by one from another folder is then discarded by the merge, still without rewriting any data.
    """

    def process_batch(batch_df: DataFrame, _batch_id: BatchId) -> list[str]:
        with materialized_briefly(batch_df) as updates_df:
            if not updates_df.isEmpty():
                merge_daily(store.table("daily"), updates_df)
        return ["daily"]

    daily_updates = stream_first_reading_updates(feed.read(store.spark, OBSERVATIONS))
    # Changelog checkpoints are fast to write but must be replayed on restart. An availableNow job therefore saves
    # incremental snapshots instead, which the next run can load directly.
    with default_settings(
        store.spark, _STATE_ON_DISK | {_LOG_CHANGES: "true" if every else "false"}
    ):
        return start(
            store,
            "first_readings",
            daily_updates,
            process_batch,
            every,
            feed.checkpoint,
        )


def start_weekly(
    store: Store, feed: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``weekly_means`` table. Late readings always count toward the week of their date."""
    return start_readings_merge(store, "weekly_means", merge_weekly, feed, every)


def start_latest_features(
    store: Store, feed: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest feature row for each location in the ``latest_features`` table."""
    return start_readings_merge(store, "latest_features", _merge_latest, feed, every)


def _merge_latest(table: Table, readings: DataFrame, **marks: Any) -> Table:
    """Recompute each location's latest features from its stored recent days and the new readings.

    Each row stores the location's eight most recent daily rows. Days are never removed, so older ones are not needed.
    """
    daily = first_readings(
        table.read().select(F.inline("recent_days")).unionByName(readings)
    )
    window = Window.partitionBy("location")
    ranked_df = daily.withColumn(
        "age", F.row_number().over(window.orderBy(F.desc("date")))
    )
    features = with_features(ranked_df.filter(F.col("age") <= LOOKBACK_ROWS + 1))
    with_history = features.withColumn(
        "recent_days",
        F.sort_array(F.collect_list(F.struct(*daily.columns)).over(window)),
    )
    return table.replace(latest_feature_rows(with_history), **marks)
