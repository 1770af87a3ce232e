"""File stream sources and shared helpers for streaming jobs.

Readings can arrive arbitrarily late and forecasts never expire, so a watermark could never evict state. Jobs
therefore keep their state on disk, mostly in the store's tables, and reduce each micro-batch before merging it into
that state. A batch replayed after a restart is either a no-op or is detected by its :class:`BatchId`, which is
committed together with the batch's output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seriescast.plans.store import Store
from seriescast.plans.versions import expire_versions
from seriescast.session import limit_scan_partition_size
from seriescast.sources import files
from seriescast.sources.parquet import without_nan
from seriescast.sources.table import Table

# By default, Spark ignores files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT = "36500d"


@dataclass(frozen=True)
class FileFeed:
    """A streaming source that reads a Parquet folder recursively, with an optional limit on files per batch.

    Progress is tracked in ``checkpoint``, which defaults to a folder in the store named after the job.
    Changing the checkpoint causes the same files to be reprocessed.
    """

    folder: str
    files_per_batch: int | None = None
    checkpoint: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        limit_scan_partition_size(spark)
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=_NO_AGE_LIMIT
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return without_nan(reader.parquet(self.folder))


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch by ``number`` and ``checkpoint``, a store-relative path so the store can be moved."""

    store: Store
    checkpoint: str
    number: int

    def may_be_repeated(self) -> bool:
        """Return whether Spark has yet to commit this batch. Assumed true for checkpoints outside the store."""
        return not files.exists(
            self.store.spark,
            f"{self.store.root}/{self.checkpoint}/commits/{self.number}",
        )


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], Iterable[str]],
    interval: str | None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``, or processes all available files and stops if None.

    ``batch_handler`` receives each micro-batch and its ID, and returns the names of the tables in which the job
    replaces rows.
    """
    checkpoint = checkpoint or f"{store.root}/streams/{name}"

    def process_batch(batch_df: DataFrame, number: int) -> None:
        for table_name in batch_handler(
            batch_df, BatchId(store, checkpoint.removeprefix(f"{store.root}/"), number)
        ):
            if store.retention:
                expire_versions(store.table(table_name), store.retention)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def apply_once(
    table: Table, batch_df: DataFrame, batch_id: BatchId, merge: Callable[..., Table]
) -> Table:
    """Call ``merge(table, batch_df, **marks)`` unless this batch has already been applied to the table.

    Any number of feeds can write to a table, one at a time. Another feed's last batch number is retained only while
    Spark could still replay that batch, so the marks do not grow with the number of feeds.
    """
    applied = table.marks.get("batches", {})
    if applied.get(batch_id.checkpoint, -1) >= batch_id.number:
        return table
    replayable = {
        path: num
        for path, num in applied.items()
        if BatchId(batch_id.store, path, num).may_be_repeated()
    }
    return merge(
        table, batch_df, batches=replayable | {batch_id.checkpoint: batch_id.number}
    )
