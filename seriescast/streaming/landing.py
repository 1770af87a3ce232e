"""Long-running ingestion from a landing zone, without listing or tracking every file ever received.

Spark's file source lists its entire folder on every trigger and records every file it has seen in its checkpoint. To
bound both, each subfolder (e.g. one per day) is a separate feed with its own checkpoint. Once the producer has closed
it (see :mod:`seriescast.sources.landing`) and all its files are processed, the folder is *retired*: the store records
its name, and neither the folder nor its checkpoint is read again. Source files are never moved or deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql.streaming import StreamingQuery

from seriescast.plans.store import Store
from seriescast.sources import files
from seriescast.sources.landing import is_closed
from seriescast.streaming.feeds import FileFeed

# Starts a query that uses the feed's checkpoint and terminates after processing the available files.
StartJob = Callable[[FileFeed], StreamingQuery]


@dataclass(frozen=True)
class LandingZone:
    """Tracks ingestion of the subfolders of ``root`` for the job named ``reader``."""

    store: Store
    reader: str
    root: str
    files_per_batch: int | None = None

    def trigger(self, start_job: StartJob, recheck: bool = False) -> None:
        """Ingest new files from each active folder in name order, and retire the closed folders.

        ``recheck`` also scans retired folders for files added after they were closed. It raises ``LookupError`` if a
        retired folder's checkpoint is missing, since new files could not be distinguished from processed ones.
        """
        spark = self.store.spark
        retired = set(self.retired())
        for name in files.list_names(spark, self.root):
            if name.startswith(("_", ".")) or (name in retired and not recheck):
                continue
            feed = FileFeed(
                f"{self.root}/{name}", self.files_per_batch, self._checkpoint(name)
            )
            if name in retired and not files.exists(spark, feed.checkpoint):
                raise LookupError(
                    f"{feed.folder} cannot be rechecked without its checkpoint {feed.checkpoint}"
                )
            # Check before the job lists the folder, to avoid missing files added between listing and closing.
            was_closed = is_closed(spark, feed.folder)
            start_job(feed).awaitTermination()
            if was_closed and name not in retired:
                files.write_bytes(spark, f"{self._state()}/retired/{name}", b"")

    def follow(
        self,
        start_job: StartJob,
        poll_interval_seconds: float,
        stop_event: Event | None = None,
    ) -> None:
        """Call :meth:`trigger` in a polling loop until ``stop_event`` is set."""
        stop_event = stop_event or Event()
        while not stop_event.is_set():
            self.trigger(start_job)
            stop_event.wait(poll_interval_seconds)

    def retired(self) -> list[str]:
        """Return the names of the folders this reader has retired. They can be archived."""
        return files.list_names(self.store.spark, f"{self._state()}/retired")

    def retired_checkpoints(self) -> list[str]:
        """Return retired folders' checkpoint paths. Only rechecks use them, so they can be archived as well."""
        return [
            path
            for path in map(self._checkpoint, self.retired())
            if files.exists(self.store.spark, path)
        ]

    def _checkpoint(self, name: str) -> str:
        return f"{self._state()}/folders/{name}"

    def _state(self) -> str:
        root_hash = hashlib.sha256(
            files.qualify_path(self.store.spark, self.root).encode()
        ).hexdigest()[:16]
        return f"{self.store.root}/streams/{self.reader}-{root_hash}"
