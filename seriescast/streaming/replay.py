"""Replay stored tables through a streaming job, to backfill its tables or to test it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.plans.store import Store
from seriescast.session import run_concurrently, repartition_if_small
from seriescast.sources import files
from seriescast.sources.landing import close_folder
from seriescast.streaming.feeds import FileFeed
from seriescast.streaming.landing import LandingZone, StartJob


class Replay:
    """Split a table's rows, unchanged, into similar-sized deliveries in ascending order of the numeric ``position``.

    Rows with the same position are delivered together, and rows with a null position come first. Each delivery can
    contain any number of files, written in parallel.
    """

    def __init__(self, df: DataFrame, position: Column, n_deliveries: int = 3):
        self._spark = df.sparkSession
        self._waiting = f"{files.create_scratch_folder(self._spark)}/waiting"
        self.feed = FileFeed(files.create_scratch_folder(self._spark))
        percentiles = [(i + 1) / n_deliveries for i in range(n_deliveries)]
        n_rows, upper_bounds = df.agg(
            F.count("*"), F.percentile_approx(position, percentiles)
        ).first()
        boundaries = sorted(set(upper_bounds or []))[:-1]
        above_boundary = [
            F.lit(True),
            *(position.isNotNull() & (position > bound) for bound in boundaries),
            F.lit(False),
        ]
        self.due = list(range(len(boundaries) + 1)) if n_rows else []

        # A single write partitioned by delivery would force each task to sort all of its input.
        def write_delivery(index: int) -> None:
            delivery_df = df.filter(above_boundary[index] & ~above_boundary[index + 1])
            repartition_if_small(delivery_df).write.parquet(
                f"{self._waiting}/delivery={index}"
            )

        if self.due:
            run_concurrently(
                self._spark, *(partial(write_delivery, index) for index in self.due)
            )

    def deliver(self) -> None:
        """Move the next pending delivery, if any, into the feed and mark its folder as closed."""
        if self.due:
            index = self.due.pop(0)
            folder = f"{self.feed.folder}/{index:04d}"
            files.move(self._spark, f"{self._waiting}/delivery={index}", folder)
            close_folder(self._spark, folder)


def run_replays(start_job: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Run ``start_job`` to completion on the replays' feeds after each delivery, or once if there are no deliveries.

    The job stops between deliveries, so every batch after the first resumes from the checkpoint.
    """
    for _ in range(max(1, *(len(replay.due) for replay in replays))):
        for replay in replays:
            replay.deliver()
        start_job(*(replay.feed for replay in replays)).awaitTermination()


def run_landing_replay(store: Store, start_job: StartJob, replay: Replay) -> None:
    """Consume a replay as a landing zone: trigger the job once per delivery, then retire that delivery."""
    landing_zone = LandingZone(store, "replay", replay.feed.folder)
    while replay.due:
        replay.deliver()
        landing_zone.trigger(start_job)
