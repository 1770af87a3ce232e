"""Incremental refresh of the tables derived from the log.

Each table commits the last processed log version atomically with its rows, so no reading is counted twice, and
rewrites only the month partitions affected by new readings. A full build runs on the first refresh and after the log
has been overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.operators.conditions import training_examples
from seriescast.operators.daily import daily_series, first_readings, readings_to_upsert
from seriescast.operators.features import compute_affected_features, with_features
from seriescast.operators.trends import weekly_terms, weekly_totals
from seriescast.plans.ingest import get_max_ingest_seq
from seriescast.plans.store import Store
from seriescast.schemas import OBSERVATIONS
from seriescast.session import get_bucket_count
from seriescast.sources.parquet import materialized_briefly, measured_briefly
from seriescast.sources.table import Table


class UnprocessedReadings(NamedTuple):
    """Log readings that a derived table has not processed yet, and their maximum ``ingest_seq``."""

    readings: DataFrame
    through_seq: int


def get_unprocessed_readings(store: Store, table: Table) -> UnprocessedReadings | None:
    """Return the log readings after the table's ``through_seq`` high-water mark, or None if there are none."""
    log = store.table("log")
    processed_seq = table.marks.get("through_seq")
    max_seq = get_max_ingest_seq(log)
    if max_seq == processed_seq:
        return None
    return UnprocessedReadings(
        (
            log.read()
            if processed_seq is None
            else log.read().filter(F.col("ingest_seq") > processed_seq)
        ),
        max_seq,
    )


def refresh_daily(store: Store) -> Table:
    """Refresh the daily table. A late-arriving reading replaces a day's row if it was taken earlier.

    The table is rebucketed once it needs at least twice as many buckets, so each bucket stays sized for one task.
    """
    daily = refresh_incrementally(store.table("daily"), store.table("log"), merge_daily)
    daily_df = daily.read()
    return (
        daily.replace(daily_df)
        if daily.folders and get_bucket_count(daily_df) >= 2 * daily.n_buckets
        else daily
    )


def refresh_weekly(store: Store) -> Table:
    """Refresh the weekly mean temperatures."""
    return refresh_incrementally(
        store.table("weekly_means"), store.table("log"), merge_weekly
    )


def refresh_features(store: Store) -> Table:
    """Refresh the feature table. A row's ``revision`` is the table version that last computed it."""
    return refresh_incrementally(
        store.table("features"), store.table("log"), _merge_features
    )


def write_training_inputs(store: Store) -> Table:
    """Rebuild the table of complete training examples, since one new label changes a location's one-hot encoding."""
    features = with_features(daily_series(store.table("log").read()))
    return store.table("training_inputs").replace(training_examples(features))


def refresh_incrementally(
    table: Table, source: Table, merge: Callable[..., Table], rebuild: bool = False
) -> Table:
    """Call ``merge(table, rows, **marks)`` with the unprocessed, finalized rows of a source-of-truth table.

    On the first run, after the source is overwritten, or with ``rebuild``, all finalized rows are merged into an
    empty table.
    """
    processed_version = 0 if rebuild else table.marks.get("follows", 0)
    if processed_version == source.version:
        return table
    if processed_version and source.epoch <= processed_version < source.version:
        return merge(
            table, source.added_since(processed_version), follows=source.version
        )
    return merge(table.emptied(), source.added_since(0), follows=source.version)


def merge_daily(table: Table, readings: DataFrame, **marks: Any) -> Table:
    """Upsert readings, keeping the earliest per location and day. The merge is idempotent.

    New days are appended, and a month partition is rewritten only if one of its rows is replaced.
    """
    readings = readings.select(table.schema.names)
    if not table.folders:
        return _build_daily(table, readings, **marks)
    months_to_rewrite = F.collect_set(
        F.when(F.col("displaces"), table.layout.month())
    ).alias("months")
    upserts = readings_to_upsert(readings, table.read(table.months_of(readings)))
    with measured_briefly(upserts, F.count("*").alias("n"), months_to_rewrite) as (
        materialized_upserts,
        metrics,
    ):
        if not metrics["n"]:
            return table.commit(table.folders, **marks) if marks else table
        candidates = table.read(metrics["months"]).unionByName(
            materialized_upserts.drop("displaces")
        )
        merged = first_readings(
            table.buckets.deal(candidates) if table.buckets else candidates
        )
        return table.replace_months(metrics["months"], merged, **marks)


def _build_daily(table: Table, readings: DataFrame, **marks: Any) -> Table:
    """Build the daily table from scratch, using a single shuffle for both deduplication and bucketing."""
    empty_table = table.emptied_for(readings)
    daily = (
        daily_series(readings, empty_table.n_buckets)
        if empty_table.buckets
        else first_readings(readings)
    )
    return empty_table.commit(empty_table.stage(daily), **marks)


def merge_weekly(table: Table, readings: DataFrame, **marks: Any) -> Table:
    """Add readings to the stored weekly totals. Not idempotent: the caller must pass each reading only once."""
    return upsert(table, weekly_terms(readings), weekly_totals, **marks)


def upsert(
    table: Table,
    incoming: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    months: Collection[str] | None = None,
    **marks: Any,
) -> Table:
    """Combine ``incoming`` with the existing rows in ``months``, which defaults to the months of the incoming rows."""
    if not table.folders:
        return table.replace(combine(incoming), **marks)
    months = table.months_of(incoming) if months is None else months
    merged = combine(table.read(months).select(incoming.columns).unionByName(incoming))
    return table.replace_months(months, merged, **marks)


def _merge_features(table: Table, readings: DataFrame, **marks: Any) -> Table:
    """Upsert the affected feature rows. Stored rows include their daily reading, so history needs no log rescan."""
    candidates = first_readings(readings.select(OBSERVATIONS.names))
    revision = F.lit(table.version + 1)
    if not table.folders:
        return table.replace(
            with_features(candidates).withColumn("revision", revision), **marks
        )
    recomputed = (
        compute_affected_features(table.read(), candidates)
        .withColumn("revision", revision)
        .to(table.schema)
    )
    with materialized_briefly(recomputed) as affected:
        months = table.months_of(affected)
        unaffected = table.read(months).join(
            affected, ["location", "date"], "left_anti"
        )
        return table.replace_months(months, unaffected.unionByName(affected), **marks)
