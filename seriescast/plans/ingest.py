"""Ingest landed responses into the log exactly once.

Both the log and the quarantine table store ``response_id`` and skip IDs they already contain. Ingestion is therefore
idempotent: any batch can be replayed, in full or in part, after an interruption at any point.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import utc_date
from seriescast.operators.fetch_runs import summarize_run_stops, with_first_failure
from seriescast.operators.joins import lookup_join
from seriescast.operators.responses import (
    check_responses,
    is_rejected,
    readings,
    build_request_queries,
)
from seriescast.plans.store import Store
from seriescast.schemas import RESPONSES
from seriescast.session import run_concurrently
from seriescast.sources.files import list_names
from seriescast.sources.landing import is_closed
from seriescast.sources.parquet import (
    materialize,
    materialized_briefly,
    empty_dataframe,
    read_parquet,
)
from seriescast.sources.service import HttpGetter, fetch, http_get
from seriescast.sources.table import Table


def write_requests(store: Store, locations: DataFrame) -> Table:
    """Overwrite the ``requests`` table with one request per configured location."""
    return store.table("requests").replace(build_request_queries(locations))


def land_responses(
    locations: DataFrame,
    endpoint: str,
    landing_path: str,
    http_getter: HttpGetter = http_get,
) -> None:
    """Fetch each location once and append all responses, including failures, to a landing folder with new IDs.

    IDs start at the current epoch time in microseconds. Each request takes longer than a microsecond, so later
    fetches never reuse an ID, even in a different landing folder.
    """
    spark = locations.sparkSession
    if is_closed(spark, landing_path):
        raise ValueError(
            f"{landing_path} is closed, and its readers may never look at it again; take a new folder"
        )
    landed = (
        read_parquet(spark, RESPONSES, landing_path)
        if list_names(spark, landing_path)
        else empty_dataframe(spark, RESPONSES)
    )
    first_id = max(time.time_ns() // 1000, (_get_id_range(landed)[1] or 0) + 1)
    fetch(
        build_request_queries(locations), endpoint, first_id, http_getter
    ).write.parquet(landing_path, mode="append")


def ingest(
    store: Store, responses: DataFrame, locations: DataFrame, weather_codes: DataFrame
) -> Table:
    """Append valid responses to the log, creating it if needed, and quarantine the rest.

    Responses processed by an earlier run are not parsed again, so a landing folder can be reused indefinitely.
    """
    with materialized_briefly(
        _validate_responses(
            _get_unprocessed_responses(store, responses, locations), locations
        )
    ) as validated:
        return _write_ingest_results(
            store, validated, readings(validated, weather_codes)
        )


def ingest_strictly(
    store: Store, responses: DataFrame, locations: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Like :func:`ingest`, but log each day's responses only up to its first failure. Return where each run stopped."""
    with materialized_briefly(_validate_responses(responses, locations)) as validated:
        runs = with_first_failure(validated)
        _write_ingest_results(
            store,
            runs,
            _exclude_existing(
                store.table("log"), readings(runs.filter("is_reached"), weather_codes)
            ),
        )
        return materialize(summarize_run_stops(runs))


def quarantine_responses(store: Store, validated: DataFrame) -> Table:
    """Append newly rejected responses to the quarantine table with their raw bodies and rejection reasons."""
    table = store.table("rejected_responses")
    new_rejects = _exclude_existing(table, validated.filter(is_rejected()))
    return (
        table if table.exists and new_rejects.isEmpty() else table.append(new_rejects)
    )


def get_max_ingest_seq(log: Table) -> int | None:
    """Return the log's maximum ``ingest_seq``, or None if empty. Appends record it, so only adopted data is scanned."""
    if "last_seq" in log.marks or not log.exists:
        return log.marks.get("last_seq")
    return log.read().agg(F.max("ingest_seq")).first()[0]


def _validate_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    return check_responses(responses, locations).drop("min_outlook", "max_outlook")


def _get_unprocessed_responses(
    store: Store, responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return responses not yet logged or rejected, plus those rejected for an unknown location that is now configured.

    Their ID range is computed from the ID columns alone, so Parquet statistics can skip all older response bodies.
    Duplicates share the original's date, so only the log partitions for the fetched months are scanned.
    """
    log = store.table("log")
    rejects_table = store.table("rejected_responses")
    has_only_adopted_data = log.version == 1 and "response_id" in log.absent_columns
    if has_only_adopted_data or not log.exists:
        return responses
    rejected = lookup_join(
        rejects_table.read(),
        locations.select("location", F.lit(True).alias("is_known")),
        "location",
    )
    non_retryable = rejected.filter("reason != 'unknown_location' OR is_known IS NULL")
    bounds = [
        agg_func(column)
        for column in ("response_id", utc_date("fetched_at"))
        for agg_func in (F.min, F.max)
    ]
    min_id, max_id, min_date, max_date = responses.agg(*bounds).first()
    processed_ids = (
        log.read_between(min_date, max_date)
        .select("response_id")
        .union(non_retryable.select("response_id"))
    )
    min_id, max_id = _get_id_range(
        _anti_join_on_id(responses, processed_ids, min_id, max_id)
    )
    return _anti_join_on_id(
        responses.filter(F.col("response_id").between(min_id, max_id)),
        processed_ids,
        min_id,
        max_id,
    )


def _write_ingest_results(
    store: Store, validated: DataFrame, new_readings: DataFrame
) -> Table:
    log, _ = run_concurrently(
        store.spark,
        lambda: _append_readings(store.table("log"), new_readings),
        lambda: quarantine_responses(store, validated),
    )
    return log


def _append_readings(log: Table, new_readings: DataFrame) -> Table:
    """Append readings with ``ingest_seq`` set to ``response_id``, offset if needed to follow the existing rows.

    This preserves arrival order without a global sort.
    """
    min_id, max_id = _get_id_range(new_readings)
    if min_id is None:
        return (
            log
            if log.exists
            else log.append(
                new_readings.withColumn("ingest_seq", F.col("response_id")),
                last_seq=None,
            )
        )
    last_seq = get_max_ingest_seq(log)
    offset = 0 if last_seq is None else max(0, last_seq + 1 - min_id)
    return log.append(
        new_readings.withColumn("ingest_seq", F.col("response_id") + offset),
        last_seq=max_id + offset,
    )


def _exclude_existing(table: Table, incoming: DataFrame) -> DataFrame:
    return (
        _anti_join_on_id(incoming, table.read(), *_get_id_range(incoming))
        if table.exists
        else incoming
    )


def _anti_join_on_id(
    incoming: DataFrame, existing: DataFrame, min_id: int | None, max_id: int | None
) -> DataFrame:
    """Anti-join on ``response_id``. IDs increase over time, so the range filter lets Parquet statistics skip old files."""
    recent = existing.filter(F.col("response_id").between(min_id, max_id))
    return incoming.join(recent.select("response_id"), "response_id", "left_anti")


def _get_id_range(df: DataFrame) -> tuple[int | None, int | None]:
    return tuple(df.agg(F.min("response_id"), F.max("response_id")).first())
