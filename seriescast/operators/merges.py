"""Deduplicate imported readings and forecasts and merge them into the central tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.operators.daily import first_row_per_key
from seriescast.operators.joins import union_by_name
from seriescast.schemas import LEDGER


def get_new_readings(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first imported line for each reading not already in the log, keyed by location, date and time.

    The log is filtered to the imported date range and deduplicated before the join. If the import is small enough
    to broadcast, Spark pushes the semi-join down to that scan and shuffles only the matching rows.
    """
    # Null join keys never match, so represent the time as a presence flag and a non-null string.
    time_keys = {
        "is_timed": F.col("time_utc").isNotNull(),
        "time_text": F.coalesce("time_utc", F.lit("")),
    }
    join_keys = ["location", "date", *time_keys]
    min_date, max_date = lines.agg(F.min("date"), F.max("date")).first()
    log_keys = (
        log.filter(F.col("date").between(min_date, max_date))
        .withColumns(time_keys)
        .select(join_keys)
        .distinct()
    )
    incoming = lines.withColumns(time_keys)
    existing_keys = log_keys.join(
        incoming.select(join_keys).distinct(), join_keys, "left_semi"
    )
    deduplicated = first_row_per_key(incoming, join_keys, "file_id", "line_no")
    return deduplicated.join(existing_keys, join_keys, "left_anti").select(
        lines.columns
    )


def merge_forecasts(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one forecast per location and target date, with its source ``file_id`` (null for existing ledger rows).

    Scored forecasts take precedence over pending ones, then ledger rows over imported rows, then earlier lines over
    later ones. An import is therefore idempotent and never overwrites a scored forecast.
    """
    precedence = [
        F.col("actual_temp_c").isNull(),
        F.asc_nulls_first("file_id"),
        "line_no",
        *map(
            F.asc_nulls_last,
            ["predicted_on", "predicted_temp_c", "actual_temp_c", "abs_error_c"],
        ),
    ]
    merged = first_row_per_key(
        union_by_name(ledger, lines), ["location", "target_date"], *precedence
    )
    return merged.select(*LEDGER.names, "file_id")


def reconcile(exported: DataFrame, reimported: DataFrame) -> DataFrame:
    """Count the exported, reimported, rejected and changed rows per location after a round trip."""
    columns = exported.columns
    combined = exported.withColumn("is_back", F.lit(False)).union(
        reimported.select(*columns, F.lit(True))
    )
    row_counts = combined.groupBy(*columns).agg(
        F.count_if(~F.col("is_back")).alias("out"), F.count_if("is_back").alias("back")
    )
    return row_counts.groupBy("location").agg(
        F.sum("out").alias("n_exported"),
        F.sum("back").alias("n_returned"),
        F.greatest(F.sum("out") - F.sum("back"), F.lit(0)).alias("n_rejected"),
        F.sum(F.col("back") - F.least("out", "back")).alias("n_changed"),
    )
