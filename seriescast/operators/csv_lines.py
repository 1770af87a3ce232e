"""Parse and validate input CSV files into typed records and rejected lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from seriescast.functions.csv_text import (
    parse_day,
    parse_number,
    has_balanced_quotes,
    split_fields,
    unquote,
)
from seriescast.operators.responses import is_rejected
from seriescast.schemas import DATE, DOUBLE, LEDGER, MEASURES, READING
from seriescast.session import get_task_count

_LINES_PER_BLOCK = 1024
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV format: its schema, the line terminator used for writing, and whether dates may include a time."""

    columns: StructType
    line_end: str
    allow_midnight: bool

    @property
    def header(self) -> str:
        """The header line for output files."""
        return ",".join(self.columns.names)


HISTORY_CSV = CsvFormat(READING, line_end="\r\n", allow_midnight=False)
LEDGER_CSV = CsvFormat(LEDGER, line_end="\n", allow_midnight=True)


def with_header(files: DataFrame, text_col: str, layout: CsvFormat) -> DataFrame:
    """Parse the header of ``text_col`` and add ``width`` (field count) and ``places`` (each layout column's index)."""
    positions = F.array(
        *(
            F.array_position("header", name).cast("int") - 1
            for name in layout.columns.names
        )
    )
    headers = files.withColumn("header", _header_names(text_col))
    return headers.withColumns({"width": F.size("header"), "places": positions}).drop(
        "header"
    )


def validate_files(files: DataFrame, layout: CsvFormat) -> DataFrame:
    """Apply :func:`validate_lines` to a DataFrame with one row per file.

    Lines are repartitioned in blocks before parsing, so a very large file is spread across many tasks.
    """
    lines = (
        with_header(files, "content", layout)
        .select("*", F.posexplode(F.split("content", r"\r?\n")).alias("index", "line"))
        .select(
            "file_id",
            "file_name",
            "width",
            "places",
            (F.col("index") + 1).cast("long").alias("line_no"),
            "line",
        )
    )
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    return validate_lines(
        lines.repartition(get_task_count(files), "file_id", block), layout
    )


def validate_lines(lines: DataFrame, layout: CsvFormat) -> DataFrame:
    """Return one row per non-empty data line, with its typed values and a rejection ``reason`` (null if accepted).

    Each numbered line carries its file's metadata from :func:`with_header`, so fields are matched by name: missing
    columns are null and extra ones are ignored. ``missing_columns`` lists the missing numeric columns. Only rejected
    lines keep their raw text.
    """
    records = lines.filter("line_no > 1 AND line != ''").withColumn(
        "fields", split_fields(F.col("line"))
    )
    raw_values = {
        name: unquote(F.get("fields", F.col("places")[i]))
        for i, name in enumerate(layout.columns.names)
    }
    values = {column.name: _parse_column(column, layout) for column in layout.columns}
    null_date_flags = F.array(
        *(
            F.col(column.name).isNull()
            for column in layout.columns
            if column.dataType == DATE
        )
    )
    reason = (
        F.when(~has_balanced_quotes(F.col("line")), "open_quote")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(F.col("location").isNull(), "no_location")
        .when(F.array_contains(null_date_flags, True), "bad_date")
    )
    # Exploding a one-element array blocks pushdown of later filters on the reason, which would parse each line twice.
    validated = (
        records.withColumns(raw_values)
        .withColumns(values)
        .withColumn("reason", F.explode(F.array(reason)))
    )
    rejected_text = F.when(is_rejected(), F.col("line")).alias("line")
    numeric_indices = {
        column.name: i
        for i, column in enumerate(layout.columns)
        if column.dataType == DOUBLE
    }
    missing = F.concat_ws(
        ",",
        *(F.when(F.col("places")[i] < 0, name) for name, i in numeric_indices.items()),
    )
    validation_cols = [missing.alias("missing_columns"), "reason"]
    return validated.select(
        "file_id",
        "file_name",
        "line_no",
        rejected_text,
        *layout.columns.names,
        *validation_cols,
    )


def _header_names(text_col: str) -> Column:
    """Parse the column names from the first line of ``text_col``."""
    first_line = F.substring_index(F.substring_index(text_col, "\r\n", 1), "\n", 1)
    return F.transform(
        split_fields(F.regexp_replace(first_line, f"^{_BYTE_ORDER_MARK}", "")), unquote
    )


def _parse_column(column: StructField, layout: CsvFormat) -> Column:
    text = F.col(column.name)
    if column.dataType == DATE:
        return parse_day(text, layout.allow_midnight)
    return parse_number(text) if column.dataType == DOUBLE else text


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the typed values of the accepted lines, each with its ``file_id`` and ``line_no``."""
    return validated.filter(~is_rejected()).drop("file_name", "line", "reason")


def history_file_status(files: DataFrame) -> DataFrame:
    """Report each CSV log's status, missing required columns, and accepted and rejected line counts."""
    required_cols = ["date", "location", *MEASURES]
    headers = files.select("file_id", _header_names("content").alias("header")).select(
        "file_id",
        F.array_except(F.lit(required_cols), "header").alias("missing"),
        (F.array_position("header", "conditions") > 0).alias("has_conditions"),
    )
    counts = (
        validate_files(files, HISTORY_CSV)
        .groupBy("file_id")
        .agg(
            F.count_if(~is_rejected()).alias("n_accepted"),
            F.count_if(is_rejected()).alias("n_rejected"),
        )
    )
    status = (
        F.when(F.col("n_accepted").isNull(), "empty")
        .when(
            F.arrays_overlap("missing", F.lit(["date", "location", "temperature_c"])),
            "unreadable",
        )
        .when(F.size("missing") > 0, "missing_columns")
        .otherwise("ok")
    )
    return headers.join(counts, "file_id", "left").select(
        "file_id",
        status.alias("status"),
        F.array_join("missing", ",").alias("missing_columns"),
        "has_conditions",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_accepted", "n_rejected")
        ),
    )
