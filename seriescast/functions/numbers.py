"""Missing-value handling, the ledger's two rounding rules, and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that averages and counts skip it as a missing value."""
    return F.nanvl(value, F.lit(None).cast("double"))


def format_two_decimals(value: Column) -> Column:
    """Format the exact binary value rounded to two decimal places, without thousands separators."""
    return F.call_function("format_number", value, F.lit("0.00"))


def round_forecast(value: Column) -> Column:
    """Round a forecast to two decimal places using its exact binary value, so 2.675 becomes 2.67."""
    return format_two_decimals(value).try_cast("double")


def absolute_error(predicted: Column, actual: Column) -> Column:
    """Compute the ledger's absolute error: multiply by 100, round half to even, divide by 100. 2.675 becomes 2.68."""
    return F.rint(F.abs(predicted - actual) * 100) / 100


def plain_decimal(value: Column) -> Column:
    """Format a double as the shortest round-trip string without scientific notation. Return null if missing."""
    text = nan_to_null(value).cast("string")
    return F.when(
        text.contains("E"),
        F.transform(F.array(_to_scientific_parts(value)), _format_plain_decimal)[0],
    ).otherwise(text)


def _to_scientific_parts(value: Column) -> Column:
    """Return the shortest round-trip mantissa and exponent. Before Java 19, a string cast may emit extra digits."""
    candidates = F.array(
        *(F.format_string(f"%.{precision}e", value) for precision in (0, 14, 15, 16))
    )
    return F.split(
        F.get(F.filter(candidates, lambda text: text.try_cast("double") == value), 0),
        "e",
    )


def _format_plain_decimal(parts: Column) -> Column:
    """Zero-pad the mantissa digits on both sides, insert the decimal point, and strip the excess zeros."""
    exponent = parts[1].cast("int")
    zeros = F.repeat(F.lit("0"), F.abs(exponent) + 1)
    digits = F.concat(zeros, F.translate(parts[0], "-.", ""), zeros)
    padded_decimal = F.overlay(digits, F.lit("."), F.length(zeros) + exponent + 2, 0)
    sign = F.when(parts[0].startswith("-"), "-").otherwise("")
    return F.concat(sign, F.regexp_extract(padded_decimal, r"^0*(\d+\.\d+?)0*$", 1))
