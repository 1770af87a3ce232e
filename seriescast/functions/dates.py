"""UTC dates and times, reporting periods and day-of-year features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report grains, and the maximum span in days for the daily and weekly grains.
DAILY = "daily"
WEEKLY = "weekly average"
MONTHLY = "monthly average"
DAILY_UP_TO_DAYS, WEEKLY_UP_TO_DAYS = 60, 400

_DAYS_PER_YEAR = 365.25
_SECONDS_PER_DAY = 86_400


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp. Epoch arithmetic makes it independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_time(instant: Column | str) -> Column:
    """Format the UTC time of a timestamp as ``HH:mm:ss``, truncating fractional seconds."""
    second_of_day = F.pmod(F.unix_seconds(instant), _SECONDS_PER_DAY)
    parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def week_end(day: Column | str) -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week containing ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def span_days(day: Column | str) -> Column:
    """Return an aggregate expression for the number of days between the earliest and latest date."""
    return F.datediff(F.max(day), F.min(day))


def grain_for(span: Column) -> Column:
    """Choose the grain that keeps a chart covering ``span`` days readable."""
    return (
        F.when(span <= DAILY_UP_TO_DAYS, DAILY)
        .when(span <= WEEKLY_UP_TO_DAYS, WEEKLY)
        .otherwise(MONTHLY)
    )


def grain_for_span(span: int) -> str:
    """Like :func:`grain_for`, but for a Python integer."""
    return (
        DAILY
        if span <= DAILY_UP_TO_DAYS
        else WEEKLY if span <= WEEKLY_UP_TO_DAYS else MONTHLY
    )


def period_label(day: Column, grain: Column) -> Column:
    """Return the date that labels the period containing ``day`` at the given grain."""
    return (
        F.when(grain == WEEKLY, week_end(day))
        .when(grain == MONTHLY, month_start(day))
        .otherwise(day)
    )


def seasonal_terms(day: Column | str) -> dict[str, Column]:
    """Encode the day of year as cyclical sine and cosine features, so late December is close to early January."""
    angle = 2 * math.pi * F.dayofyear(day) / _DAYS_PER_YEAR
    return {"doy_sin": F.sin(angle), "doy_cos": F.cos(angle)}
