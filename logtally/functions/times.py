"""Time arithmetic on UTC epoch seconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    pmod,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    unix_timestamp,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The supported date range, years 1 to 9999, as a half-open range of epoch seconds.
CALENDAR_START = -62_135_596_800
CALENDAR_END = 253_402_300_800

GRAINS = ("year", "month", "day", "hour", "minute", "second")
_FIXED_WIDTHS = {"day": DAY, "hour": HOUR, "minute": MINUTE, "second": 1}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_epoch(ts: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, treating one without a time zone as UTC."""
    return unix_timestamp(ts)


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + _to_column(seconds).cast(
        "interval second"
    )


def floor_to(seconds: Column | str, width: int) -> Column:
    """Round down to a multiple of ``width``, including for negative (pre-1970) values."""
    seconds = _to_column(seconds)
    return seconds - pmod(seconds, lit(width))


def day_of(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(_to_column(seconds) / DAY).cast("int"))


def week_of(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the date of that week's Monday."""
    return trunc(day_of(seconds), "week")


def month_of(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the date of the first day of the month."""
    return trunc(day_of(seconds), "month")


def hour_of_day(seconds: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return floor(pmod(_to_column(seconds), lit(DAY)) / HOUR)


def date_to_epoch(day: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day).cast("bigint") * DAY


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Build a predicate that checks whether ``date_col`` is one of the given dates."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{date_col} IN ({literals})") if literals else lit(False)


def period_start(seconds: Column | str, grain: str) -> Column:
    """Truncate epoch seconds to the start of the calendar period at the given grain."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    if grain in _FIXED_WIDTHS:
        return floor_to(seconds, _FIXED_WIDTHS[grain])
    return date_to_epoch(trunc(day_of(seconds), grain))


def seconds_in_month(seconds: Column | str) -> Column:
    """Return the length in seconds of the month containing the given epoch second."""
    return dayofmonth(last_day(day_of(seconds))).cast("bigint") * DAY


def date_parts_to_epoch(year: Column, month: Column, day: Column) -> Column:
    """Convert date parts to epoch seconds at midnight UTC; null if the date is invalid or outside years 1 to 9999."""
    zero = lit(0)
    parts = (part.try_cast("int") for part in (year, month, day))
    return when(
        year.between(1, 9999),
        to_epoch(try_make_timestamp_ntz(*parts, zero, zero, zero)),
    )


def time_parts_to_seconds(hour: Column, minute: Column, second: Column) -> Column:
    """Convert non-negative time parts to seconds since midnight; null if out of range, e.g. hour 24 or second 60."""
    return when(
        (hour < 24) & (minute < 60) & (second < 60),
        hour * HOUR + minute * MINUTE + second,
    )
