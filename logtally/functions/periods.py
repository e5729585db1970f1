"""Date-time prefixes such as ``2024``, ``2024-12`` or ``2024-12-12 14:05``, and the ranges they name.

A prefix holds up to three date parts and, after a single space, up to three clock parts. The range
starts at the time they spell and its length follows from how many parts there are in all: 365 days,
the length of the month, a day, an hour, a minute or a second. So ``2024-12 10`` is the 24 hours from
1 December 10:00, and ``2024`` ends before 31 December unless ``calendar_years`` is set.

There are two forms of the one rule. :func:`parse_period` turns a single prefix into constants that
a scan can prune by; :func:`with_period_bounds` reads a whole column of prefixes.
"""

from __future__ import annotations

import calendar
import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    datediff,
    get,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    when,
)

from logtally.functions.columns import split_integers
from logtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_parts_to_seconds,
    date_parts_to_epoch,
    day_of,
    seconds_in_month,
)

# Numbers in requests wrap around like unsigned 32-bit integers.
UINT32_MODULUS = 2**32
FIXED_YEAR_SECONDS = 365 * DAY
MAX_YEAR = 9998

# Period length by number of prefix parts. Year and month lengths (one and two parts) depend on the date.
_PERIOD_SECONDS_BY_PART_COUNT = {3: DAY, 4: HOUR, 5: MINUTE, 6: 1}


class Period(NamedTuple):
    """A half-open range of epoch seconds."""

    lo_s: int
    hi_s: int


class MalformedPeriod(ValueError):
    """Raised when a prefix cannot be parsed as a period."""

    def __init__(self, prefix: str, reason: str) -> None:
        super().__init__(
            f"malformed period {prefix!r}: {reason}; expected a prefix of 'YYYY-MM-DD HH:MM:SS'"
        )


def parse_period(prefix: str, calendar_years: bool = False) -> Period:
    """Parse a single prefix into a time range; raise :class:`MalformedPeriod` if it is invalid."""

    def parse_integers(parts: list[str]) -> list[int]:
        for part in parts:
            if (
                not re.fullmatch(r"[+-]?0*[0-9]{1,19}", part)
                or not -(2**63) <= int(part) < 2**63
            ):
                raise MalformedPeriod(prefix, f"{part!r} is not an integer")
        return [int(part) % UINT32_MODULUS for part in parts[:3]]

    tokens = prefix.split(" ")
    date_parts = parse_integers(tokens[0].split("-"))
    time_parts = parse_integers(tokens[1].split(":")) if len(tokens) == 2 else []
    if not 1 <= date_parts[0] <= MAX_YEAR:
        raise MalformedPeriod(prefix, f"the year must lie between 1 and {MAX_YEAR}")
    try:
        start = datetime(*(date_parts + [1, 1])[:3], *time_parts)
    except (ValueError, OverflowError) as error:
        raise MalformedPeriod(prefix, str(error)) from None
    seconds_by_part_count = {
        1: FIXED_YEAR_SECONDS + DAY * (calendar_years and calendar.isleap(start.year)),
        2: DAY * calendar.monthrange(start.year, start.month)[1],
        **_PERIOD_SECONDS_BY_PART_COUNT,
    }
    lo_s = calendar.timegm(start.timetuple())
    return Period(lo_s, lo_s + seconds_by_part_count[len(date_parts) + len(time_parts)])


def _first_three_parts(parts: Column, missing: int) -> list[Column]:
    return [
        coalesce(pmod(get(parts, index), lit(UINT32_MODULUS)), lit(missing))
        for index in range(3)
    ]


def with_period_bounds(
    df: DataFrame, prefix: Column, calendar_years: bool = False
) -> DataFrame:
    """Add the range bounds ``lo_s`` and ``hi_s`` parsed from ``prefix``; both are null if it is invalid."""
    tokens, date_parts, time_parts, lo_s = (
        col(name) for name in ("_tokens", "_date", "_clock", "lo_s")
    )
    time_parts_expr = when(size(tokens) == 2, split_integers(tokens[1], ":")).otherwise(
        array()
    )
    parsed = df.withColumn("_tokens", split(prefix, " ")).withColumns(
        {"_date": split_integers(tokens[0], "-"), "_clock": time_parts_expr}
    )

    year, month, day = _first_three_parts(date_parts, missing=1)
    is_parseable = sort_array(concat(date_parts, time_parts))[0].isNotNull() & (
        year <= MAX_YEAR
    )  # Nulls sort first
    start = when(
        is_parseable,
        date_parts_to_epoch(year, month, day)
        + time_parts_to_seconds(*_first_three_parts(time_parts, missing=0)),
    )

    n_parts = least(size(date_parts), lit(3)) + least(size(time_parts), lit(3))
    year_length = (
        datediff(add_months(day_of(lo_s), 12), day_of(lo_s)) * DAY
        if calendar_years
        else FIXED_YEAR_SECONDS
    )
    length = when(n_parts == 1, year_length).when(n_parts == 2, seconds_in_month(lo_s))
    for part_count, seconds in _PERIOD_SECONDS_BY_PART_COUNT.items():
        length = length.when(n_parts == part_count, seconds)
    return parsed.withColumn("lo_s", start).select(
        *df.columns, lo_s, (lo_s + length).alias("hi_s")
    )
