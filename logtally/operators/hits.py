"""Select and filter the valid rows of a log.

A *log* has a timestamp ``ts`` in whole seconds and a ``url``; operators that depend on arrival order
also need a unique ``seq``. A *hit* is a row in which neither ``ts`` nor ``url`` is null. Hits are not
deduplicated, urls are compared byte for byte, and the empty string is a valid url.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds
from pyspark.sql.types import TimestampType

from logtally.functions.periods import Period
from logtally.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    day_of,
    from_epoch,
    to_epoch,
    week_of,
)

# Partition columns of stored logs, mapped to the functions that derive them from a hit's time.
_PARTITION_COLUMNS = {"hit_day": day_of, "hit_week": week_of}


def select_hits(log: DataFrame) -> DataFrame:
    """Drop rows with a null ``ts`` or ``url``, and add the time in epoch seconds as ``epoch_s``."""
    return log.filter("ts IS NOT NULL AND url IS NOT NULL").withColumn(
        "epoch_s", to_epoch("ts")
    )


def hit_count() -> Column:
    """Return an aggregate that counts a group's rows as ``hits``."""
    return count("*").alias("hits")


def hit_sum() -> Column:
    """Return an aggregate that sums pre-aggregated ``hits``."""
    return F.sum("hits").alias("hits")


def filter_by_periods(df: DataFrame, *periods: Period) -> DataFrame:
    """Return the rows whose ``ts`` (or ``epoch_s`` if there is no ``ts`` column) falls in any of the periods.

    Stored columns are compared with literals, so partition pruning and predicate pushdown can skip
    partitions, files and row groups.
    """
    if "ts" not in df.columns:
        time_col, to_stored_type = col("epoch_s"), lit
    elif df.schema["ts"].dataType == TimestampType():
        time_col, to_stored_type = col("ts"), timestamp_seconds
    else:
        time_col, to_stored_type = col("ts"), from_epoch

    def build_predicate(period: Period) -> Column:
        lo_s, hi_s = (
            lit(min(max(bound, CALENDAR_START), CALENDAR_END)) for bound in period
        )
        condition = (time_col >= to_stored_type(lo_s)) & (
            time_col < to_stored_type(hi_s)
        )
        for name, partition_fn in _PARTITION_COLUMNS.items():
            if name in df.columns:
                condition &= col(name).between(
                    partition_fn(lo_s), partition_fn(hi_s.cast("bigint") - 1)
                )
        return condition

    return df.filter(
        reduce(operator.or_, map(build_predicate, merge_periods(periods)), lit(False))
    )


def merge_periods(
    periods: Iterable[Period], at_most: int | None = None
) -> list[Period]:
    """Merge overlapping and adjacent periods; if more than ``at_most`` remain, also merge across the smallest gaps."""
    merged: list[Period] = []
    for period in sorted(periods):
        if merged and period.lo_s <= merged[-1].hi_s:
            merged[-1] = Period(merged[-1].lo_s, max(merged[-1].hi_s, period.hi_s))
        else:
            merged.append(period)
    if at_most is None or len(merged) <= at_most:
        return merged
    gaps = (
        Period(previous.hi_s, current.lo_s) for previous, current in pairwise(merged)
    )
    largest_gaps = sorted(
        nlargest(at_most - 1, gaps, key=lambda gap: gap.hi_s - gap.lo_s)
    )
    bounds = [
        merged[0].lo_s,
        *(bound for gap in largest_gaps for bound in gap),
        merged[-1].hi_s,
    ]
    return list(map(Period, bounds[::2], bounds[1::2]))
