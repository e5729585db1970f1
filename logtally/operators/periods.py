"""Distinct URL counts and top-N URL queries for a time period.

These functions take date prefixes directly from the caller. For a table of requests or ranges, see
:mod:`logtally.operators.answers` and :mod:`logtally.operators.ranges`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    row_number,
)

from logtally.functions.columns import long_array
from logtally.functions.periods import Period, parse_period
from logtally.functions.times import from_epoch
from logtally.operators.hits import filter_by_periods, hit_count, select_hits
from logtally.operators.ordering import with_row_number
from logtally.operators.ranking import (
    ranking_order,
    window_group_limit_threshold,
    top_per_group,
)


def scan_range(log: DataFrame, period: Period) -> DataFrame:
    """Return the hits in a half-open time range, with the log's original columns."""
    return filter_by_periods(select_hits(log), period).select(*log.columns)


def count_distinct_urls(hits: DataFrame, key: str = "url") -> DataFrame:
    """Return a single row with the exact ``distinct_urls`` count of ``hits``."""
    return hits.agg(count_distinct(key).alias("distinct_urls"))


def rank_urls(hits: DataFrame, key: str = "url") -> DataFrame:
    """Return every URL with its ``hits`` and zero-based ``rank_no``, using a distributed sort."""
    return with_row_number(
        hits.groupBy(key).agg(hit_count()), ranking_order(key), "rank_no"
    )


def top_urls(hits: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent URLs as ``rank_no``, ``url``, ``hits`` and ``n_results``."""
    return top_n_rows(hits.groupBy("url").agg(hit_count()), ranking_order(), size)


def top_n_rows(df: DataFrame, order_by: Sequence[Column], size: int) -> DataFrame:
    """Return the first ``size`` rows, prepending a zero-based ``rank_no`` and appending the row count ``n_results``."""
    if validate_size(size) > window_group_limit_threshold(df.sparkSession):
        ranked = with_row_number(df, order_by, "rank_no", size_name="n_rows").filter(
            col("rank_no") < size
        )
        return ranked.select(
            "rank_no", *df.columns, least("n_rows", lit(size)).alias("n_results")
        )
    top = df.orderBy(*order_by).limit(size)
    rank_window = Window.orderBy(*order_by)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_no = (row_number().over(rank_window) - 1).cast("bigint")
    return top.select(
        rank_no.alias("rank_no"),
        *df.columns,
        F.count("*").over(full_window).alias("n_results"),
    )


def count(log: DataFrame, prefix: str, calendar_years: bool = False) -> DataFrame:
    """Return a single row with the ``distinct_urls`` count for the period given by ``prefix``."""
    return count_distinct_urls(
        filter_by_periods(select_hits(log), parse_period(prefix, calendar_years))
    )


def popular(
    log: DataFrame, prefix: str, size: int, calendar_years: bool = False
) -> DataFrame:
    """Return the ``size`` most searched URLs for the period given by ``prefix``, as in :func:`top_urls`."""
    return top_urls(
        filter_by_periods(select_hits(log), parse_period(prefix, calendar_years)), size
    )


def count_periods(
    log: DataFrame, prefixes: Sequence[str], calendar_years: bool = False
) -> DataFrame:
    """Compute :func:`count` for a few prefixes in one scan, returning ``prefix``, ``lo``, ``hi``, ``distinct_urls``."""
    periods = [parse_period(prefix, calendar_years) for prefix in prefixes]
    per_url = _hits_by_period(log, periods)
    totals = per_url.agg(
        array(*(count_if(col(name) > 0) for name in per_url.columns[1:])).alias(
            "totals"
        )
    )
    starts, ends = zip(*periods)
    return totals.select(
        posexplode("totals").alias("period_no", "distinct_urls")
    ).select(
        _value_for_period(lit(list(prefixes))).alias("prefix"),
        from_epoch(_value_for_period(long_array(starts))).alias("lo"),
        from_epoch(_value_for_period(long_array(ends))).alias("hi"),
        "distinct_urls",
    )


def popular_periods(
    log: DataFrame, sizes: Mapping[str, int], calendar_years: bool = False
) -> DataFrame:
    """Compute :func:`popular` for a few prefixes, each with its own size, and label the rows by ``prefix``.

    All short lists share one scan. Each long list uses a separate sort that reads only its period.
    """
    threshold = window_group_limit_threshold(log.sparkSession)
    short_list_sizes = {
        prefix: validate_size(size)
        for prefix, size in sizes.items()
        if size <= threshold
    }
    result_dfs = (
        [_top_urls_single_scan(log, short_list_sizes, calendar_years)]
        if short_list_sizes or not sizes
        else []
    )
    for prefix in sizes.keys() - short_list_sizes.keys():
        result_dfs.append(
            popular(log, prefix, sizes[prefix], calendar_years).withColumn(
                "prefix", lit(prefix)
            )
        )
    return reduce(DataFrame.unionByName, result_dfs).select(
        "prefix", "rank_no", "url", "hits", "n_results"
    )


def _top_urls_single_scan(
    log: DataFrame, sizes: Mapping[str, int], calendar_years: bool
) -> DataFrame:
    per_url = _hits_by_period(
        log, [parse_period(prefix, calendar_years) for prefix in sizes]
    )
    counts = per_url.select(
        "url", posexplode(array(*per_url.columns[1:])).alias("period_no", "hits")
    )
    size = _value_for_period(long_array(sizes.values()))
    top = top_per_group(
        counts.filter((col("hits") > 0) & (size > 0)),
        ["period_no"],
        ranking_order(),
        max(sizes.values()),
    )
    return top.filter(col("rank_no") < size).select(
        _value_for_period(lit(list(sizes))).alias("prefix"),
        "rank_no",
        "url",
        "hits",
        F.count("*").over(Window.partitionBy("period_no")).alias("n_results"),
    )


def _hits_by_period(log: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one row per URL with one count column per period, so overlapping periods shuffle a URL only once."""
    if not periods:
        raise ValueError("name at least one period")
    count_exprs = (
        expr(f"count_if(epoch_s >= {lo_s} AND epoch_s < {hi_s})").alias(f"hits_{index}")
        for index, (lo_s, hi_s) in enumerate(periods)
    )
    return (
        filter_by_periods(select_hits(log), *periods).groupBy("url").agg(*count_exprs)
    )


def _value_for_period(values: Column) -> Column:
    return values[col("period_no")]


def validate_size(size: int) -> int:
    """Return the top-N list size, raising ``ValueError`` if it is negative."""
    if size < 0:
        raise ValueError(f"the size of a top list cannot be negative: {size}")
    return size
