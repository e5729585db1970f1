"""Rollups of hit counts, distinct counts and top-N lists across all calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
)

from logtally.functions.times import GRAINS, day_of, from_epoch, period_start
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.ranking import ranking_order, top_per_group
from logtally.sources.scratch import materialize

PERIOD_COLUMNS = ["grain_no", "start_s"]


def daily_url_hits(hits: DataFrame) -> DataFrame:
    """Count ``hits`` per ``hit_day`` and ``url``. The input must have ``epoch_s`` and ``url`` columns."""
    return hits.groupBy(day_of("epoch_s").alias("hit_day"), "url").agg(hit_count())


def hourly_url_hits(hits: DataFrame) -> DataFrame:
    """Count ``hits`` per ``url`` and ``hour_s``, the start of the hour in epoch seconds."""
    return hits.groupBy(period_start("epoch_s", "hour").alias("hour_s"), "url").agg(
        hit_count()
    )


def with_periods(df: DataFrame, epoch_col: str, grains: Sequence[str]) -> DataFrame:
    """Explode each row into one row per grain, encoding its calendar period compactly in :data:`PERIOD_COLUMNS`."""
    return df.select(
        "*",
        posexplode(array(*(period_start(epoch_col, grain) for grain in grains))).alias(
            *PERIOD_COLUMNS
        ),
    )


def label_periods(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Replace the columns added by :func:`with_periods` with ``grain`` and ``period_start``."""
    return df.select(
        lit(list(grains))[col("grain_no")].alias("grain"),
        from_epoch("start_s").alias("period_start"),
        *(name for name in df.columns if name not in PERIOD_COLUMNS),
    )


def _url_hits(log: DataFrame, grains: Sequence[str]) -> DataFrame:
    return (
        with_periods(select_hits(log), "epoch_s", grains)
        .groupBy(*PERIOD_COLUMNS, "url")
        .agg(hit_count())
    )


def url_hits_by_period(log: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Count ``hits`` per ``grain``, ``period_start`` and ``url`` with one scan and one shuffle."""
    return label_periods(_url_hits(log, grains), grains)


def counts_by_period(log: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return ``hits`` and the exact ``distinct_urls`` count for every non-empty period."""
    counts = (
        _url_hits(log, grains)
        .groupBy(*PERIOD_COLUMNS)
        .agg(hit_sum(), count("*").alias("distinct_urls"))
    )
    return label_periods(counts, grains)


def top_by_period(
    log: DataFrame, size: int, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return the ``size`` most searched URLs for every non-empty period."""
    top = top_per_group(_url_hits(log, grains), PERIOD_COLUMNS, ranking_order(), size)
    return label_periods(top.select(*PERIOD_COLUMNS, "rank_no", "url", "hits"), grains)


def period_pairs(periods: DataFrame, key: str) -> DataFrame:
    """Pair each period with every later one for pairwise reports, suffixing the columns with ``_a`` and ``_b``.

    ``periods`` must have one row per calendar period, so the output size depends only on the number of periods.
    """
    numbered = materialize(
        periods.select(key, row_number().over(Window.orderBy(key)).alias("no"))
    )
    earlier_row_number = explode(sequence(lit(1), col("no") - 1)).alias("no")
    pairs = numbered.filter("no > 1").select(
        col(key).alias(f"{key}_b"), earlier_row_number
    )
    pairs = pairs.join(numbered.withColumnRenamed(key, f"{key}_a"), "no").drop("no")
    for suffix in "ab":
        pairs = pairs.join(
            periods.toDF(*(f"{name}_{suffix}" for name in periods.columns)),
            f"{key}_{suffix}",
        )
    return pairs
