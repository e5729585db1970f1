"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    xxhash64,
)

from logtally.functions.times import HOUR, day_of, floor_to
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.intervals import with_covering_blocks, with_enclosing_blocks
from logtally.operators.joins import is_broadcastable
from logtally.operators.ranges import RANGE
from logtally.operators.rollups import (
    PERIOD_COLUMNS,
    label_periods,
    period_pairs,
    with_periods,
)
from logtally.sources.scratch import materialize

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
PRECISION = 14


def url_sketch(key: str = "url") -> Column:
    """Aggregate a column into an HLL ``sketch``. Values are hashed first, as empty URLs would otherwise be ignored."""
    return hll_sketch_agg(xxhash64(key), PRECISION).alias("sketch")


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct")


def hourly_sketches(log: DataFrame) -> DataFrame:
    """Return one row per ``hour_s`` with its exact ``hits`` and a ``sketch`` of its URLs."""
    return (
        select_hits(log)
        .groupBy(floor_to("epoch_s", HOUR).alias("hour_s"))
        .agg(hit_count(), url_sketch())
    )


def estimate_periods(
    hourly: DataFrame, grains: Sequence[str] = ("hour", "day", "month", "year")
) -> DataFrame:
    """Roll up hourly sketches into ``hits`` and ``est_distinct`` for every calendar period.

    An hour may have multiple rows, so sketches of late-arriving hits can simply be appended.
    """
    merged = (
        with_periods(hourly, "hour_s", grains)
        .groupBy(*PERIOD_COLUMNS)
        .agg(hit_sum(), _merged_estimate())
    )
    return label_periods(merged, grains)


def estimate_ranges(hits: DataFrame, ranges: DataFrame, key: str = "url") -> DataFrame:
    """Add ``est_distinct`` to arbitrary ``lo_s`` to ``hi_s`` ranges, with bounds exact to the second.

    One sketch is built per aligned block needed by any range, and only sketches are shuffled.
    """
    range_blocks = materialize(with_covering_blocks(ranges.select(*RANGE).distinct()))
    block_hits = with_enclosing_blocks(hits.select("epoch_s", key), "epoch_s")
    if is_broadcastable(range_blocks):
        block_hits = block_hits.join(
            broadcast(range_blocks.select("block")), "block", "left_semi"
        )
    estimates = (
        block_hits.groupBy("block")
        .agg(url_sketch(key))
        .join(range_blocks, "block")
        .groupBy(*RANGE)
        .agg(_merged_estimate())
    )
    return (
        ranges.join(estimates, RANGE, "left")
        .select(*ranges.columns, "est_distinct")
        .fillna(0, ["est_distinct"])
    )


def daily_sketches(log: DataFrame) -> DataFrame:
    """Return one row per ``day`` with a ``sketch`` of its URLs."""
    return select_hits(log).groupBy(day_of("epoch_s").alias("day")).agg(url_sketch())


def estimate_overlaps(daily: DataFrame) -> DataFrame:
    """Estimate the URL union (``est_union``) and intersection (``est_shared``) sizes for each pair of daily sketches."""
    pairs = period_pairs(daily.withColumn("urls", hll_sketch_estimate("sketch")), "day")
    union_estimate = hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    count_sum = col("urls_a") + col("urls_b")
    pairs = pairs.withColumn(
        "est_union", least(greatest(union_estimate, "urls_a", "urls_b"), count_sum)
    )
    return pairs.select(
        "day_a",
        "day_b",
        "est_union",
        (count_sum - col("est_union")).alias("est_shared"),
    )
