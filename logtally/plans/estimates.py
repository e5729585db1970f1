"""Approximate queries based on sketches. Results are nondeterministic, so the tests check error bounds instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.staging import output_path
from logtally.sketches import distinct, frequency
from logtally.sources.tables import read_table, write_table

# Minimum share of a month's hits for a URL to be reported. Set safely below 0.5%, since URLs at 0.5% must never be missed.
HEAVY_SHARE = 0.004


def approx_count_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches and use them to estimate the distinct URL count of every hour, day, month and year."""
    hourly = distinct.hourly_sketches(read_table(spark, data_dir, "search_log"))
    return distinct.estimate_periods(
        write_table(hourly, output_path(spark, output_dir, "hourly_sketches"))
    )


def approx_count_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URL count of every saved range in the store."""
    hits = read_table(spark, data_dir, "store_hits")
    ranges = read_table(spark, data_dir, "report_ranges")
    return distinct.estimate_ranges(hits, ranges, "url_id").select(
        "range_id", "est_distinct"
    )


def approx_period_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the URL union and intersection sizes for every pair of days."""
    daily = distinct.daily_sketches(read_table(spark, data_dir, "search_log"))
    return distinct.estimate_overlaps(
        write_table(daily, output_path(spark, output_dir, "daily_sketches"))
    )


def approx_popular(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily frequent-items summaries and use them to find each month's heavy hitters."""
    daily = frequency.daily_heavy_hitters(read_table(spark, data_dir, "search_log"))
    stored = write_table(daily, output_path(spark, output_dir, "daily_summaries"))
    return frequency.monthly_heavy_hitters(stored, HEAVY_SHARE)


def approx_url_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fixed-size count-min sketch of the typed log and use it to estimate the hits of each URL in the store."""
    log = read_table(spark, data_dir, "search_log")
    sketch = write_table(
        frequency.count_min_table(log), output_path(spark, output_dir, "count_min")
    )
    return frequency.estimate_hits(
        sketch, read_table(spark, data_dir, "store_urls"), "url_id"
    )


def approx_hits_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of hits per URL."""
    return frequency.daily_hit_quantiles(
        read_table(spark, data_dir, "search_log"), (50, 90, 99)
    )
