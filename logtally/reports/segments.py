"""Traffic segment reports: URLs matching watch list patterns, and high-traffic cube cells."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from logtally.functions.times import day_of, hour_of_day
from logtally.functions.urls import extract_host, with_normalized_url
from logtally.operators.cubes import iceberg_cube
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.substrings import join_containing
from logtally.sources.scratch import materialize

# Placeholder value for each dimension when it is rolled up.
ROLLUP_PLACEHOLDERS = {
    "log_name": "ALL",
    "host_name": "ALL",
    "weekday_no": -1,
    "hour_of_day": -1,
}


def watch_list_hits(log: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``distinct_urls``, ``hits`` and ``top_url`` for the URLs containing each distinct ``pattern_text``.

    ``top_url`` is the URL with the most hits, with ties broken by the smallest URL. Unmatched patterns get
    0, 0 and null. A URL counts once per pattern, even if it matches repeatedly. Null patterns are dropped.
    """
    url_hits = materialize(select_hits(log).groupBy("url").agg(hit_count()))
    top_url = F.min(struct(-col("hits"), "url"))["url"].alias("top_url")
    matches = join_containing(url_hits, "url", patterns, "pattern_text").groupBy(
        "pattern_text"
    )
    match_stats = matches.agg(count("*").alias("distinct_urls"), hit_sum(), top_url)
    return (
        patterns.select("pattern_text")
        .dropna()
        .distinct()
        .join(match_stats, "pattern_text", "left")
        .fillna(0)
    )


def heavy_traffic_cells(
    logs: Mapping[str, DataFrame], min_share: float | Fraction
) -> DataFrame:
    """Return the cube cells over log, host, weekday and hour that have at least ``min_share`` of all hits.

    ``logs`` is keyed by ``log_name``. ``host_name`` is empty for values that are not links, ``weekday_no`` starts
    at 1 for Monday, and ``hour_of_day`` is in UTC. Rolled-up dimensions are filled from :data:`ROLLUP_PLACEHOLDERS`.
    """
    labeled_logs = (
        select_hits(log).select(lit(name).alias("log_name"), "epoch_s", "url")
        for name, log in logs.items()
    )
    weekday = (F.weekday(day_of("epoch_s")) + 1).cast("bigint").alias("weekday_no")
    hour = hour_of_day("epoch_s").alias("hour_of_day")
    grouped = reduce(DataFrame.union, labeled_logs).groupBy(
        "log_name", weekday, hour, "url"
    )
    counts = with_normalized_url(grouped.agg(hit_count())).withColumn(
        "host_name", extract_host(col("normal_url"))
    )
    return iceberg_cube(counts, list(ROLLUP_PLACEHOLDERS), min_share).fillna(
        ROLLUP_PLACEHOLDERS
    )
