"""Reports on the service's request workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from logtally.functions.periods import with_period_bounds
from logtally.functions.requests import parse_paths, prefix_of
from logtally.functions.times import from_epoch


def requested_periods(requests: DataFrame, calendar_years: bool = False) -> DataFrame:
    """Return each distinct request path ``prefix`` with its ``lo`` and ``hi`` bounds, null if it is not a valid period."""
    path = col("request_path")
    prefixes = (
        requests.filter(path.contains("/"))
        .select(prefix_of(path).alias("prefix"))
        .distinct()
    )
    periods = with_period_bounds(prefixes, col("prefix"), calendar_years)
    return periods.select(
        "prefix", from_epoch("lo_s").alias("lo"), from_epoch("hi_s").alias("hi")
    )


def workload_profile(requests: DataFrame) -> DataFrame:
    """Count requests and range reuse by status, kind and period length, to show what is worth precomputing."""
    delivery_counts = requests.groupBy("request_id", "request_path").agg(
        count("*").alias("deliveries")
    )
    range_counts = (
        parse_paths(delivery_counts)
        .groupBy("status", "kind", "lo_s", "hi_s")
        .agg(F.sum("deliveries").alias("deliveries"), count("*").alias("n_requests"))
    )
    kind = coalesce("kind", lit("none"))
    span = coalesce(col("hi_s") - col("lo_s"), lit(0))
    return range_counts.groupBy("status", kind.alias("kind"), span.alias("span_s")).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("n_requests").alias("n_requests"),
        count("lo_s").alias("distinct_ranges"),
        expr("max(if(status = 'ok', n_requests, 0))").alias("top_range_requests"),
    )
