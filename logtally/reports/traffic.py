"""Traffic volume and timing reports: totals, hourly series, anomalies, gaps, bursts and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    median,
    octet_length,
    pmod,
    sequence,
    when,
)

from logtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    day_of,
    floor_to,
    from_epoch,
)
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.ordering import with_running_max
from logtally.operators.rollups import hourly_url_hits

# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_TO_SIGMA = 1.4826


def summarize(log: DataFrame) -> DataFrame:
    """Return a one-row log summary: row count, null counts, hits, distinct URLs, duplicate hits and time range."""
    url_ts_counts = log.groupBy("url", "ts").count()
    url_stats = url_ts_counts.groupBy("url").agg(
        F.sum("count").alias("n_rows"),
        expr("sum(if(ts IS NULL, count, 0))").alias("null_ts"),
        count("ts").alias("seconds"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return url_stats.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(null_ts), 0) AS null_ts",
        "coalesce(sum(n_rows) FILTER (WHERE url IS NULL), 0) AS null_url",
        "coalesce(sum(n_rows - null_ts) FILTER (WHERE url IS NOT NULL), 0) AS hits",
        "count_if(url IS NOT NULL AND seconds > 0) AS distinct_urls",
        "coalesce(sum(n_rows - null_ts - seconds) FILTER (WHERE url IS NOT NULL), 0) AS repeated_hits",
        "min(min_ts) FILTER (WHERE url IS NOT NULL) AS min_ts",
        "max(max_ts) FILTER (WHERE url IS NOT NULL) AS max_ts",
    )


def daily_totals(log: DataFrame) -> DataFrame:
    """Return daily control totals for reconciling two copies of a log: hits, distinct URLs, URL bytes and time range."""
    daily_url_stats = (
        select_hits(log)
        .groupBy(day_of("epoch_s").alias("hit_day"), "url")
        .agg(hit_count(), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    )
    return daily_url_stats.groupBy("hit_day").agg(
        hit_sum(),
        count("*").alias("distinct_urls"),
        F.sum(col("hits") * octet_length("url")).alias("url_bytes"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def hourly_hits(log: DataFrame) -> DataFrame:
    """Return ``hits`` per ``hour_s`` for every day with a hit, zero-filling empty hours."""
    hourly = (
        select_hits(log)
        .groupBy(floor_to("epoch_s", HOUR).alias("hit_hour"))
        .agg(hit_count())
    )
    return (
        _explode_hours(hourly, DAY)
        .groupBy("hour_s")
        .agg(expr("sum(if(hit_hour = hour_s, hits, 0))").alias("hits"))
    )


def _explode_hours(hourly: DataFrame, span_s: int) -> DataFrame:
    """Explode each ``hit_hour`` into one row per ``hour_s`` in the ``span_s`` seconds from the start of its day."""
    midnight = floor_to("hit_hour", DAY)
    return hourly.withColumn(
        "hour_s", explode(sequence(midnight, midnight + span_s - HOUR, lit(HOUR)))
    )


def hourly_series(log: DataFrame) -> DataFrame:
    """Return hits, distinct URLs and trailing ``hits_24h`` for all 24 hours of every day with a hit."""
    url_hits = hourly_url_hits(select_hits(log)).withColumnRenamed("hour_s", "hit_hour")
    hourly = url_hits.groupBy("hit_hour").agg(hit_sum(), count("*").alias("urls"))
    series = (
        _explode_hours(hourly, 2 * DAY)
        .groupBy("hour_s")
        .agg(
            expr("sum(if(hit_hour = hour_s, hits, 0))").alias("hits"),
            expr("sum(if(hit_hour = hour_s, urls, 0))").alias("distinct_urls"),
            expr(
                f"sum(if(hour_s - hit_hour BETWEEN 0 AND {DAY - HOUR}, hits, 0))"
            ).alias("hits_24h"),
            F.max("hit_hour").alias("latest_hit"),
        )
    )
    active_day_hours = series.filter(col("latest_hit") >= floor_to("hour_s", DAY))
    return active_day_hours.select(
        from_epoch("hour_s").alias("hour_start"), "hits", "distinct_urls", "hits_24h"
    )


def hourly_anomalies(log: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each hour against the same hour of the week, using the median and median absolute deviation."""
    hour_of_week_window = Window.partitionBy("hour_of_week")
    deviation = col("hits") - col("usual_hits")
    score = col("score")
    return (
        hourly_hits(log)
        .withColumn("hour_of_week", pmod("hour_s", lit(WEEK)))
        .withColumn("usual_hits", median("hits").over(hour_of_week_window))
        .withColumn(
            "score",
            deviation
            / greatest(
                _MAD_TO_SIGMA * median(F.abs(deviation)).over(hour_of_week_window),
                lit(1.0),
            ),
        )
        .withColumn(
            "verdict",
            when(score > threshold, "high")
            .when(score < -threshold, "low")
            .otherwise("normal"),
        )
        .select(
            from_epoch("hour_s").alias("hour_start"),
            "hits",
            "usual_hits",
            "score",
            "verdict",
        )
    )


def find_traffic_gaps(log: DataFrame, longer_than_s: int = 15 * MINUTE) -> DataFrame:
    """Find gaps of more than ``longer_than_s`` seconds between consecutive hits.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps need sorting: at most 96 rows per day by default, regardless of traffic volume.
    """
    buckets = (
        select_hits(log)
        .groupBy(floor_to("epoch_s", longer_than_s))
        .agg(F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"))
    )
    gaps = buckets.withColumn(
        "before_s", lag("last_s").over(Window.orderBy("first_s"))
    ).select(
        from_epoch("before_s").alias("last_before"),
        from_epoch("first_s").alias("first_after"),
        (col("first_s") - col("before_s")).alias("gap_s"),
    )
    return gaps.filter(col("gap_s") > longer_than_s)


def find_bursts(
    log: DataFrame, max_gap_s: int = MINUTE, min_hits: int = 5
) -> DataFrame:
    """Find runs of at least ``min_hits`` hits on one URL, with at most ``max_gap_s`` between consecutive hits.

    Hits are first sessionized within each day, which limits skew: even the hottest URL has at most 86,400
    distinct seconds. Only runs that reach ``min_hits`` or are near midnight are then merged across days.
    """
    per_second_runs = (
        select_hits(log)
        .groupBy("url", "epoch_s")
        .agg(hit_count())
        .select(
            "url",
            floor_to("epoch_s", DAY).alias("day_s"),
            col("epoch_s").alias("first_s"),
            col("epoch_s").alias("last_s"),
            "hits",
            col("hits").alias("peak_per_second"),
        )
    )
    has_min_hits = col("hits") >= min_hits
    is_near_midnight = expr(
        f"first_s - {max_gap_s} < day_s OR last_s + {max_gap_s} >= day_s + {DAY}"
    )
    daily_runs = _merge_adjacent_runs(
        per_second_runs, ["url", "day_s"], max_gap_s
    ).filter(has_min_hits | is_near_midnight)
    return (
        _merge_adjacent_runs(daily_runs, ["url"], max_gap_s)
        .filter(has_min_hits)
        .select(
            "url",
            from_epoch("first_s").alias("first_ts"),
            from_epoch("last_s").alias("last_ts"),
            "hits",
            "peak_per_second",
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Merge non-overlapping runs with the same ``keys`` that are at most ``max_gap_s`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("first_s")
    starts_new_run = col("first_s") - lag("last_s").over(window) > max_gap_s
    return (
        runs.withColumn("after_gap", starts_new_run)
        .withColumn(
            "run_no",
            count_if("after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "run_no")
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            hit_sum(),
            F.max("peak_per_second").alias("peak_per_second"),
        )
        .drop("run_no")
    )


def daily_lateness(log: DataFrame) -> DataFrame:
    """Return late-arrival statistics per day of ``ts``, measured against the maximum event time seen so far."""
    hits = with_running_max(
        select_hits(log).select("seq", "epoch_s"), "seq", "epoch_s", "latest_s"
    )
    lateness = col("latest_s") - col("epoch_s")
    thresholds = {
        "late_hits": 0,
        "late_over_minute": MINUTE,
        "late_over_hour": HOUR,
        "late_over_day": DAY,
    }
    return hits.groupBy(day_of("epoch_s").alias("hit_day")).agg(
        hit_count(),
        *(
            count_if(lateness > seconds).alias(name)
            for name, seconds in thresholds.items()
        ),
        F.max(lateness).alias("max_lateness_s"),
    )
