"""Streaming jobs that count hits and distinct URLs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    lit,
    max_by,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.times import HOUR, MINUTE, day_of, floor_to, from_epoch
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.joins import filter_new_rows
from logtally.operators.ordering import with_running_max
from logtally.operators.rollups import hourly_url_hits
from logtally.sketches.distinct import url_sketch
from logtally.sources.scratch import materialize
from logtally.sources.snapshots import Table, TableSet, Update
from logtally.streaming.sink import start_updates

_HOUR_COUNTS_SCHEMA = "hour_start timestamp_ntz, hits bigint, distinct_urls bigint"

HOURLY_COUNTS = Table("hourly_counts", _HOUR_COUNTS_SCHEMA)
URLS_SEEN = Table(
    "urls_seen", "hour_s bigint, url string, hit_day date", partition_by="hit_day"
)

CLOSED_HOURS = Table("closed_hours", _HOUR_COUNTS_SCHEMA)
OPEN_HOURS = Table("open_hours", "hour_s bigint, url string, hits bigint")
LATE_HITS = Table(
    "late_hits", "seq bigint, ts timestamp_ntz, url string, hour_s bigint"
)

WINDOW_ESTIMATES = Table(
    "window_estimates", "window_start timestamp_ntz, hits bigint, est_distinct bigint"
)


def start_hourly_counts(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly hit and exact distinct URL counts in :data:`HOURLY_COUNTS`. Late hits update their hour."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        counts = materialize(
            hourly_url_hits(select_hits(batch)).withColumn("hit_day", day_of("hour_s"))
        )
        seen_urls = update.read(URLS_SEEN, URLS_SEEN.partitions_of(counts))
        update.append(
            URLS_SEEN,
            URLS_SEEN.rebalanced(filter_new_rows(counts, seen_urls, ["hour_s", "url"])),
        )
        hit_deltas = counts.select(from_epoch("hour_s"), "hits", lit(0))
        url_deltas = update.written(URLS_SEEN).select(
            from_epoch("hour_s"), lit(0), lit(1)
        )
        by_hour = (
            update.read(HOURLY_COUNTS)
            .union(hit_deltas)
            .union(url_deltas)
            .groupBy("hour_start")
        )
        update.replace(
            HOURLY_COUNTS,
            by_hour.agg(hit_sum(), F.sum("distinct_urls").alias("distinct_urls")),
        )

    return start_updates(log, folder, process_batch, every, appends_to=[URLS_SEEN])


def _aggregate_hourly_counts(url_hits: DataFrame) -> DataFrame:
    by_hour = url_hits.groupBy(from_epoch("hour_s").alias("hour_start"))
    return by_hour.agg(hit_sum(), count("*").alias("distinct_urls"))


def start_closing_hours(
    log: DataFrame, folder: str, every: str | None = None, grace_s: int = 10 * MINUTE
) -> StreamingQuery:
    """Append each hour to :data:`CLOSED_HOURS` once, when a hit at least ``grace_s`` past its end arrives.

    Hits for an already closed hour go to :data:`LATE_HITS`. Spark's watermark advances only between
    batches, which would make the counts depend on batch boundaries, so this job instead tracks the
    maximum event time (``clock_s``) row by row, in ``seq`` order.
    """
    closes_at = col("hour_s") + HOUR + grace_s

    def process_batch(batch: DataFrame, update: Update) -> None:
        hits = select_hits(batch).select(
            "seq", "ts", "url", "epoch_s", floor_to("epoch_s", HOUR).alias("hour_s")
        )
        hits_with_clock = with_running_max(
            hits, "seq", "epoch_s", "clock_s", update.state.get("clock_s")
        )
        # Late hits keep their seq and ts, so they remain individual rows; on-time hits are aggregated into counts.
        late_hit_keys = (
            when(col("clock_s") >= closes_at, col(name)).alias(name)
            for name in ("seq", "ts")
        )
        grouped = hits_with_clock.groupBy("hour_s", "url", *late_hit_keys)
        aggregated = materialize(
            grouped.agg(hit_count(), F.max("clock_s").alias("clock_s"))
        )
        clock_s = aggregated.agg(F.max("clock_s")).first()[0]
        if clock_s is None:
            return
        update.state["clock_s"] = clock_s
        update.append(
            LATE_HITS, LATE_HITS.rebalanced(aggregated.filter("seq IS NOT NULL"))
        )
        on_time = (
            aggregated.filter("seq IS NULL")
            .select("hour_s", "url", "hits")
            .unionByName(update.read(OPEN_HOURS))
        )
        counts = on_time.groupBy("hour_s", "url").agg(hit_sum())
        update.append(
            CLOSED_HOURS, _aggregate_hourly_counts(counts.filter(closes_at <= clock_s))
        )
        update.replace(OPEN_HOURS, counts.filter(closes_at > clock_s))

    return start_updates(
        log, folder, process_batch, every, appends_to=[LATE_HITS, CLOSED_HOURS]
    )


def read_hour_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time counts, ``late_hits`` and ``is_closed`` for each hour seen by :func:`start_closing_hours`."""
    tables = TableSet(spark, folder)
    closed_hours = tables.read(CLOSED_HOURS).withColumn("is_closed", lit(True))
    open_hours = _aggregate_hourly_counts(tables.read(OPEN_HOURS)).withColumn(
        "is_closed", lit(False)
    )
    late_counts = (
        tables.read(LATE_HITS)
        .groupBy(from_epoch("hour_s").alias("hour_start"))
        .agg(count("*").alias("late_hits"))
    )
    hours = (
        closed_hours.unionByName(open_hours)
        .join(late_counts, "hour_start", "full")
        .fillna(0)
        .fillna(True)
    )
    return hours.select("hour_start", "hits", "distinct_urls", "late_hits", "is_closed")


def start_window_estimates(
    log: DataFrame,
    folder: str,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain hit counts and approximate distinct URL counts per sliding window in :data:`WINDOW_ESTIMATES`.

    The state is only one counter and one fixed-size sketch per window, so it is kept in Spark's state store.
    """
    windows = (
        select_hits(log)
        .groupBy(window("ts", length, slide))
        .agg(hit_count(), url_sketch())
    )
    estimates = windows.select(
        col("window.start").alias("window_start"),
        "hits",
        hll_sketch_estimate("sketch").alias("est_distinct"),
    )

    def upsert_estimates(updated_windows: DataFrame, update: Update) -> None:
        # A window's hit count only increases, so the row with the most hits is the latest.
        by_window = (
            update.read(WINDOW_ESTIMATES)
            .unionByName(updated_windows)
            .groupBy("window_start")
        )
        latest = by_window.agg(
            F.max("hits").alias("hits"),
            max_by("est_distinct", "hits").alias("est_distinct"),
        )
        update.replace(WINDOW_ESTIMATES, latest)

    return start_updates(
        estimates, folder, upsert_estimates, every, output_mode="update"
    )
