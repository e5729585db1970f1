"""Per-URL streaming jobs: daily top-N rankings, all-time totals and spike alerts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.times import DAY, HOUR, day_of, from_epoch, is_in_dates
from logtally.ingest.rollup import DAILY_HITS, add_hits
from logtally.operators.hits import hit_sum, select_hits
from logtally.operators.joins import broadcast_if_small
from logtally.operators.ranking import ranking_order, top_per_group
from logtally.operators.rollups import hourly_url_hits
from logtally.sources.scratch import materialize
from logtally.sources.snapshots import Table, TableSet, Update
from logtally.streaming.sink import start_updates

DAILY_TOP = Table("daily_top", "hit_day date, rank_no bigint, url string, hits bigint")

_TOTALS_SCHEMA = "url string, hits bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, last_seq bigint"
URL_TOTALS = Table("url_totals", _TOTALS_SCHEMA)
PENDING_TOTALS = Table("pending_totals", _TOTALS_SCHEMA)

HOURLY_HITS = Table(
    "hourly_hits",
    "hour_s bigint, url string, hits bigint, hit_day date",
    partition_by="hit_day",
)
ALERTS = Table(
    "alerts",
    "hour_start timestamp_ntz, url string, hits bigint, hits_before bigint, hit_day date",
    partition_by="hit_day",
)


def start_daily_top(
    log: DataFrame, folder: str, size: int, every: str | None = None
) -> StreamingQuery:
    """Maintain each day's top ``size`` URLs in :data:`DAILY_TOP`.

    A daily rollup stores all counts, so a URL that leaves the ranking and re-enters it retains its full count.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        days = add_hits(update, select_hits(batch))
        new_top = top_per_group(
            update.read(DAILY_HITS, days), ["hit_day"], ranking_order(), size
        )
        update.replace(
            DAILY_TOP,
            update.read(DAILY_TOP)
            .filter(~is_in_dates("hit_day", days))
            .unionByName(new_top),
        )

    return start_updates(log, folder, process_batch, every)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("url").agg(
        hit_sum(),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("last_seq").alias("last_seq"),
    )


def start_url_totals(
    log: DataFrame, folder: str, every: str | None = None, pending_share: float = 0.25
) -> StreamingQuery:
    """Upsert each batch into a table of all-time hits and first/last seen times per URL; see :func:`read_url_totals`.

    Rewriting the full table for every batch would not scale. Upserts are staged in a side table and merged
    on read; the main table is rewritten only when they exceed ``pending_share`` of its row count.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        rows = select_hits(batch).selectExpr(
            "url", "1 AS hits", "ts AS first_ts", "ts AS last_ts", "seq AS last_seq"
        )
        upserts = materialize(_merge_totals(rows))
        pending_rows = update.state.get("pending_rows", 0) + upserts.count()
        if pending_rows <= pending_share * update.state.get("merged_rows", 0):
            update.append(PENDING_TOTALS, upserts)
            update.state["pending_rows"] = pending_rows
        else:
            update.replace(
                URL_TOTALS,
                _merge_totals(_read_unmerged_totals(update).unionByName(upserts)),
            )
            update.replace(PENDING_TOTALS, upserts.limit(0))
            update.state.update(
                merged_rows=update.read(URL_TOTALS).count(), pending_rows=0
            )

    return start_updates(log, folder, process_batch, every, appends_to=[PENDING_TOTALS])


def _read_unmerged_totals(tables: TableSet) -> DataFrame:
    return tables.read(URL_TOTALS).unionByName(tables.read(PENDING_TOTALS))


def read_url_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals maintained by :func:`start_url_totals`, with one row per URL."""
    tables = TableSet(spark, folder)
    return (
        _merge_totals(_read_unmerged_totals(tables))
        if tables.state.get("pending_rows")
        else tables.read(URL_TOTALS)
    )


def _shift_dates(days: Iterable[date], *offsets: int) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def detect_spikes(hourly_hits: DataFrame, min_hits: int) -> DataFrame:
    """Return the hours in which a URL has at least ``min_hits`` hits and exceeds its total for the prior 24 hours."""
    prior_24h = Window.partitionBy("url").orderBy("hour_s").rangeBetween(-DAY, -HOUR)
    counts = hourly_hits.repartition("url").groupBy("url", "hour_s").agg(hit_sum())
    windowed = counts.withColumn(
        "hits_before", coalesce(F.sum("hits").over(prior_24h), lit(0))
    )
    return windowed.filter(
        (col("hits") >= min_hits) & (col("hits") > col("hits_before"))
    ).select(
        from_epoch("hour_s").alias("hour_start"),
        "url",
        "hits",
        "hits_before",
        day_of("hour_s").alias("hit_day"),
    )


def start_spike_alerts(
    log: DataFrame, folder: str, every: str | None = None, min_hits: int = 5
) -> StreamingQuery:
    """Maintain :func:`detect_spikes` results in :data:`ALERTS`; a late hit may raise, update or retract an alert.

    A hit affects only its own URL, on the same day and the next, so only those alerts are recomputed.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        counts = materialize(
            hourly_url_hits(select_hits(batch)).withColumn("hit_day", day_of("hour_s"))
        )
        days = _shift_dates(HOURLY_HITS.partitions_of(counts), 0, 1)
        urls = broadcast_if_small(counts.select("url").distinct())
        history = update.read(HOURLY_HITS, _shift_dates(days, -1, 0)).join(
            urls, "url", "left_semi"
        )
        recomputed = detect_spikes(history.unionByName(counts), min_hits).filter(
            is_in_dates("hit_day", days)
        )
        unchanged = update.read(ALERTS, days).join(urls, "url", "left_anti")
        update.replace_partitions(
            ALERTS, ALERTS.rebalanced(unchanged.unionByName(recomputed)), days
        )
        update.append(HOURLY_HITS, HOURLY_HITS.rebalanced(counts))

    return start_updates(log, folder, process_batch, every, appends_to=[HOURLY_HITS])
