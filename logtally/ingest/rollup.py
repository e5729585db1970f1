"""Incremental rollup of hits per day and URL, with exactly-once ingestion of new and late-arriving lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logtally.ingest.ledger import take_new_lines
from logtally.ingest.quarantine import screen_lines
from logtally.operators.hits import hit_sum, select_hits
from logtally.operators.rollups import daily_url_hits
from logtally.sources.scratch import materialize
from logtally.sources.snapshots import Table, TableSet, Update, updating

DAILY_HITS = Table(
    "daily_hits", "hit_day date, url string, hits bigint", partition_by="hit_day"
)


def create_rollup(log: DataFrame, folder: str) -> None:
    """Build the rollup from a log, overwriting any existing tables in ``folder``."""
    with updating(log.sparkSession, folder) as update:
        update.clear()
        update.replace(
            DAILY_HITS, DAILY_HITS.rebalanced(daily_url_hits(select_hits(log)))
        )


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of the rollup; the DataFrame stays valid after later updates."""
    return TableSet(spark, folder).read(DAILY_HITS)


def add_hits(update: Update, hits: DataFrame) -> set[date]:
    """Upsert hit counts into the rollup, reading and rewriting only the affected day partitions. Return those days."""
    new_counts = materialize(daily_url_hits(hits))
    affected_days = DAILY_HITS.partitions_of(new_counts)
    merged = (
        update.read(DAILY_HITS, affected_days)
        .unionByName(new_counts)
        .groupBy("hit_day", "url")
        .agg(hit_sum())
    )
    update.replace_partitions(DAILY_HITS, DAILY_HITS.rebalanced(merged), affected_days)
    return affected_days


def ingest_new_files(
    spark: SparkSession,
    source: str | DataFrame,
    folder: str,
    on_bad_line: str = "quarantine",
) -> None:
    """Merge unprocessed log files into the rollup. ``source`` is a folder or a DataFrame of lines."""
    with updating(spark, folder) as update:
        parsed = take_new_lines(update, source)
        if parsed is not None:
            add_hits(update, screen_lines(parsed, update, on_bad_line))


def diff_rollups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after`` with a ``change_kind`` relative to ``before``: inserted, updated or unchanged."""
    previous_hits = col("earlier_hits")
    change_kind = (
        when(previous_hits.isNull(), "inserted")
        .when(previous_hits != col("hits"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.withColumnRenamed("hits", "earlier_hits"), ["hit_day", "url"], "left"
    )
    return joined.select("hit_day", "url", "hits", change_kind.alias("change_kind"))
