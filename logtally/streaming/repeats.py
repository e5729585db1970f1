"""Join two streaming logs to find site searches that the gateway repeats shortly afterwards.

Each log goes through a gate that counts its hits per URL and second. The counts feed a stream-stream
interval join, whose watermarks evict state that can no longer match an on-time hit. The join key is the
URL plus a time bucket, so a hot URL is spread across tasks, and each of its per-second counts is compared
with two buckets rather than with all buffered state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from logtally.functions.times import DAY, MINUTE, floor_to, from_epoch
from logtally.sources.snapshots import Table, TableSet, Update
from logtally.streaming.gate import (
    WatermarkGate,
    GatedQuery,
    to_event_interval,
    to_event_time,
    check_resume_settings,
)

LOG_NAMES = ("site", "gateway")

_RESULT_SCHEMA = "site_hits bigint, gateway_hits bigint, first_repeat_ts timestamp_ntz"

# Partial join results from each batch, with one row per site URL, second and delivery.
MATCHES = Table(
    "matches", f"url string, ts timestamp_ntz, delivery bigint, {_RESULT_SCHEMA}"
)


def start_repeats(
    site: DataFrame,
    gateway: DataFrame,
    folder: str,
    every: str | None = None,
    within_s: int = MINUTE,
    lateness_s: int = DAY,
) -> GatedQuery:
    """Match each site hit with gateway hits for the same URL 0 to ``within_s`` seconds later, in any arrival order.

    A hit is late if its own log has already had a hit more than ``lateness_s`` newer. Late hits are excluded
    from all counts and reported by :func:`late_hits`. A match is written as soon as both hits have arrived, so
    :func:`read_repeated_searches` is complete whenever the job has caught up. While one log is lagging or
    idle, the other log's hits stay in the join state, since they may still be matched.
    """
    if min(within_s, lateness_s) < 0:
        raise ValueError("within_s and lateness_s must not be negative")
    gates = [
        WatermarkGate(f"{folder}/{name}", grace_s=lateness_s) for name in LOG_NAMES
    ]
    bucket_s = within_s + 1

    def read_on_time_counts(gate: WatermarkGate, name: str) -> DataFrame:
        counts = gate.deliveries(site.sparkSession).withColumn(
            "time", to_event_time("start_s")
        )
        # Spark drops rows exactly at the watermark, so keep it one second behind the oldest on-time hit.
        return counts.withWatermark("time", to_event_interval(lateness_s + 1)).alias(
            name
        )

    def write_matches(pairs: DataFrame, update: Update) -> None:
        check_resume_settings(update, within_s)
        by_search = pairs.groupBy("url", "ts", "delivery", "site_hits")
        matches = by_search.agg(
            F.sum("gateway_hits").alias("gateway_hits"),
            F.min("repeat_ts").alias("first_repeat_ts"),
        )
        update.append(MATCHES, matches.sortWithinPartitions("ts"))

    def join_streams() -> DataFrame:
        site_counts, gateway_counts = map(read_on_time_counts, gates, LOG_NAMES)
        bucket = floor_to("start_s", bucket_s)
        bucketed_gateway = gateway_counts.withColumn(
            "site_slot", explode(array(bucket, bucket - bucket_s))
        )
        interval_end = col("site.time") + expr(
            f"INTERVAL {to_event_interval(within_s)}"
        )
        within_interval = col("gateway.time").between(col("site.time"), interval_end)
        key_conditions = [
            expr("site.url = gateway.url"),
            floor_to("site.start_s", bucket_s) == col("site_slot"),
        ]
        return site_counts.join(
            bucketed_gateway, [*key_conditions, within_interval]
        ).select(
            "site.url",
            "site.delivery",
            from_epoch("site.start_s").alias("ts"),
            from_epoch("gateway.start_s").alias("repeat_ts"),
            *(col(f"{name}.hits").alias(f"{name}_hits") for name in LOG_NAMES),
        )

    return GatedQuery(
        dict(zip(gates, (site, gateway))),
        join_streams,
        folder,
        write_matches,
        every,
        appends_to=[MATCHES],
    )


def read_repeated_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``site_hits``, matching ``gateway_hits`` and ``first_repeat_ts`` per repeated ``url`` and ``ts``.

    When the site hits for one second span several deliveries, each delivery matches all of the same gateway
    hits, so ``gateway_hits`` is the maximum across deliveries rather than the sum.
    """
    first_repeat_ts = F.min("first_repeat_ts").alias("first_repeat_ts")
    matches = TableSet(spark, folder).read(MATCHES).repartition("url", "ts")
    by_delivery = matches.groupBy("url", "ts", "delivery", "site_hits")
    by_second = by_delivery.agg(
        F.sum("gateway_hits").alias("gateway_hits"), first_repeat_ts
    ).groupBy("url", "ts")
    return by_second.agg(
        F.sum("site_hits").alias("site_hits"),
        F.max("gateway_hits").alias("gateway_hits"),
        first_repeat_ts,
    )


def late_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late hits from both logs, labeled with their ``log_name``."""
    site, gateway = (
        WatermarkGate(f"{folder}/{name}")
        .late_hits(spark)
        .withColumn("log_name", lit(name))
        for name in LOG_NAMES
    )
    return site.union(gateway)
