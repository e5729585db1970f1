"""Streaming detection of level shifts in daily hits per URL.

A watermark gate aggregates hits by URL and day. Downstream, Spark's state store holds the CUSUM state of each
recently searched URL (see :mod:`logtally.models.cusum`). The per-group overhead of calling Python far exceeds
the cost of evaluating one URL, so URLs are hashed into *shards*. A shard is processed only when it has new
hits, or when its event-time timeout signals that inactivity has caused one of its URLs to shift or become idle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtally.functions.times import DAY, HOUR
from logtally.models.cusum import CusumState, CusumConfig, LevelShift
from logtally.sources.snapshots import Table, Update
from logtally.streaming.gate import (
    EVENT_TIME_ORIGIN,
    WatermarkGate,
    GatedQuery,
    to_event_interval,
    to_event_time,
    check_resume_settings,
)

NUM_SHARDS = 2048

_RESULT_SCHEMA = "direction string, hits bigint, usual_hits bigint, score double"
_STATE_SCHEMA = """next_day int, url array<string>, up array<double>, down array<double>,
    days array<array<int>>, hits array<array<bigint>>"""

SHIFTS = Table("shifts", f"url string, hit_day date, {_RESULT_SCHEMA}")


def start_level_shifts(
    log: DataFrame,
    folder: str,
    every: str | None = None,
    rule: CusumConfig = CusumConfig(),
    grace_s: int = HOUR,
    shards: int = NUM_SHARDS,
) -> GatedQuery:
    """Append each UTC day's shifts to :data:`SHIFTS` exactly once, when event time is ``grace_s`` past the day's end.

    Hits for a closed day are excluded from all counts and routed to :func:`late_hits`. Days without hits count
    as 0, including days before the log starts. A URL is evicted from state once its baseline has no hits and
    both cumulative sums are 0.

    The number of ``shards`` does not affect results, but cannot change after the stream has started. A shard's URLs
    are loaded and stored together, so aim for at most a few tens of thousands of URLs per shard in a batch.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    gate = WatermarkGate(f"{folder}/gate", DAY, grace_s)

    def write_batch(shifts: DataFrame, update: Update) -> None:
        check_resume_settings(update, *astuple(rule), shards)
        update.append(
            SHIFTS,
            SHIFTS.rebalanced(shifts.withColumn("hit_day", date_from_unix_date("day"))),
        )

    def build_shift_stream() -> DataFrame:
        # Spark drops rows exactly at the watermark and a batch may not advance the clock, so the watermark must lag it.
        counts = (
            gate.deliveries(log.sparkSession)
            .withColumn("clock", to_event_time("clock_s"))
            .drop("delivery")
        )
        sharded = counts.withColumn("shard", pmod(xxhash64("url"), lit(shards)))
        by_shard = sharded.withWatermark("clock", to_event_interval(1)).groupBy("shard")
        return by_shard.applyInPandasWithState(
            _make_shift_detector(rule, grace_s),
            outputStructType=f"url string, day int, {_RESULT_SCHEMA}",
            stateStructType=_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )

    return GatedQuery(
        {gate: log}, build_shift_stream, folder, write_batch, every, appends_to=[SHIFTS]
    )


def late_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits that arrived after their daily window had closed."""
    return WatermarkGate(f"{folder}/gate").late_hits(spark)


def read_tracked_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URLs in the state store, with their cumulative sums ``up`` and ``down`` prior to ``next_day``."""
    state = (
        spark.read.format("statestore")
        .load(f"{folder}/checkpoint")
        .select("value.groupState.*")
    )
    urls = state.select("next_day", inline(arrays_zip("url", "up", "down")))
    return urls.select(
        "url", date_from_unix_date("next_day").alias("next_day"), "up", "down"
    )


def _make_shift_detector(
    rule: CusumConfig, grace_s: int
) -> Callable[..., Iterator[pd.DataFrame]]:
    def deserialize_state(state: GroupState) -> dict[str, CusumState]:
        if not state.exists:
            return {}
        day, *columns = state.get
        return {
            url: CusumState(day, up, down, dict(zip(days, hits)))
            for url, up, down, days, hits in zip(*columns)
        }

    def get_timeout_day(cusums: Iterable[CusumState], first_open_day: int) -> int:
        days = set()
        for cusum in cusums:
            days.add(cusum.next_eventful_day(rule))
            if first_open_day in days:
                break
        return min(days)

    def process_shard(
        _shard: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        cusums = deserialize_state(state)
        clock_s = state.getCurrentWatermarkMs() + EVENT_TIME_ORIGIN + 1
        for pdf in () if state.hasTimedOut else batches:
            clock_s = max([clock_s, *pdf["clock_s"].tolist()])
            for url, start_s, hits in zip(
                *(pdf[name].tolist() for name in ("url", "start_s", "hits"))
            ):
                day = start_s // DAY
                cusum = cusums.get(url) or cusums.setdefault(url, CusumState(day))
                cusum.day, cusum.hits[day] = (
                    min(cusum.day, day),
                    cusum.hits.get(day, 0) + hits,
                )
        first_open_day = (clock_s - grace_s) // DAY
        shifts = [
            (url, *shift)
            for url, cusum in cusums.items()
            for shift in cusum.judge_until(first_open_day, rule)
        ]

        if active := {url: cusum for url, cusum in cusums.items() if not cusum.is_idle}:
            entries = (
                (url, c.up, c.down, list(c.hits), list(c.hits.values()))
                for url, c in active.items()
            )
            state.update((first_open_day, *map(list, zip(*entries))))
            # A timeout fires only once the watermark exceeds it, and the watermark lags the clock by one second.
            closes_at_s = (
                get_timeout_day(active.values(), first_open_day) + 1
            ) * DAY + grace_s
            state.setTimeoutTimestamp(closes_at_s - 2 - EVENT_TIME_ORIGIN)
        else:
            state.remove()
        if shifts:
            yield pd.DataFrame(shifts, columns=["url", *LevelShift._fields])

    return process_shard
