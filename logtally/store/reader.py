"""A reader that opens a persisted store once and serves repeated queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from logtally.functions.periods import Period, parse_period
from logtally.functions.requests import KINDS
from logtally.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    DAY,
    GRAINS,
    floor_to,
    from_epoch,
    period_start,
)
from logtally.operators.dictionary import look_up
from logtally.operators.hits import filter_by_periods, hit_count, hit_sum
from logtally.sources.snapshots import TableSet
from logtally.store.queries import count_in_period, get_popular_in_period
from logtally.store.tables import HEADERS_ACCURATE_KEY, Store, store_from_tables

# Above this number of chunks, cached headers are merged into one per day.
MAX_CACHED_HEADERS = 100_000

_DRILL_DOWN_SCHEMA = """grain string, period_start timestamp_ntz, hits bigint, distinct_urls bigint,
    top_url_id bigint, top_hits bigint, top_url string, is_chosen boolean"""


class StoreReader:
    """A snapshot of the store in a folder. The manifest, file listings and headers are loaded once, on opening.

    Queries prune chunks whose header does not overlap the requested period. Unverified headers are not used
    for pruning, so a wrong header never affects results; such a store is still pruned by row timestamps.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        tables = TableSet(spark, folder)
        self.store = store_from_tables(tables)
        self._spans = (
            _load_chunk_bounds(self.store.headers)
            if tables.state.get(HEADERS_ACCURATE_KEY)
            else None
        )

    def chunks_of(self, period: Period) -> Store:
        """Prune the store to the chunk ID range that covers all headers overlapping a period."""
        if self._spans is None:
            return self.store
        first_ids, last_ids, min_times, max_times = self._spans
        overlaps = (max_times >= period.lo_s) & (min_times < period.hi_s)
        if overlaps.all():
            return self.store
        predicate = lit(False)
        if overlaps.any():
            predicate = col("chunk_id").between(
                int(first_ids[overlaps].min()), int(last_ids[overlaps].max())
            )
        return self.store._replace(hits=self.store.hits.filter(predicate))

    def answer(
        self, kind: str, prefix: str, size: int = 0, calendar_years: bool = False
    ) -> DataFrame:
        """Run a ``count`` or ``popular`` query; see :mod:`logtally.store.queries`."""
        if kind not in KINDS:
            raise ValueError(
                f"unknown kind {kind!r}; expected one of {', '.join(KINDS)}"
            )
        period = parse_period(prefix, calendar_years)
        pruned = self.chunks_of(period)
        return (
            count_in_period(pruned, period)
            if kind == "count"
            else get_popular_in_period(pruned, period, size)
        )

    def breakdown(self, period: Period, grain: str) -> DataFrame:
        """Aggregate a period's hits into calendar buckets of the given grain, omitting empty buckets.

        The columns are ``period_start``, ``hits``, ``distinct_urls``, ``top_url_id`` (the smallest ID on
        a tie), its ``top_hits``, and ``first_s`` and ``last_s``, the epoch seconds of the first and last hit.
        """
        time_aggs = F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s")
        hits = filter_by_periods(self.chunks_of(period).hits, period)
        hits = hits.selectExpr("url_id", "epoch_s AS first_s", "epoch_s AS last_s")
        counts = hits.groupBy(
            period_start("first_s", grain).alias("start_s"), "url_id"
        ).agg(hit_count(), *time_aggs)
        top_aggs = F.min(struct(-col("hits"), "url_id"))["url_id"].alias(
            "top_url_id"
        ), F.max("hits").alias("top_hits")
        by_period = counts.groupBy(from_epoch("start_s").alias("period_start"))
        return by_period.agg(
            hit_sum(), count("*").alias("distinct_urls"), *top_aggs, *time_aggs
        )

    def drill_down(self) -> DataFrame:
        """Compute the :meth:`breakdown` by year, then by month within the busiest year, and so on down to seconds.

        Each row also has its ``grain``, its ``top_url``, and ``is_chosen``, which marks the period expanded at
        the next level; ties go to the earliest period. An empty store returns no rows.
        """
        period = Period(CALENDAR_START, CALENDAR_END)
        levels = []
        for grain in GRAINS:
            level = (
                self.breakdown(period, grain).withColumn("grain", lit(grain)).toArrow()
            )  # one row per time bucket
            level = level.sort_by([("hits", "descending"), ("first_s", "ascending")])
            levels.append(
                level.append_column("is_chosen", pa.array(np.arange(len(level)) == 0))
            )
            if len(level):
                period = Period(
                    level["first_s"][0].as_py(), level["last_s"][0].as_py() + 1
                )
        all_levels = pa.concat_tables(levels)
        urls = pa.array(
            look_up(self.store.urls, all_levels["top_url_id"].to_pylist()), pa.string()
        )
        spark = self.store.urls.sparkSession
        schema = StructType.fromDDL(_DRILL_DOWN_SCHEMA)
        return spark.createDataFrame(
            all_levels.append_column("top_url", urls).select(schema.names), schema
        )


def answer(
    spark: SparkSession,
    folder: str,
    kind: str,
    prefix: str,
    size: int = 0,
    calendar_years: bool = False,
) -> DataFrame:
    """Open a store and run a single query."""
    return StoreReader(spark, folder).answer(kind, prefix, size, calendar_years)


def _load_chunk_bounds(headers: DataFrame) -> list[np.ndarray]:
    """Collect the first and last chunk ID and the min and max time of each chunk or daily group of chunks."""
    chunks = headers.selectExpr(
        "chunk_id AS first_id", "chunk_id AS last_id", "min_time", "max_time"
    )
    bounds = chunks.limit(MAX_CACHED_HEADERS + 1).toArrow()
    if len(bounds) > MAX_CACHED_HEADERS:
        aggs = F.min("first_id"), F.max("last_id"), F.min("min_time"), F.max("max_time")
        bounds = (
            chunks.groupBy(floor_to("min_time", DAY).alias("day_s"))
            .agg(*aggs)
            .drop("day_s")
            .toArrow()
        )
    return [column.to_numpy() for column in bounds.columns]
