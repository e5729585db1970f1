"""Queries over a store. Hits are aggregated by URL ID; only the results are decoded through the dictionary."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc

from logtally.functions.periods import UINT32_MODULUS, Period, parse_period
from logtally.functions.times import from_epoch
from logtally.operators.dictionary import decode, decode_small, look_up
from logtally.operators.hits import filter_by_periods, hit_count
from logtally.operators.joins import join_lookup
from logtally.operators.periods import validate_size, count_distinct_urls, top_n_rows
from logtally.operators.ranking import ranking_order, window_group_limit_threshold
from logtally.operators.rendering import with_response_parts, with_responses
from logtally.store.tables import Store

# Number of extra rows fetched with a small top-N result, to capture the IDs tied for last place.
_TOP_N_BUFFER = 200
_RANKING_SCHEMA = pa.schema(
    {
        "rank_no": "int64",
        "url_id": "int64",
        "url": "string",
        "hits": "int64",
        "n_results": "int64",
    }
)


def count(store: Store, prefix: str, calendar_years: bool = False) -> DataFrame:
    """Return one row with the ``distinct_urls`` count for the period given by ``prefix``."""
    return count_in_period(store, parse_period(prefix, calendar_years))


def popular(
    store: Store, prefix: str, size: int, calendar_years: bool = False
) -> DataFrame:
    """Return the top ``size`` URLs by hits in the period given by ``prefix``; ties sort by URL, then ID, ascending."""
    return get_popular_in_period(store, parse_period(prefix, calendar_years), size)


def count_in_period(store: Store, period: Period) -> DataFrame:
    """Run :func:`count` for an arbitrary period."""
    return count_distinct_urls(filter_by_periods(store.hits, period), "url_id")


def get_popular_in_period(store: Store, period: Period, size: int) -> DataFrame:
    """Run :func:`popular` for an arbitrary period. For a small ``size``, IDs below the top-N cutoff are not decoded."""
    counts = filter_by_periods(store.hits, period).groupBy("url_id").agg(hit_count())
    if validate_size(size) <= window_group_limit_threshold(counts.sparkSession):
        top_rows = (
            counts.orderBy(desc("hits")).take(size + _TOP_N_BUFFER) if size else []
        )
        min_hits = min((row.hits for row in top_rows[:size]), default=0)
        candidates = {url_id: hits for url_id, hits in top_rows if hits >= min_hits}
        if len(candidates) < size + _TOP_N_BUFFER:
            return _rank_on_driver(candidates, store.urls, size)
        counts = counts.filter(col("hits") >= min_hits)
    decoded = decode_small(counts, store.urls).select("url_id", "url", "hits")
    return top_n_rows(decoded, [*ranking_order(), asc("url_id")], size)


def _rank_on_driver(
    hits_by_id: dict[int, int], dictionary: DataFrame, size: int
) -> DataFrame:
    decoded = zip(
        hits_by_id, look_up(dictionary, list(hits_by_id)), hits_by_id.values()
    )
    top_rows = sorted(decoded, key=lambda row: (-row[2], row[1], row[0]))[:size]
    url_ids, urls, hits = ([row[i] for row in top_rows] for i in range(3))
    columns = [
        range(len(top_rows)),
        url_ids,
        urls,
        hits,
        [len(top_rows)] * len(top_rows),
    ]
    return dictionary.sparkSession.createDataFrame(
        pa.table(columns, schema=_RANKING_SCHEMA)
    )


def decode_log(store: Store) -> DataFrame:
    """Decode the store into a log with ``row_id``, ``ts``, ``url_id``, ``url`` and an ``is_known`` flag for the ID."""
    return decode(
        store.hits.select("row_id", from_epoch("epoch_s").alias("ts"), "url_id"),
        store.urls,
    )


def with_chunk_headers(df: DataFrame, store: Store) -> DataFrame:
    """Add the ``min_time`` and ``max_time`` of each row's chunk."""
    return join_lookup(df, store.headers, ["chunk_id"], "left")
