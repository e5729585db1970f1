"""Chunk access statistics for a workload, used to decide what to cache and when to compact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from logtally.operators.layout import chunks_to_read
from logtally.operators.ranges import RANGE
from logtally.sources.scratch import materialize
from logtally.store.queries import count_ranges
from logtally.store.tables import Store


def count_requests_per_chunk(store: Store, validated_requests: DataFrame) -> DataFrame:
    """Count the valid requests that overlap (``n_requests``) and fully cover (``n_whole``) each chunk header."""
    ranges = materialize(
        validated_requests.filter("status = 'ok'")
        .groupBy(*RANGE)
        .agg(count("*").alias("n_requests"))
    )
    request_counts = (
        chunks_to_read(store.headers, ranges)
        .groupBy("chunk_id")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum(when(col("fully_inside"), col("n_requests"))).alias("n_whole"),
        )
    )
    return (
        store.headers.select("chunk_id")
        .join(request_counts, "chunk_id", "left")
        .fillna(0)
    )


def compute_read_cost(store: Store, ranges: DataFrame) -> DataFrame:
    """Return the chunks and rows read after header-based pruning for each range, along with its actual ``hits``.

    Far more rows than hits indicates that chunks overlap in time; fewer indicates incorrect headers.
    """
    chunk_sizes = store.hits.groupBy("chunk_id").agg(count("*").alias("n_rows"))
    selected_chunks = chunks_to_read(
        store.headers, ranges.select("range_id", *RANGE)
    ).join(chunk_sizes, "chunk_id", "left")
    costs = selected_chunks.groupBy("range_id").agg(
        count("*").alias("chunks_read"), F.sum("n_rows").alias("rows_read")
    )
    counts_with_costs = (
        count_ranges(store, ranges).join(costs, "range_id", "left").fillna(0)
    )
    return counts_with_costs.select("range_id", "chunks_read", "rows_read", "hits")
