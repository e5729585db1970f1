"""Integrity checks for a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, lit, when

from logtally.operators.joins import join_lookup
from logtally.operators.ordering import with_slices
from logtally.sources.scratch import materialize
from logtally.store.tables import Store

_COUNT_COLUMNS = ["n_rows", "rows_outside", "order_breaks", "unknown_rows"]


def audit(store: Store) -> DataFrame:
    """Return each chunk's header state and its counts of out-of-bounds, out-of-order and unknown-ID rows.

    ``header_state`` is the first match among ``missing``, ``no_rows``, ``incomplete``,
    ``too_narrow``, ``too_wide`` and ``ok``.
    """
    header_state = (
        when(col("has_header").isNull(), "missing")
        .when(col("n_rows") == 0, "no_rows")
        .when(expr("min_time IS NULL OR max_time IS NULL"), "incomplete")
        .when(col("rows_outside") > 0, "too_narrow")
        .when(expr("min_time != earliest OR max_time != latest"), "too_wide")
        .otherwise("ok")
    )
    headers = store.headers.withColumn("has_header", lit(True))
    chunk_stats = (
        _compute_chunk_stats(store)
        .join(headers, "chunk_id", "full")
        .fillna(0, _COUNT_COLUMNS)
    )
    return chunk_stats.select(
        "chunk_id", "n_rows", header_state.alias("header_state"), *_COUNT_COLUMNS[1:]
    )


def find_orphaned_ids(store: Store) -> DataFrame:
    """Return the IDs referenced by hits but missing from the dictionary; usually few, even for a large dictionary."""
    return (
        store.hits.select("url_id").distinct().join(store.urls, "url_id", "left_anti")
    )


def _compute_chunk_stats(store: Store) -> DataFrame:
    """Check each chunk's slices in parallel, then the slice boundaries, so that a large chunk does not cause skew."""
    hits = with_slices(
        store.hits.select("chunk_id", "pos", "epoch_s", "url_id"), "pos", "slice"
    )
    hits = join_lookup(hits, store.headers.dropna(), ["chunk_id"], "left")
    hits = join_lookup(
        hits,
        materialize(find_orphaned_ids(store)).withColumn("lost", lit(True)),
        ["url_id"],
        "left",
    )
    out_of_bounds = ~col("epoch_s").between(col("min_time"), col("max_time"))
    hits = hits.select(
        "chunk_id", "slice", "pos", "epoch_s", "lost", out_of_bounds.alias("outside")
    )

    slice_window = Window.partitionBy("chunk_id", "slice").orderBy("pos")
    epoch_s = col("epoch_s")
    prev_s = col("previous")
    next_s = col("following")
    slice_stats = (
        hits.withColumns(
            {
                "previous": lag(epoch_s).over(slice_window),
                "following": lead(epoch_s).over(slice_window),
            }
        )
        .groupBy("chunk_id", "slice")
        .agg(
            count("*").alias("n_rows"),
            count_if("outside").alias("rows_outside"),
            count_if(epoch_s < prev_s).alias("order_breaks"),
            count_if("lost").alias("unknown_rows"),
            F.min(epoch_s).alias("earliest"),
            F.max(epoch_s).alias("latest"),
            F.min(when(prev_s.isNull(), epoch_s)).alias("opens_with"),
            F.min(when(next_s.isNull(), epoch_s)).alias("closes_with"),
        )
    )
    out_of_order = col("opens_with") < lag("closes_with").over(
        Window.partitionBy("chunk_id").orderBy("slice")
    )
    return (
        slice_stats.withColumn(
            "order_breaks", col("order_breaks") + when(out_of_order, 1).otherwise(0)
        )
        .groupBy("chunk_id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
