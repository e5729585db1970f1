"""Replay a stored table through a streaming job in batches, to backfill the job from historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.ordering import quantile_boundaries
from logtally.sources.scratch import create_scratch_folder
from logtally.sources.tables import PARQUET_OPTIONS

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, key: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split a table into up to ``num_batches`` similarly sized batches of consecutive integer ``key`` ranges."""
    batches, remaining = [], df
    for boundary in quantile_boundaries(df, key, num_batches):
        within_boundary = col(key) <= boundary
        batches.append(remaining.filter(within_boundary))
        remaining = df.filter(~within_boundary)
    return [*batches, remaining]


def replay(
    df: DataFrame,
    key: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream a table through a job in ``key`` order.

    ``start_query`` must start a query that terminates once it has processed all available data. The query
    is restarted from its checkpoint after each batch is written.
    """
    replay_streams([df], key, start_query, num_batches)


def replay_streams(
    tables: Sequence[DataFrame],
    key: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Like :func:`replay`, for a job with several input streams, each replayed in its own ``key`` order."""
    spark = tables[0].sparkSession
    input_folders = [create_scratch_folder(spark, "inbox") for _ in tables]
    for batches in zip_longest(
        *(split_into_batches(df, key, num_batches) for df in tables)
    ):
        for batch, input_folder in zip(batches, input_folders):
            if batch is not None:
                batch.write.options(**PARQUET_OPTIONS).parquet(
                    input_folder, mode="append"
                )
        streams = (
            spark.readStream.schema(df.schema).parquet(input_folder)
            for df, input_folder in zip(tables, input_folders)
        )
        start_query(*streams).awaitTermination()
