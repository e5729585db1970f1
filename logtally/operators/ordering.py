"""Distributed row numbering and running aggregates over a whole table.

A window without a partition key sorts all rows in a single task. These operators instead range-partition
the data, process the partitions in parallel, and combine them using one offset or carry-over value each.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from logtally.functions.columns import long_array
from logtally.operators.joins import (
    fits_broadcast,
    join_lookup,
    needs_repartition,
    shuffle_partitions,
    partition_count_for,
)
from logtally.sources.scratch import materialize
from logtally.sources.sizes import propagate_size

_MIN_LONG = -(2**63)
_SAMPLED_KEYS_PER_SLICE = 50
_MIN_SAMPLED_KEYS = 5000


def _sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID (``_stretch``) and an ID consecutive within it (``_tick``).

    The range bounds come from a sample, so the result is materialized before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_stretch": spark_partition_id(),
        "_tick": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _partition_sizes(sorted_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return sorted_df.groupBy(*group_cols, "_stretch").agg(
        count("*").alias("_rows"), F.min("_tick").alias("_first_tick")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    size_name: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``, and optionally the total row count as ``size_name``.

    ``order_by`` must have no ties. The result is physically sorted within and across partitions, and is
    cheap to read repeatedly and to measure.
    """
    sorted_df = _sort_into_range_partitions(df, order_by)
    partition_stats = sorted(
        _partition_sizes(sorted_df).collect()
    )  # one row per partition
    offsets = [0] * (partition_stats[-1]["_stretch"] + 1 if partition_stats else 1)
    total = 0
    for partition_id, n_rows, first_row_id in partition_stats:
        offsets[partition_id] = start + total - first_row_id
        total += n_rows
    numbered = sorted_df.select(
        *df.columns,
        (col("_tick") + long_array(offsets)[col("_stretch")]).alias(output_col),
    )
    return propagate_size(
        sorted_df,
        (
            numbered.withColumn(size_name, lit(total).cast("bigint"))
            if size_name
            else numbered
        ),
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    max_groups: int | None = None,
) -> DataFrame:
    """Add the zero-based row number within each group as ``output_col``, and the group size as ``group_rows``.

    A group may span many tasks. Pass ``max_groups``, an upper bound on the number of groups, to skip the
    jobs that would measure it.
    """
    sorted_df = _sort_into_range_partitions(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    join_keys = [*group_cols, "_stretch"]
    rows_before = F.sum("_rows").over(group_window.orderBy("_stretch")) - col("_rows")
    offsets = _partition_sizes(sorted_df, group_cols).select(
        *join_keys,
        (rows_before - col("_first_tick")).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_rows"),
    )
    if max_groups is not None and fits_broadcast(
        offsets, max_groups + shuffle_partitions(df)
    ):
        joined = sorted_df.join(broadcast(offsets), join_keys)
    else:
        joined = join_lookup(sorted_df, materialize(offsets), join_keys)
    return joined.select(
        *df.columns, (col("_tick") + col("_shift")).alias(output_col), "group_rows"
    )


def quantile_boundaries(
    df: DataFrame, key: str, n_slices: int, n_rows: int | None = None
) -> list[int]:
    """Return up to ``n_slices - 1`` ascending values of an integer key that split ``df`` into similar-sized slices.

    The boundaries come from a sample whose size depends only on ``n_slices``. Sampling affects balance,
    never results. Pass ``n_rows``, if known, to skip the count job.
    """
    sample_size = max(_SAMPLED_KEYS_PER_SLICE * n_slices, _MIN_SAMPLED_KEYS)
    sample = df.select(key).sample(
        sample_size / max(df.count() if n_rows is None else n_rows, sample_size), seed=0
    )
    keys = np.sort(sample.toArrow()[key].to_numpy())
    return (
        np.unique(keys[np.arange(1, n_slices) * len(keys) // n_slices]).tolist()
        if len(keys)
        else []
    )


def with_slices(
    df: DataFrame,
    key: str,
    output_col: str,
    like: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Bucket the numeric ``key`` by quantile, adding a slice number that is non-decreasing in ``key`` as ``output_col``.

    There are a few slices per shuffle partition, or per task required for ``n_rows`` if that is more.
    Slices are of similar size for any key distribution, unless many keys are equal. If ``like`` is given,
    the boundaries are computed from its keys instead.
    """
    n_slices = 4 * partition_count_for(df, n_rows or 0)
    boundaries = (
        quantile_boundaries(df, key, n_slices, n_rows)
        if like is None
        else quantile_boundaries(like, key, n_slices)
    )
    splits = [
        float("-inf"),
        *sorted({float(boundary) for boundary in boundaries or [0]}),
        float("inf"),
    ]
    sliced = Bucketizer(splits=splits, inputCol=key, outputCol=output_col).transform(df)
    return sliced.withColumn(output_col, col(output_col).cast("int"))


def with_running_max(
    df: DataFrame, key: str, value_col: str, output_col: str, initial: int | None = None
) -> DataFrame:
    """Add the running maximum of the integer ``value_col``, ordered by the unique ``key``, as ``output_col``.

    ``initial`` is the maximum of any data preceding ``df``, such as earlier batches of a stream.
    """
    n_rows = df.count()
    sliced = with_slices(df, key, "_slice", n_rows=n_rows)
    max_by_slice = dict(
        sliced.groupBy("_slice").agg(F.max(value_col)).collect()
    )  # one row per slice
    slice_maxima = (
        max_by_slice.get(index, _MIN_LONG)
        for index in range(max(max_by_slice, default=0))
    )
    prefix_maxima = long_array(
        accumulate(slice_maxima, max, initial=_MIN_LONG if initial is None else initial)
    )
    if needs_repartition(df, n_rows):
        # Assign slices round-robin: hash partitioning would give some tasks three times the average load.
        sliced = sliced.repartitionById(partition_count_for(df, n_rows), "_slice")
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.withColumn(
        output_col,
        greatest(F.max(value_col).over(running_window), prefix_maxima[col("_slice")]),
    ).drop("_slice")
