"""Skew-aware join and repartitioning utilities."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from logtally.sources.scratch import materialize
from logtally.sources.sizes import FIELD_BYTES, measure_size, propagate_size

# Session config keys: the maximum measured size of a broadcast table, the target rows per key and task
# in a shuffle join, and the target rows per task when sorting or aggregating a full log.
BROADCAST_BYTES = "spark.logtally.broadcastBytes"
ROWS_PER_SALT = "spark.logtally.rowsPerSalt"
ROWS_PER_TASK = "spark.logtally.rowsPerTask"
_DEFAULTS = {
    BROADCAST_BYTES: 64 * 2**20,
    ROWS_PER_SALT: 200_000,
    ROWS_PER_TASK: 500_000,
}

_ROW_OVERHEAD = 16
_MAX_PUSHDOWN_KEYS = 200
_BITMAP_WORDS = 2**21
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 100
_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def _get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def needs_repartition(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` exceeds :data:`ROWS_PER_TASK` per task at Spark's guaranteed shuffle parallelism."""
    n_tasks = min(
        shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return n_rows > n_tasks * _get_setting(df.sparkSession, ROWS_PER_TASK)


def partition_count_for(df: DataFrame, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within :data:`ROWS_PER_TASK`."""
    return max(
        shuffle_partitions(df),
        math.ceil(n_rows / _get_setting(df.sparkSession, ROWS_PER_TASK)),
    )


def repartition_if_large(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Repartition a table of about ``n_rows`` by ``keys`` to bound the rows per task in a window or aggregation.

    Adaptive query execution (AQE) only coalesces the partitions of these stages. Small tables are left to AQE.
    """
    return (
        df.repartition(partition_count_for(df, n_rows), *keys)
        if needs_repartition(df, n_rows)
        else df
    )


def aggregate_with_repartition(
    df: DataFrame, n_rows: int, on: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate by a mostly unique key using :func:`repartition_if_large`. Hot keys are pre-aggregated map-side."""
    if not needs_repartition(df, n_rows):
        return df.groupBy(*on).agg(agg_expr)
    hot_keys = broadcast(find_hot_keys(sample_keys(df, on)))
    is_hot = xxhash64(*on) == col("_hot_key")
    hot_df, cold_df = (
        df.join(hot_keys, is_hot, how) for how in ("left_semi", "left_anti")
    )
    return (
        repartition_if_large(cold_df, n_rows, *on)
        .groupBy(*on)
        .agg(agg_expr)
        .union(hot_df.groupBy(*on).agg(agg_expr))
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before a step that multiplies rows.

    Without an explicit partition count, AQE would coalesce the partitions based on their small input size.
    """
    return df.repartition(shuffle_partitions(df), key)


def fits_broadcast(df: DataFrame, n_rows: int, variable_bytes: int = 0) -> bool:
    """Return whether ``n_rows`` rows of ``df``, with ``variable_bytes`` of text in total, fit the broadcast threshold."""
    estimated_bytes = (
        n_rows * (_ROW_OVERHEAD + FIELD_BYTES * len(df.columns)) + variable_bytes
    )
    return estimated_bytes <= _get_setting(df.sparkSession, BROADCAST_BYTES)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold."""
    return fits_broadcast(df, *measure_size(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized table if it is small enough. Use for joins without hot keys."""
    return broadcast(df) if is_broadcastable(df) else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to the rows that match ``keys``, which should be materialized.

    A small key set is broadcast to avoid shuffling the table. A very small single-column set is pushed
    down to the scan, which can then skip row groups.
    """
    if (
        measure_size(keys).rows <= _MAX_PUSHDOWN_KEYS
        and is_broadcastable(keys)
        and len(keys.columns) == 1
    ):
        return df.filter(col(keys.columns[0]).isin([key for (key,) in keys.collect()]))
    return df.join(broadcast_if_small(keys), keys.columns, "left_semi")


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join a materialized batch, unique on the ``on`` columns, against a much larger existing table."""
    return batch_df.join(
        filter_by_keys(
            existing_df.select(*on), propagate_size(batch_df, batch_df.select(*on))
        ),
        list(on),
        "left_anti",
    )


def prefilter_by_bitmap(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Prefilter ``df`` against a large key set using a broadcast bitmap of bounded size. Allows false positives."""
    key_hash = xxhash64(on)
    word = pmod(shiftright(key_hash, 6), _BITMAP_WORDS).alias("_word")
    bit = pmod(key_hash, 64).cast("int")
    bitmap = keys.groupBy(word).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias("_bits")
    )
    probed = df.select("*", word).join(broadcast(bitmap), "_word")
    return probed.filter(getbit("_bits", bit) == 1).select(*df.columns)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup``, using a broadcast join if ``lookup`` is small, else :func:`salted_join`.

    ``lookup`` is evaluated twice, so it should be a stored or materialized table.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def content_hash(df: DataFrame) -> Column:
    """Hash all hashable columns of a row, so that rows are distributed deterministically across task retries."""
    return xxhash64(
        *(name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE.search(dtype))
    )


def sample_keys(df: DataFrame, on: Sequence[str], *extra_columns: str) -> DataFrame:
    """Sample rows for :func:`find_hot_keys`, selecting the key hash as ``_hot_key`` plus any ``extra_columns``."""
    return df.select(xxhash64(*on).alias("_hot_key"), *extra_columns).sample(
        _sample_fraction(df), seed=0
    )


def find_hot_keys(sample: DataFrame) -> DataFrame:
    """Return the most frequent ``_hot_key`` values and the number of ``_salts`` each needs, capped for broadcasting."""
    n_salts = ceil(
        col("count")
        / _sample_fraction(sample)
        / _get_setting(sample.sparkSession, ROWS_PER_SALT)
    )
    hot_keys = (
        sample.groupBy("_hot_key")
        .count()
        .select("_hot_key", n_salts.alias("_salts"))
        .filter("_salts > 1")
    )
    return materialize(hot_keys.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS))


def estimate_source_rows(sample: DataFrame) -> int:
    """Estimate the source table's row count from a materialized :func:`sample_keys` result."""
    return round(measure_size(sample).rows / _sample_fraction(sample))


def _sample_fraction(df: DataFrame) -> float:
    return min(
        1.0, _SAMPLED_ROWS_PER_SALT / _get_setting(df.sparkSession, ROWS_PER_SALT)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``df`` across multiple tasks.

    Hot keys are detected by sampling. Each gets salts in proportion to its row count, and only ``lookup``
    rows with a hot key are replicated. Sampling affects partitioning, never the join result. The salt is
    derived from a hash of the row's content, so rows should differ in at least one column.
    """
    hot_keys = find_hot_keys(sample_keys(df, on))
    row_hash = content_hash(df)
    key_hash = xxhash64(*(col(name).cast(dict(df.dtypes)[name]) for name in on))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined = side_df.withColumn("_hot_key", key_hash).join(
            broadcast(hot_keys), "_hot_key", "left"
        )
        return joined.fillna({"_salts": 1})

    salted_df = with_salt_count(df).select(
        *df.columns, pmod(row_hash, "_salts").alias("_salt")
    )
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
