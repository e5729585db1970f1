"""Top-N ranking per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, desc, sort_array, struct

from logtally.operators.ordering import with_group_row_number


def ranking_order(key: str = "url", measure: str = "hits") -> list[Column]:
    """Return the top-N sort order: ``measure`` descending, with ties broken by ``key`` for deterministic results."""
    return [desc(measure), asc(key)]


def window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest top-N limit that Spark applies map-side, before shuffling a group's rows to one task."""
    return max(0, int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group, with a zero-based ``rank_no``.

    Small limits are applied before the shuffle. Larger ones use a distributed sort, so neither case
    requires a single task to sort a whole group.
    """
    if size > window_group_limit_threshold(df.sparkSession):
        return (
            with_group_row_number(df, group_cols, order_by, "rank_no")
            .filter(col("rank_no") < size)
            .select(*df.columns, "rank_no")
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top = df.withColumn("_place", row_number).filter(col("_place") <= size)
    return top.select(*df.columns, (col("_place") - 1).cast("bigint").alias("rank_no"))


def collect_ranked_list(key: str = "url") -> Column:
    """Aggregate the rows of one top-N list into ``array<struct<rank_no, key, hits>>``, in rank order."""
    return sort_array(collect_list(struct("rank_no", key, "hits")))
