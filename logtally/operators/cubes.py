"""Iceberg cubes: the cells, across all grouping sets, that have at least a minimum share of the hits.

A cell never has more hits than its ancestors (the Apriori property), so a value that is infrequent on its own
cannot appear in a frequent cell. Such values are set to null before rows are exploded into grouping sets,
which collapses each dimension's long tail. Distinct counts are expensive and computed only for frequent cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, getbit, isnull, lit, struct, when

from logtally.operators.hits import hit_sum
from logtally.operators.joins import join_lookup, repartition_by_key
from logtally.sources.scratch import materialize, materialize_columns
from logtally.sources.sizes import propagate_size


def iceberg_cube(
    counts: DataFrame, dimensions: Sequence[str], min_share: float | Fraction
) -> DataFrame:
    """Return ``hits`` and ``distinct_urls`` for every cell with at least ``min_share`` of all hits.

    The threshold uses exact arithmetic. ``counts`` holds the ``hits`` per ``url`` and combination of
    dimension values. Rolled-up dimensions are null in the output, so an input row with a null dimension
    contributes only to cells that roll up that dimension.
    """
    if not 0 <= min_share <= 1:
        raise ValueError("min_share must lie between 0 and 1")
    counts = materialize_columns(counts.select(*dimensions, "url", "hits"))
    min_hits = math.ceil(
        Fraction(str(min_share)) * (counts.agg(hit_sum()).first().hits or 0)
    )
    is_frequent = col("hits") >= min_hits

    by_dimension = counts.groupingSets([[name] for name in dimensions], *dimensions)
    frequent_values = materialize(by_dimension.agg(hit_sum()).filter(is_frequent))
    for name in dimensions:
        lookup = propagate_size(
            frequent_values,
            frequent_values.select(name, col(name).alias("_frequent")).dropna(),
        )
        counts = (
            join_lookup(counts, lookup, [name], "left")
            .drop(name)
            .withColumnRenamed("_frequent", name)
        )

    base_cuboid = counts.groupBy(*dimensions).agg(hit_sum())
    frequent_cells = materialize(
        _explode_cells(base_cuboid, dimensions)
        .groupBy("_cell")
        .agg(hit_sum())
        .filter(is_frequent)
    )
    # Repartition by url first to colocate each url's cells, so the exploded rows need no shuffle.
    cell_urls = join_lookup(
        _explode_cells(repartition_by_key(counts, "url"), dimensions).select(
            "_cell", "url"
        ),
        frequent_cells,
        ["_cell"],
    )
    distinct_counts = (
        cell_urls.distinct()
        .groupBy("_cell", "hits")
        .agg(count("*").alias("distinct_urls"))
    )
    return distinct_counts.select("_cell.*", "hits", "distinct_urls")


def _explode_cells(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one ``_cell`` per grouping set that includes none of its null dimensions."""
    null_mask = sum(
        isnull(name).cast("int") * 2**bit for bit, name in enumerate(dimensions)
    )
    exploded = df.withColumn("_fixed", explode(lit(list(range(2 ** len(dimensions))))))
    fields = (
        when(getbit("_fixed", lit(bit)) == 1, col(name)).alias(name)
        for bit, name in enumerate(dimensions)
    )
    return exploded.filter(col("_fixed").bitwiseAND(null_mask) == 0).withColumn(
        "_cell", struct(*fields)
    )
