"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from logtally.operators.joins import is_broadcastable, join_lookup
from logtally.sources.scratch import materialize, materialize_columns
from logtally.sources.sizes import measure_size

_STEPS_IN_ID_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` in an edge list with integer columns ``a`` and ``b``.

    The graph is contracted until no edges remain: in each step, every node is merged into the lowest-ranked
    of itself and its neighbours. The first steps rank by node id, which quickly collapses stars and dense
    clusters. Each later step uses a new random ranking, which removes a constant fraction of the nodes
    regardless of topology (Bögeholz, Brand and Todor, 2020), so even a long chain converges in O(log n)
    steps. The label mappings are then composed in reverse order.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while measure_size(edges).rows:
        mappings.append(materialize(_label_by_min_neighbour(edges, len(mappings) + 1)))
        a_relabelled = _relabel(edges, "a", mappings[-1])
        contracted = _relabel(
            (
                a_relabelled
                if is_broadcastable(mappings[-1])
                else materialize(a_relabelled)
            ),
            "b",
            mappings[-1],
        )
        canonical_edges = contracted.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        # A checkpoint would inherit the joins' size estimate, whose digit count then grows exponentially across steps.
        edges = materialize_columns(canonical_edges.distinct())
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(
            _relabel(mapping.toDF("a", "b"), "b", labels).toDF("node", "component")
        )
    return labels


def _label_by_min_neighbour(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return (
            col(node_col)
            if step <= _STEPS_IN_ID_ORDER
            else xxhash64(lit(step), node_col)
        )

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("choice")
    )
    return candidates.groupBy("node").agg(
        min_by("choice", sort_key("choice")).alias("component")
    )


def _relabel(edges: DataFrame, endpoint_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``endpoint_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = join_lookup(
        edges.withColumnRenamed(endpoint_col, "node"), labels, ["node"], "left"
    )
    return labelled.withColumn(endpoint_col, coalesce("component", "node")).select(
        "a", "b"
    )
