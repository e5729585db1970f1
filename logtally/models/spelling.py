"""Group spelling variants of search phrases, linked by an edit distance of 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
)

from logtally.operators.components import connected_components
from logtally.operators.joins import join_lookup, repartition_by_key
from logtally.sources.scratch import materialize


def group_spellings(phrases: DataFrame) -> DataFrame:
    """Add ``group_phrase``, ``group_size`` and ``group_hits`` to distinct rows of ``phrase`` and ``hits``.

    Two phrases are neighbours if their Levenshtein distance is 1 (one insertion, deletion or substitution).
    Each group is a connected component of the neighbour graph, labelled with its most searched phrase.
    """
    nodes = materialize(
        repartition_by_key(phrases, "phrase").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    components = connected_components(typo_edges(nodes))
    members = join_lookup(nodes, components, ["node"], "left")
    groups = (
        members.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            min_by("phrase", struct(-col("hits"), "phrase")).alias("group_phrase"),
            count("*").alias("group_size"),
            F.sum("hits").alias("group_hits"),
        )
    )
    members = members.withColumn("component", coalesce("component", "node"))
    return join_lookup(members, materialize(groups), ["component"], "left").selectExpr(
        "phrase",
        "hits",
        "coalesce(group_phrase, phrase) AS group_phrase",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(group_hits, hits) AS group_hits",
    )


def typo_edges(nodes: DataFrame) -> DataFrame:
    """Return a sparse edge list (``a``, ``b``) that connects all phrases at edit distance 1.

    Two phrases are neighbours if and only if they match a common pattern with one wildcard for zero
    or one characters: ``ca?t`` matches cat, cart and cast. All phrases matching a pattern are mutual
    neighbours, so each is linked only to the pattern's minimum node id instead of pairwise. The number
    of phrases per pattern is bounded by the alphabet size.
    """
    patterns = _pattern_keys(nodes)
    min_node = F.min("node").over(Window.partitionBy("key_1", "key_2"))
    return (
        patterns.select(col("node").alias("a"), min_node.alias("b"))
        .filter("a != b")
        .distinct()
    )


def _pattern_keys(nodes: DataFrame) -> DataFrame:
    """Compute a 128-bit key for each pattern a phrase may share with another, covering the full phrase length.

    Hashing each pattern from scratch would be quadratic in the phrase length. Instead, patterns are split
    into segments, and the text outside each segment (its context) is hashed once. Wildcard positions are
    enumerated only in the few segments whose context also occurs in another phrase.
    """
    segments = _split_into_segments(nodes)
    shared_contexts = (
        segments.groupBy("context_1").count().filter("count > 1").select("context_1")
    )
    positions = join_lookup(
        segments, materialize(shared_contexts), ["context_1"], "left_semi"
    ).withColumn("at", expr("explode(sequence(0, length(segment) + extra - 1))"))
    pattern_sql = "at, left(segment, at), substring(segment, at + 2 - extra)"
    return positions.selectExpr(
        "node", *(f"xxhash64(context_{n}, {pattern_sql}) AS key_{n}" for n in (1, 2))
    )


def _split_into_segments(nodes: DataFrame) -> DataFrame:
    """Split each phrase's patterns into segments of about the square root of the pattern length.

    ``extra`` is 1 for patterns whose wildcard matches zero characters; these are one character longer than the phrase.
    """
    context_sql = (
        "size, start, left(phrase, start), substring(phrase, start + width - extra + 1)"
    )
    return (
        nodes.selectExpr(
            "node",
            "phrase",
            "length(phrase) AS n_chars",
            "explode(array(0, 1)) AS extra",
        )
        .selectExpr(
            "*",
            "n_chars + extra AS size",
            "cast(ceil(sqrt(n_chars + extra)) AS int) AS width",
        )
        .selectExpr("*", "explode(sequence(0, size - 1, width)) AS start")
        .selectExpr(
            "node",
            "extra",
            "substring(phrase, start + 1, width - extra) AS segment",
            *(f"xxhash64({n}, {context_sql}) AS context_{n}" for n in (1, 2)),
        )
    )
