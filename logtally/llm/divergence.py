"""Pairwise distances between the term distributions of each language's sources, and their distinctive terms.

A *group* is one source within one language. Its *share* of a term is the smoothed relative frequency,
scaled to an integer so that all results are exact. Terms absent from a group get its *baseline* share.

The distance between two groups is the L1 distance of their shares, computed from the sparse *postings*
alone. The initial value assumes that every term is absent from both groups. A first correction accounts
for each group's own terms, assuming the other lacks them, using binary search over its sorted shares.
A second accounts for shared terms, using Gustavson's row-wise method (1978): a group scatters its terms
through the inverted index into a dense per-peer accumulator. Posting pairs are never materialized as rows.

Each task holds the index for one shard of the terms and one tile of the sources, which avoids skew from
large sources, frequent terms and languages with many sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from logtally.functions.columns import int_div
from logtally.llm.text import each_value, to_utf8_bytes
from logtally.llm.tiles import TILE_KEYS, get_tile_row_indices, with_tiles
from logtally.operators.joins import join_lookup, shuffle_partitions
from logtally.operators.ranking import top_per_group
from logtally.sources.scratch import materialize, materialize_columns

MIN_DOCS = 30
PSEUDO_COUNT = 5
SCALE = 10**9
BLOCK_SOURCES = 512
BLOCK_POSTINGS = 250_000
PORTION_BYTES = 4 * 2**20

_GROUP_KEYS = ["lang", "source"]
_TASK_KEYS = ["lang", "shard", *TILE_KEYS]
# Byte translation table: lowercases A-Z and replaces ASCII non-letters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


class SourceProfiles(NamedTuple):
    """Smoothed term distributions per language and source.

    ``groups`` has ``lang``, ``source`` and ``baseline``, and the language's ``n_terms``, ``n_sources`` and
    ``n_postings``. ``postings`` has a group's ``share`` of each ``term`` it contains, and the ``lang_share``.
    """

    groups: DataFrame
    postings: DataFrame


def profile_sources(
    docs: DataFrame, min_docs: int = MIN_DOCS, pseudo_count: int = PSEUDO_COUNT
) -> SourceProfiles:
    """Compute smoothed term shares from the full ``text`` of all rows, grouped by ``lang`` and ``source``.

    Text is tokenized on ASCII non-letters, with A-Z lowercased. A language's vocabulary is the V terms
    that appear in at least ``min_docs`` of its rows. Given N total occurrences of those terms, a term that
    occurs ``count`` times has the share ``1 + floor(SCALE * (count + pseudo_count) / (N + pseudo_count * V))``.

    Nulls are treated as empty strings, invalid UTF-8 is replaced, and duplicate rows are each counted.
    A group without terms has only its baseline, which is 0 if the vocabulary is empty. Long texts are not
    truncated and need about ten times their size in memory. Empty input produces no groups.
    """
    key_cols = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name) for name in _GROUP_KEYS
    )
    normalized_docs = docs.select(
        to_utf8_bytes(make_valid_utf8("text")).alias("text"), *key_cols
    )
    counts = materialize_columns(_count_retained_terms(normalized_docs, min_docs))

    zero_counts = normalized_docs.select(
        *_GROUP_KEYS, lit(0).alias("count"), lit(False).alias("is_first")
    )
    group_stats = (
        counts.select(*zero_counts.columns).union(zero_counts).groupBy(*_GROUP_KEYS)
    )
    group_stats = materialize(
        group_stats.agg(
            F.sum("count").alias("total"),
            count_if(col("count") > 0).alias("postings"),
            count_if("is_first").alias("first_terms"),
        )
    )
    lang_stats = group_stats.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("first_terms").alias("n_terms"),
        F.count("*").alias("n_sources"),
        F.sum("postings").alias("n_postings"),
    )
    groups = materialize(
        join_lookup(
            group_stats.select(*_GROUP_KEYS, "total"), materialize(lang_stats), ["lang"]
        )
    )

    def smoothed_share(count: Column, total_col: str) -> Column:
        scaled = (count + pseudo_count).cast(
            "decimal(20)"
        ) * SCALE  # bigint overflows at about ten billion occurrences
        share = 1 + int_div(scaled, col(total_col) + pseudo_count * col("n_terms"))
        return when(
            col(total_col) + pseudo_count * col("n_terms") > 0, share
        ).otherwise(0)

    baseline = smoothed_share(lit(0), "total").alias("baseline")
    share_cols = smoothed_share(col("count"), "total").alias("share"), smoothed_share(
        col("lang_count"), "lang_total"
    ).alias("lang_share")
    return SourceProfiles(
        groups.select(*_GROUP_KEYS, baseline, "n_terms", "n_sources", "n_postings"),
        join_lookup(counts, groups, _GROUP_KEYS).select(
            *_GROUP_KEYS, "term", *share_cols
        ),
    )


def compute_source_distances(
    profiles: SourceProfiles,
    block_sources: int = BLOCK_SOURCES,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Compute each group's L1 ``distance`` to every ``peer`` source in its language, up to about ``2 * SCALE``.

    ``rank`` starts at 1, by descending distance with ties broken by UTF-8 byte order. Each task gets two blocks of
    up to about ``block_sources`` sources and ``block_postings`` postings each; these sizes do not affect results.
    """
    n_blocks = ceil(col("n_sources") / block_sources)
    # Each shard emits a row per source pair, so only add extra shards while each has more postings than that.
    n_useful_shards = least(
        expr("n_postings div (n_sources * n_sources)"),
        lit(shuffle_partitions(profiles.groups)),
    )
    n_shards = greatest(
        ceil(col("n_postings") / n_blocks / block_postings), n_useful_shards, lit(1)
    )
    groups = profiles.groups.withColumns({"n_blocks": n_blocks, "n_shards": n_shards})
    layouts = materialize(groups.select("lang", "n_blocks", "n_shards").distinct())
    postings = join_lookup(profiles.postings, layouts, ["lang"]).select(
        *_GROUP_KEYS,
        "n_blocks",
        pmod(xxhash64("term"), "n_shards").alias("shard"),
        "term",
        "share",
    )
    # Replicate baselines to all shards: a shard needs them even for groups that have no postings in it.
    shard_col = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
    baselines = groups.select(
        *_GROUP_KEYS, "n_blocks", shard_col, col("baseline").alias("share"), "n_terms"
    )
    tiled_rows = with_tiles(
        postings.unionByName(baselines, allowMissingColumns=True), "source"
    )
    tiles = tiled_rows.repartition(shuffle_partitions(tiled_rows), *_TASK_KEYS).groupBy(
        *_TASK_KEYS
    )
    partial_distances = tiles.applyInArrow(
        _compute_tile_distances,
        "lang string, one string, other string, distance bigint",
    )

    distances = partial_distances.groupBy("lang", "one", "other").agg(
        F.sum("distance").alias("distance")
    )
    symmetric_distances = distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, peer)", "distance"
    )
    rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(desc("distance"), "peer")
    return symmetric_distances.withColumn("rank", row_number().over(rank_window))


def find_distinctive_terms(profiles: SourceProfiles, size: int) -> DataFrame:
    """Return up to ``size`` overrepresented terms per group, with the ``excess`` of its share over the language's.

    ``rank`` starts at 1, by descending excess with ties broken by UTF-8 byte order.
    """
    overrepresented = profiles.postings.filter("share > lang_share").selectExpr(
        *_GROUP_KEYS, "term", "share - lang_share AS excess"
    )
    top_terms = top_per_group(
        overrepresented, _GROUP_KEYS, [desc("excess"), asc("term")], size
    )
    return top_terms.select(
        *overrepresented.columns, (col("rank_no") + 1).cast("int").alias("rank")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``count`` and ``n_docs`` aggregates per group and term for each chunk of texts."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // PORTION_BYTES
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            docs, first_row_by_group = batch[start:end], {}
            group_keys = zip(*(docs[name].to_pylist() for name in _GROUP_KEYS))
            group_ids = np.array(
                [
                    first_row_by_group.setdefault(group, row)
                    for row, group in enumerate(group_keys)
                ],
                np.int64,
            )
            normalized = pa.array(
                [
                    text.translate(_TERM_TRANSLATION_TABLE)
                    for text in each_value(docs["text"])
                ],
                pa.binary(),
            )
            terms = pc.ascii_split_whitespace(normalized.view(pa.string()))
            encoded = terms.values.dictionary_encode()
            doc_ids = terms.value_parent_indices().to_numpy()

            # Pack (term, document) into a single integer key, then do the same for (term, group).
            term_doc_keys = (
                encoded.indices.to_numpy().astype(np.int64) * len(docs) + doc_ids
            )
            unique_keys, counts = np.unique(term_doc_keys, return_counts=True)
            term_ids, doc_ids = np.divmod(unique_keys, len(docs))
            postings = pa.table(
                {"key": term_ids * len(docs) + group_ids[doc_ids], "n": counts}
            )
            totals = postings.group_by("key", use_threads=False).aggregate(
                [("n", "sum"), ("n", "count")]
            )
            term_ids, group_rows = np.divmod(totals["key"].to_numpy(), len(docs))
            columns = {
                "term": encoded.dictionary.take(term_ids),
                "count": totals["n_sum"],
                "n_docs": totals["n_count"],
            }
            yield from pa.table(
                {
                    **{name: docs[name].take(group_rows) for name in _GROUP_KEYS},
                    **columns,
                }
            ).to_batches()


def _count_retained_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Return ``count`` and ``lang_count`` per group and retained ``term``. ``is_first`` flags one row per language and term."""
    partial_counts = docs.mapInArrow(
        _count_terms,
        "lang string, source string, term string, count bigint, n_docs bigint",
    )
    sum_cols = (F.sum(name).alias(name) for name in ("count", "n_docs"))
    counts = (
        partial_counts.filter("term != ''").groupBy(*_GROUP_KEYS, "term").agg(*sum_cols)
    )
    term_window = Window.partitionBy("lang", "term")
    window_cols = {
        "lang_count": F.sum("count").over(term_window),
        "n_docs": F.sum("n_docs").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(window_cols).filter(col("n_docs") >= min_docs).drop("n_docs")
    )


class _Postings(NamedTuple):
    """Group ids, term ids and shares, sorted by group or by term; ``starts`` holds each key's start offset."""

    groups: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    starts: np.ndarray


def _sort_postings(
    keys: np.ndarray,
    n_keys: int,
    groups: np.ndarray,
    terms: np.ndarray,
    shares: np.ndarray,
) -> _Postings:
    order = np.lexsort((shares, keys))
    return _Postings(
        groups[order],
        terms[order],
        shares[order],
        np.searchsorted(keys[order], np.arange(n_keys + 1)),
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one term shard's contribution to the distance of each source pair in a tile."""
    baseline_rows = tile.filter(tile["term"].is_null()).sort_by("source")
    postings = tile.filter(tile["term"].is_valid())
    sources, baselines, (low, high) = (
        baseline_rows["source"].combine_chunks(),
        baseline_rows["share"].to_numpy(),
        get_tile_row_indices(baseline_rows),
    )
    vocabulary = postings["term"].combine_chunks().dictionary_encode()
    groups = pc.index_in(postings["source"], sources).to_numpy()
    terms = vocabulary.indices.to_numpy()
    entries = (groups, terms, postings["share"].to_numpy())
    is_peer = np.isin(groups, high)
    by_group = _sort_postings(groups, len(sources), *entries)
    by_term = _sort_postings(
        terms[is_peer],
        len(vocabulary.dictionary),
        *(column[is_peer] for column in entries),
    )

    spans = [
        slice(*by_group.starts[group : group + 2]) for group in range(len(sources))
    ]
    unshared = np.array(
        [
            _unshared_term_distances(by_group.shares[span], baseline, baselines)
            for span, baseline in zip(spans, baselines)
        ]
    )
    distances = unshared + unshared.T
    if tile["shard"][0].as_py() == 0:
        distances += baseline_rows["n_terms"][0].as_py() * np.abs(
            baselines[:, None] - baselines
        )
    for group in low:
        span = spans[group]
        distances[group] += _shared_term_corrections(
            by_group.terms[span], by_group.shares[span], group, by_term, baselines
        )

    pair_mask = (
        low[:, None] < high
        if len(low) == len(sources)
        else np.ones((len(low), len(high)), bool)
    )
    left, right = (
        side[indices] for side, indices in zip((low, high), np.nonzero(pair_mask))
    )
    key_cols = {
        "lang": pa.repeat(tile["lang"][0], len(left)),
        "one": sources.take(left),
        "other": sources.take(right),
    }
    return pa.table({**key_cols, "distance": distances[left, right]})


def _unshared_term_distances(
    sorted_shares: np.ndarray, baseline: int, baselines: np.ndarray
) -> np.ndarray:
    """Return the change in distance per peer when a group's shares replace its baseline, assuming no shared terms."""
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_shares)])
    n_terms = len(sorted_shares)
    n_below = np.searchsorted(sorted_shares, baselines)
    baseline_distances = (
        prefix_sums[-1] - 2 * prefix_sums[n_below] + (2 * n_below - n_terms) * baselines
    )
    return baseline_distances - n_terms * np.abs(baseline - baselines)


def _shared_term_corrections(
    terms: np.ndarray,
    shares: np.ndarray,
    group: int,
    by_term: _Postings,
    baselines: np.ndarray,
) -> np.ndarray:
    """Return the distance correction per peer for the terms it shares with ``group``."""
    n_peers = by_term.starts[terms + 1] - by_term.starts[terms]
    posting_indices = np.repeat(
        by_term.starts[terms + 1] - np.cumsum(n_peers), n_peers
    ) + np.arange(n_peers.sum())
    peers = by_term.groups[posting_indices]
    group_shares = np.repeat(shares, n_peers)
    peer_shares = by_term.shares[posting_indices]
    group_baseline = baselines[group]
    peer_baselines = baselines[peers]
    already_counted = (
        np.abs(group_shares - peer_baselines)
        + np.abs(group_baseline - peer_shares)
        - np.abs(group_baseline - peer_baselines)
    )
    accumulator = np.zeros(len(baselines), np.int64)
    np.add.at(accumulator, peers, np.abs(group_shares - peer_shares) - already_counted)
    return accumulator
