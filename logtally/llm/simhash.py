"""Near-duplicate document detection with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment
differs in at most one bit (Zhang et al., "HmSearch", 2013). Its two values are either equal or
become equal when that bit is replaced by a wildcard. Matching on one-wildcard variants
therefore finds every candidate pair, which is then verified by its Hamming distance.

Exact duplicates add no search cost because only distinct fingerprints are searched. A *bucket* is the
set of fingerprints that agree on the bits selected by the mask in the ``known`` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    transform,
)
from xxhash import xxh64_intdigest

from logtally.functions.columns import long_array
from logtally.llm.corpus import document_key, to_keyed_rows
from logtally.llm.text import iter_text_blocks, each_value, to_utf8_bytes
from logtally.operators.components import connected_components
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import materialize, materialize_columns
from logtally.sources.sizes import measure_size

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 256

_SEED = 42
_BUCKET_KEYS = ["known", "pattern"]
_FIELD_BITS = 16


def to_signed_int64(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed ``bigint``."""
    return value - 2**64 if value >= 2**63 else value


def split_bit_ranges(n_ranges: int) -> list[range]:
    """Split the 64 bit positions into ranges of nearly equal length."""
    return [
        range(64 * i // n_ranges, 64 * (i + 1) // n_ranges) for i in range(n_ranges)
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in iter_text_blocks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if not n_shingles:
        return to_signed_int64(xxh64_intdigest(b" ".join(words), _SEED)) if words else 0
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle. Null text and text without words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in each_value(texts)],
            pa.int64(),
        )

    return simhash_udf(to_utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Null and empty texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved. A row with a null id gets its group's smallest id, or null if the
    group has none. Long texts are processed in full, block by block. Empty input returns no rows.
    """
    grouped = _group_documents(docs, shingle_words, max_distance)
    min_ids = _aggregate_duplicate_groups(grouped, F.min("doc_id").alias("smallest_id"))
    joined = join_lookup(grouped, min_ids, ["group"], "left")
    return joined.select(
        "doc_id", "fingerprint", coalesce("smallest_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` (nulls last) is kept. If it has exact duplicates, only one copy remains.
    """
    grouped = _group_documents(docs, shingle_words, max_distance)
    members = join_lookup(
        grouped,
        _aggregate_duplicate_groups(grouped, F.min("key").alias("keeper")),
        ["group"],
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").select("key", "stays")
    )
    keyed_rows = to_keyed_rows(docs)
    deduplicated = join_lookup(keyed_rows, duplicate_keys, ["key"], "left_anti")
    if measure_size(retained_keys := duplicate_keys.filter("stays")).rows:
        deduplicated = deduplicated.unionByName(
            join_lookup(keyed_rows, retained_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) with the same components as all pairs within ``max_distance``.

    ``bucket_size`` limits how many fingerprints are compared per bucket. It does not affect the components.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    members = _build_variant_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    buckets = _collect_buckets(members, max_distance, max(bucket_size, 2**max_distance))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_spanning_edges(batch["fingerprints"], max_distance)

    return buckets.mapInArrow(verify_candidates, "a bigint, b bigint")


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_columns(
        docs.select("doc_id", document_key(), fingerprint)
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    joined = join_lookup(
        fingerprints.withColumn("node", col("fingerprint")),
        components,
        ["node"],
        "left",
    )
    return joined.select(
        "doc_id",
        "key",
        "fingerprint",
        coalesce("component", "fingerprint").alias("group"),
    )


def _aggregate_duplicate_groups(grouped: DataFrame, agg_expr: Column) -> DataFrame:
    groups = grouped.groupBy("group").agg(agg_expr, F.count("*").alias("n_rows"))
    return materialize(groups.filter("n_rows > 1").drop("n_rows"))


def _build_variant_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``known`` mask and ``fingerprint`` for every shared segment value or one-wildcard variant."""
    segments = fingerprints.select(
        "fingerprint", explode(_bit_range_masks(max_distance // 2 + 1)).alias("segment")
    )
    segments = segments.withColumn("value", expr("fingerprint & segment"))
    segment_values = materialize_columns(segments.groupBy("segment", "value").count())

    shared_variants = _find_shared_variants(segment_values)
    one_bit_matches = shared_variants.selectExpr(
        "segment", "explode(array(variant, variant | bit)) AS value", "segment ^ bit"
    )
    exact_matches = segment_values.filter("count > 1").select(
        "segment", "value", col("segment").alias("known")
    )
    matches = materialize(exact_matches.union(one_bit_matches))
    return join_lookup(segments, matches, ["segment", "value"]).select(
        "known", "fingerprint"
    )


def _bit_range_masks(n_ranges: int) -> Column:
    return long_array(
        to_signed_int64(sum(1 << bit for bit in bits))
        for bits in split_bit_ranges(n_ranges)
    )


def _find_shared_variants(segment_values: DataFrame) -> DataFrame:
    """Find each ``variant`` shared by two distinct values of a ``segment``, with the wildcard ``bit`` cleared.

    Such values agree outside the 16-bit field that contains the wildcard, so they are first grouped by the other
    bits (at most 65,536 values per group) and variants are generated and matched within each group. A table of all
    variants would have 64 rows per fingerprint, but Spark would estimate it as small as the input and broadcast it.
    """
    fields = segment_values.withColumn(
        "field", explode(_bit_range_masks(64 // _FIELD_BITS))
    ).filter("segment & field != 0")
    groups = fields.groupBy("segment", "field", expr("value & ~field")).agg(
        collect_list("value").alias("alike")
    )
    bit_positions = groups.filter("size(alike) > 1").withColumn(
        "place", explode(lit(list(range(_FIELD_BITS))))
    )
    wildcards = bit_positions.withColumn(
        "bit", expr("shiftleft(field & -field, place)")
    ).filter("segment & bit != 0")
    variants = expr(
        "transform(filter(alike, value -> value & bit != 0), value -> value ^ bit)"
    )
    return wildcards.select(
        "segment", "bit", explode(array_intersect("alike", variants)).alias("variant")
    )


def _collect_buckets(
    members: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Collect each bucket's ``fingerprints``, recursively splitting oversized buckets without losing a match.

    The bits outside a bucket's mask are assigned round-robin to ``max_distance + 1`` subsets. Two fingerprints within
    ``max_distance`` agree on at least one subset, so they share the sub-bucket that adds that subset to the mask.
    """
    members = materialize_columns(members).withColumn(
        "pattern", expr("fingerprint & known")
    )
    oversized_buckets = materialize(
        members.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > bucket_size)
        .select(*_BUCKET_KEYS)
    )
    n_oversized = measure_size(oversized_buckets).rows
    small_bucket_members = (
        join_lookup(members, oversized_buckets, _BUCKET_KEYS, "left_anti")
        if n_oversized
        else members
    )
    buckets = small_bucket_members.groupBy(*_BUCKET_KEYS).agg(
        collect_list("fingerprint").alias("fingerprints")
    )
    buckets = buckets.filter(size("fingerprints") > 1).select("fingerprints")
    if not n_oversized:
        return buckets

    def extend_mask(subset_index: Column) -> Column:
        free_bits = expr(
            "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> known & bit = 0)"
        )
        subset_bits = F.filter(
            free_bits, lambda _, i: i % (max_distance + 1) == subset_index
        )
        return aggregate(
            subset_bits, col("known"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    sub_bucket_masks = oversized_buckets.withColumn(
        "finer", transform(sequence(lit(0), lit(max_distance)), extend_mask)
    )
    sub_bucket_members = join_lookup(members, sub_bucket_masks, _BUCKET_KEYS).select(
        explode("finer").alias("known"), "fingerprint"
    )
    return buckets.union(
        _collect_buckets(sub_bucket_members, max_distance, bucket_size)
    )


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Verify the candidate pairs in a batch of buckets and return a spanning forest instead of every matching pair."""
    fingerprints = buckets.flatten().to_numpy()
    bucket_ids = buckets.value_parent_indices().to_numpy()
    distinct_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct_fingerprints))
    left = np.arange(len(fingerprints))
    bucket_ids = np.append(bucket_ids, -1)
    for offset in count(1):
        left = left[bucket_ids[left] == bucket_ids[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_pairs(roots, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "a": distinct_fingerprints[roots[non_roots]],
            "b": distinct_fingerprints[non_roots],
        }
    )


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]``. ``roots`` and the result map each node to the smallest in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
