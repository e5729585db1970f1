"""Near-duplicate embedding detection using LSH and the binary codes of :mod:`logtally.llm.binary_codes`.

1. Identical vectors are deduplicated into one *node*. Each node gets a code and one random-hyperplane
   LSH bucket per *band*. The numbers of hyperplanes and bands grow with the table, so the probability
   of missing a link is the same at every size.
2. Only codes are shuffled to the buckets, and oversized buckets are split into tiles. A pair is pruned if
   the upper confidence bound of its estimated cosine is below the threshold, or if it collided in an earlier band.
3. Full vectors are joined in only for the remaining candidate pairs, which are then verified exactly.
   Each tile emits one count and one spanning edge per node, so pairs are never materialized as rows.

Link counts within a large dense cluster (see :mod:`logtally.llm.clumps`) are derived from its size. Its
members are compared only with non-members in their buckets, so its cost is linear in its size. A group of
``m`` vectors too spread out to form a cluster takes up to ``m * m / 2`` comparisons, distributed across tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from logtally.llm.binary_codes import (
    QuantisedVectors,
    Quantiser,
    random_rotation,
    normalize_vectors,
)
from logtally.llm.clumps import NO_CLUSTER, DenseClusters
from logtally.llm.tiles import TILE_KEYS, replicate_across_tiles, get_tile_row_indices
from logtally.operators.components import connected_components
from logtally.operators.joins import join_lookup, shuffle_partitions
from logtally.sources.scratch import materialize, materialize_columns

_BUCKET = ["band", "n_dimensions", "bucket"]
_PLACE = [*_BUCKET, *TILE_KEYS]
_CODES = "code binary, factor float, probe binary, step float"
_ROWS_AT_ONCE = 256
_VALUES_AT_ONCE = 2**17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity search settings. Vectors are linked if their cosine similarity is at least ``min_cosine``.

    ``miss_chance`` bounds the false negative rate at the threshold; more similar pairs are missed far less often.
    ``bucket_rows`` is the target bucket size: larger buckets mean more computation and less shuffling.
    Larger clusters are detected from about ``sample_rows`` vectors, the only ones collected to the driver.
    """

    min_cosine: float = 0.95
    miss_chance: float = 1e-4
    bucket_rows: int = 2048
    seed: int = 0
    sample_rows: int = 2048

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.miss_chance < 1
            and self.bucket_rows > 0
        ):
            raise ValueError(
                "min_cosine and miss_chance must lie between 0 and 1, and bucket_rows above 0"
            )

    def banding(self, n_nodes: int) -> tuple[int, int]:
        """Return the number of LSH bands and hyperplanes per band, using half of the ``miss_chance`` budget."""
        n_planes = max((n_nodes - 1) // self.bucket_rows, 0).bit_length()
        band_miss_prob = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss_chance / 2, band_miss_prob)) if n_planes else 1
        ), n_planes


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the link count and connected component for each row of ``embeddings`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows whose cosine similarity, in double precision, meets the threshold.
    ``component_id`` is the smallest ``vec_id`` in the component, and ``kept`` flags the rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked; neither are
    vectors of different lengths. Duplicate rows link to each other and get the same result. A row with a null id
    gets its component's smallest id, and is kept only if the component has none. Empty input produces no rows.
    """
    rows = embeddings.select("vec_id", _valid_vector_or_null(embeddings))
    nodes = materialize_columns(
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select("*", _vector_digest(), monotonically_increasing_id().alias("node"))
    )
    links = materialize_columns(_find_links(nodes, config))
    labelled = join_lookup(
        rows.select("vec_id", _vector_digest()),
        _label_linked_nodes(nodes, links),
        ["digest"],
        "left",
    )
    component_id = coalesce("component_id", "vec_id")
    return labelled.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _valid_vector_or_null(embeddings: DataFrame) -> Column:
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(
        vector, lambda value: F.abs(value) < math.inf
    )  # also rejects NaN, which Spark orders above infinity
    return when(is_finite & exists(vector, lambda value: value != 0), vector).alias(
        "vector"
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash used as the join key between rows and nodes, to avoid shuffling the vectors."""
    return struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    ).alias("digest")


def _label_linked_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for nodes that have a link or an exact duplicate."""
    edges = links.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    neighbor_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    node_components = neighbor_counts.join(connected_components(edges), "node")
    linked = (
        nodes.drop("vector")
        .join(node_components, "node", "left")
        .filter("partners IS NOT NULL OR copies > 1")
    )
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    component = coalesce("component", "node")
    linked = materialize(
        linked.select(
            "digest", "first_id", n_links.alias("n_links"), component.alias("component")
        )
    )
    component_ids = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return materialize(
        join_lookup(linked, component_ids, ["component"]).select(
            "digest", "n_links", "component_id"
        )
    )


def _find_links(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each linked ``node`` with its neighbor row count (``partners``) and local ``root``, per tile or cluster."""
    n_nodes = nodes.count()
    (n_bands, n_planes), clusters = config.banding(n_nodes), _find_dense_clusters(
        nodes, n_nodes, config
    )
    index = materialize_columns(
        _encode(nodes, clusters, n_bands, n_planes, config.seed)
    )
    tile_links = _find_links_in_tiles(nodes, index, n_bands, n_planes, config)
    return (
        tile_links.union(_find_links_in_clusters(nodes, index))
        if clusters
        else tile_links
    )


def _find_dense_clusters(
    nodes: DataFrame, n_nodes: int, config: SimilarityConfig
) -> DenseClusters:
    fraction = min(config.sample_rows / max(n_nodes, 1), 1.0)
    sample = nodes.select("vector").sample(fraction, config.seed).toArrow()["vector"]
    lengths = pc.list_value_length(sample).to_numpy()
    vectors_by_length = (
        normalize_vectors(_lists_to_matrix(sample.filter(lengths == length)))
        for length in np.unique(lengths)
    )
    return DenseClusters(
        vectors_by_length, config.min_cosine, config.bucket_rows * fraction
    )


def _find_links_in_clusters(nodes: DataFrame, index: DataFrame) -> DataFrame:
    cluster_keys = ["n_dimensions", "clump"]
    copy_counts = nodes.select("node", "copies")
    members = (
        index.filter(col("clump") != NO_CLUSTER)
        .select("node", *cluster_keys)
        .join(copy_counts, "node")
    )
    totals = materialize(
        members.groupBy(*cluster_keys).agg(
            F.sum("copies").alias("n_rows"), F.min("node").alias("root")
        )
    )
    return join_lookup(members, totals, cluster_keys).selectExpr(
        "node", "n_rows - copies AS partners", "root"
    )


def _find_links_in_tiles(
    nodes: DataFrame,
    index: DataFrame,
    n_bands: int,
    n_planes: int,
    config: SimilarityConfig,
) -> DataFrame:
    band_start = col("band") * _bytes_per_bucket(n_planes)
    width = _bytes_per_bucket(n_planes)
    payload_cols = [
        "node",
        "clump",
        *QuantisedVectors._fields,
        substring("buckets", 1, band_start).alias("earlier_buckets"),
    ]

    banded = index.withColumn("band", explode(sequence(lit(0), lit(n_bands - 1))))
    bucketed = banded.withColumn("bucket", substring("buckets", band_start + 1, width))
    tiled_rows = _with_tiles(
        bucketed.select(*_BUCKET, *payload_cols), 2 * config.bucket_rows
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        tile, is_candidate = tile.sort_by("node"), np.zeros(len(tile), bool)
        for first, second in _iter_candidate_pairs(tile, config):
            is_candidate[first] = is_candidate[second] = True
        return tile.select([*_PLACE, "block", "node"]).filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile.sort_by("node"), config)

    # Set the partition count explicitly: AQE would coalesce by byte size, a poor proxy for the work involved.
    n_partitions = shuffle_partitions(nodes)
    candidate_schema = tiled_rows.select(*_PLACE, "block", "node").schema
    candidates = (
        tiled_rows.repartition(n_partitions, *_PLACE)
        .groupBy(*_PLACE)
        .applyInArrow(find_candidates, candidate_schema.toNullable())
    )
    candidates = materialize(
        candidates.groupBy("node").agg(
            collect_list(struct(*_PLACE, "block")).alias("places")
        )
    )
    candidate_ids = candidates.select("node")
    codes, vectors = (
        join_lookup(table, candidate_ids, ["node"], "left_semi")
        for table in (index, nodes)
    )
    enriched = candidates.join(
        codes.drop("n_dimensions").join(vectors, "node"), "node"
    ).select("*", inline("places"))
    enriched = enriched.select(
        *_PLACE, "block", *payload_cols, "copies", "vector"
    ).repartition(n_partitions, *_PLACE)
    return enriched.groupBy(*_PLACE).applyInArrow(
        verify_candidates, "node bigint, partners bigint, root bigint"
    )


def _with_tiles(placed: DataFrame, block_rows: int) -> DataFrame:
    """Split oversized buckets into tiles.

    A bucket's largest cluster gets dedicated trailing blocks, which are never paired with each other.
    """
    largest_cluster = F.max(
        when(col("clump") != NO_CLUSTER, struct("count", "clump"))
    ).alias("largest")
    bucket_sizes = (
        placed.groupBy(*_BUCKET, "clump")
        .count()
        .groupBy(*_BUCKET)
        .agg(F.sum("count").alias("n_rows"), largest_cluster)
    )
    largest_size = coalesce("largest.count", lit(0))
    oversized_buckets = bucket_sizes.filter(col("n_rows") > block_rows).select(
        *_BUCKET,
        col("largest.clump").alias("largest"),
        ceil(largest_size / block_rows).alias("clump_blocks"),
        ceil((col("n_rows") - largest_size) / block_rows).alias("open_blocks"),
    )
    rows = join_lookup(placed, materialize(oversized_buckets), _BUCKET, "left").fillna(
        {"clump_blocks": 0, "open_blocks": 1}
    )
    in_largest_cluster = col("clump") == col("largest")
    n_regular_blocks = col("open_blocks")
    node_hash = xxhash64("node")
    block = when(
        in_largest_cluster, n_regular_blocks + pmod(node_hash, "clump_blocks")
    ).otherwise(pmod(node_hash, n_regular_blocks))
    n_blocks = when(in_largest_cluster, n_regular_blocks).otherwise(
        n_regular_blocks + col("clump_blocks")
    )
    assigned = rows.select(
        *placed.columns, block.cast("int").alias("block"), n_blocks.alias("n_blocks")
    )
    return replicate_across_tiles(assigned.filter("n_blocks > 0"))


def _bytes_per_bucket(n_planes: int) -> int:
    """Return the minimum byte width of a bucket id. Size matters because each row carries the ids of all earlier bands."""
    return max(math.ceil(n_planes / 8), 1)


def _encode(
    nodes: DataFrame, clusters: DenseClusters, n_bands: int, n_planes: int, seed: int
) -> DataFrame:
    """Return each ``node`` with its ``n_dimensions``, cluster id (``clump``), codes and ``buckets`` packed in band order."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_quantiser_and_planes(n_dimensions: int) -> tuple[Quantiser, np.ndarray]:
            rng = np.random.default_rng([seed, n_dimensions, n_bands])
            planes = np.hstack(
                [random_rotation(n_dimensions, n_planes, rng) for _ in range(n_bands)]
            )
            return Quantiser(n_dimensions, seed), planes

        for batch in batches:
            for chunk in _batch_by_vector_length(batch):
                unit_vectors = normalize_vectors(_lists_to_matrix(chunk["vector"]))
                quantiser, planes = get_quantiser_and_planes(unit_vectors.shape[1])
                sign_bits = np.zeros(
                    (len(unit_vectors), n_bands, 8 * _bytes_per_bucket(n_planes)), bool
                )
                sign_bits[:, :, :n_planes] = (unit_vectors @ planes > 0).reshape(
                    len(unit_vectors), n_bands, n_planes
                )
                code, factor, probe, step = quantiser.encode(unit_vectors)
                columns = {
                    "node": chunk["node"],
                    "n_dimensions": chunk["vector"].value_lengths(),
                    "clump": clusters.of(unit_vectors),
                    "code": list(map(bytes, code)),
                    "factor": factor,
                    "probe": list(map(bytes, probe)),
                    "step": step,
                    "buckets": list(
                        map(
                            bytes,
                            np.packbits(
                                sign_bits.reshape(len(unit_vectors), -1), axis=1
                            ),
                        )
                    ),
                }
                yield pa.record_batch(columns)

    schema = f"node bigint, n_dimensions int, clump int, {_CODES}, buckets binary"
    return nodes.select("node", "vector").mapInArrow(encode_batches, schema)


def _batch_by_vector_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = batch["vector"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows, chunk_size = np.flatnonzero(lengths == length), max(
            _VALUES_AT_ONCE // length, _ROWS_AT_ONCE
        )
        yield from (
            batch.take(rows[start : start + chunk_size])
            for start in range(0, len(rows), chunk_size)
        )


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _binary_to_matrix(values: pa.ChunkedArray) -> np.ndarray:
    flat_bytes = np.frombuffer(b"".join(values.to_numpy()), np.uint8)
    return flat_bytes.reshape(len(values), len(flat_bytes) // len(values))


def _unpack_codes(tile: pa.Table) -> QuantisedVectors:
    code = _binary_to_matrix(tile["code"])
    probe = _binary_to_matrix(tile["probe"])
    return QuantisedVectors(
        code, tile["factor"].to_numpy(), probe, tile["step"].to_numpy()
    )


def _unpack_earlier_buckets(tile: pa.Table) -> np.ndarray:
    """Return the bucket ids of earlier bands, with shape (row, band)."""
    n_earlier = tile["band"][0].as_py()
    width = len(tile["bucket"][0].as_py())
    return _binary_to_matrix(tile["earlier_buckets"]).reshape(
        len(tile), n_earlier, width
    ) @ 256 ** np.arange(width)


def _iter_candidate_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs whose estimated cosine could meet the threshold.

    Pairs that share a cluster or collided in an earlier band are skipped.
    """
    codes, earlier_buckets, (low, high) = (
        _unpack_codes(tile),
        _unpack_earlier_buckets(tile),
        get_tile_row_indices(tile),
    )
    corrected = codes.corrected_codes()
    probes = codes.take(high).probes()
    is_single_block = len(low) == len(tile)
    margins = codes.margins(
        config.min_cosine, codes.step[high].max(initial=0), config.miss_chance / 2
    )
    min_estimate = (config.min_cosine - margins)[:, None]
    cluster_ids = tile["clump"].to_numpy()
    for start in range(0, len(low), _ROWS_AT_ONCE):
        chunk = low[start : start + _ROWS_AT_ONCE]
        offset = start * is_single_block
        is_candidate = corrected[chunk] @ probes[offset:].T >= min_estimate[chunk]
        clustered_rows = np.flatnonzero(cluster_ids[chunk] != NO_CLUSTER)
        is_candidate[clustered_rows] &= (
            cluster_ids[chunk[clustered_rows], None] != cluster_ids[high[offset:]]
        )
        row, column = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        first, second = chunk[row], high[offset + column]
        if is_single_block:
            first, second = first[first < second], second[first < second]
        for buckets in earlier_buckets.T:
            is_new = buckets[first] != buckets[second]
            first, second = first[is_new], second[is_new]
        yield first, second


def _verify_candidate_pairs(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    unit_vectors = normalize_vectors(_lists_to_matrix(tile["vector"]))
    copy_counts = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    neighbor_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    chunk_size = _VALUES_AT_ONCE // unit_vectors.shape[1] + 1
    for first, second in _iter_candidate_pairs(tile, config):
        is_link = np.zeros(len(first), bool)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(first), chunk_size)
        ):
            is_link[chunk] = (
                np.einsum(
                    "ij,ij->i", unit_vectors[first[chunk]], unit_vectors[second[chunk]]
                )
                >= config.min_cosine
            )
        first, second = first[is_link], second[is_link]
        np.add.at(neighbor_counts, first, copy_counts[second])
        np.add.at(neighbor_counts, second, copy_counts[first])
        roots = _union_pairs(roots, first, second)
    return pa.table(
        {"node": nodes, "partners": neighbor_counts, "root": nodes[roots]}
    ).filter(neighbor_counts > 0)


def _union_pairs(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Merge the pairs by union-find with path compression and return each row's root. The smaller root becomes the parent."""
    while (is_unmerged := roots[first] != roots[second]).any():
        first = roots[first[is_unmerged]]
        second = roots[second[is_unmerged]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
