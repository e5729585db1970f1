"""Test embedding deduplication against brute-force pairwise cosine similarity, using synthetic vectors."""

import math

import numpy as np
import pytest

from logtally.llm import embedding_dedup, queries
from logtally.llm.binary_codes import Quantiser, normalize_vectors
from logtally.llm.clumps import NO_CLUSTER, DenseClusters
from logtally.llm.embedding_dedup import SimilarityConfig, find_near_duplicate_vectors
from tests.llm.support import sort_rows, read_sample, with_clashing_columns
from tests.support import rows


def make_embeddings_df(spark, data, element_type="float"):
    records = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in data
    ]
    df = spark.createDataFrame(
        records, f"vec_id bigint, embedding array<{element_type}>"
    )
    return with_clashing_columns(
        df.selectExpr("*", "1 AS vector", "2 AS digest", "3 AS n_links", "4 AS kept")
    )


def make_vector_at_cosine(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_dedup(data, min_cosine=0.95):
    ids = np.array([vec_id for vec_id, _ in data])
    vectors = np.array([vector for _, vector in data], np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    labels = ids
    while (
        (new_labels := np.where(adjacency, labels, ids.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return sort_rows(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            labels.tolist(),
            (ids == labels).tolist(),
        )
    )


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(12)
    vectors = list(rng.standard_normal((500, 48)))
    vectors += [
        make_vector_at_cosine(vector, cosine, rng)
        for vector, cosine in zip(vectors, [0.9499, 0.9501, 0.97, 0.9] * 50)
    ]
    for _ in range(40):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.96, rng))
    vectors += [
        make_vector_at_cosine(vectors[300], rng.uniform(0.96, 1), rng)
        for _ in range(400)
    ]
    vectors += [vectors[1]] * 150 + [vectors[1] * 3, -vectors[1]]
    return list(
        zip(rng.permutation(len(vectors)).tolist(), np.array(vectors, np.float32))
    )


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vector = rng.standard_normal(40) * np.linspace(3, 0, 40)
    for cosine in (0.0, 0.6, 0.95):
        pair = normalize_vectors(
            np.array([vector, make_vector_at_cosine(vector, cosine, rng)])
        )
        errors = []
        margins = []
        for seed in range(1500):
            codes = Quantiser(40, seed).encode(pair)
            errors.append(codes.corrected_codes()[0] @ codes.probes()[1] - cosine)
            margins.append(codes.margins(cosine, codes.step[1], 0.05)[0])
        assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))
        assert np.mean(np.array(errors) < -np.array(margins)) <= 0.05


def test_error_bounds_prune_nearly_all_unrelated_pairs():
    codes = Quantiser(64, 0).encode(
        normalize_vectors(np.random.default_rng(1).standard_normal((1000, 64)))
    )
    min_estimate = 0.95 - codes.margins(0.95, codes.step.max(), 1e-6)
    assert (
        codes.corrected_codes() @ codes.probes().T >= min_estimate[:, None]
    ).sum() < 1000 + 20


@pytest.mark.parametrize("n_nodes", [0, 2048, 2049, 10**6, 10**11])
def test_false_negative_rate_stays_bounded_as_table_grows(n_nodes):
    n_bands, n_planes = SimilarityConfig().banding(n_nodes)
    assert n_nodes <= 2048 * 2**n_planes
    assert (1 - (1 - math.acos(0.95) / math.pi) ** n_planes) ** n_bands <= 0.5e-4


def test_matches_brute_force(spark, planted):
    assert rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, planted))
    ) == brute_force_dedup(planted)


def test_many_bands_and_split_buckets_count_each_edge_once(
    spark, planted, either_route
):
    assert rows(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, planted), SimilarityConfig(bucket_rows=30)
        )
    ) == brute_force_dedup(planted)


def test_recall_at_threshold_meets_configured_target(spark):
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((1500, 100))
    data = list(
        enumerate(
            [
                *originals,
                *(make_vector_at_cosine(vector, 0.9001, rng) for vector in originals),
            ]
        )
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, data),
        SimilarityConfig(0.9, miss_chance=0.1, bucket_rows=100),
    )
    duplicates = rows(result.filter("NOT kept"), "vec_id", "n_links", "component_id")
    assert set(duplicates) <= {(1500 + i, 1, i) for i in range(1500)}
    assert len(duplicates) >= 0.9 * 1500


def test_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    valid = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
    ]
    others = [
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        (40, [2.0]),
        (41, [5.0]),
    ]
    high_dim = [(50, [1.0] * 1000), (51, [1.0] * 999 + [0.0])]
    result = find_near_duplicate_vectors(
        make_embeddings_df(
            spark, [*enumerate(invalid), *valid, *others, *high_dim], "double"
        )
    )
    assert rows(result) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 30, 31, None)]
        + [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in valid]
        + [(40, 1, 40, True), (41, 1, 40, False), (50, 1, 50, True), (51, 1, 50, False)]
    )


def test_empty_table(spark):
    assert rows(find_near_duplicate_vectors(make_embeddings_df(spark, []))) == []


def test_sample_table_matches_brute_force(spark, sample_dir):
    data = [
        (row["vec_id"], row["embedding"])
        for row in read_sample(sample_dir, "embeddings")
    ]
    assert rows(queries.duplicate_embeddings(spark, sample_dir)) == brute_force_dedup(
        data
    )


def test_bucket_keys_wider_than_a_byte_count_each_edge_once(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(SimilarityConfig, "banding", lambda self, n_nodes: (28, 9))
    assert rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, planted[690:760]))
    ) == brute_force_dedup(planted[690:760])


def test_cluster_radius_is_half_the_threshold_angle():
    radius = math.acos(0.95) / 2
    clusters = DenseClusters(
        [np.array([[1.0, 0.0]] * 5 + [[0.0, 1.0]] * 4)], 0.95, min_sampled=5
    )
    angles = np.array([0, radius - 1e-6, 1e-6 - radius, radius + 1e-6, math.pi / 2])
    assert clusters.of(np.stack([np.cos(angles), np.sin(angles)], axis=1)).tolist() == [
        0,
        0,
        0,
        NO_CLUSTER,
        NO_CLUSTER,
    ]
    assert clusters.of(np.eye(3)).tolist() == [NO_CLUSTER] * 3


@pytest.mark.parametrize("sample_rows", [0, 300])
def test_adjacent_clusters_and_border_points_match_brute_force(spark, sample_rows):
    rng = np.random.default_rng(5)
    vectors = list(rng.standard_normal((300, 32)))
    for center in (
        vectors[0],
        make_vector_at_cosine(vectors[0], 0.94, rng),
        vectors[1],
    ):
        vectors += [
            make_vector_at_cosine(center, cosine, rng)
            for cosine in [*rng.uniform(0.99, 1, 200), *rng.uniform(0.9, 1, 60)]
        ]
    data = list(enumerate(np.array([*vectors, *vectors[290:320]], np.float32)))
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, data),
        SimilarityConfig(bucket_rows=50, sample_rows=sample_rows),
    )
    assert rows(result) == brute_force_dedup(data)


def test_large_cluster_is_assigned_to_about_one_tile_per_band(spark, monkeypatch):
    rng = np.random.default_rng(6)
    tiled = []
    with_tiles = embedding_dedup._with_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_with_tiles",
        lambda *args: tiled.append(with_tiles(*args)) or tiled[0],
    )
    vectors, config = list(rng.standard_normal((2000, 64))), SimilarityConfig(
        bucket_rows=100
    )
    vectors += [make_vector_at_cosine(vectors[0], 0.995, rng) for _ in range(4000)]
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors)), config
    )
    assert rows(
        result.filter("n_links > 0").groupBy("n_links", "component_id").count()
    ) == [(4000, 0, 4001)]
    assert tiled[0].count() < 1.5 * len(vectors) * config.banding(len(vectors))[0]
