"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from logtally.llm import queries
from logtally.llm.simhash import (
    split_bit_ranges,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    to_signed_int64,
    simhash,
)
from tests.llm.support import WordGenerator, make_docs_df, sort_rows, read_sample
from tests.support import get_broadcast_row_counts, make_df, recorded_plans, rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits))) for bits in zip(*bit_strings)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_near_duplicates(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def expected_groups(docs):
    fingerprints = [reference_simhash(text) for _, text in docs]
    groups = group_near_duplicates(fingerprints)
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(
        (doc[0], bits) for doc, bits in zip(docs, fingerprints) if doc[0] is not None
    ):
        min_id_by_group.setdefault(groups[fingerprint], doc_id)
    return [
        (doc_id, bits, min_id_by_group.get(groups[bits]))
        for (doc_id, _), bits in zip(docs, fingerprints)
    ]


@pytest.fixture(scope="module")
def docs():
    gen, texts = WordGenerator(1), []
    for _ in range(3):
        words = gen.words(300)
        for _ in range(25):
            words[gen.randrange(300)] = "edit"
            texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \t\r\n",
        "One",
        "ONE",
        "one two",
        "a\x0bb\x0cc d",
        "É à b\xa0c",
        "é à b\xa0c",
        "x x x x y",
    ]
    ids = gen.sample(range(-50, 50), len(texts))
    return [
        *zip(ids, texts),
        *[(60, "a repeated row")] * 2,
        (60, "same id"),
        (None, "one"),
        (None, "no id at all"),
    ]


def test_groups_match_brute_force(spark, docs, either_route):
    expected = [
        (doc_id, to_signed_int64(bits), min_id)
        for doc_id, bits, min_id in expected_groups(docs)
    ]
    assert rows(find_near_duplicate_groups(make_docs_df(spark, docs))) == sort_rows(
        expected
    )


def test_keeps_one_row_per_group_with_all_columns(spark, docs, as_if_large):
    docs_df = make_docs_df(spark, docs)
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = {
        doc
        for doc, (doc_id, _, min_id) in zip(docs, expected_groups(docs))
        if doc_id == min_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text", "key") == sort_rows(
        (*doc, "extra key") for doc in representatives
    )


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(0, 256), (3, 40), (5, 256)])
def test_connects_all_near_duplicates_even_in_oversized_buckets(
    spark, max_distance, bucket_size
):
    rng = WordGenerator(2)
    centers = [rng.getrandbits(64) for _ in range(3)]
    clusters = zip(centers, (range(64), range(32), range(31, 64)))
    flips = (
        (center, rng.sample(bits, rng.randint(0, 6)))
        for center, bits in clusters
        for _ in range(150)
    )
    fingerprints = [
        to_signed_int64(center ^ sum(1 << bit for bit in bits))
        for center, bits in flips
    ]
    edges = rows(
        link_fingerprints(
            make_df(spark, "fingerprint bigint", zip(fingerprints)),
            max_distance,
            bucket_size,
        )
    )
    assert find_connected_components(fingerprints, edges) == group_near_duplicates(
        fingerprints, max_distance
    )


@pytest.mark.parametrize("max_distance", [1, 3, 5, 9])
def test_wildcard_at_any_bit_links_pairs_without_broadcasting_variants(
    spark, max_distance
):
    rng, segments, fingerprints = (
        WordGenerator(4),
        split_bit_ranges(max_distance // 2 + 1),
        [],
    )
    for position in range(64):
        bits = rng.getrandbits(64)
        fingerprints += [
            to_signed_int64(bits),
            to_signed_int64(
                bits
                ^ sum(1 << segment[position % len(segment)] for segment in segments)
            ),
        ]
    with recorded_plans(spark) as recorded_dfs:
        edges = rows(
            link_fingerprints(
                make_df(spark, "fingerprint bigint", zip(fingerprints)), max_distance
            )
        )
    assert find_connected_components(fingerprints, edges) == group_near_duplicates(
        fingerprints, max_distance
    )
    assert recorded_dfs and all(
        n_rows <= len(fingerprints)
        for df in recorded_dfs
        for n_rows in get_broadcast_row_counts(df)
    )


def test_fingerprints_long_text_without_truncation(spark):
    text = WordGenerator(3).text(200_000)
    assert rows(make_docs_df(spark, [(1, text)]).select(simhash(col("text")))) == [
        (to_signed_int64(reference_simhash(text)),)
    ]


def test_empty_table(spark):
    assert rows(find_near_duplicate_groups(make_docs_df(spark, []))) == []


def test_sample_corpus(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_sample(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", min_id)
        for doc_id, bits, min_id in expected_groups(docs)
    ]
    assert rows(queries.near_duplicates(spark, sample_dir)) == sorted(expected)
