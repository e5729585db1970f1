"""Tests comparing weighted MinHash collision rates with the exact generalised Jaccard similarity."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence, when

from logtally.llm.weighted_sampling import (
    N_SAMPLES,
    fingerprint_texts,
    estimate_jaccard_similarity,
    weighted_minhash,
)
from tests.llm.support import WordGenerator, make_docs_df
from tests.support import rows


def generalised_jaccard(left, right):
    return (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()


def compute_pair_similarity(fingerprints_df, *pair_keys):
    side_cols = [
        F.max(when(col("side") == side, col("fingerprint"))).alias(f"side_{side}")
        for side in (0, 1)
    ]
    return (
        fingerprints_df.groupBy(*pair_keys)
        .agg(*side_cols)
        .withColumn(
            "likeness", estimate_jaccard_similarity(col("side_0"), col("side_1"))
        )
    )


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    cases = [
        ({"a": 1}, {"a": 4}),
        ({"a": 0.1, "b": 0.3}, {"a": 0.2, "b": 0.05, "c": 0}),
        ({"a": 1000, "b": 300}, {"a": 700, "b": 900}),
        ({"a": 1, "b": 1, "c": 1}, {"b": 1, "c": 1, "d": 5}),
        ({"a": 2}, {"b": 2}),
    ]
    weights = [
        (case, side, term, float(weight))
        for case, bags in enumerate(cases)
        for side, bag in enumerate(bags)
        for term, weight in bag.items()
    ]
    n_trials = 400
    terms_df = spark.createDataFrame(
        weights, "case int, side int, term string, weight double"
    )
    trials_df = terms_df.withColumn("trial", explode(sequence(lit(1), lit(n_trials))))
    fingerprints_df = weighted_minhash(
        trials_df.withColumn("term", concat("term", "trial")), ["case", "trial", "side"]
    )
    rates = rows(
        compute_pair_similarity(fingerprints_df, "case", "trial")
        .groupBy("case")
        .avg("likeness")
    )
    for (_, rate), bags in zip(rates, cases, strict=True):
        exact = generalised_jaccard(*bags)
        assert abs(rate - exact) <= 4 * math.sqrt(
            exact * (1 - exact) / (n_trials * N_SAMPLES)
        )


def test_text_similarity_is_unbiased_and_no_noisier_than_independent_samples(spark):
    generator, pairs = WordGenerator(14), []
    for _ in range(300):
        vocabulary = generator.words(60)
        pairs.append(
            [
                generator.choices(vocabulary, [1 / rank for rank in range(1, 61)], k=n)
                for n in (200, 120)
            ]
        )
    docs = [
        (pair_id, side, " ".join(words))
        for pair_id, pair in enumerate(pairs)
        for side, words in enumerate(pair)
    ]
    fingerprints_df = fingerprint_texts(
        make_docs_df(spark, docs, "pair int, side int, text string"), ["pair", "side"]
    )
    estimates = np.array(
        [
            row[1]
            for row in rows(
                compute_pair_similarity(fingerprints_df, "pair"), "pair", "likeness"
            )
        ]
    )
    exact = np.array([generalised_jaccard(*pair) for pair in pairs])
    z_scores = (estimates - exact) / np.sqrt(exact * (1 - exact) / N_SAMPLES)
    assert abs(z_scores.mean()) < 0.2 and z_scores.std() < 1.15


def test_handles_edge_case_rows(spark):
    long_text = WordGenerator(15).text(100_000)
    texts = [
        None,
        "",
        "?!",
        "Ein Wort, é",
        "é wort\nein",
        long_text,
        long_text + " tail" * 100_000,
    ]
    result = rows(
        fingerprint_texts(
            make_docs_df(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
        )
    )
    assert [row[0] for row in result] == [None, *range(len(texts))]
    fingerprints = dict(result)
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == "0000" * N_SAMPLES
    assert fingerprints[None] == fingerprints[3] == fingerprints[4]
    assert len({fingerprints[doc_id] for doc_id in (0, 3, 5, 6)}) == 4


def test_handles_empty_input(spark):
    assert rows(fingerprint_texts(make_docs_df(spark, []))) == []
