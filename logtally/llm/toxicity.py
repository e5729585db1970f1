"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", 2016).

1. Lexicons of words and stems are learned from a small labeled set and added to the general-purpose
   voters (labeling functions).
2. The voters are applied to all documents. A generative label model estimates their accuracies and
   correlations from the frequency of each vote pattern.
3. A logistic classifier is trained on the label model's posterior labels. It does its own feature
   selection, so it can find terms that no voter lists and drop spurious lexicon terms.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    lit,
    log,
    split,
    struct,
)

from logtally.llm.corpus import uniform_hash
from logtally.llm.label_model import LabelModel, fit_label_model
from logtally.llm.logistic import fit_logistic, sigmoid
from logtally.llm.text import iter_text_blocks, each_value, to_utf8_bytes
from logtally.llm.voters import (
    DEFAULT_VOTERS,
    STEM_MARKER,
    Voter,
    compute_vote_matrix,
    extract_terms,
)
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import materialize, materialize_columns, scratch_scope
from logtally.sources.sizes import measure_size

# The label model is fitted on distinct vote patterns, so the number of voters bounds its input size.
MAX_VOTERS = 20

_STRONG_LEXICONS, _WEAK_LEXICONS = 3, 1
_STRONG_EVIDENCE_THRESHOLD = 2.0
_PROBABILITY_SCALE = 1000
_L1, _L2 = 0.3, 0.01


class ToxicityModel(NamedTuple):
    """The classifier's per-term log-odds and intercept, with the voters and label model used to train it."""

    weights: dict[str, float]
    intercept: float
    voters: list[Voter]
    label_model: LabelModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    training_rows: int = 20_000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and partial or empty ``labels`` (``doc_id``, ``toxic``).

    The label model is fitted on the votes for all rows. The lexicons are learned from a random sample of about
    ``training_rows`` labeled texts, and the classifier from an equally sized sample of all texts; both keep every
    term with sufficient evidence. Exact and near duplicates are removed from those samples.
    Labels with a null id or value are ignored. Conflicting labels are resolved by majority vote, with ties
    treated as toxic. Empty input yields a model that flags nothing.
    """
    with scratch_scope():
        valid_labels_df = labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        ).dropna()
        majority_labels_df = materialize(
            valid_labels_df.groupBy("doc_id").agg(F.round(avg("toxic")).alias("known"))
        )
        texts_df = docs.select("doc_id", to_utf8_bytes(col("text")).alias("text"))

        def join_labels(df: DataFrame, how: str = "left") -> DataFrame:
            """Join labels to ``df``. Used only on samples and votes, so a large label set never shuffles the corpus."""
            return join_lookup(df, majority_labels_df, ["doc_id"], how)

        labeled_df = join_labels(
            texts_df.filter(
                uniform_hash("text") * measure_size(majority_labels_df).rows
                < training_rows
            ),
            "inner",
        )
        voters = [
            *voters,
            *_learn_lexicons(_build_training_examples(labeled_df, col("known"))),
        ]
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"there can be at most {MAX_VOTERS} voters, the learned ones included"
            )
        label_model, n_docs = _fit_label_model_on_votes(
            join_labels(texts_df.select("doc_id", _vote_bitmask(voters))), len(voters)
        )

        sample_df = join_labels(
            texts_df.filter(uniform_hash("text") * n_docs < training_rows)
        )
        examples_df = _build_training_examples(
            sample_df, coalesce("known", _posterior(voters, label_model))
        )
        return ToxicityModel(*_fit_classifier(examples_df), voters, label_model)


def toxicity_probability(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts are scored on the intercept alone."""
    weights = model.weights
    intercept = model.intercept
    vocabulary = frozenset(model.weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight_sums = [
            sum(weights[term] for term in sorted(extract_terms(value) & vocabulary))
            for value in each_value(texts)
        ]
        return pa.array(sigmoid(intercept + np.array(weight_sums, float)))

    return score(to_utf8_bytes(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row of ``docs``, returning ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    Long texts are processed in full, block by block. Duplicate rows get the same score, and empty input yields no rows.
    """
    scored_df = docs.select(
        "doc_id", toxicity_probability(model, col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(toxicity_probability(model, col("text")) < threshold)


def _min_hash(text: bytes) -> int:
    """Compute a MinHash over word trigrams. Near duplicates are likely to share the same value."""
    trigrams = chain.from_iterable(
        zip(words, words[1:], words[2:])
        for words in map(bytes.split, iter_text_blocks(text))
    )
    return min(map(zlib.crc32, map(b" ".join, trigrams)), default=zlib.crc32(text))


def _build_training_examples(texts_df: DataFrame, probability: Column) -> DataFrame:
    """Build deduplicated examples with a soft ``toxic`` label, in integer thousandths so sums are order-independent.

    One text is kept per near-duplicate cluster and class; otherwise their rare words would all look predictive.
    """

    @arrow_udf("bigint")
    def compute_min_hash(texts: pa.Array) -> pa.Array:
        return pa.array(map(_min_hash, each_value(texts)), pa.int64())

    soft_label = F.round(probability * _PROBABILITY_SCALE).cast("int").alias("toxic")
    hashed_df = texts_df.select(
        "text", compute_min_hash("text").alias("family"), soft_label
    )
    clusters = hashed_df.groupBy("family", col("toxic") >= _PROBABILITY_SCALE / 2)
    return materialize_columns(
        clusters.agg(F.min(struct("text", "toxic")).alias("first")).select("first.*")
    )


def _select_predictive_terms(
    examples_df: DataFrame, min_lift: float
) -> dict[str, float]:
    """Return the terms that predict toxicity, mapped to their evidence scores in descending order.

    The toxic rate of the texts containing a term must lie at least ``min_lift`` of the way from the base rate to 1.
    Evidence is the log-likelihood ratio of that rate to the base rate, minus the log of the number of
    examples. The penalty corrects for multiple comparisons: larger samples have more terms that stand out by chance.
    """
    base_rate, n_examples = examples_df.agg(
        avg("toxic") / _PROBABILITY_SCALE, F.count("*")
    ).first()
    if base_rate in (None, 0, 1):
        return {}

    @arrow_udf("string")
    def serialize_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(extract_terms(value)) or None for value in each_value(texts)],
            pa.string(),
        )

    term_stats = examples_df.select(
        explode(split(serialize_terms("text"), " ")).alias("term"), "toxic"
    ).groupBy("term")
    term_stats = term_stats.agg(
        (avg("toxic") / _PROBABILITY_SCALE).alias("share"), F.count("*").alias("n")
    )
    toxic_rate = col("share")
    non_toxic_component = coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    kl_divergence = toxic_rate * log(toxic_rate / base_rate) + non_toxic_component
    candidates_df = term_stats.filter(
        (col("n") > 1) & (toxic_rate >= base_rate + min_lift * (1 - base_rate))
    )
    scored_df = candidates_df.select(
        "term", (col("n") * kl_divergence - math.log(n_examples)).alias("evidence")
    )
    selected_rows = scored_df.filter(
        "evidence > 0"
    ).collect()  # Safe to collect: a small subset of a bounded sample's terms
    return dict(sorted(selected_rows, key=lambda row: (-row.evidence, row.term)))


def _learn_lexicons(labeled_df: DataFrame) -> list[Voter]:
    """Distribute predictive terms round-robin across several voters, so the label model can measure their agreement.

    Words and stems go to separate voters, as do weak terms that could be explained by chance.
    """
    evidence = _select_predictive_terms(labeled_df, 0.8)
    voters = []
    for kind, is_stem in (("words", False), ("stems", True)):
        candidate_terms = [
            term for term in evidence if term.endswith(STEM_MARKER) == is_stem
        ]
        strong_terms = [
            term
            for term in candidate_terms
            if evidence[term] >= _STRONG_EVIDENCE_THRESHOLD
        ]
        weak_terms = [
            term
            for term in candidate_terms
            if evidence[term] < _STRONG_EVIDENCE_THRESHOLD
        ]
        for strength, terms, n_lexicons in (
            ("strong", strong_terms, _STRONG_LEXICONS),
            ("weak", weak_terms, _WEAK_LEXICONS),
        ):
            voters += [
                Voter(f"{strength} {kind} {i}", frozenset(terms[i::n_lexicons]))
                for i in range(n_lexicons)
            ]
    return [voter for voter in voters if voter.terms]


def _vote_bitmask(voters: list[Voter]) -> Column:
    """Encode the votes on each text as a bitmask with one bit per voter."""

    @arrow_udf("bigint")
    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_vote_matrix(voters, texts) @ (1 << np.arange(len(voters)))
        )

    return encode_votes("text").alias("ballot")


def _fit_label_model_on_votes(
    votes_df: DataFrame, n_voters: int
) -> tuple[LabelModel, int]:
    """Fit the label model on the vote bitmasks of all texts, and return it with the number of texts."""
    pattern_counts_df = votes_df.groupBy("ballot", coalesce("known", lit(-1))).count()
    bitmasks, labels, counts = (
        np.array(sorted(pattern_counts_df.collect()), np.int64).reshape(-1, 3).T
    )
    votes = bitmasks[:, None] >> np.arange(n_voters) & 1
    return fit_label_model(votes, counts, np.where(labels < 0, np.nan, labels)), int(
        counts.sum()
    )


def _posterior(voters: list[Voter], label_model: LabelModel) -> Column:
    @arrow_udf("double")
    def compute_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(compute_vote_matrix(voters, texts)))

    return compute_posterior("text")


def _fit_classifier(examples_df: DataFrame) -> tuple[dict[str, float], float]:
    """Fit the term weights and intercept. Examples with identical features are aggregated before they are collected."""
    terms = list(_select_predictive_terms(examples_df, 0.5))
    index_by_term = {term: index for index, term in enumerate(terms)}
    vocabulary = frozenset(terms)

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        term_indices = [
            sorted(index_by_term[term] for term in extract_terms(value) & vocabulary)
            for value in each_value(texts)
        ]
        return pa.array(term_indices, pa.list_(pa.int32()))

    groups = sorted(
        examples_df.groupBy(extract_features("text"))
        .agg(avg("toxic") / _PROBABILITY_SCALE, F.count("*"))
        .collect()
    )
    # Toxic terms tend to co-occur and would split one weight. As a form of dropout, also add one example per term.
    single_term_examples = [
        ([index], target, count / len(indices))
        for indices, target, count in groups
        if indices[1:]
        for index in indices
    ]
    # Add one non-toxic pseudo-example with no terms, so that nothing is flagged in a corpus with no signal.
    features, targets, counts = zip(([], 0.01, 1), *groups, *single_term_examples)
    rows_by_term = [[] for _ in terms]
    for row, row_features in enumerate(features):
        for term_index in row_features:
            rows_by_term[term_index].append(row)
    columns = [(np.array(rows, int), np.ones(len(rows))) for rows in rows_by_term]
    weights, intercept = fit_logistic(
        columns, np.array(targets), np.array(counts), _L1, _L2
    )
    return {
        term: float(weight) for term, weight in zip(terms, weights) if weight
    }, intercept
