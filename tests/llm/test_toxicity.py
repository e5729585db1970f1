"""Tests for the label model (simulated voters) and the classifier (held-out documents). Toxic text is synthetic."""

import math
import os
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm import queries
from logtally.llm.label_model import fit_label_model
from logtally.llm.logistic import fit_logistic, sigmoid
from logtally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from logtally.llm.voters import DEFAULT_VOTERS, compute_vote_matrix
from tests.llm.support import WordGenerator, make_docs_df, read_sample
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_recovers_accuracies_and_detects_correlated_voter():
    rng = np.random.default_rng(16)
    true_labels = rng.random(40_000) < 0.2
    vote_probs = np.array([[0.02, 0.05, 0.1, 0.3], [0.8, 0.6, 0.7, 0.3]])
    votes = rng.random((len(true_labels), 4)) < vote_probs[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 2] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    known_labels = np.where(rng.random(len(true_labels)) < 0.1, true_labels, -1)
    patterns, counts = np.unique(
        np.column_stack([known_labels, votes]), axis=0, return_counts=True
    )
    model = fit_label_model(
        patterns[:, 1:], counts, np.where(patterns[:, 0] < 0, np.nan, patterns[:, 0])
    )

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[voter_votes == 1].mean() for voter_votes in votes.T], abs=0.03
    )
    assert list(model.parents) == [-1, -1, -1, -1, 2]
    assert model.correlations[2, 4] > 0.85 and abs(model.correlations[0, 1]) < 0.05
    without_correlated_vote, with_correlated_vote = model.posterior(
        np.array([[0, 1, 1, 0, 0], [0, 1, 1, 0, 1]])
    )
    assert with_correlated_vote == pytest.approx(without_correlated_vote, abs=0.1)


def test_logistic_regression_recovers_true_weights():
    values = np.linspace(-3, 3, 25)
    weights, intercept = fit_logistic(
        [(np.arange(25), values)], sigmoid(2 * values - 1), np.ones(25)
    )
    assert (weights[0], intercept) == pytest.approx((2, -1), abs=0.01)


def corpus(toxic_terms):
    """Generate (doc_id, text) rows in which every fifth document contains three of the toxic terms."""
    generator = WordGenerator(17)
    vocabulary = generator.words(80)
    token_lists = (
        generator.choices(vocabulary, k=30)
        + generator.sample(toxic_terms, 3 * (doc_id % 5 == 0))
        for doc_id in range(400)
    )
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(token_lists)]


def test_classifier_learns_term_unknown_to_voters_without_labels(spark):
    docs = corpus(["idiot", "stupid", "scum", "shut up", "zorblat"])
    model = train_toxicity_model(
        make_docs_df(spark, docs), make_docs_df(spark, [], LABELS_SCHEMA)
    )
    scored_df = score_toxicity(make_docs_df(spark, [*docs, (400, "Zorblat!")]), model)
    assert rows(scored_df.filter("predicted = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(0, 401, 5)
    ]


def test_classifier_learns_another_language_from_labels_despite_edge_case_rows(
    spark, either_route
):
    docs = corpus(["grölk", "zorblat", "wux", "quarzig"])
    edge_cases = [
        (500, None),
        (501, ""),
        (502, WordGenerator(18).text(100_000) + " WUX, grölk"),
        (None, "zorblat wux"),
        docs[1],
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    labels += [(None, 1), (1, None), (2, 0), (2, 1), (999, 1), *labels[:9]]
    docs_df = make_docs_df(spark, docs + edge_cases)
    filtered_df = drop_toxic(
        docs_df,
        train_toxicity_model(docs_df, make_docs_df(spark, labels, LABELS_SCHEMA)),
    )
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in rows(filtered_df, "doc_id")] == sorted(
        [1, 500, 501, *(n for n in range(400) if n % 5)]
    )


def has_term(text, term):
    words = re.findall(r"\w+", text.lower())
    return (
        any(word.startswith(term[:-1]) for word in words)
        if term.endswith("*")
        else term in words
    )


def test_vote_matrix_matches_naive_search():
    texts = [
        "",
        "an Idiot, and SCUM",
        "idiotic",
        "just shut up",
        "GET OUT NOW! b*tch",
        "i will hurt you, ugly fool",
    ]
    expected = [
        [
            any(has_term(text, term) for term in terms)
            or bool(pattern and re.search(pattern, text))
            for text in texts
        ]
        for _, terms, pattern in DEFAULT_VOTERS
    ]
    assert (
        compute_vote_matrix(DEFAULT_VOTERS, pa.array(texts, pa.binary())).T.tolist()
        == expected
    )


def test_posterior_matches_bayes_rule():
    votes = np.array(list(product([0, 1], repeat=4)))
    counts = 1 + 500 * (votes[:, 0] == votes[:, 1]) * (1 + votes[:, 2] * votes[:, 3])
    model = fit_label_model(votes, counts, votes[:, 3].astype(float))

    def joint_prob(row, label):
        parent_votes = (row[parent] if parent >= 0 else 0 for parent in model.parents)
        likelihood = math.prod(
            model.chances[voter, label, parent_vote, row[voter]]
            for voter, parent_vote in enumerate(parent_votes)
        )
        return likelihood * (model.prior if label else 1 - model.prior)

    assert max(model.parents) >= 0 and sum(
        joint_prob(row, 0) + joint_prob(row, 1) for row in votes
    ) == pytest.approx(1)
    assert model.posterior(votes) == pytest.approx(
        [
            joint_prob(row, 1) / (joint_prob(row, 0) + joint_prob(row, 1))
            for row in votes
        ]
    )


def test_retains_thousands_of_predictive_terms_and_scores_match_reference(spark):
    generator = WordGenerator(19)
    toxic_terms = generator.words(1100, "qrstuvwxyz")
    vocabulary = generator.words(50)
    toxic_texts = [
        " ".join(generator.sample(toxic_terms[i % 22 :: 22], 50)) for i in range(110)
    ]
    docs = list(
        enumerate(
            toxic_texts
            + [" ".join(generator.choices(vocabulary, k=5)) for _ in range(900)]
        )
    )
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in docs]
    model = train_toxicity_model(
        make_docs_df(spark, docs), make_docs_df(spark, labels, LABELS_SCHEMA)
    )
    learned_terms = set().union(*(voter.terms for voter in model.voters))
    assert learned_terms >= set(toxic_terms) and len(learned_terms) > 2500

    sample_docs = docs[100:120]
    weight_sums = [
        sum(weight for term, weight in model.weights.items() if has_term(text, term))
        for _, text in sample_docs
    ]
    scores = [
        score
        for _, score in rows(
            score_toxicity(make_docs_df(spark, sample_docs), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-model.intercept - total)) for total in weight_sums]
    )
    assert min(scores[:10]) > 0.5 > max(scores[10:])


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(
        make_docs_df(spark, []), make_docs_df(spark, [], LABELS_SCHEMA)
    )
    assert rows(score_toxicity(make_docs_df(spark, []), model)) == []
    assert rows(
        score_toxicity(make_docs_df(spark, [(1, "a text"), (2, None)]), model),
        "predicted",
    ) == [(0,), (0,)]


def test_held_out_f1_score_on_larger_sample_corpus(spark):
    # The smaller samples hold out too few toxic documents to measure this.
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_sample(corpus_dir, "labels")
    }
    result = rows(queries.toxicity_scores(spark, corpus_dir))
    assert len(result) == len(read_sample(corpus_dir, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in result
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in result
    )
    actual, predicted = np.array(
        [
            (true_labels[row[0]], row[3])
            for row in result
            if row[1] and row[0] in true_labels
        ]
    ).T
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= 0.85
