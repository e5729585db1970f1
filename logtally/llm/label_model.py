"""A generative label model that combines votes from noisy labelling functions (voters) into a label probability.

Given the latent label, each vote may depend on one other vote. Expectation maximisation (EM) estimates
each voter's firing rate per class and learns the dependencies as a Chow-Liu forest. Two highly
correlated voters therefore count roughly once, and a voter that fires at random carries no weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from logtally.llm.logistic import sigmoid

_PSEUDO_COUNT = 0.25
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``chances[voter, label, parent's vote, vote]`` holds the conditional probability tables. A voter with
    no parent has -1 in ``parents``. ``accuracies`` holds each voter's precision for label 1, and
    ``correlations`` the pairwise correlations between voters, conditional on the label.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        voters = np.arange(len(self.parents))
        likelihood_ratios = (
            self.chances[voters, 1, parent_votes, votes]
            / self.chances[voters, 0, parent_votes, votes]
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + np.log(likelihood_ratios).sum(axis=1)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of ``votes`` weighted by ``counts``. ``known_labels`` is NaN for unlabelled rows.

    The first pass assumes independent voters. Dependencies are learned only after that pass has separated
    the classes, because until then all accurate voters appear to depend on each other.
    """
    is_known = ~np.isnan(known_labels)
    posterior = np.where(is_known, known_labels, 1 - 0.4 ** votes.sum(axis=1))
    for with_dependencies in (False, True):
        for _ in range(_MAX_ITERATIONS):
            model = _m_step(
                votes, counts * np.stack([1 - posterior, posterior]), with_dependencies
            )
            posterior, prev_posterior = (
                np.where(is_known, known_labels, model.posterior(votes)),
                posterior,
            )
            if np.abs(posterior - prev_posterior).max(initial=0.0) < _TOLERANCE:
                break
    return model


def _m_step(
    votes: np.ndarray, expected_counts: np.ndarray, with_dependencies: bool
) -> LabelModel:
    """Estimate the model parameters from ``expected_counts[label, row]`` (the M-step of EM)."""
    n_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    # Axes: label, voter i, vote of i, voter j, vote of j.
    joint = np.stack(
        [(one_hot.T * weights) @ one_hot for weights in expected_counts]
    ).reshape(2, n_voters, 2, n_voters, 2)
    marginals = (expected_counts @ one_hot).reshape(2, n_voters, 2) + 2 * _PSEUDO_COUNT
    joint += _PSEUDO_COUNT
    totals = expected_counts.sum(axis=1) + 4 * _PSEUDO_COUNT
    independent_joint = np.einsum("lia,ljb,l->liajb", marginals, marginals, 1 / totals)

    # A dependency adds two parameters, so keep it only if its log-likelihood gain exceeds their BIC penalty.
    gains = (joint * np.log(joint / independent_joint)).sum(axis=(0, 2, 4)) - np.log(
        totals.sum()
    )
    parents = (
        _maximum_spanning_forest(gains) if with_dependencies else np.full(n_voters, -1)
    )
    count_tables = np.empty((n_voters, 2, 2, 2))
    for voter, parent in enumerate(parents):
        count_tables[voter] = (
            joint[:, parent, :, voter] if parent >= 0 else marginals[:, None, voter]
        )

    covariances = (joint - independent_joint)[:, :, 1, :, 1].sum(axis=0)
    std_devs = np.sqrt((marginals.prod(axis=2) / totals[:, None]).sum(axis=0))
    return LabelModel(
        prior=totals[1] / totals.sum(),
        parents=parents,
        chances=count_tables / count_tables.sum(axis=3, keepdims=True),
        accuracies=marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent (-1 for roots) in the forest with the largest total gain, using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
