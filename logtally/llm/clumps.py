"""Detection of large clusters of mutually similar vectors without pairwise comparisons.

A *dense cluster* is the set of vectors within half the threshold angle of a centroid. By the triangle inequality
any two members match, so a million near-duplicates need a million centroid comparisons and no pairwise ones.

Centroids come from a sample, which covers every cluster large enough to matter. Any centroid yields only
true matches, and unclustered vectors go through the regular search, so the sample affects only the cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

from logtally.llm.binary_codes import normalize_vectors

NO_CLUSTER = -1

_MIN_SAMPLE_NEIGHBORS = 4
_EPSILON = 1e-9


class DenseClusters:
    """Clusters centred wherever a sampled vector matches at least ``max(min_sampled, 4)`` vectors in the sample.

    ``samples`` holds one matrix of unit vectors per dimensionality. Cluster ids are assigned per dimensionality.
    """

    def __init__(
        self, samples: Iterable[np.ndarray], min_cosine: float, min_sampled: float
    ) -> None:
        centroids_by_dim = {
            sample.shape[1]: list(_centres(sample, min_cosine, min_sampled))
            for sample in samples
        }
        self._centres = {
            dim: normalize_vectors(np.array(centroids))
            for dim, centroids in centroids_by_dim.items()
            if centroids
        }
        self._min_cosine = math.sqrt((1 + min_cosine) / 2) + _EPSILON

    def __len__(self) -> int:
        return sum(map(len, self._centres.values()))

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cluster id of each unit vector, or ``NO_CLUSTER`` if it has none."""
        if unit_vectors.shape[1] not in self._centres:
            return np.full(len(unit_vectors), NO_CLUSTER, np.int32)
        cosines = unit_vectors @ self._centres[unit_vectors.shape[1]].T
        return np.where(
            cosines.max(axis=1) >= self._min_cosine, cosines.argmax(axis=1), NO_CLUSTER
        ).astype(np.int32)


def _centres(
    unit_vectors: np.ndarray, min_cosine: float, min_sampled: float
) -> Iterator[np.ndarray]:
    """Yield the centroids of disjoint neighbourhoods, starting from the vectors with the most neighbours."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    is_unassigned = np.ones(len(unit_vectors), bool)
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        is_neighbour = adjacency[row] & is_unassigned
        if is_unassigned[row] and is_neighbour.sum() >= max(
            min_sampled, _MIN_SAMPLE_NEIGHBORS
        ):
            yield unit_vectors[is_neighbour].mean(axis=0)
            is_unassigned &= ~is_neighbour
