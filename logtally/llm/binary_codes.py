"""Binary vector quantisation with unbiased cosine similarity estimates (Gao and Long, "RaBitQ", 2024).

A unit vector is randomly rotated, and the signs of its coordinates form its *code*. The cosine between
the vector and its code is stored as a correction *factor*. A unit query vector's cosine with the code,
divided by the factor, estimates its cosine with the original vector. The query is represented as a
*probe*: its rotated coordinates, stochastically rounded to four bits, which adds no bias.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_CODE_WORD_BITS = 64
_MIDDLE_LEVEL = 7.5


class QuantisedVectors(NamedTuple):
    """Each vector's packed ``code``, correction ``factor``, packed ``probe`` and probe quantisation ``step``."""

    code: np.ndarray
    factor: np.ndarray
    probe: np.ndarray
    step: np.ndarray

    def corrected_codes(self) -> np.ndarray:
        """Return unit-length codes divided by their factors. Dot products with :meth:`probes` estimate the cosines."""
        signs = np.unpackbits(self.code, axis=1).astype(np.float32) * 2 - 1
        return signs / (math.sqrt(signs.shape[1]) * self.factor[:, None])

    def probes(self) -> np.ndarray:
        """Dequantise the probes into approximate rotated vectors."""
        levels = np.concatenate([self.probe >> 4, self.probe & 15], axis=1)
        return (levels.astype(np.float32) - _MIDDLE_LEVEL) * self.step[:, None]

    def margins(
        self, cosine: float, probe_step: np.ndarray | float, miss_probability: float
    ) -> np.ndarray:
        """Return each code's bound on underestimating a true ``cosine``, exceeded with at most ``miss_probability``.

        The code error is a coordinate of a random direction, and the probe error is a sum of independent
        rounding errors. Both are sub-Gaussian with the variances used here.
        """
        code_variance = (
            (1 - self.factor**2).clip(0)
            * (1 - cosine**2)
            / (8 * self.code.shape[1] - 1)
        )
        return (
            np.sqrt(
                -2 * math.log(miss_probability) * (code_variance + probe_step**2 / 4)
            )
            / self.factor
        )

    def take(self, indices: np.ndarray) -> QuantisedVectors:
        """Select the quantised vectors at the given indices."""
        return QuantisedVectors(*(field[indices] for field in self))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, even if their squares would overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def random_rotation(
    n_dimensions: int, n_axes: int, rng: np.random.Generator
) -> np.ndarray:
    """Return ``n_axes`` columns of a uniformly random rotation. Vectors with fewer dimensions are implicitly zero-padded."""
    q, r = np.linalg.qr(rng.standard_normal((max(n_dimensions, n_axes), n_axes)))
    return (q * np.sign(np.diag(r)))[:n_dimensions]


class Quantiser:
    """Quantises vectors of one dimensionality. The seed determines the rotation and dither, so all tasks agree."""

    def __init__(self, n_dimensions: int, seed: int) -> None:
        rng = np.random.default_rng([seed, n_dimensions])
        n_bits = -(-n_dimensions // _CODE_WORD_BITS) * _CODE_WORD_BITS
        self._rotation = random_rotation(n_dimensions, n_bits, rng)
        self._dither = rng.random(n_bits)

    def encode(self, unit_vectors: np.ndarray) -> QuantisedVectors:
        """Quantise unit vectors into codes and probes."""
        rotated = unit_vectors @ self._rotation
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        step = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
        levels = (
            (rotated / step[:, None] + _MIDDLE_LEVEL + self._dither)
            .clip(0, 15)
            .astype(np.uint8)
        )
        high_nibbles, low_nibbles = np.split(levels, 2, axis=1)
        code = np.packbits(rotated > 0, axis=1)
        return QuantisedVectors(
            code,
            factor.astype(np.float32),
            high_nibbles << 4 | low_nibbles,
            step.astype(np.float32),
        )
