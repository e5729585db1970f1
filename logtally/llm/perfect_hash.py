"""A minimal perfect hash function for 64-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are rehashed
into the next, smaller level. A key's slot is the rank of its bit (the number of set bits before it), so
``n`` keys map to exactly the slots 0 to ``n - 1``.
"""

from __future__ import annotations

import numpy as np

MISSING = -1

_BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Hash keys to positions in a level's bit array, using the SplitMix64 constants."""
    hashes = keys.astype(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (level + 1) % 2**64
    )
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((hashes ^ (hashes >> 31)) % n_bits).astype(np.intp)


class PerfectHash:
    """Map each distinct key to a unique slot, independent of input order. ``keys`` holds the keys in slot order."""

    def __init__(self, keys: np.ndarray) -> None:
        distinct_keys = pending_keys = np.unique(np.asarray(keys, np.int64))
        levels = []
        while len(pending_keys):
            n_bits = -(-_BITS_PER_KEY * len(pending_keys) // 64) * 64
            positions = _hash_positions(pending_keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            pending_keys = pending_keys[~levels[-1][positions]]
        self._level_bits = [len(level) for level in levels]
        self._words = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._bits_before = np.cumsum(popcounts) - popcounts
        self.keys = np.empty_like(distinct_keys)
        self.keys[self._unverified_slots(distinct_keys)] = distinct_keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or ``MISSING``. Unknown keys can hash to a set bit, so the stored key is checked."""
        slots = self._unverified_slots(keys)
        hit_indices = np.flatnonzero(slots != MISSING)
        slots[hit_indices[self.keys[slots[hit_indices]] != keys[hit_indices]]] = MISSING
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), MISSING)
        pending_indices = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self._level_bits):
            word_index, bit_index = np.divmod(
                level_offset + _hash_positions(keys[pending_indices], level, n_bits), 64
            )
            word = self._words[word_index]
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = word & bit_mask != 0
            slots[pending_indices[is_set]] = (
                self._bits_before[word_index] + np.bitwise_count(word & (bit_mask - 1))
            )[is_set]
            pending_indices = pending_indices[~is_set]
            level_offset = level_offset + n_bits
        return slots
