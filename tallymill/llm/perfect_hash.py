"""Minimal perfect hash for 128-bit digests, based on BBHash (Limasset et al., 2017).

Digests are hashed into a bit array with two bits per digest. Those without a collision set their
bit, and the rest are rehashed into the next, smaller level. A digest's slot is the rank of its bit.
"""

from dataclasses import dataclass

import numpy as np

from tallymill.llm.ragged import extend_hash, mix64

NO_SLOT = -1

_BITS_PER_DIGEST = 2


@dataclass(frozen=True)
class PerfectHash:
    """Lookup table of concatenated per-level bit arrays, their sizes, and each slot's digest."""

    sizes: tuple[int, ...]
    words: np.ndarray
    set_before: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, digests: np.ndarray) -> "PerfectHash":
        """Build a hash mapping distinct rows of a two-column ``uint64`` array to slots 0..n-1."""
        sorted_digests = digests[np.lexsort(digests.T)]
        is_first = np.ones(len(sorted_digests), bool)
        is_first[1:] = (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
        pending = sorted_digests[is_first]
        levels = []
        assigned = []
        while len(pending) or not levels:
            size = 64 * (_BITS_PER_DIGEST * len(pending) // 64 + 1)
            bits = _bit_positions(pending, len(levels), size)
            levels.append(np.bincount(bits, minlength=size) == 1)
            collision_free = levels[-1][bits]
            assigned.append(pending[collision_free][np.argsort(bits[collision_free])])
            pending = pending[~collision_free]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(
            tuple(map(len, levels)),
            words,
            counts.cumsum() - counts,
            np.concatenate(assigned),
        )

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or ``NO_SLOT`` for unknown digests, even on a collision."""
        result = np.full(len(digests), NO_SLOT)
        pending = np.arange(len(digests))
        start = 0
        for level, size in enumerate(self.sizes):
            word, bit = np.divmod(
                start + _bit_positions(digests[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & mask != 0
            slots = (
                self.set_before[word] + np.bitwise_count(self.words[word] & mask - 1)
            )[is_set]
            is_match = (self.digests[slots] == digests[pending[is_set]]).all(axis=1)
            result[pending[is_set]] = np.where(is_match, slots, NO_SLOT)
            pending, start = pending[~is_set], start + size
        return result


def _bit_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(extend_hash(extend_hash(digests[:, 0], level), digests[:, 1]))
    return (hashes % size).astype(np.int64)
