"""A minimal perfect hash function over 32-byte digests.

Implements the cascade of bit arrays from Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets" (2017). At each level, keys without a collision set their bit and colliding keys move to
the next level. A key's slot is the rank of its bit. The structure uses about three bits per key.
"""

from dataclasses import dataclass

import numpy as np

from stockwarden.llm.words import lengths_to_offsets, mix64

_BITS_PER_UNPLACED_KEY = 2
_MAX_LEVELS = 64


def as_keys(digests: bytes) -> np.ndarray:
    """View concatenated digests as rows of four uint64 values."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _bit_positions(keys: np.ndarray, level: int, bit_count: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for column in keys.T:
        hashes = mix64(mix64(hashes) ^ column)
    return (hashes % bit_count).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one mapping from a fixed set of n keys to the slots 0 to n - 1."""

    levels: list[bytes]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for `keys`, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            bit_count = 64 * (_BITS_PER_UNPLACED_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), bit_count)
            is_unique = np.bincount(positions, minlength=bit_count) == 1
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or another key's slot, so callers must verify the match."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        rank_offset = 0
        for level, bitmap in enumerate(self.levels):
            words = np.frombuffer(bitmap, "<u8")
            ranks = rank_offset + lengths_to_offsets(np.bitwise_count(words))
            word_index, bit_index = np.divmod(
                _bit_positions(keys[pending], level, 64 * len(words)), 64
            )
            prefix_bits = words[word_index] << (63 - bit_index).view(np.uint64)
            found = (prefix_bits >> 63).astype(bool)
            slots[pending[found]] = (
                ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending, rank_offset = pending[~found], ranks[-1]
        return slots
