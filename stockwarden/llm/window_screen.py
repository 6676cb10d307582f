"""A Bloom filter over all word windows (n-grams) of a benchmark that is too large for a single automaton."""

import numpy as np

from stockwarden.llm.words import Words, mix64, concat_ranges, window_hashes

_PROBES = 12
_BITS_PER_BENCHMARK_BYTE = 4
_MAX_SLOT_BITS = 30


class WindowPrefilter:
    """Flags texts that may contain a benchmark window, with few false positives and no false negatives.

    The filter uses at most 128 MB. Benchmarks over 256 MB still work, but with a higher false positive rate.
    """

    def __init__(self, benchmark_bytes: int, window: int) -> None:
        self._window, self._sizes = window, set()
        self._slot_bits = min(
            (_BITS_PER_BENCHMARK_BYTE * benchmark_bytes + 7).bit_length(),
            _MAX_SLOT_BITS,
        )
        self._bits = np.zeros((1 << self._slot_bits) // 8, np.uint8)

    def _slots(self, keys: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (mix64(keys + probe) >> (64 - self._slot_bits)).view(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)

    def add(self, items: Words) -> None:
        """Add the items' windows to the filter. An item shorter than the window size counts as one window."""
        hashes = mix64(items.hashes())
        lengths = np.diff(items.bounds)
        sizes = lengths.clip(max=self._window)
        for size in set(sizes.tolist()) - {0}:
            self._sizes.add(size)
            starts = concat_ranges(
                items.bounds[:-1][sizes == size], lengths[sizes == size] - size + 1
            )
            keys = window_hashes(hashes, size)[starts]
            for probe in range(_PROBES):
                np.bitwise_or.at(self._bits, *self._slots(keys, probe))

    def suspects(self, texts: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a benchmark window."""
        hashes = mix64(texts.hashes())
        is_candidate = np.zeros(len(texts.bounds) - 1, bool)
        for size in self._sizes:
            keys = window_hashes(hashes, size)
            starts = np.arange(len(hashes))
            for probe in range(_PROBES):
                byte_indices, masks = self._slots(keys[starts], probe)
                starts = starts[self._bits[byte_indices] & masks > 0]
            is_candidate[np.searchsorted(texts.bounds, starts, "right") - 1] = True
        return is_candidate
