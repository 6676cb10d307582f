"""Vectorized tokenization and hashing of UTF-8 text batches, without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
# Lookup tables indexed by byte value: 1 if the byte can be part of a word, otherwise 0.
NOT_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_OR_NOT_ASCII = bytes(
    byte >= 128 or bytes([byte]).isalnum() for byte in range(256)
)

LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_WORD_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` totaling at most `max_bytes`. An oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, max_bytes + (ends[start - 1] if start else 0), "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def concat_utf8(texts: pa.Array, margin: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each wrapped in `margin`, and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    padding, separator = (
        pa.scalar(value, pa.large_binary()) for value in (margin, b"")
    )
    _, offsets, data = pc.binary_join_element_wise(
        padding, texts, padding, separator
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def split_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window starting at each byte offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word, zero-padding past the last word."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes *= _WORD_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value in a sorted array."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(run_starts(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with ASCII letters lowercased.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte offset `origins[t]` and spans word indices
    `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE) -> "Words":
        """Tokenize texts into maximal runs of bytes allowed by the `word_bytes` lookup table."""
        data, offsets = concat_utf8(texts, margin=b" ")
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data.lower(),
            starts,
            ends,
            offsets[:-1] + 1,
            np.searchsorted(starts, offsets),
        )

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return split_buffer(self.data, offsets).take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across batches and processes."""
        lengths = self.ends - self.starts
        view = uint64_windows(self.data)
        hashes = mix64(
            view[self.starts] & LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                mix64(hashes[pending])
                ^ (
                    view[self.starts[pending] + offset]
                    & LOW_BYTES[remaining.clip(max=8)]
                )
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes
