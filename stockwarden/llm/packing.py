"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each task packs its own partition, so there is no shuffle and a failed task can simply be retried.
A task holds a fixed number of open sequences and buffered pieces in memory, regardless of partition size.
"""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, transform
from pyspark.sql.pandas.types import from_arrow_schema

from stockwarden.llm.runtime import (
    id_and_text,
    batched,
    ship_package,
    slice_text_batches,
)
from stockwarden.llm.tokenizing import ID_TYPE, Encoder

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "pieces": pa.list_(_PIECE_TYPE), "token_ids": pa.binary()}
)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the encoder, cached per Python worker so that it and its word cache are reused across tasks."""
    return Encoder(definition)


class Piece(NamedTuple):
    """A whole document, or one chunk of a document that exceeds the sequence length."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Open sequences indexed by free space. Bit `n` of the bitset is set if a bin has room for exactly `n` tokens."""

    def __init__(self) -> None:
        self._bitset = 0
        self._by_free_space: dict[int, list[list[Piece]]] = {}
        self.count = 0

    def add(self, free_space: int, contents: list[Piece]) -> None:
        """Add an open bin with the given free space."""
        self._by_free_space.setdefault(free_space, []).append(contents)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_tightest(self, min_space: int) -> tuple[int, list[Piece]] | None:
        """Pop the fullest bin with at least `min_space` free and return its free space and contents, or None."""
        candidate_bits = self._bitset >> min_space
        if not candidate_bits:
            return None
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return free_space, bins.pop()


def best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Pack pieces with online best-fit, closing the fullest bin whenever more than `open_bins` are open."""
    bins = OpenBins()
    for piece in pieces:
        free_space, contents = bins.take_tightest(piece.length) or (capacity, [])
        contents.append(piece)
        bins.add(free_space - piece.length, contents)
        if bins.count > open_bins:
            yield bins.take_tightest(0)[1]
    while bins.count:
        yield bins.take_tightest(0)[1]


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    """Split a document into pieces: the remainder first, then pieces of exactly `capacity` tokens."""
    itemsize, start = ID_TYPE.itemsize, 0
    token_count = len(ids) // itemsize
    for index, stop in enumerate(
        range((token_count - 1) % capacity + 1, token_count + 1, capacity)
    ):
        yield Piece(
            doc_id, index, start, stop - start, ids[start * itemsize : stop * itemsize]
        )
        start = stop


def _sequence_row(pieces: list[Piece]) -> dict:
    placements, offset = [], 0
    for piece in pieces:
        placements.append(
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
        )
        offset += piece.length
    return {
        "n_tokens": offset,
        "pieces": placements,
        "token_ids": b"".join(piece.ids for piece in pieces),
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    separator_id: int = 0,
    open_bins: int = 2048,
    lookahead: int = 2048,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `pieces` and `token_ids` (little-endian uint32).

    Each document is encoded as its token ids followed by `separator_id`. Only documents longer than a
    sequence are split: the first piece is the remainder and the rest each fill a sequence. Pieces are
    packed in batches of `lookahead`, stably sorted by descending length; 1 preserves input order.

    Null or empty text encodes to just the separator. All rows are packed, including duplicates and rows
    with a null id, and empty input produces no sequences. `tokenizer_file` is read on the driver and
    defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    if min(sequence_length, open_bins, lookahead) < 1:
        raise ValueError("sequence_length, open_bins and lookahead must be positive.")
    ship_package(docs.sparkSession)
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    separator = np.array([separator_id], ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_text_batches(batches):
            ids, offsets = _get_encoder(definition.value).encode(batch["text"])
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield from _split_document(
                    doc_id, ids[start:stop].tobytes() + separator, sequence_length
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_batches = batched(tokenize(batches), lookahead)
        pieces = (
            piece
            for batch in piece_batches
            for piece in sorted(batch, key=lambda piece: -piece.length)
        )
        for closed_bins in batched(best_fit(pieces, sequence_length, open_bins)):
            yield pa.RecordBatch.from_pylist(
                [_sequence_row(contents) for contents in closed_bins], _SEQUENCE_SCHEMA
            )

    sequences = id_and_text(docs).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `token_ids` sliced from the packed sequence and their CRC-32."""

    def with_token_ids(piece: Column) -> Column:
        start, length = (
            (piece[name] * ID_TYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return piece.withField("token_ids", col("token_ids").substr(start + 1, length))

    return sequences.select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )
