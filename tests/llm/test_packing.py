"""Tests that sequence packing preserves all tokens, follows bounded best-fit, and matches the tokenizer's ids."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockwarden.llm.packing import Piece, best_fit, pack_documents, explode_pieces
from stockwarden.llm.queries import packed_pieces
from stockwarden.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows, read_table_rows
from tests.support import get_physical_plan, collect_rows

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\u00a0\u2003\u3000.,!?'aZ7é漢🙂",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    max_size=8,
)


def read_tokenizer_definition(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def expected_pieces(rows: list[tuple], sequence_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = sorted(
            {
                0,
                *range(
                    len(token_ids) % sequence_length, len(token_ids), sequence_length
                ),
            }
        )
        chunks = enumerate(zip(starts, np.split(token_ids, starts[1:])))
        pieces += [
            (doc_id, index, start, len(chunk), zlib.crc32(chunk))
            for index, (start, chunk) in chunks
        ]
    return sort_rows(pieces)


def sequence_lengths(piece_rows: list[tuple]) -> list[int]:
    length_by_sequence = defaultdict(int)
    for _, _, _, length, _, sequence_id, offset, *_ in sorted(
        piece_rows, key=lambda row: row[6]
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    open_loads, closed_loads = [], []
    for length in lengths:
        load = max((load for load in open_loads if load + length <= 20), default=0)
        if load:
            open_loads.remove(load)
        open_loads = sorted([*open_loads, load + length])
        if len(open_loads) > max_open_bins:
            closed_loads.append(open_loads.pop())
    packed_bins = best_fit(
        (Piece(None, 0, 0, length, b"") for length in lengths), 20, max_open_bins
    )
    assert [
        sum(piece.length for piece in pieces) for pieces in packed_bins
    ] == closed_loads + open_loads[::-1]


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "x"),
        (None, " a" * 15),
        (20, " a" * 16),
        (21, " a" * 31),
    ]
    piece_rows = collect_rows(
        explode_pieces(
            pack_documents(
                make_df(spark, rows), sequence_length=16, open_bins=2, lookahead=1
            )
        )
    )
    assert sort_rows([row[:5] for row in piece_rows]) == expected_pieces(rows, 16)
    assert max(sequence_lengths(piece_rows)) == 16
    assert collect_rows(pack_documents(make_df(spark, []))) == []


def test_packs_sample_documents_densely_without_shuffle(spark, sample_source):
    pieces = packed_pieces(spark, sample_source)
    assert "Exchange" not in get_physical_plan(pieces)
    piece_rows = collect_rows(pieces)
    rows = read_table_rows(sample_source, "documents", "doc_id", "text")
    assert sort_rows([row[:5] for row in piece_rows]) == expected_pieces(rows, 2048)
    lengths = sequence_lengths(piece_rows)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)
