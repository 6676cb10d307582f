"""Tests that byte-level word tokenization and hashing are consistent with their string equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm.words import (
    ALPHANUMERIC_OR_NOT_ASCII,
    NOT_WHITESPACE,
    Words,
    iter_slices,
)

TEXTS = st.lists(
    st.none() | st.text("aAbé🙂\u00a0 \n\v.-1\x00", max_size=40), max_size=6
)
TOKENIZER_CASES = [
    (NOT_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
    (ALPHANUMERIC_OR_NOT_ASCII, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
]


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(TOKENIZER_CASES))
def test_tokenization_matches_regex(texts, tokenizer_case):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], tokenizer_case[0])
    tokens = words.spelled().to_pylist()
    tokens_per_text = [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_per_text == [
        re.findall(tokenizer_case[1], (text or "").encode().lower()) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * offset + "b" + "a" * (length - offset - 1)
        for length in range(1, 80)
        for offset in range(length)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaa", None, "bb", "c" * 20, "", "d"])
    assert list(iter_slices(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
