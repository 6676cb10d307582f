"""Batch tokenization with a per-word cache to avoid re-tokenizing repeated words."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stockwarden.llm.words import (
    WHITESPACE,
    lengths_to_offsets,
    split_buffer,
    concat_utf8,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 200
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_IS_SPACE = bytes(byte in WHITESPACE for byte in range(256))
_BEGINS_VISIBLE = bytes(
    byte > ord(" ") and byte not in _WIDE_SPACE_LEADS for byte in range(256)
)
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_ENDS_CLAUSE = bytes(byte in b".,;:!?" for byte in range(256))


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Flag offsets where byte-level BPE always splits: before a word's leading space or trailing punctuation."""
    is_space, is_visible, is_alphanumeric, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_IS_SPACE, _BEGINS_VISIBLE, _IS_ALPHANUMERIC, _ENDS_CLAUSE)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_space[:-1] & is_visible[1:]
    is_split[1:-1] |= is_alphanumeric[:-1] & is_punctuation[1:]
    return is_split


def _preserves_word_boundaries(config: dict, vocabulary: dict[str, int]) -> bool:
    """Check for plain byte-level BPE, whose tokens reproduce the text exactly and never span a safe split point."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (
                token["lstrip"]
                or token["rstrip"]
                or _safe_split_mask(token["content"].encode()).any()
            )
            for token in config.get("added_tokens", [])
        )
    )


class Encoder:
    """Encodes texts to the same ids as the given `tokenizers` JSON config, without adding special tokens.

    If the tokenizer never merges across words, texts are split into words and their ids are kept in a
    bounded cache. Otherwise each text is tokenized in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = _preserves_word_boundaries(
            json.loads(tokenizer_json), vocabulary
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        data, offsets = concat_utf8(texts)
        if not self._by_word:
            ids = self._tokenize(split_buffer(data, offsets))
            return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
                list(map(len, ids))
            )

        is_split = _safe_split_mask(data)
        is_split[offsets[offsets > 0] - 1] = False
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = split_buffer(data, split_offsets).dictionary_encode()
        encoded = list(
            map(self._remembered.get, words.dictionary.to_numpy(zero_copy_only=False))
        )
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._learn(words.dictionary.take(pa.array(cache_misses, pa.int64()))),
        ):
            encoded[index] = ids
        ids, word_offsets = concat_utf8(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            np.frombuffer(ids, ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _tokenize(self, texts: pa.Array) -> list[list[int]]:
        return [
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            for text in texts.to_pylist()
        ]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return each word's ids as bytes and update the cache. Joining words where safe halves tokenizer time."""
        data, offsets = concat_utf8(words)
        can_join = _safe_split_mask(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        can_join[::_WORDS_PER_CALL] = False
        ids = np.fromiter(
            chain.from_iterable(self._tokenize(split_buffer(data, offsets[~can_join]))),
            ID_TYPE,
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        encoded = split_buffer(ids.tobytes(), id_offsets * ID_TYPE.itemsize).to_numpy(
            zero_copy_only=False
        )
        remaining_capacity = _MAX_CACHED_WORDS - len(self._remembered)
        new_entries = zip(
            words[:remaining_capacity].to_numpy(zero_copy_only=False), encoded
        )
        self._remembered.update(
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
        )
        return encoded
