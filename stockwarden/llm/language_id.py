"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of the byte n-grams typical of its words. The filters share their
hash functions and are interleaved, one bit per language in each slot, so the AND of an n-gram's
slots is the bitmask of all languages that contain it. A text is assigned the language with the
most n-gram hits, after correcting for each filter's false positive rate.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
)

from stockwarden.llm.runtime import (
    in_sample,
    map_texts,
    store,
    ship_package,
    text_or_empty,
    slice_text_batches,
)
from stockwarden.llm.words import (
    LOW_BYTES,
    SLICE_BYTES,
    uint64_windows,
    mix64,
    iter_slices,
    value_counts,
    concat_utf8,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_SIZES = (3, 5)
# Odd multipliers, one per Bloom filter hash function.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# Translation table that maps every non-letter ASCII byte to a space.
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)
_BITS_OF_MASK = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text index, n-gram). Each n-gram lies within one lowercased, space-padded word."""
    data, offsets = concat_utf8(pc.utf8_lower(texts), margin=b" ")
    data = data.translate(_LETTERS_ONLY)
    is_letter = np.frombuffer(data, np.uint8) != ord(" ")
    windows = uint64_windows(data)
    for size in _NGRAM_SIZES:
        count = len(data) - size + 1
        for start in range(0, count, SLICE_BYTES):
            stop = min(start + SLICE_BYTES, count)
            inner_masks = [
                is_letter[start + shift : stop + shift] for shift in range(1, size - 1)
            ]
            positions = start + np.flatnonzero(np.logical_and.reduce(inner_masks))
            yield np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
            ), windows[positions] & LOW_BYTES[size]


def _slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    hashes = mix64(ngrams)
    return [
        ((hashes * multiplier) >> (64 - slot_bits)).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all languages, ordered from most to least frequent.

    `masks[p, s]` holds the bits of slot `s` for the eight languages starting at `8 * p`. Memory use is
    independent of corpus size: 2 MB per eight languages at the default number of slots.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def from_slices(
        cls, filters: dict[str, bytes], slot_bits: int
    ) -> "LanguageFilters":
        """Interleave the per-language bit arrays."""
        masks = np.zeros(((len(filters) + 7) // 8, 1 << slot_bits), np.uint8)
        rates = []
        for lang_index, packed in enumerate(filters.values()):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            masks[lang_index // 8] |= bits << (7 - lang_index % 8)
            rates.append(bits.mean() ** len(_HASH_MULTIPLIERS))
        return cls(tuple(filters), masks, np.array(rates))

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        slot_bits = self.masks.shape[1].bit_length() - 1
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for text_indices, ngrams in _extract_ngrams(texts):
            slots = _slots(ngrams, slot_bits)
            totals += np.bincount(text_indices, minlength=len(texts))
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    text_indices * 256 + hit_masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, plane] += mask_counts @ _BITS_OF_MASK
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / totals.clip(min=1)[:, None]
        )
        return (
            (hit_rates - self.false_positive_rates)
            / (1 - self.false_positive_rates).clip(min=1e-9)
        ).clip(0, 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its coverage score."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        coverage = self.coverage(texts)
        has_letter = _has_letter(texts)
        predicted = np.array(self.languages, object)[coverage.argmax(axis=1)]
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, coverage.max(axis=1), 0.0
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = value_counts(
                np.concatenate([ngrams for _, ngrams in _extract_ngrams(texts)])
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "n": counts,
                }
            )


def train_language_filters(
    labelled_docs: DataFrame,
    sample_bytes: int = 16 << 20,
    min_rate: float = 4e-6,
    min_relative_rate: float = 0.2,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Train filters on `text` and `lang`. Rows missing either are ignored, and duplicate texts count once.

    Each language is trained on a hash-based sample of whole texts totalling about `sample_bytes`. Its filter
    holds the n-grams with a relative frequency of at least `min_rate`, which bounds their number. N-grams
    with a rate below `min_relative_rate` times their rate in another language are excluded, to remove noise
    from quotations and mislabelled texts.
    """
    ship_package(labelled_docs.sparkSession)
    rows = labelled_docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    rows = rows.filter("lang IS NOT NULL AND text != ''")
    sizes = dict(
        rows.groupBy("lang").agg(F.sum(octet_length("text"))).take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not sizes:
        return LanguageFilters.from_slices({}, slot_bits)

    fractions = create_map(
        *(
            lit(value)
            for lang, size in sizes.items()
            for value in (lang, sample_bytes / size)
        )
    )
    sample = rows.filter(in_sample(col("text"), fractions[col("lang")])).distinct()
    partial_counts = sample.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = store(partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    frequent_ngrams = (
        counts.join(
            broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total"))), "lang"
        )
        .withColumn("rate", col("n") / col("total"))
        .filter(col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_relative_rate * col("highest"))
        .select("lang", "gram")
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        bits[
            np.concatenate(_slots(ngrams["gram"].to_numpy().view(np.uint64), slot_bits))
        ] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = dict(
        frequent_ngrams.groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    )
    langs_by_size = sorted(filters, key=lambda lang: (-sizes[lang], lang))
    return LanguageFilters.from_slices(
        {lang: filters[lang] for lang in langs_by_size}, slot_bits
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including duplicates and rows with a null id.

    Predictions use the full text and no other column. The score, from 0 to 1, is the fraction of the text's
    n-grams found in the language. Ties go to the language with more labelled text. Null texts and texts
    without letters get `und` with score 0, as do all texts if `filters` has no languages. Empty input
    returns an empty DataFrame.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    return map_texts(
        docs, lambda texts: broadcast_filters.value.predict(texts), _PREDICTION_SCHEMA
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows of `docs` that contain a letter, score at least `min_score` and match `languages`, if given.

    `min_score` is ignored if `filters` has no languages, since texts cannot be scored.
    """
    ship_package(docs.sparkSession)
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    threshold = min_score if filters.languages else 0

    def compute_keep_mask(texts: pa.Array) -> np.ndarray:
        predicted, scores = broadcast_filters.value.predict(texts)
        return (
            _has_letter(texts)
            & (scores >= threshold)
            & (languages is None or np.isin(predicted, list(languages)))
        )

    @arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [compute_keep_mask(texts[rows]) for rows in iter_slices(texts)]
            )
        )

    return docs.filter(is_accepted(text_or_empty()))
