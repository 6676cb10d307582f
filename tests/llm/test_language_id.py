"""Tests for language identification: held-out accuracy, false positive correction and edge cases."""

import random
import zlib

import pyarrow as pa
import pytest

from stockwarden.llm.language_id import (
    LanguageFilters,
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from stockwarden.llm.queries import document_languages
from tests.llm.corpus import make_df, sort_rows, generate_words, read_table_rows
from tests.support import collect_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Ten synthetic languages, so that each bitmask needs more than one byte.
SYLLABLES = {
    f"lang_{consonant}": " ".join(consonant + vowel for vowel in "aeiouäé")
    for consonant in "bcdfghjklm"
}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (seed, generate_text(lang, 300, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 4)
    ]
    noisy_rows = [
        (None, generate_text("lang_b", 20), "lang_m"),
        (5, None, "lang_x"),
        (6, "1 2", "lang_y"),
        (7, "zuzu", None),
    ]
    return train_language_filters(make_df(spark, rows + noisy_rows, LABELLED_SCHEMA))


def test_identifies_languages_of_held_out_documents(spark, sample_source):
    labels = dict(read_table_rows(sample_source, "documents", "doc_id", "lang"))
    predictions = collect_rows(document_languages(spark, sample_source))
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_identifies_each_language_using_full_text(spark, filters):
    assert sorted(filters.languages) == sorted(SYLLABLES)
    texts = [generate_text(lang, 8).upper() for lang in SYLLABLES] + [
        generate_text("lang_b", 180_000) + generate_text("lang_c", 200_000)
    ]
    predictions = identify_languages(
        make_df(spark, list(enumerate(texts))), filters
    ).orderBy("doc_id")
    assert [predicted for (predicted,) in collect_rows(predictions, "lang_pred")] == [
        *SYLLABLES,
        "lang_c",
    ]


def test_texts_without_letters_are_undetermined(spark, filters):
    rows = [(1, None), (1, None), (2, ""), (None, "12 + 3 € 🙂")]
    predictions = collect_rows(identify_languages(make_df(spark, rows), filters))
    assert sort_rows(predictions) == [(doc_id, "und", 0.0) for doc_id, _ in rows]
    assert collect_rows(identify_languages(make_df(spark, []), filters)) == []


def test_coverage_corrects_for_bloom_filter_false_positives():
    rng = random.Random(0)
    dense_bitmap = bytes(
        rng.getrandbits(8) | rng.getrandbits(8) for _ in range(1 << 13)
    )
    random_text = pa.array(
        ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=50_000))]
    )
    filters = LanguageFilters.from_slices({"crowded": dense_bitmap}, 16)
    assert filters.false_positive_rates[0] == pytest.approx(0.75**3, abs=0.01)
    assert filters.coverage(random_text)[0, 0] < 0.03


def test_breaks_ties_by_language_order():
    filters = LanguageFilters.from_slices({"major": b"\xff", "minor": b"\xff"}, 3)
    assert filters.predict(pa.array(["word"]))[0].tolist() == ["major"]


def test_filter_rejects_unknown_scripts_and_unselected_languages(spark, filters):
    docs = make_df(
        spark,
        [
            (1, generate_text("lang_b", 9)),
            (2, generate_text("lang_c", 9)),
            (3, "совсем другой язык"),
            (4, None),
        ],
    )
    filtered = filter_by_language(docs, filters)
    assert filtered.columns == docs.columns
    assert sorted(collect_rows(filtered, "doc_id")) == [(1,), (2,)]
    assert collect_rows(
        filter_by_language(docs, filters, languages=["lang_c"]), "doc_id"
    ) == [(2,)]


def test_predicts_undetermined_and_keeps_texts_with_letters_when_unlabelled(spark):
    docs = make_df(spark, [(1, "words", None), (2, "...", None)], LABELLED_SCHEMA)
    filters = train_language_filters(docs)
    assert sorted(collect_rows(identify_languages(docs, filters))) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_rows(filter_by_language(docs, filters), "doc_id") == [(1,)]
