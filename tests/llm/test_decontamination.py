"""Tests that the suffix automaton matches a brute-force n-gram search and that contaminated spans are removed."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm.decontamination import decontaminate, find_contamination
from stockwarden.llm.suffix_automaton import SuffixAutomaton
from stockwarden.llm.window_screen import WindowPrefilter
from stockwarden.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows, generate_words
from tests.support import get_physical_plan, collect_rows

ITEMS_SCHEMA = "item_id long, text string"
PHRASES = st.lists(st.integers(0, 2), max_size=12)


def extract_ngrams(words: list, window: int) -> set[tuple]:
    size = min(window, len(words))
    return {
        tuple(words[start : start + size])
        for start in range(len(words) - size + 1)
        if size
    }


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    def tokenize(raw_text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        for ngram in extract_ngrams(tokenize(item_text), window):
            for start in range(len(words)):
                if tuple(words[start : start + len(ngram)]) == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(PHRASES, max_size=5),
    st.lists(st.integers(-1, 2), max_size=25),
    st.integers(1, 5),
)
def test_automaton_tracks_longest_matches_and_windows(items, words, window):
    automaton = SuffixAutomaton(items, window)
    phrases = {
        tuple(item[start:end])
        for item in items
        for end in range(len(item) + 1)
        for start in range(end)
    }
    for end, (state, length) in enumerate(automaton.matches(words), 1):
        suffixes = {tuple(words[start:end]) for start in range(end)}
        assert length == max(map(len, suffixes & phrases), default=0)
        matched_windows = automaton.windows_ending(state, length)
        actual = {
            (size, index)
            for key, size in matched_windows
            for index in automaton.owners(key)
        }
        assert actual == {
            (len(ngram), index)
            for index, item in enumerate(items)
            for ngram in suffixes & extract_ngrams(item, window)
        }


@pytest.mark.parametrize("part_bytes", [400, 1 << 20])
def test_single_and_multi_pass_overlap_matches_brute_force(spark, part_bytes):
    rng = random.Random(0)
    passages = [generate_words(rng, length) for length in (1, 3, 9, 10, 11, 30, 40)]
    items = [(5 * index, " ".join(words)) for index, words in enumerate(passages)]
    items += [
        (100, items[5][1].upper()),
        (100, "çÖdÉ"),
        (None, "漢字\u00a0\u2003"),
        (7, None),
        (8, "?!"),
        items[3],
    ]

    def generate_document() -> str:
        parts = [
            rng.choice([*passages, generate_words(rng, 9)])[
                rng.randrange(3) : rng.randint(8, 40)
            ]
            for _ in range(4)
        ]
        return "".join(
            word + rng.choice([" ", ", ", "\n", "-"]) for part in parts for word in part
        )

    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passages[3][:5]),
        " ".join(passages[3][5:]),
        *(generate_document() for _ in range(60)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (20, texts[20])]
    result = find_contamination(
        make_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA), part_bytes=part_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 10)) for doc_id, text in rows
    ]
    assert sort_rows(
        collect_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
    ) == sort_rows(expected)


def test_prefilter_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(1)
    items = [generate_words(rng, rng.randint(6, 30)) for _ in range(300)]
    item_texts = pa.array(map(" ".join, items))
    prefilter = WindowPrefilter(item_texts.nbytes, 10)
    prefilter.add(Words.of(item_texts))
    contaminated_texts = [
        " ".join(
            generate_words(rng, rng.randrange(3))
            + item[-10:]
            + generate_words(rng, rng.randrange(3))
        )
        for item in items
    ]
    assert prefilter.suspects(Words.of(pa.array(contaminated_texts))).all()
    assert (
        prefilter.suspects(
            Words.of(
                pa.array(
                    [None, *(" ".join(generate_words(rng, 200)) for _ in range(300))]
                )
            )
        ).sum()
        <= 6
    )


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    benchmark = make_df(spark, [(1, "one two three four")], ITEMS_SCHEMA)
    rows = [
        (1, "🙂é ONE, two; three! a b c d e two three four"),
        (2, "one two three x"),
        (3, "one two"),
        (None, None),
    ]
    docs = make_df(spark, rows)
    cleaned = decontaminate(docs, benchmark, window=3, gap="…")
    assert cleaned.columns == docs.columns
    assert sort_rows(collect_rows(cleaned, "doc_id", "text")) == [
        (1, "🙂é …! a b c d e …"),
        *rows[2:],
    ]
    assert (
        "Exchange" not in get_physical_plan(cleaned)
        and get_physical_plan(cleaned).count("match_benchmark(") == 1
    )
    assert (
        sort_rows(
            collect_rows(
                decontaminate(docs, benchmark, 3, max_coverage=0), "doc_id", "text"
            )
        )
        == rows[2:]
    )


def test_finds_passage_at_end_of_long_document(spark):
    passage = "a b c d e f g h i j k l"
    result = find_contamination(
        make_df(spark, [(1, "word " * 400_000 + passage)]),
        make_df(spark, [(1, passage)], ITEMS_SCHEMA),
    )
    expected_span = {
        "first_word": 400_000,
        "end_word": 400_012,
        "start": 2_000_000,
        "end": 2_000_023,
    }
    assert collect_rows(result) == [(1, 400_012, 12, 12, ["1"], [expected_span])]


def test_empty_tables(spark):
    assert collect_rows(
        find_contamination(
            make_df(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, 2, 0, 0, [], [])]
    assert (
        collect_rows(
            find_contamination(
                make_df(spark, []), make_df(spark, [(1, "a b")], ITEMS_SCHEMA)
            )
        )
        == []
    )
