"""Tests that the grouped prefix join finds the same links as a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from stockwarden.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows, generate_words
from tests.support import assert_same_rows, collect_rows


def brute_force_jaccard_join(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Compute the expected connected components, membership and links by comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        if doc_id is not None:
            shingles.setdefault(doc_id, set()).update(
                tuple(words[start : start + shingle_size]) for start in starts
            )
    component, representative, links = (
        {doc_id: doc_id for doc_id in shingles},
        {doc_id: doc_id for doc_id in shingles},
        [],
    )
    for low_id, high_id in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[low_id] & shingles[high_id])
        union_size = len(shingles[low_id] | shingles[high_id])
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            merged_labels = {component[low_id], component[high_id]}
            component = {
                doc_id: min(merged_labels) if label in merged_labels else label
                for doc_id, label in component.items()
            }
            representative[high_id] = min(
                representative[high_id],
                low_id if intersection_size == union_size else high_id,
            )
            links.append((low_id, high_id, intersection_size / union_size))
    return (
        [(doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id in shingles],
        [
            (doc_id, len(shingles[doc_id]), representative[doc_id])
            for doc_id in shingles
        ],
        [
            link
            for link in links
            if all(representative[doc_id] == doc_id for doc_id in link[:2])
        ],
    )


def generate_near_duplicates(rng: random.Random) -> list[tuple]:
    """Generate documents by making small edits to earlier ones, so that many pairs lie near any threshold."""
    texts, footer = [], generate_words(rng, 12)
    for _ in range(8):
        cluster = [generate_words(rng, rng.randint(3, 90)) + footer]
        for _ in range(20):
            words = list(rng.choice(cluster))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 4)] = generate_words(
                rng, rng.randint(0, 3)
            )
            cluster.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in cluster]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one two",
        "one two three",
        "É",
        "é",
        "ha " * 9,
        "ha " * 50,
    ]
    return [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        (None, texts[0]),
        (600, texts[1]),
        (600, texts[40]),
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50)])
def test_join_matches_brute_force(harsh_spark, width, percent):
    rows = generate_near_duplicates(random.Random(percent))
    join = JaccardJoin(make_df(harsh_spark, rows), width, percent, block_bytes=40_000)
    components, membership, links = brute_force_jaccard_join(rows, width, percent)
    assert_same_rows(collect_rows(join.components()), components)
    assert_same_rows(collect_rows(join.membership()), membership)
    assert_same_rows(collect_rows(join.links()), links)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{index}" for index in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:79])),
        (3, " ".join(words[26:])),
        (4, None),
        (None, "w1"),
    ]
    docs = make_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(collect_rows(deduplicated, "doc_id")) == [
        (1,),
        (3,),
        (4,),
        (None,),
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each `JaccardJoin._verified` call."""
    original_verified = JaccardJoin._verified
    pair_counts = []

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return pair_counts


def make_edited_copies(edit_counts: list[int]) -> list[tuple]:
    """Create copies of a 200-word text, replacing `edit_counts[i]` words in copy `i` with a word unique to it."""
    rng = random.Random(3)
    original = generate_words(rng, 200)
    edit_positions = [rng.sample(range(200), count) for count in edit_counts]
    return [
        (
            doc_id,
            " ".join(
                f"edit{doc_id}" if position in positions else word
                for position, word in enumerate(original)
            ),
        )
        for doc_id, positions in enumerate(edit_positions)
    ]


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, compared):
    rows = make_edited_copies([1] * 1500)
    assert set(
        collect_rows(JaccardJoin(make_df(spark, rows)).components(), "component_id")
    ) == {(0,)}
    assert sum(compared) <= 3 * len(rows)


def test_documents_just_below_threshold_avoid_quadratic_comparisons(spark, compared):
    rows = make_edited_copies([doc_id % 12 for doc_id in range(360)])
    assert_same_rows(
        collect_rows(JaccardJoin(make_df(spark, rows)).components()),
        brute_force_jaccard_join(rows, 5, 75)[0],
    )
    assert sum(compared) <= 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(JaccardJoin(make_df(spark, [])).components()) == []
