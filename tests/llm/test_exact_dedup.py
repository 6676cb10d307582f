"""Tests for perfect hashing, exact deduplication, and incremental deduplication against a saved index."""

import hashlib
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, sha2, unhex

from stockwarden.llm import exact_dedup
from stockwarden.llm.exact_dedup import (
    DigestIndex,
    drop_duplicates,
    find_duplicates,
    find_duplicates_incremental,
)
from stockwarden.llm.perfect_hash import PerfectHash, as_keys
from stockwarden.operators.joins import MAX_BROADCAST_KEYS
from tests.llm.corpus import make_df, sort_rows
from tests.support import collect_rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
LONG_TEXT = "long " * 20_000
ROWS = [
    (1, "a b"),
    (2, "a\t\n\v\f\rb"),
    (3, "ab"),
    (4, "A b"),
    (5, "a\u00a0b"),
    (7, "tie "),
    (6, " tie"),
    (None, "t ie"),
    (8, None),
    (9, ""),
    (10, "twice"),
    (10, "twice"),
    (10, "same id"),
    (11, LONG_TEXT),
    (12, LONG_TEXT + " "),
    (13, LONG_TEXT + "!"),
    (None, "🙂 🙂"),
    (14, "🙂🙂"),
]


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = as_keys(random.Random(count).randbytes(32 * count))
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 4 * count + 256
    assert all(
        -1 <= slot < count
        for slot in perfect_hash.slots(as_keys(random.Random(-7).randbytes(3200)))
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(as_keys(bytes(64)))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    result = find_duplicates(make_df(spark, ROWS))
    assert sort_rows(collect_rows(result, *DECISION_COLUMNS)) == sort_rows(
        [
            *[
                (1, 2, 3, False),
                (2, 2, 3, True),
                (3, 2, 3, False),
                (4, 4, 1, True),
                (5, 5, 1, True),
            ],
            *[
                (6, 6, 3, True),
                (7, 6, 3, False),
                (None, 6, 3, False),
                (8, 8, 2, True),
                (9, 8, 2, False),
            ],
            *[
                (10, 10, 2, True),
                (10, 10, 1, True),
                (11, 12, 2, False),
                (12, 12, 2, True),
                (13, 13, 1, True),
            ],
            *[(None, None, 2, True), (14, None, 2, False)],
        ]
    )
    assert collect_rows(result.filter("doc_id = 2"), "digest") == [
        (hashlib.sha256(b"ab").digest(),)
    ]


def test_deduplicates_skewed_data_without_broadcast(harsh_spark):
    harsh_spark.conf.set(MAX_BROADCAST_KEYS, "-1")
    docs = make_df(
        harsh_spark, ROWS + [(100 + index, LONG_TEXT + "hot") for index in range(30)]
    )
    deduplicated = drop_duplicates(docs, shard_keys=4)
    assert deduplicated.columns == docs.columns
    expected = [ROWS[index] for index in (1, 3, 4, 6, 8, 10, 12, 14, 15, 16)] + [
        (100, LONG_TEXT + "hot")
    ]
    assert sort_rows(collect_rows(deduplicated, "doc_id", "text")) == sort_rows(
        expected
    )


def test_incremental_dedup_prefers_history_unless_updated_or_deleted(spark, out):
    DigestIndex.build(
        make_df(spark, [(1, "old"), (2, "o l d"), (3, "edited"), (4, "deleted")])
    ).save(out)
    history = make_df(spark, [(1, "old"), (2, "o l d"), (3, "edited since")])
    new_docs = make_df(
        spark,
        [(10, "o  l  d"), (11, "edited"), (12, "deleted"), (13, "new"), (14, "n ew")],
    )
    assert sorted(
        collect_rows(
            find_duplicates_incremental(
                new_docs, DigestIndex.load(spark, out), history
            ),
            *DECISION_COLUMNS,
            "in_history",
        )
    ) == [
        (10, 2, 1, False, True),
        (11, 11, 1, True, False),
        (12, 12, 1, True, False),
        (13, 14, 2, False, False),
        (14, 14, 2, True, False),
    ]


def test_raises_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda text: unhex(sha2(length(text).cast("string"), 256)),
    )
    with pytest.raises(PySparkException, match="share a SHA-256 digest"):
        find_duplicates(make_df(spark, [(1, "one"), (2, "two")]))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_duplicates(make_df(spark, []))) == []
