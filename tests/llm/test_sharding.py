"""Tests that histogram-based best-fit-decreasing matches sequential packing and shards are complete and balanced."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm.balanced_tree import BalancedTree
from stockwarden.llm.queries import document_shards
from stockwarden.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    tightest_packing,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows, read_table_rows
from tests.support import collect_rows

SIZES = st.lists(st.integers(1, 40), max_size=60)


def assign_shards_sequentially(sizes: list[int], capacity: int) -> list[int]:
    free_bytes, shards = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (available, shard)
            for shard, available in enumerate(free_bytes)
            if available >= size
        ]
        shards.append(min(candidates)[1] if candidates else len(free_bytes))
        free_bytes += [] if candidates else [capacity]
        free_bytes[shards[-1]] -= size
    return shards


def expand_shard_plan(plan: list) -> list[int]:
    return [
        step.shard for step in plan for _ in range(step.first_rank, step.last_rank + 1)
    ]


def bytes_per_shard(assignment_df) -> dict[int, int]:
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in collect_rows(assignment_df, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return dict(sizes)


def test_tree_stays_balanced_and_pops_ceiling_key():
    tree, keys, rng = (
        BalancedTree(),
        [(key,) for key in range(0, 2000, 2)],
        random.Random(0),
    )
    for key in keys:
        tree.add(key)
    while keys:
        assert tree.height <= 1.45 * (len(keys) + 2).bit_length()
        bound = (rng.randrange(keys[-1][0] + 5),)
        expected = next((key for key in keys if key >= bound), None)
        assert tree.pop_ceiling(bound) == expected
        keys = [key for key in keys if key != expected]


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 100))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    plan = best_fit_decreasing(list(Counter(sizes).items()), capacity)
    assert expand_shard_plan(plan) == assign_shards_sequentially(sizes, capacity)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 8))
def test_fixed_shard_count_assigns_every_group(sizes, shard_count):
    shards = expand_shard_plan(
        tightest_packing(list(Counter(sizes).items()), shard_count)
    )
    assert len(shards) == len(sizes) and set(shards) <= set(range(shard_count))


def test_sample_documents_fill_24_balanced_shards_with_duplicates_colocated(
    spark, sample_source
):
    texts = dict(read_table_rows(sample_source, "documents", "doc_id", "text"))
    assignment_df = document_shards(spark, sample_source)
    sizes = bytes_per_shard(assignment_df)
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert sorted(
        collect_rows(
            assignment_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
    ) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    text_shard_pairs = {
        (texts[doc_id], shard)
        for doc_id, shard in collect_rows(assignment_df, "doc_id", "shard")
    }
    assert len(text_shard_pairs) == len({*texts.values()})


def test_skewed_group_gets_own_shard_and_others_stay_balanced(harsh_spark):
    rows = [
        (doc_id, "hot text" if doc_id < 300 else f"{doc_id:012}")
        for doc_id in range(600)
    ]
    assignment_df = assign_shards(make_df(harsh_spark, rows), shard_count=4)
    assert bytes_per_shard(assignment_df) == {0: 4800, 1: 2000, 2: 2000, 3: 2000}


def test_writes_all_edge_case_rows_to_shards(spark, out):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")]
    docs_df = make_df(spark, rows)
    assignment_df = assign_shards(docs_df, capacity=64)
    assert sorted(bytes_per_shard(assignment_df).values()) == [
        11,
        27 + 16 + 14,
        42 + 19,
        70_008,
    ]
    assert collect_rows(assignment_df.filter("doc_id = 0"), "size", "text_crc32") == [
        (8, 0)
    ]
    write_shards(docs_df, assignment_df, out)
    written_rows = collect_rows(spark.read.parquet(out), "doc_id", "text")
    assert sort_rows(written_rows) == sort_rows(
        [(doc_id, text or "") for doc_id, text in rows]
    )


def test_empty_input_returns_no_rows_and_requires_shard_count_or_capacity(spark):
    assert collect_rows(assign_shards(make_df(spark, []), shard_count=3)) == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_df(spark, []))
