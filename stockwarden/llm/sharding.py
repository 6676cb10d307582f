"""Assign documents to shards using best-fit-decreasing bin packing, keeping identical texts together.

Spark groups the documents and ranks the groups by size. Groups of equal size are interchangeable, so the
packing is computed from the size histogram alone and returned as rank ranges. Sizes are rounded up to
12 significant bits (under 0.05% error), which bounds the histogram at 110,000 rows for any corpus.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    desc,
    expr,
    octet_length,
    sha2,
    unhex,
)

from stockwarden.llm.balanced_tree import BalancedTree
from stockwarden.llm.runtime import id_and_text, store, text_or_empty
from stockwarden.operators.joins import lookup
from stockwarden.operators.ordering import with_row_number

_SIZE_BITS = 12
# Relative tolerance of the search for the minimum capacity.
_CAPACITY_PRECISION = 1e-5


class Placement(NamedTuple):
    """An assignment of the equal-sized groups ranked `first_rank` through `last_rank` to one shard."""

    first_rank: int
    last_rank: int
    shard: int


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Pack (size, count) pairs, ranked from 1 by descending size. A group larger than `capacity` gets its own shard.

    The best-fit shard for a size remains the best fit until it runs out of room, so it is filled with
    groups of that size in one step. Ties go to the lowest-numbered shard.
    """
    shards = BalancedTree()
    shard_count = 0
    rank = 1
    plan = []
    for size, remaining in sorted(histogram, reverse=True):
        while remaining:
            free_space, shard = shards.pop_ceiling((size, 0)) or (
                max(capacity, size),
                shard_count,
            )
            assigned = min(remaining, free_space // size)
            plan.append(Placement(rank, rank + assigned - 1, shard))
            shards.add((free_space - assigned * size, shard))
            shard_count = max(shard_count, shard + 1)
            rank = rank + assigned
            remaining = remaining - assigned
    return plan


def _balanced_shard_size(histogram: Sequence[tuple[int, int]], shard_count: int) -> int:
    """Return the average bytes per shard, excluding oversized groups, which each get their own shard."""
    total = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * shard_count <= total:
            break
        total = total - size * count
        shard_count = shard_count - count
    return max(1, -(-total // shard_count))


def tightest_packing(
    histogram: Sequence[tuple[int, int]], shard_count: int
) -> list[Placement]:
    """Return the best-fit-decreasing plan at roughly the minimum capacity that needs at most `shard_count` shards."""

    def try_pack(capacity: int) -> list[Placement] | None:
        plan = best_fit_decreasing(histogram, capacity)
        return (
            plan if all(placement.shard < shard_count for placement in plan) else None
        )

    lower_bound = _balanced_shard_size(histogram, shard_count) - 1
    step = tolerance = max(1, int(lower_bound * _CAPACITY_PRECISION))
    while (best_plan := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (plan := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best_plan = plan
    return best_plan


def _round_up_size(size_expr: str) -> Column:
    shift_bits = f"greatest(length(bin({size_expr})) - {_SIZE_BITS}, 0)"
    return expr(
        f"shiftleft(shiftright({size_expr} - 1, {shift_bits}) + 1, {shift_bits})"
    )


def _group_key(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("group_key")


def _apply_placements(ranked: DataFrame, plan: list[Placement]) -> DataFrame:
    """Assign each ranked group its shard with a binned range join. About one bin per placement keeps fan-out low.

    Each placement either exhausts a size or at least halves a shard's free space. That gives one per size
    plus at most 64 per shard, which bounds the broadcast size.
    """
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    ranges = ranked.sparkSession.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in plan], schema)
    )
    width = plan[-1].last_rank // len(plan) if plan else 1
    ranges = ranges.withColumn(
        "stretch",
        expr(f"explode(sequence(first_rank div {width}, last_rank div {width}))"),
    )
    return (
        ranked.withColumn("stretch", expr(f"rank div {width}"))
        .join(broadcast(ranges), "stretch")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr("group_key", "rank", "int(shard) AS shard")
    )


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    row_overhead: int = 8,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `group_key`, `shard` and `slot` (contiguous from 0 per shard).

    A row's size is its UTF-8 text length in bytes plus `row_overhead`. Pass either `capacity` in bytes, to use
    as few shards as best-fit-decreasing needs, or `shard_count`, for at most that many shards of similar size.
    Identical texts always share a shard, so a group larger than the capacity gets its own oversized shard.

    Null text is treated as empty. Equal-sized groups are ranked by digest and their rows by id, so the
    result is independent of input order. All rows get a slot, including duplicates and rows with a null
    id. Empty input produces an empty result.
    """
    if (capacity is None) == (shard_count is None) or min(
        capacity or shard_count or 0, row_overhead
    ) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive shard_count, and a positive row_overhead."
        )
    doc_metadata = store(
        id_and_text(docs).select(
            "doc_id",
            (octet_length("text").cast("long") + row_overhead).alias("size"),
            crc32("text").alias("text_crc32"),
            _group_key(col("text")),
        )
    )
    groups = doc_metadata.groupBy("group_key").agg(
        _round_up_size("sum(size)").alias("group_size")
    )
    ranked = with_row_number(groups, [desc("group_size"), "group_key"], "rank")
    histogram = [tuple(row) for row in ranked.groupBy("group_size").count().collect()]
    plan = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else tightest_packing(histogram, shard_count)
    )
    sharded = lookup(doc_metadata, _apply_placements(ranked, plan), ["group_key"])
    numbered = with_row_number(sharded, ["rank", "doc_id"], "place", restart="shard")
    return numbered.selectExpr(*doc_metadata.columns, "shard", "place - 1 AS slot")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` as Parquet to a new folder, partitioned by `shard`."""
    texts = docs.select(
        _group_key(text_or_empty()), text_or_empty().alias("text")
    ).dropDuplicates(["group_key"])
    sharded = lookup(assignment, texts, ["group_key"]).select(
        "shard", "slot", "doc_id", "text"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
