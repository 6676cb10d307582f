"""Join and union helpers that handle data skew.

A join side is broadcast only when its row count is known to be small. Otherwise a shuffle join is used.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stockwarden.session import SHUFFLE_PARTITIONS, materialize

# Session config for the maximum number of ID or hash rows to broadcast to avoid shuffling a large table.
MAX_BROADCAST_KEYS = "spark.stockwarden.maxBroadcastKeys"
_DEFAULT_MAX_BROADCAST_KEYS = "500000"
# Key types that round-trip through a string cast in any time zone.
_RANGED_TYPES = ("int", "bigint", "string", "date")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_entities(dfs: Sequence[DataFrame], id_column: str = "entity_id") -> DataFrame:
    """Union DataFrames for different entity types, casting the IDs to string if their data types differ."""
    if len({dict(df.dtypes)[id_column] for df in dfs}) > 1:
        dfs = [df.withColumn(id_column, col(id_column).cast("string")) for df in dfs]
    return union_by_name(dfs)


def filter_by_existing_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` exists in `table`. The key must be unique in `table`.

    This uses an inner join because Spark may push a semi join below an aggregate, which would defeat
    the caller's pre-aggregation.
    """
    return rows.join(table.select(key), key)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a per-key lookup table while keeping the join eligible for AQE skew handling.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. An aggregate on the join key, before or after, prevents this.
    Adding the key's hash as an extra join key forces a separate partitioning and re-enables it.
    Keys with mismatched types are excluded from the hash, since equal values would hash differently.
    They rely on the join's type coercion instead.
    """
    same_type_keys = [
        key for key in keys if rows.select(key).dtypes == table.select(key).dtypes
    ]
    if not same_type_keys:
        return rows.join(table, list(keys), how)
    left, right = (
        df.withColumn("_hash", F.hash(*same_type_keys)) for df in (rows, table)
    )
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def is_broadcastable(keys: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a narrow, materialized DataFrame is within the broadcast row limit.

    Triggers a count unless `row_count` provides an upper bound.
    """
    max_rows = int(
        keys.sparkSession.conf.get(MAX_BROADCAST_KEYS, _DEFAULT_MAX_BROADCAST_KEYS)
    )
    return (keys.count() if row_count is None else row_count) <= max_rows


def broadcast_if_small(keys: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if `keys` passes `is_broadcastable`. Otherwise leave it to a shuffle join."""
    return broadcast(keys) if is_broadcastable(keys, row_count) else keys


def filter_matching_rows(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi join `rows` to `filter_keys` on all columns of `filter_keys`.

    Min/max predicates on the key columns are pushed down to the scan to enable data skipping in sorted
    files. Small key sets are broadcast to avoid shuffling `rows`. `filter_keys` is read twice.
    """
    range_key_types = {
        key: dtype
        for key, dtype in filter_keys.dtypes
        if dtype in _RANGED_TYPES and (key, dtype) in rows.dtypes
    }
    min_max_exprs = (
        array(F.min(key), F.max(key)).cast("array<string>") for key in range_key_types
    )
    row_count, *bounds = filter_keys.agg(count("*"), *min_max_exprs).first()
    for (key, dtype), (min_value, max_value) in zip(range_key_types.items(), bounds):
        rows = rows.filter(
            col(key).between(lit(min_value).cast(dtype), lit(max_value).cast(dtype))
        )
    keys = (
        broadcast(filter_keys)
        if is_broadcastable(filter_keys, row_count)
        else filter_keys.distinct()
    )
    return rows.join(keys, filter_keys.columns, "left_semi").select(*rows.columns)


@contextmanager
def laid_out(
    rows: DataFrame, key: str, part_rows: int = 1_000_000
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition materialized `rows` by `key` once and yield a function that joins a lookup table to them.

    Each lookup table must have one row per key, and only that side is shuffled within the context. Keys
    with more than half of `part_rows` rows are salted across partitions, so there are at most two hot
    keys per partition and the hot key list is safe to broadcast. The partitions are cached, and are
    recomputed from the materialized rows after executor loss.
    """
    num_partitions = max(math.ceil(rows.count() / part_rows), 2)
    rows_per_salt = max(part_rows // 2, 1)
    hot_keys = (
        rows.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    hot_keys = None if hot_keys.isEmpty() else broadcast(materialize(hot_keys))
    num_salts = coalesce("_salts", lit(1))
    join_keys = [key] if hot_keys is None else [key, "_salt"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df
            if hot_keys is None
            else df.join(hot_keys, key, "left").withColumn("_salt", salt)
        )
        return salted.drop("_salts").repartition(num_partitions, *join_keys)

    partitioned = (
        salt_and_repartition(rows, pmod(xxhash64(*rows.columns), num_salts))
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda table: partitioned.join(
            salt_and_repartition(table, explode(sequence(lit(0), num_salts - 1))),
            join_keys,
        ).drop("_salt")
    finally:
        partitioned.unpersist()


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Perform a salted many-to-many inner join that spreads each hot key's output across tasks.

    Skew detection only considers input sizes, so a key with high fan-out would run in one task. Each key's
    right rows are salted into buckets (tiles) of about `tile_rows`, and left rows are replicated to each.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_tiles = coalesce("_tiles", lit(1))
    salted_right = lookup(right, hot_keys, keys, "left").withColumn(
        "_tile", pmod(xxhash64(*right.columns), num_tiles)
    )
    replicated_left = lookup(left, hot_keys, keys, "left").withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    )
    # Repartition both sides explicitly, or a switch to a broadcast join would skip the shuffle that spreads the tiles.
    num_partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    replicated_left, salted_right = (
        df.drop("_tiles").repartition(num_partitions, *keys, "_tile")
        for df in (replicated_left, salted_right)
    )
    return replicated_left.join(salted_right, [*keys, "_tile"]).drop("_tile")
