"""Skew-resistant row numbers, running totals and lag/lead values.

A standard window sorts each group in a single task, which becomes a straggler when one product or vendor
dominates a table. Here large groups are range-partitioned into blocks by sort key. Each block is processed
independently, then joined to a summary with one row per block that carries values from earlier and later
blocks. The block count depends on `spark.sql.shuffle.partitions` rather than data size, so the summary is
safe to broadcast.

The sort key must be unique within each group.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from stockwarden.session import SHUFFLE_PARTITIONS, checkpoint

# Session config for the row count below which a group is not worth splitting.
MIN_BLOCK_ROWS = "spark.stockwarden.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = "1000"
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 32
# A partition is considered skewed above this multiple of the mean partition size.
_MAX_PARTITION_LOAD = 1.25
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
}


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key in sort order, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in sort order, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable,
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def in_skewed_partition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows that a shuffle by `keys` would send to a skewed partition.

    All rows of a group get the same result, so a standard window is safe on the remaining rows.
    This scans the key columns once and collects one count per partition.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get(SHUFFLE_PARTITIONS))
    partition_id = pmod(F.hash(*keys), lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    min_rows = int(conf.get(MIN_BLOCK_ROWS, _DEFAULT_MIN_BLOCK_ROWS))
    skew_threshold = (
        _MAX_PARTITION_LOAD * sum(partition_sizes.values()) / num_partitions + min_rows
    )
    return partition_id.isin(
        [index for index, size in partition_sizes.items() if size > skew_threshold]
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str = "row_no"
) -> DataFrame:
    """Return the first `n` rows in sort order, numbered from 1. Each task keeps only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_no",
    restart: str | None = None,
) -> DataFrame:
    """Sort `df` and add row numbers starting at 1, with a single shuffle.

    The sort's range partitions serve as blocks. They are checkpointed because their boundaries are sampled
    and could change on recomputation. Numbering restarts for each value of the `restart` column, which
    must have low, fixed cardinality, such as the sections of a report.
    """
    group_key = struct(restart) if restart else lit(0)
    sorted_rows = checkpoint(
        df.orderBy(*([restart] if restart else []), *order_by).withColumns(
            {
                "_group": group_key,
                "_block": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    block_offsets = (
        sorted_rows.groupBy("_group", "_block")
        .agg(F.expr("count(*) AS size"), F.expr("max(_place) AS last_place"))
        .selectExpr(
            "_group",
            "_block",
            "sum(size) OVER (PARTITION BY _group ORDER BY _block) - last_place AS _shift",
        )
    )
    return sorted_rows.join(broadcast(block_offsets), ["_group", "_block"]).selectExpr(
        *df.columns, f"_place + _shift AS {output_col}"
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys` and sorted by `order_by`, given as {new column: SQL expression}.

    `totals` adds running sums through the current row, treating null as 0. `before` adds the previous
    non-null value (lag), and `after` adds the next non-null value (lead). `order_by` holds SQL
    expressions that sort ascending, nulls first.

    `df` is shuffled once but read several times, so materialize it if it comes from a join or aggregate.
    """
    totals, before, after = totals or {}, before or {}, after or {}
    group_key = _struct_sql(keys or ["0"])
    sort_key = _struct_sql(order_by)
    keyed_rows = df.selectExpr(
        "*",
        f"{group_key} AS _group",
        f"struct({group_key} AS group, {sort_key} AS place) AS _point",
    )
    # Without partition keys the whole table is one group, which is split regardless of size.
    min_block_rows = (
        int(df.sparkSession.conf.get(MIN_BLOCK_ROWS, _DEFAULT_MIN_BLOCK_ROWS))
        if keys
        else 1
    )
    boundaries = _Cuts.sample(keyed_rows, min_block_rows)
    if boundaries is None:
        return df.selectExpr(
            "*", *_build_window_exprs(keys, order_by, totals, before, after)
        )

    block_agg_exprs = [
        *(f"sum({expr}) AS {name}" for name, expr in totals.items()),
        *(
            f"max_by({expr}, {sort_key}) FILTER (WHERE isnotnull({expr})) AS {name}"
            for name, expr in before.items()
        ),
        *(
            f"min_by({expr}, {sort_key}) FILTER (WHERE isnotnull({expr})) AS {name}"
            for name, expr in after.items()
        ),
    ]
    # Apply the same window functions to the block aggregates to get the values carried across block boundaries.
    carryover_specs = (
        {f"_outer_{name}": name for name in columns}
        for columns in (totals, before, after)
    )
    block_carryover = (
        boundaries.with_block(keyed_rows.filter(boundaries.may_be_large))
        .groupBy("_block")
        .agg(*map(F.expr, block_agg_exprs))
        .withColumn("_group", boundaries.group_at(F.expr("int(_block div 2)")))
        .selectExpr(
            "_block",
            *_build_window_exprs(
                ["_group"], ["_block"], *carryover_specs, through="1 PRECEDING"
            ),
        )
    )
    return (
        boundaries.with_block(keyed_rows)
        .selectExpr(
            *df.columns,
            "_block",
            *_build_window_exprs([*keys, "_block"], order_by, totals, before, after),
        )
        .join(broadcast(block_carryover), "_block", "left")
        .selectExpr(
            *df.columns,
            *(f"{name} + coalesce(_outer_{name}, 0) AS {name}" for name in totals),
            *(
                f"coalesce({name}, _outer_{name}) AS {name}"
                for name in (*before, *after)
            ),
        )
    )


def _struct_sql(exprs: Sequence[str]) -> str:
    """Build a SQL struct from `exprs`. Structs compare field by field; null fields are equal and sort first."""
    return f"struct({', '.join(f'{expr} AS part_{i}' for i, expr in enumerate(exprs))})"


def _build_window_exprs(
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    before: Mapping[str, str],
    after: Mapping[str, str],
    through: str = "CURRENT ROW",
) -> list[str]:
    """Build standard SQL window expressions for the running sum, lag and lead columns."""
    window = (
        f"PARTITION BY {', '.join(keys)} " if keys else ""
    ) + f"ORDER BY {', '.join(order_by)}"
    cumulative_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND {through}"
    return [
        *(
            f"sum(coalesce({expr}, 0)) OVER ({cumulative_window}) AS {name}"
            for name, expr in totals.items()
        ),
        *(
            f"lag({expr}) IGNORE NULLS OVER ({window}) AS {name}"
            for name, expr in before.items()
        ),
        *(
            f"lead({expr}) IGNORE NULLS OVER ({window}) AS {name}"
            for name, expr in after.items()
        ),
    ]


@dataclass(frozen=True)
class _Cuts:
    """Range boundaries that split large groups into blocks. They affect task balance but not results."""

    points: Column
    count: int
    may_be_large: Column

    @classmethod
    def sample(cls, df: DataFrame, min_block_rows: int) -> "_Cuts | None":
        """Sample `_point` boundaries about one block apart per `_group`. Return None if no group needs splitting.

        The sample size and the number of collected boundaries scale with the block count, which is capped.
        """
        row_count = df.count()
        num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        rows_per_block = max(
            math.ceil(
                row_count / min(_BLOCKS_PER_PARTITION * num_partitions, _MAX_BLOCKS)
            ),
            min_block_rows,
        )
        if row_count <= rows_per_block:
            return None
        stride = min(_SAMPLES_PER_BLOCK, rows_per_block)
        boundaries = (
            df.sample(stride / rows_per_block, seed=0)
            .selectExpr(
                "_group",
                "_point",
                "row_number() OVER (PARTITION BY _group ORDER BY _point) AS nth",
            )
            .filter(f"nth % {stride} = 0")
            .select(
                F.hash("_group").alias("group_hash"),
                to_json("_point", _FULL_PRECISION_TIMESTAMP_OPTIONS).alias("json"),
            )
            .collect()
        )
        if not boundaries:
            return None
        boundaries_json = lit(f"[{','.join(boundary.json for boundary in boundaries)}]")
        points = from_json(
            boundaries_json,
            ArrayType(df.schema["_point"].dataType),
            _FULL_PRECISION_TIMESTAMP_OPTIONS,
        )
        large_group_hashes = ", ".join(
            map(str, sorted({boundary.group_hash for boundary in boundaries}))
        )
        return cls(
            sort_array(points),
            len(boundaries),
            F.expr(f"hash(_group) IN ({large_group_hashes})"),
        )

    def group_at(self, boundary_index: Column) -> Column:
        """Return the group key of the given boundary, or null if the index is out of range."""
        return get(self.points, boundary_index)["group"]

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add `_block`: 2n + 1 starting at boundary n, 2n before a group's first boundary n, and null if unsplit."""
        position = col("_passed")
        # All boundary fields are nullable. Cast to that type once to avoid a cast in every comparison.
        point = col("_point").cast(df.schema["_point"].dataType.toNullable())
        df = df.withColumns(
            {
                "_point": when(self.may_be_large, point),
                "_passed": when(self.may_be_large, 0),
            }
        )
        # Count the boundaries at or before each row with a binary search, one projection per step.
        for step in (2**bit for bit in reversed(range(self.count.bit_length()))):
            reached_boundary = get(self.points, position + (step - 1)) <= col("_point")
            df = df.withColumn(
                "_passed", position + when(reached_boundary, step).otherwise(0)
            )
        follows_boundary, precedes_boundary = (
            self.group_at(index) == col("_group") for index in (position - 1, position)
        )
        return df.withColumn(
            "_block",
            when(follows_boundary, 2 * position - 1).when(
                precedes_boundary, 2 * position
            ),
        )
