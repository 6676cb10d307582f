"""Block-wise window operators match native window functions and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    desc_nulls_last,
    expr,
    first,
    last,
    row_number,
    spark_partition_id,
)

from stockwarden.operators.ordering import (
    earliest_per_key,
    latest_per_key,
    with_row_number,
    with_window_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def rows(harsh_spark):
    """Return skewed data: 50% of rows share a key, 10% have a null key, and `mark` is all null in some blocks."""
    harsh_spark.conf.set("spark.sql.shuffle.partitions", "16")
    return harsh_spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 50 END AS key",
        "nullif(id * 7919 % 5, 0) AS rank",
        "nullif(id % 7 - 3, 2) AS amount",
        "IF(id % 401 = 0, id, NULL) AS mark",
    )


def test_row_numbers_are_consecutive_across_blocks(rows):
    order_by = [desc_nulls_last("rank"), "id"]
    expected_df = rows.withColumn(
        "row_no", row_number().over(Window.orderBy(*order_by))
    )
    assert collect_rows(with_row_number(rows, order_by)) == collect_rows(expected_df)


def test_row_numbers_restart_per_group(rows):
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY rank ORDER BY id)"
    )
    assert_same_rows(
        collect_rows(with_row_number(rows, ["id"], restart="rank")),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "rank"]])
def test_window_columns_propagate_running_totals_and_nearest_non_nulls_across_blocks(
    rows, keys
):
    order_by = ["-amount", "id"]
    window = Window.partitionBy(*keys).orderBy(*map(expr, order_by))
    expected_df = rows.select(
        "*",
        expr("sum(coalesce(amount, 0))").over(window),
        last("mark", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("mark", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    actual_df = with_window_columns(
        rows,
        keys,
        order_by,
        totals={"total": "amount"},
        before={"last": "mark"},
        after={"next": "mark"},
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize(
    "order",
    [["rank", "id"], ["timestamp_micros(id)"], ["date('2026-04-16')", "string(id)"]],
)
def test_window_columns_distribute_hot_key_across_partitions(rows, order):
    windowed_df = with_window_columns(
        rows, ["key"], order, totals={"total": "amount"}
    ).withColumn("task", spark_partition_id())
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in collect_rows(windowed_df, "task", "total")
            ).values()
        )
        < 3000 / 6
    )


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    df = spark.sql(
        "VALUES (1, 1, 'a'), (1, 2, NULL), (NULL, 1, NULL), (NULL, 3, 'b') AS rows (key, at, value)"
    )
    assert_same_rows(
        collect_rows(latest_per_key(df, ["key"], ["at"])),
        [(1, 2, None), (None, 3, "b")],
    )
    assert_same_rows(
        collect_rows(earliest_per_key(df, ["key"], ["at"])),
        [(1, 1, "a"), (None, 1, None)],
    )
