"""Skew-aware joins return the same results as standard joins."""

import pytest

from stockwarden.operators.joins import (
    MAX_BROADCAST_KEYS,
    laid_out,
    lookup,
    filter_matching_rows,
    tiled_join,
    union_entities,
)
from stockwarden.operators.quality import check_order_lines
from tests.support import assert_same_rows, get_final_plan, collect_rows


@pytest.fixture
def facts(harsh_spark):
    return harsh_spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, 1, nullif(id % 1000, 999)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_never_matches_null_keys(facts, how):
    key_counts_df = facts.groupBy("key").count()
    assert_same_rows(
        collect_rows(lookup(facts, key_counts_df, ["key"], how)),
        collect_rows(facts.join(key_counts_df, "key", how)),
    )


@pytest.mark.parametrize("kind", ["int", "string", "double", "decimal(20,2)"])
@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
def test_lookup_matches_standard_join_with_mixed_key_types(harsh_spark, kind, keys):
    df = harsh_spark.range(100).selectExpr("id AS key", "id % 3 AS part")
    lookup_df = df.withColumn("key", df.key.cast(kind)).selectExpr(
        *keys, "'found' AS mark"
    )
    joined_rows = collect_rows(lookup(df, lookup_df, keys))
    assert len(joined_rows) == 100
    assert_same_rows(joined_rows, collect_rows(df.join(lookup_df, keys)))


@pytest.mark.parametrize("limit", ["0", "100"])
def test_filter_matching_rows_is_equivalent_to_semi_join(harsh_spark, limit):
    harsh_spark.conf.set(MAX_BROADCAST_KEYS, limit)
    df = harsh_spark.range(-20, 20).selectExpr(
        "id",
        "nullif(string(id), '3') AS name",
        "date_from_unix_date(int(id) * 50000) AS day",
        "timestamp(id) AS at",
    )
    keys_df = df.filter("id % 3 = 0").union(df.filter("id = 6")).drop("id")
    assert sorted(collect_rows(filter_matching_rows(df, keys_df), "id")) == [
        (row_id,) for row_id in range(-18, 20, 3) if row_id != 3
    ]
    assert collect_rows(filter_matching_rows(df, keys_df.limit(0)), "id") == []


@pytest.mark.parametrize("part_rows", [4000, 100_000])
def test_prepartitioned_join_avoids_reshuffle_and_splits_hot_key(
    facts, harsh_spark, work_of, part_rows
):
    scores_df = (
        harsh_spark.range(900)
        .selectExpr("id AS key", "2 * id AS score")
        .groupBy("key")
        .sum("score")
    )
    with laid_out(facts, "key", part_rows) as join_to_facts:
        assert sorted(collect_rows(join_to_facts(scores_df))) == sorted(
            collect_rows(facts.join(scores_df, "key"))
        )
        assert work_of(join_to_facts(scores_df).collect).shuffled < 1000
        partition_sizes = collect_rows(
            join_to_facts(scores_df)
            .selectExpr("spark_partition_id() AS part")
            .groupBy("part")
            .count(),
            "count",
        )
    assert max(partition_sizes)[0] <= 2.5 * part_rows


@pytest.fixture
def low_skew_limits(harsh_spark):
    """Lower the AQE skew thresholds for tiny tables, without letting AQE add an extra shuffle to resolve skew."""
    harsh_spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    harsh_spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    harsh_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    harsh_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def test_lookup_enables_aqe_skew_join_between_aggregations(low_skew_limits, facts):
    key_counts_df = facts.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        lookup(facts, key_counts_df, ["key"]).groupBy("key").sum("id", "count")
    )
    assert "skew=true" not in get_final_plan(
        facts.join(key_counts_df, "key").groupBy("key").sum("id", "count")
    )


def test_check_order_lines_uses_skew_join_for_hot_product_key(
    low_skew_limits, harsh_spark, facts
):
    order_lines_df = facts.toDF("order_id", "product_id").selectExpr(
        "*", "now() AS ordered_at", "1 AS quantity_requested", "1 AS quantity_fulfilled"
    )
    assert "skew=true" in get_final_plan(
        check_order_lines(order_lines_df, harsh_spark.range(500).toDF("product_id"))
    )


def test_tiled_join_returns_each_match_once(harsh_spark):
    left_df = harsh_spark.range(90).selectExpr(
        "IF(id < 60, 1, nullif(id, 89)) AS key", "id AS left_id"
    )
    right_df = left_df.withColumnRenamed("left_id", "right_id")
    assert_same_rows(
        collect_rows(tiled_join(left_df, right_df, ["key"], tile_rows=7)),
        collect_rows(left_df.join(right_df, "key")),
    )


def test_union_entities_casts_mixed_id_types_to_string(spark):
    union_df = union_entities(
        [spark.sql("SELECT 'P-1' AS entity_id"), spark.sql("SELECT 7L AS entity_id")]
    )
    assert collect_rows(union_df) == [("P-1",), ("7",)]
