"""Tests for sketch accuracy against exact values and for sampling reproducibility."""

import math

import pytest

from stockwarden.operators import estimates
from stockwarden.operators.vendors import audit_sample
from stockwarden.plans import customers, vendors
from stockwarden.sources.tables import load_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(params=["sample_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_customer_counts_are_unaffected_by_duplicates_and_partitioning(spark):
    products_df = spark.sql("SELECT 1L AS product_id, 'Toys' AS category")
    lines_df = spark.range(60_000).selectExpr(
        "1L AS product_id",
        "id AS customer_id",
        "timestamp_seconds(id * 80) AS ordered_at",
        "IF(id % 3 = 0, 'Backorder', NULL) AS fulfillment_status",
    )
    columns = ("month_start", "customers", "affected_customers")
    baseline = collect_rows(
        estimates.customers_affected(lines_df, products_df), *columns
    )
    assert_same_rows(
        collect_rows(
            estimates.customers_affected(
                lines_df.union(lines_df).repartition(3), products_df
            ),
            *columns,
        ),
        baseline,
    )
    assert [row[1:] for row in baseline if row[0] is None] == [
        pytest.approx((60_000, 20_000), rel=0.05)
    ]


def test_finds_heavy_hitters_among_many_rare_products(spark):
    lines_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "1L AS warehouse_id",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 WHEN id % 4 = 2 THEN -3 ELSE id END AS product_id",
        "'Backorder' AS fulfillment_status",
    )
    estimated_counts = dict(
        collect_rows(
            estimates.frequent_backordered_products(lines_df),
            "product_id",
            "estimated_backorders",
        )
    )
    assert estimated_counts == pytest.approx({-1: 2_000, -3: 100_000}, abs=200)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, sample_source):
    orders_df, profiles_df = load_tables(
        spark, sample_source, "purchase_orders", "vendor_profiles"
    )
    sampled_rows = set(collect_rows(audit_sample(orders_df, profiles_df, seed=7)))
    assert sampled_rows == set(
        collect_rows(audit_sample(orders_df.repartition(5), profiles_df, seed=7))
    )
    assert sampled_rows != set(
        collect_rows(audit_sample(orders_df, profiles_df, seed=8))
    )
