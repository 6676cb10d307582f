"""Physical plan properties that determine whether a query scales."""

import re

import pytest

from stockwarden.operators import fulfillment, purchasing, vendors
from stockwarden.plans import customers, quality, sourcing, stock, warehouses, weekly
from stockwarden.sources.tables import load_tables
from tests.support import get_physical_plan


def get_table_scan(plan: str, table_name: str) -> str:
    """Return the text of the table's Parquet scan node. The plan must scan the table exactly once."""
    (scan,) = [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and f"{table_name}.parquet" in node
    ]
    return scan


@pytest.fixture
def tables(harsh_spark, sample_source):
    harsh_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda *names: load_tables(harsh_spark, sample_source, *names)


def test_late_orders_pushes_down_filters_and_prunes_columns(tables):
    plan = get_physical_plan(
        purchasing.late_orders(
            *tables("purchase_orders", "products", "vendor_profiles")
        )
    )
    pushed_filter = "Or(EqualTo(status,In Transit),And(EqualTo(status,Delivered),GreaterThan(days_late,3)))"
    assert pushed_filter in get_table_scan(plan, "purchase_orders")
    assert "struct<product_id:bigint,product_name:string>" in get_table_scan(
        plan, "products"
    )


def test_order_lines_are_pruned_and_partially_aggregated_before_single_shuffle(tables):
    plan = get_physical_plan(
        fulfillment.fulfillment_rate(*tables("customer_orders", "products"))
    )
    assert "ordered_at" not in get_table_scan(plan, "customer_orders")
    assert "partial_sum(quantity_requested" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_top_late_orders_avoids_global_sort(tables):
    late_orders_df = purchasing.late_orders(
        *tables("purchase_orders", "products", "vendor_profiles")
    )
    plan = get_physical_plan(purchasing.top_late_orders(late_orders_df))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_audit_sample_applies_window_group_limit_before_shuffle(tables):
    plan = get_physical_plan(
        vendors.audit_sample(*tables("purchase_orders", "vendor_profiles"))
    )
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        weekly.executive_summary,
        weekly.threshold_sensitivity,
        stock.risk_distribution,
        stock.projected_stock,
        customers.backorders_during_delays,
        sourcing.backup_vendors,
        sourcing.duplicate_vendors,
        warehouses.transfer_candidates,
        quality.orphan_keys,
    ],
)
def test_query_avoids_broadcasts_cartesian_products_and_python_udfs(
    harsh_spark, sample_source, query
):
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython",
        get_physical_plan(query(harsh_spark, sample_source)),
    )
