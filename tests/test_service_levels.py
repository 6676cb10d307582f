"""Customer service levels shuffle each order line once and give the same results with or without skew handling."""

from datetime import datetime

import pytest

from stockwarden.operators.ordering import in_skewed_partition
from stockwarden.plans.customers import customer_service_levels
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


def make_order_line(
    customer_id: int | None,
    order_id: int | None,
    requested: int | None = 10,
    fulfilled: int | None = 10,
    **extra_fields
):
    quantities = {"quantity_requested": requested, "quantity_fulfilled": fulfilled}
    return (
        {"customer_id": customer_id, "order_id": order_id} | quantities | extra_fields
    )


def make_small_orders() -> list[dict]:
    return [
        make_order_line(order_id % 2, order_id, 10, 8 + order_id % 3, product_id=i)
        for order_id in range(1000)
        for i in range(3)
    ]


def test_unskewed_order_lines_are_shuffled_once(harsh_spark, make_source, work_of):
    lines = make_small_orders()
    source = make_source(customer_orders=lines)
    assert (
        work_of(lambda: customer_service_levels(harsh_spark, source).collect()).shuffled
        < len(lines) + 50
    )


def test_skewed_order_is_split_across_partitions_and_counted_once(
    harsh_spark, make_source
):
    large_order_lines = [
        make_order_line(0, -1, 10, 10 if i else 9, product_id=i) for i in range(1000)
    ]
    source = make_source(customer_orders=make_small_orders() + large_order_lines * 2)
    service_levels_df = customer_service_levels(harsh_spark, source)
    assert "Union" in get_physical_plan(service_levels_df)
    assert_matches_reference_sql(service_levels_df, "customer_service_levels", source)


def test_only_hot_key_partition_is_flagged_as_skewed(harsh_spark):
    df = harsh_spark.range(5000).selectExpr("id", "if(id % 5 = 0, 0, id) AS key")
    assert df.filter(in_skewed_partition(df, ["id"])).isEmpty()
    unskewed_df = df.filter(~in_skewed_partition(df, ["key"]))
    assert unskewed_df.filter("key = 0").isEmpty()
    assert unskewed_df.count() > 3000


@pytest.mark.parametrize("copies", [1, 500], ids=["even", "crowded"])
def test_handles_duplicates_nulls_and_edge_case_quantities(
    harsh_spark, make_source, copies
):
    noon = datetime(2026, 1, 5, 12)
    field_overrides = [
        {"product_id": 1},
        {"warehouse_id": 1},
        {"fulfillment_status": ""},
        {"ordered_at": noon},
    ]
    near_duplicate_lines = [
        make_order_line(2, 1, **fields)
        for fields in [{}, {}, *field_overrides, {"received_at": noon}]
    ]
    edge_case_lines = [
        make_order_line(2, 2, 10, 30),
        make_order_line(2, 2, 20, 0),
        make_order_line(2, 2, 20, 0),
        make_order_line(3, 2, 5, 5),
        make_order_line(3, 2, -5, -5),
    ]
    invalid_lines = [
        make_order_line(None, 1),
        make_order_line(2, None),
        make_order_line(2, 1, None, 0),
        make_order_line(4, 1, 10, None),
    ]
    source = make_source(
        customer_orders=make_small_orders()
        + (near_duplicate_lines + edge_case_lines + invalid_lines) * copies
    )
    service_levels_df = customer_service_levels(harsh_spark, source).filter(
        "customer_id IS NULL OR customer_id > 1"
    )
    assert_same_rows(
        collect_rows(service_levels_df),
        [(2, 2, 1, 50.0, 90, 90, 100.0, False), (3, 1, 1, 100.0, 0, 0, None, False)],
    )


@pytest.mark.parametrize(
    "lines", [[], [make_order_line(None, None)]], ids=["empty", "unusable"]
)
def test_returns_no_rows_without_valid_order_lines(harsh_spark, make_source, lines):
    assert (
        collect_rows(
            customer_service_levels(harsh_spark, make_source(customer_orders=lines))
        )
        == []
    )
