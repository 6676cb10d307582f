"""Tests that reorder allocation accounts for all units, respects capacity and prefers cheaper, on-time vendors."""

import logging
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from stockwarden.plans import stock
from stockwarden.session import run_concurrently
from tests.support import collect_rows

PURCHASES_SQL = """
    SELECT * FROM purchase_orders JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered' AND quantity_ordered > 0 AND unit_cost > 0
"""
AVAILABLE_CAPACITY_SQL = f"""
    SELECT vendor_id, greatest(coalesce(max(capacity_units), 2 * max(units) - coalesce(max(backlog), 0)), 0)
    FROM (
        SELECT vendor_id, sum(if(actual_delivery IS NULL, 0, quantity_ordered)) AS units
        FROM ({PURCHASES_SQL}) GROUP BY vendor_id, date_trunc('month', actual_delivery)
    )
    LEFT JOIN (
        SELECT vendor_id, sum(quantity_ordered) AS backlog
        FROM purchase_orders WHERE status = 'In Transit' AND quantity_ordered > 0 GROUP BY vendor_id
    ) USING (vendor_id)
    LEFT JOIN vendor_capacity USING (vendor_id)
    GROUP BY vendor_id
"""


def make_delivered_order(product_id, vendor_id, units, cost=10, days_late=0):
    day = date(2026, 1, 15)
    return (
        f"{product_id}-{vendor_id}",
        product_id,
        vendor_id,
        day,
        day,
        day,
        days_late,
        units,
        Decimal(cost),
        "Delivered",
    )


def test_cheaper_on_time_vendors_get_larger_share_but_not_all_units(spark, make_source):
    source = make_source(
        products=[(1, "Lamp", None, 10, 1000)],
        inventory=[(1, 0, 0)],
        vendor_profiles=[(1,), (2,), (3,)],
        purchase_orders=[
            make_delivered_order(1, 1, 5000),
            make_delivered_order(1, 2, 5000, cost=11),
            make_delivered_order(1, 3, 5000, days_late=4),
        ],
    )
    units_by_vendor = dict(
        collect_rows(stock.allocate_reorders(spark, source), "vendor_id", "units")
    )
    assert units_by_vendor[1] > units_by_vendor[2] > units_by_vendor[3] > 0
    assert sum(units_by_vendor.values()) == 1000


def test_limited_capacity_is_allocated_to_most_urgent_product_first(spark, make_source):
    source = make_source(
        products=[(1, "Can wait", None, 0, 90), (2, "Critical", None, 50, 90)],
        inventory=[(1, 10, 0), (2, 10, 0)],
        vendor_profiles=[(1,)],
        purchase_orders=[
            make_delivered_order(1, 1, 25),
            make_delivered_order(2, 1, 25),
        ],
    )
    allocations = set(
        collect_rows(
            stock.allocate_reorders(spark, source), "product_id", "vendor_id", "units"
        )
    )
    assert allocations == {(2, 1, 80), (1, 1, 20), (1, None, 60)}


@pytest.fixture
def split(spark, make_source):
    """Return a function that allocates 1,000 units of one product to vendors with the given prices and capacities."""

    def allocate_units(*prices: int, capacities: tuple = ()) -> dict:
        source = make_source(
            products=[(1, "Lamp", None, 10, 1000)],
            inventory=[(1, 0, 0)],
            vendor_profiles=[(vendor_id,) for vendor_id in range(len(prices))],
            vendor_capacity=list(enumerate(capacities)),
            purchase_orders=[
                make_delivered_order(1, vendor_id, 5000, price)
                for vendor_id, price in enumerate(prices)
            ],
        )
        return dict(
            collect_rows(stock.allocate_reorders(spark, source), "vendor_id", "units")
        )

    return allocate_units


def test_tenfold_price_outlier_does_not_affect_allocation(spark, split):
    with_low_outlier, with_high_outlier = run_concurrently(
        spark, partial(split, 10, 10, 1), partial(split, 10, 100, 10)
    )
    assert with_low_outlier == with_high_outlier == {0: 334, 1: 333, 2: 333}


def test_no_vendor_exceeds_max_share_while_another_has_capacity(spark, split):
    unconstrained, constrained = run_concurrently(
        spark,
        partial(split, 10, 20),
        partial(split, 10, 20, 20, capacities=(None, 150, -5)),
    )
    assert unconstrained == {0: 600, 1: 400}
    assert constrained == {0: 850, 1: 150}


def test_allocation_converges_quickly_with_many_small_vendors(split, caplog):
    with caplog.at_level(logging.INFO, "stockwarden"):
        units_by_vendor = split(*range(20, 60), capacities=(26,) * 40)
    assert None not in units_by_vendor and max(units_by_vendor.values()) == 26
    assert caplog.text.count("Reorder allocation") <= 5
