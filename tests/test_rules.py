"""Boundary cases for the exception-reporting business rules."""

from datetime import date
from decimal import Decimal

import pytest

from stockwarden import Thresholds
from stockwarden.operators.inventory import with_days_of_supply
from stockwarden.operators.purchasing import with_days_late
from stockwarden.plans import customers, purchasing, stock, vendors, weekly
from stockwarden.sources.tables import load_table
from tests.support import collect_rows


def order(
    po_id, status="Delivered", days_late=0, vendor_id=1, product_id=1, **extra_fields
):
    return dict(
        extra_fields,
        po_id=po_id,
        product_id=product_id,
        vendor_id=vendor_id,
        status=status,
        days_late=days_late,
    )


def test_inventory_risk_uses_first_matching_tier_with_inclusive_thresholds(
    spark, make_source
):
    cases = [
        (10, 100.0, "CRITICAL"),
        (99, 14.0, "STOCKOUT RISK"),
        (99, 14.1, "LOW STOCK"),
        (99, 21.0, "LOW STOCK"),
        (99, 21.1, "OK"),
        (50, 30.0, "REORDER NOW"),
        (50, None, "REORDER NOW"),
        (None, None, "OK"),
    ]
    source = make_source(
        products=[
            (product_id, "Same name", None, 10, 50)
            for product_id in range(len(cases) + 1)
        ],
        inventory=[
            (product_id, units, 7, days)
            for product_id, (units, days, _) in enumerate(cases)
        ]
        + [(99, 0, 1, 0.0)],
    )
    tiers = dict(
        collect_rows(stock.inventory_risk(spark, source), "product_id", "risk_level")
    )
    assert tiers == {product_id: tier for product_id, (_, _, tier) in enumerate(cases)}

    conservative_risk_df = stock.inventory_risk(
        spark, source, Thresholds(stockout_days=21, low_stock_days=30)
    )
    tiers = dict(collect_rows(conservative_risk_df, "product_id", "risk_level"))
    assert (tiers[3], tiers[5]) == ("STOCKOUT RISK", "LOW STOCK")


def test_rejects_unknown_risk_tier(spark, empty_source):
    with pytest.raises(ValueError, match="critical"):
        stock.inventory_by_risk(spark, empty_source, ["critical"])


def test_order_is_late_when_over_threshold_or_in_transit(spark, make_source):
    source = make_source(
        products=[(1, "Lamp")],
        vendor_profiles=[(1, "Alder")],
        purchase_orders=[
            order("at the limit", days_late=3),
            order(
                "over the limit",
                days_late=4,
                quantity_ordered=1,
                unit_cost=Decimal("1.005"),
            ),
            order("credit", days_late=5, quantity_ordered=-1000, unit_cost=Decimal(7)),
            order("open", "In Transit", None),
            order("cancelled", "Cancelled", 10),
            order("misspelt", "delivered", 10),
            order("unknown vendor", days_late=10, vendor_id=2),
            order("unknown product", days_late=10, product_id=None),
        ],
    )
    assert collect_rows(
        purchasing.top_late_orders(spark, source), "po_id", "delay_label", "value_label"
    ) == [
        ("credit", "5", "$-7,000.00"),
        ("over the limit", "4", "$1.01"),
        ("open", "In Transit", "n/a"),
    ]


def test_top_late_orders_breaks_ties_lexicographically_by_po_id(spark, make_source):
    orders = [order(f"PO-{number}", days_late=9) for number in range(2, 11)]
    source = make_source(
        products=[(1,)], vendor_profiles=[(1,)], purchase_orders=orders
    )
    top_orders = collect_rows(purchasing.top_late_orders(spark, source), "po_id")
    assert top_orders == [(f"PO-{number}",) for number in (10, 2, 3, 4, 5, 6, 7, 8)]


def test_vendor_with_null_on_time_rate_neither_meets_target_nor_is_flagged(
    spark, make_source
):
    late_counts_by_vendor = {1: 150, 2: 151}
    deliveries = [
        order(f"{vendor}-{i}", days_late=int(i < late_count), vendor_id=vendor)
        for vendor, late_count in late_counts_by_vendor.items()
        for i in range(1000)
    ]
    source = make_source(
        vendor_profiles=[(1,), (2,), (3,), (4,)],
        purchase_orders=[*deliveries, order("open", "In Transit", vendor_id=3)],
    )
    status_df = vendors.vendor_target_status(spark, source)
    assert sorted(
        collect_rows(status_df, "vendor_id", "on_time_rate_pct", "meets_target")
    ) == [
        (1, 85.0, True),
        (2, 84.9, False),
        (3, None, False),
    ]
    assert collect_rows(
        vendors.underperforming_vendors(spark, source), "vendor_id", "gap"
    ) == [(2, 0.1)]


def test_fill_rate_is_rounded_before_threshold_comparison(spark, make_source):
    source = make_source(
        products=[(product_id, "Same name") for product_id in range(1, 7)],
        customer_orders=[
            (1, 1, 10000, 8996),
            (2, 2, 100, 110),
            (3, 3, 0, 0),
            (None, 4, 16, 1),
            (5, 5, 16, -1),
        ],
    )
    assert collect_rows(
        customers.fulfillment_rate(spark, source),
        "product_id",
        "total_orders",
        "fill_rate_pct",
    ) == [
        (3, 1, None),
        (5, 1, -6.3),
        (4, 0, 6.3),
        (1, 1, 90.0),
        (2, 1, 110.0),
    ]
    assert sorted(
        collect_rows(customers.low_fill_products(spark, source), "product_id")
    ) == [(4,), (5,)]


def test_backorder_match_is_case_insensitive_for_ascii_only(spark, make_source):
    matching_statuses = ["BACKORDER", "Partial backorder", "x" * 5000 + "\nbackordered"]
    statuses = [*matching_statuses, None, "Back order", "bac\N{KELVIN SIGN}order"]
    source = make_source(
        products=[(1,)], customer_orders=[(1, 1, 1, 1, status) for status in statuses]
    )
    assert collect_rows(
        customers.fulfillment_rate(spark, source), "backorder_count"
    ) == [(3,)]


@pytest.mark.parametrize(
    ("lines", "mean"),
    [
        ([(2, 1), (1000, 1000), (0, 0)], 75.0),
        ([(1000, 932), (1000, 933)], 93.2),
        ([(1000, 933), (1000, 934)], 93.4),
    ],
)
def test_mean_fill_rate_is_unweighted_and_rounds_half_to_even(
    spark, make_source, lines, mean
):
    source = make_source(
        products=[(product_id,) for product_id in range(3)],
        customer_orders=[
            (1, product_id, *quantities) for product_id, quantities in enumerate(lines)
        ],
    )
    assert collect_rows(
        weekly.executive_summary(spark, source), "avg_fill_rate_pct"
    ) == [(mean,)]


def test_recommendations_allow_two_actions_per_product_and_render_nulls_as_na(
    spark, make_source
):
    source = make_source(
        products=[(1, None, None, 10)],
        inventory=[(1, 5)],
        customer_orders=[(1, 1, 10, 5)],
    )
    assert collect_rows(weekly.recommendations(spark, source), "action") == [
        (
            "Order n/a today: 5 units on hand (n/a days) against a safety stock of 10 units.",
        ),
        (
            "Check deliveries and safety stock of n/a: 50.0% of demand filled, 0 line(s) backordered.",
        ),
    ]


def test_weekly_report_without_exceptions_has_three_all_clear_sections(
    spark, make_source
):
    source = make_source(
        products=[(1, "Lamp")],
        inventory=[(1, 50, 7, 50.0)],
        customer_orders=[(1, 1, 5, 5)],
    )
    text_by_section = dict(
        collect_rows(
            weekly.weekly_exception_report(spark, source), "section_no", "text"
        )
    )
    assert sorted(text_by_section) == [0, 1, 2, 4, 5, 7]
    assert all(
        text_by_section[section].startswith("All clear") for section in (2, 4, 5)
    )


def test_days_of_supply_is_null_without_demand_and_cannot_overflow(spark, make_source):
    source = make_source(
        inventory=[
            (1, 94, 161),
            (2, 5, 0),
            (3, None, 4),
            (4, -1, 20),
            (5, 2**63 - 1, 7),
        ]
    )
    actual_df = with_days_of_supply(load_table(spark, source, "inventory"))
    assert collect_rows(actual_df, "days_of_supply") == [
        (4.1,),
        (None,),
        (None,),
        (-0.4,),
        (2.0**63,),
    ]


@pytest.mark.parametrize(("floor_at_zero", "early"), [(True, 0), (False, -2)])
def test_days_late_is_null_until_delivered(spark, make_source, floor_at_zero, early):
    delivery_dates = [date(2026, 3, 8), date(2026, 3, 15), None]
    orders = [
        order(str(day), expected_delivery=date(2026, 3, 10), actual_delivery=day)
        for day in delivery_dates
    ]
    actual_df = with_days_late(
        load_table(spark, make_source(purchase_orders=orders), "purchase_orders"),
        floor_at_zero,
    )
    assert collect_rows(actual_df, "days_late") == [(early,), (5,), (None,)]


def test_projection_treats_unmet_demand_as_lost_sales_over_long_horizon(
    spark, make_source
):
    inbound_order = order(
        "due in week 3",
        "In Transit",
        expected_delivery=date(2026, 5, 7),
        quantity_ordered=1005,
    )
    source = make_source(inventory=[(1, 15, 10)], purchase_orders=[inbound_order])
    projection = collect_rows(
        stock.projected_stock(spark, source, weeks=104).orderBy("week_no"),
        "closing_stock",
        "unmet_demand",
    )
    assert projection == [
        (5, 0),
        (0, 5),
        *((units, 0) for units in range(995, 0, -10)),
        (0, 5),
        (0, 10),
    ]
