"""Test the weekly run on a dataset small enough to verify by hand: twelve products, six vendors and fifteen actions.

All names are fictional.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from stockwarden.plans import purchasing, weekly
from tests.support import collect_rows, write_source

# Name, stock, weekly demand, safety stock, days of supply, units fulfilled out of 1,000, backordered lines.
PRODUCTS = [
    ("Flask", 94, 161, 400, 4.1, 946, 1),
    ("Strap", 87, 112, 400, 5.4, 946, 1),
    ("Board", 205, 206, 350, 7.0, 946, 1),
    ("Mister", 564, 231, 175, 17.1, 946, 1),
    ("Bands", 440, 178, 300, 17.3, 946, 1),
    ("Lamp", 729, 282, 150, 18.1, 946, 1),
    ("Tablets", 772, 287, 500, 18.8, 946, 1),
    ("Headset", 324, 70, 100, 32.4, 946, 1),
    ("Charger", 351, 70, 100, 35.1, 946, 1),
    ("Mat", 412, 70, 100, 41.2, 946, 1),
    ("Shake", 445, 70, 100, 44.5, 864, 5),
    ("Cubes", 518, 70, 100, 51.8, 870, 2),
]
# Name, routine delivery counts keyed by days late.
VENDORS = [
    ("Alder", {0: 7, 1: 1, 2: 11}),
    ("Birch", {0: 12, 1: 7, 2: 7}),
    ("Cedar", {0: 14, 1: 5, 2: 6}),
    ("Damson", {0: 23, 2: 9, 3: 7}),
    ("Elm", {0: 9, 1: 5}),
    ("Fir", {0: 16, 1: 3, 2: 6}),
]
# PO ID, product ID, vendor ID, days late (None while in transit), order value.
NOTABLE_ORDERS = [
    ("PO-1162", 5, 3, 18, 12768),
    ("PO-1177", 1, 3, 17, 12369),
    ("PO-1147", 10, 2, 12, 21824),
    ("PO-1074", 4, 2, 11, 6426),
    ("PO-1142", 10, 2, 11, 18848),
    ("PO-1179", 10, 2, 10, 21920),
    ("PO-1031", 2, 1, 9, 6704),
    ("PO-1118", 3, 4, 9, 6195),
    ("PO-1055", 1, 0, None, 9405),
]


def make_purchase_order(po_id, product_id, vendor_id, days_late, order_value):
    status = "In Transit" if days_late is None else "Delivered"
    return (
        po_id,
        product_id,
        vendor_id,
        None,
        None,
        None,
        days_late,
        100,
        Decimal(order_value) / 100,
        status,
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    lines = []
    for product_id, (*_, fulfilled, backorders) in enumerate(PRODUCTS):
        shortfalls = [1] * (backorders - 1) + [1000 - fulfilled - (backorders - 1)]
        lines += [(product_id, product_id, fulfilled, fulfilled, "Fulfilled")]
        lines += [
            (product_id, product_id, units, 0, "Backorder") for units in shortfalls
        ]
    routine_orders = [
        (f"R-{vendor_id}-{delay}-{i}", 0, vendor_id, delay, 100)
        for vendor_id, (_, delay_counts) in enumerate(VENDORS)
        for delay, count in delay_counts.items()
        for i in range(count)
    ]
    return write_source(
        tmp_path_factory.mktemp("week"),
        products=[
            (product_id, row[0], "Goods", row[3], 2 * row[3])
            for product_id, row in enumerate(PRODUCTS)
        ],
        inventory=[
            (product_id, row[1], row[2], row[4])
            for product_id, row in enumerate(PRODUCTS)
        ],
        vendor_profiles=[
            (vendor_id, name, "Northland")
            for vendor_id, (name, _) in enumerate(VENDORS)
        ],
        purchase_orders=[
            make_purchase_order(*order) for order in NOTABLE_ORDERS + routine_orders
        ],
        customer_orders=lines,
    )


@pytest.fixture(scope="module")
def published(spark, source, tmp_path_factory) -> Path:
    out = tmp_path_factory.mktemp("published")
    weekly.weekly_run(spark, source, str(out), date(2026, 4, 2), "Robin Example")
    return out


@pytest.fixture
def table(spark, published):
    return lambda name, *columns: sorted(
        collect_rows(spark.read.parquet(str(published / f"{name}.parquet")), *columns)
    )


def test_executive_summary_metrics(table):
    assert table("executive_summary") == [(3, 4, 6, 93.3, 15)]


def test_risk_tiers(table):
    tiers = [tier for _, tier in table("inventory_risk", "row_no", "risk_level")]
    assert tiers == ["CRITICAL"] * 3 + ["LOW STOCK"] * 4 + ["OK"] * 5


def test_vendor_scorecard(table):
    columns = (
        "row_no",
        "vendor_name",
        "delivered_orders",
        "late_deliveries",
        "on_time_rate_pct",
        "avg_days_late",
    )
    assert table("vendor_performance", *columns) == [
        (1, "Alder", 19, 12, 36.8, 1.2),
        (2, "Birch", 27, 15, 44.4, 1.1),
        (3, "Cedar", 29, 15, 48.3, 2.1),
        (4, "Damson", 41, 18, 56.1, 1.8),
        (5, "Elm", 15, 6, 60.0, 0.9),
        (6, "Fir", 25, 9, 64.0, 0.6),
    ]


def test_actions_follow_rule_order_not_priority_label(table):
    actions = table("recommendations", "action_no", "priority", "entity_name", "action")
    assert [action[0] for action in actions] == list(range(1, 16))
    assert [action[1] for action in actions] == ["URGENT"] * 3 + ["MEDIUM"] * 4 + [
        "VENDOR"
    ] * 6 + ["MEDIUM"] * 2
    assert [action[2] for action in actions] == [
        row[0] for row in PRODUCTS[:7] + VENDORS + PRODUCTS[10:]
    ]
    assert (
        "36.8% on time, 48.2 points short of the 85.0% target, 12 deliveries late"
        in actions[7][3]
    )


def test_open_order_is_listed_but_not_among_the_most_delayed(spark, source, table):
    assert [po_id for _, po_id in table("late_orders", "row_no", "po_id")] == [
        order[0] for order in NOTABLE_ORDERS
    ]
    top_orders = collect_rows(
        purchasing.top_late_orders(spark, source), "po_id", "delay_label", "value_label"
    )
    assert top_orders == [
        (po_id, str(days), f"${value:,.2f}")
        for po_id, _, _, days, value in NOTABLE_ORDERS[:8]
    ]


def test_digest_groups_fifteen_actions_into_ten_cards(spark, source):
    cards = collect_rows(
        weekly.action_digest(spark, source), "folded", "names", "incident_count"
    )
    assert len(cards) == 10
    assert [card[1:] for card in cards if card[0]] == [
        ("Bands, Lamp, Tablets", None),
        ("Damson, Elm, Fir", 33),
        ("Shake, Cubes", 7),
    ]


def test_report_text(published):
    text = "".join(
        part.read_text("utf-8")
        for part in sorted(published.glob("weekly_exception_report.txt/part-*"))
    )
    assert text.startswith(
        "Supply chain exceptions for the week of April 02, 2026, prepared by Robin Example\n"
    )
    assert (
        "CRITICAL | Flask | stock 94 | 4.1 days of supply | demand 161 a week | safety stock 400\n"
        in text
    )
    assert (
        "PO-1162 | Lamp | from Damson | Delivered | days late: 18 | $12,768.00\n"
        in text
    )
    assert "\n15. MEDIUM | IMPROVE FILL RATE | " in text
    assert text.endswith("\n\nEnd of report.\n")
