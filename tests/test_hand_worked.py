"""Small test cases computed by hand from each query's specification, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stockwarden.plans import (
    customers,
    purchasing,
    sourcing,
    stock,
    updates,
    vendors,
    warehouses,
)
from tests.support import assert_same_rows, collect_rows


def april_date(day: int) -> date:
    return date(2026, 4, day)


def april_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 4, day, hour)


def order(
    po_id: str,
    product: int | None = 1,
    vendor: int = 1,
    units: int | None = 1,
    cost=1,
    **overrides,
) -> dict:
    amounts = {
        "quantity_ordered": units,
        "unit_cost": None if cost is None else Decimal(cost),
    }
    return {
        "po_id": po_id,
        "product_id": product,
        "vendor_id": vendor,
        "status": "Delivered",
        **amounts,
        **overrides,
    }


def make_inbound_order(
    po_id: str, product: int, units: int, due_date: date | None
) -> dict:
    return order(
        po_id, product, units=units, status="In Transit", expected_delivery=due_date
    )


def make_order_line(
    order_id: int,
    requested: int,
    fulfilled: int | None,
    ordered_at,
    status="Backorder",
    product=1,
    warehouse=1,
):
    return (
        order_id,
        product,
        requested,
        fulfilled,
        status,
        1,
        warehouse,
        ordered_at,
        april_datetime(30),
    )


def make_stock_movement(
    movement_id: int, units: int | None, moved_at: datetime, warehouse: int = 1
) -> tuple:
    return (movement_id, 1, warehouse, "issue", units, None, moved_at, moved_at)


def ids(*values: int) -> list[tuple]:
    return [(value,) for value in values]


@pytest.fixture
def run(harsh_spark, make_source):
    return lambda query, *columns, **tables: collect_rows(
        query(harsh_spark, make_source(**tables)), *columns
    )


def test_allocates_supply_to_oldest_backorders_first(run):
    duplicate_line = make_order_line(7, 10, 6, april_datetime(1))
    lines = [
        duplicate_line,
        duplicate_line,
        make_order_line(7, 2, 0, april_datetime(9)),
        make_order_line(5, 4, 0, april_datetime(1)),
        make_order_line(6, 3, 0, april_datetime(2)),
        make_order_line(8, 9, 0, april_datetime(3)),
    ]
    ignored_lines = [
        make_order_line(1, 5, None, april_datetime(1)),
        make_order_line(2, 5, 5, april_datetime(1)),
        make_order_line(3, 5, 0, None),
        make_order_line(4, 5, 0, april_datetime(1), "Cancelled"),
    ]
    inbound_orders = [
        make_inbound_order("PO-9", 1, 6, april_date(20)),
        make_inbound_order("PO-10", 1, 4, april_date(20)),
        make_inbound_order("PO-1", 1, 5, april_date(25)),
    ]
    inbound_orders.append(make_inbound_order("PO-2", 1, 99, None))
    assert_same_rows(
        run(
            customers.backorder_allocation,
            customer_orders=lines + ignored_lines,
            purchase_orders=inbound_orders,
        ),
        [
            (1, 5, 4, 4, "PO-10", april_date(20)),
            (1, 7, 6, 6, "PO-9", april_date(20)),
            (1, 6, 3, 3, "PO-1", april_date(25)),
            (1, 8, 9, 2, None, None),
        ],
    )


def test_count_variance_includes_movements_after_previous_count_through_current(run):
    counts = [
        (9, 1, 1, april_datetime(17), 100),
        (8, 1, 1, april_datetime(18), None),
        (4, 1, 1, april_datetime(20), 93),
        (3, 1, 1, april_datetime(20), 90),
    ]
    duplicate_movement = make_stock_movement(2, -12, april_datetime(18))
    movements = [
        make_stock_movement(1, -50, april_datetime(17)),
        duplicate_movement,
        duplicate_movement,
        make_stock_movement(3, 5, april_datetime(20)),
        make_stock_movement(4, None, april_datetime(19)),
    ]
    movements.append(make_stock_movement(5, -7, april_datetime(19), warehouse=2))
    assert_same_rows(
        run(warehouses.count_variances, stock_counts=counts, stock_movements=movements),
        [(3, 1, 1, 9, -7, 93, 90, -3), (4, 1, 1, 3, 0, 90, 93, 3)],
    )


def test_stockout_lasts_while_balance_is_zero_or_negative(run):
    counts = [
        (1, 1, 1, april_datetime(16, 20), 50),
        (2, 1, 1, april_datetime(16, 20), 5),
        (3, 1, 1, april_datetime(16, 22), None),
        (4, 1, 1, april_datetime(17), 80),
    ]
    counts.append((5, 1, 2, april_datetime(16), 0))
    movements = [
        make_stock_movement(1, -5, april_datetime(17)),
        make_stock_movement(2, 3, april_datetime(17)),
        make_stock_movement(3, -7, april_datetime(19)),
        make_stock_movement(4, 4, april_datetime(20)),
    ]
    movements += [
        make_stock_movement(5, None, april_datetime(21)),
        make_stock_movement(6, 1, april_datetime(22)),
        make_stock_movement(7, -9, april_datetime(16, 23)),
    ]
    assert_same_rows(
        run(
            warehouses.stockout_episodes,
            stock_counts=counts,
            stock_movements=[
                *movements,
                make_stock_movement(8, -1, april_datetime(18), 3),
            ],
        ),
        [
            (1, 1, 1, april_datetime(17), april_datetime(17), 0),
            (1, 1, 2, april_datetime(19), april_datetime(22), -4),
            (1, 2, 1, april_datetime(17), None, 0),
        ],
    )


def test_delay_window_excludes_due_date_and_includes_delivery_date(run):
    def make_late_order(
        po_id: str, due_day: int, delivery_day: int, product: int | None = 1
    ) -> dict:
        return order(
            po_id,
            product,
            expected_delivery=april_date(due_day),
            actual_delivery=april_date(delivery_day),
            days_late=0,
        )

    orders = [
        make_late_order("A", 1, 5),
        make_late_order("B", 1, 5),
        make_late_order("C", 4, 8),
        make_late_order("D", 1, 4),
        make_late_order("E", 1, 9, None),
    ]
    one_microsecond = timedelta(microseconds=1)
    lines = [
        make_order_line(1, 9, 0, april_datetime(2) - one_microsecond),
        make_order_line(2, 5, 2, april_datetime(2)),
        make_order_line(2, 5, 2, april_datetime(2)),
        make_order_line(3, 9, 0, None),
    ]
    lines += [
        make_order_line(
            4, 5, None, april_datetime(6) - one_microsecond, "partial BACKORDER"
        ),
        make_order_line(5, 8, 1, april_datetime(6), "Cancelled"),
    ]
    assert_same_rows(
        run(
            customers.backorders_during_delays,
            purchase_orders=[*orders, make_late_order("F", 1, 9, 2)],
            customer_orders=lines,
        ),
        [
            ("A", 1, 1, 3, 3, 6),
            ("B", 1, 1, 3, 3, 6),
            ("C", 1, 1, 2, 1, 0),
            ("F", 2, 1, 0, 0, 0),
        ],
    )


def test_history_is_ordered_by_change_time_and_delete_only_closes_version(run):
    def make_update(
        update_id: int,
        po_id: str,
        day: int,
        units: int | None = None,
        is_delete: bool = False,
    ) -> dict:
        cdc_metadata = {
            "update_id": update_id,
            "is_delete": is_delete,
            "changed_at": april_datetime(day),
            "received_at": april_datetime(30 - day),
        }
        return order(po_id, units=units) | cdc_metadata

    change_feed = [
        make_update(3, "A", 18),
        make_update(2, "A", 18, 20),
        make_update(2, "A", 18, 20),
        make_update(1, "A", 21, 40),
    ]
    change_feed += [
        make_update(9, "A", 19, is_delete=True),
        make_update(4, "B", 18, 7),
        make_update(5, "B", 20, is_delete=True),
    ]
    columns = (
        "po_id",
        "version_no",
        "update_id",
        "valid_from",
        "valid_to",
        "is_current",
        "quantity_ordered",
    )
    assert_same_rows(
        run(
            updates.po_version_history,
            *columns,
            purchase_orders=[order("A", units=10), order("C")],
            po_updates=change_feed,
        ),
        [
            ("A", 1, None, None, april_datetime(18), False, 10),
            ("A", 2, 2, april_datetime(18), april_datetime(18), False, 20),
            ("A", 3, 3, april_datetime(18), april_datetime(19), False, None),
            ("A", 4, 1, april_datetime(21), None, True, 40),
            ("B", 1, 4, april_datetime(18), april_datetime(20), False, 7),
            ("C", 1, None, None, None, True, 1),
        ],
    )


def test_abc_class_changes_when_prior_cumulative_share_equals_threshold(run):
    orders = [
        order("1", 3, units=80),
        order("2", 2, units=3, cost="2.4985"),
        order("3", 1, cost="7.5"),
    ]
    orders += [
        order("4", 4, units=5),
        order("5", 5, units=-9),
        order("6", 5, cost=None),
        make_inbound_order("7", 5, 99, None),
    ]
    products = [*ids(1, 2, 4, 5), (3, "Lamp", None, 5, 9)]
    assert_same_rows(
        run(
            stock.abc_classes,
            products=products,
            inventory=[(3, 5)],
            purchase_orders=orders,
        ),
        [
            (3, Decimal("80.00"), 1, 0.8, "A", "CRITICAL"),
            (1, Decimal("7.50"), 2, 0.875, "B", None),
            (2, Decimal("7.50"), 3, 0.95, "B", None),
            (4, Decimal("5.00"), 4, 1.0, "C", None),
            (5, Decimal("0.00"), 5, 1.0, "C", None),
        ],
    )


def test_streak_requires_two_consecutive_late_deliveries(run):
    deliveries = [
        ("PO-1", 1, 1),
        ("PO-10", 2, 4),
        ("PO-9", 2, 0),
        ("PO-3", 3, 6),
        ("PO-4", 4, None),
        ("PO-5", 5, 2),
    ]
    deliveries += [("PO-6", 7, 3), ("PO-7", 7, 1)]
    orders = [
        order(po_id, actual_delivery=april_date(day), days_late=delay)
        for po_id, day, delay in deliveries
    ]
    orders += [
        order("PO-8", actual_delivery=april_date(6), days_late=0, status="Cancelled"),
        order("PO-2", days_late=0),
    ]
    assert_same_rows(
        run(
            vendors.vendor_late_streaks, purchase_orders=orders, vendor_profiles=ids(1)
        ),
        [
            (1, "PO-1", april_date(1), april_date(2), 2, 5, False),
            (1, "PO-5", april_date(5), april_date(7), 3, 6, True),
        ],
    )


def test_cube_distinguishes_null_country_from_subtotal(run):
    q1_start = date(2026, 1, 1)
    q2_start = april_date(1)
    orders = [
        order("A", vendor=1, cost="0.125", order_date=date(2026, 3, 31), days_late=4),
        order("B", vendor=1, cost="0.125", order_date=q2_start, days_late=3),
        order("C", vendor=2, cost=None, order_date=q2_start, days_late=9),
        order("D", vendor=3, order_date=q2_start),
    ]
    zero_spend = Decimal("0.00")
    one_order_spend = Decimal("0.13")
    two_order_spend = Decimal("0.26")
    category_rows = [
        (0, "Northland", q1_start, 1, 1, one_order_spend, one_order_spend),
        (0, "Northland", q2_start, 1, 1, one_order_spend, zero_spend),
        (0, None, q2_start, 1, 1, zero_spend, zero_spend),
        (1, "Northland", None, 2, 1, two_order_spend, one_order_spend),
        (1, None, None, 1, 1, zero_spend, zero_spend),
        (4, None, q1_start, 1, 1, one_order_spend, one_order_spend),
        (4, None, q2_start, 2, 2, one_order_spend, zero_spend),
        (5, None, None, 3, 2, two_order_spend, one_order_spend),
    ]
    tables = {
        "products": [(1, "Lamp", "Home")],
        "vendor_profiles": [(1, "Alder", "Northland"), (2, "Birch")],
    }
    assert_same_rows(
        run(purchasing.spend_cube, purchase_orders=orders, **tables),
        [
            (grouping_id + category_bit, country, category, *rest)
            for grouping_id, country, *rest in category_rows
            for category_bit, category in ((0, "Home"), (2, None))
        ],
    )


def test_shortlist_selects_vendor_with_largest_marginal_coverage(run):
    products_by_vendor = {
        1: [1, 2, 3, 4, 5],
        2: [3],
        3: [1, 2],
        4: [1, 2],
        5: [2, 3],
        9: [1, 2, 3, 4],
    }
    orders = [
        order(
            f"{vendor}-{product}", product, vendor, days_late=1 if vendor == 1 else None
        )
        for vendor, products in products_by_vendor.items()
        for product in products
    ]
    orders_at_threshold = [
        order(f"6-{index}", 4, 6, days_late=int(index < 3)) for index in range(20)
    ]
    tables = {"products": ids(1, 2, 3, 4, 5), "vendor_profiles": ids(1, 2, 3, 4, 5, 6)}
    assert_same_rows(
        run(
            sourcing.backup_vendor_shortlist,
            purchase_orders=orders + orders_at_threshold,
            **tables,
        ),
        [(1, 3, 2, 2, 5), (2, 2, 1, 3, 5), (3, 6, 1, 4, 5)],
    )


def test_transfers_fill_largest_shortfall_from_largest_surplus(run):
    # Each warehouse sells one unit per day, so its target stock is 14 units and anything above 21 is surplus.
    stock_by_warehouse = {1: 0, 2: -3, 3: 14, 4: 21, 5: 41, 6: 26, 7: None}
    assert_same_rows(
        run(
            warehouses.transfer_plan,
            stock_counts=[
                (warehouse, 1, warehouse, april_datetime(16, 20), units)
                for warehouse, units in stock_by_warehouse.items()
            ],
            customer_orders=[
                make_order_line(
                    warehouse, 91, 91, april_datetime(1), warehouse=warehouse
                )
                for warehouse in stock_by_warehouse
            ],
        ),
        [(1, 5, 1, 14), (1, 5, 2, 6), (1, 6, 2, 5)],
    )


def test_expediting_prioritizes_urgent_stock_over_backorders(run):
    orders = [
        make_inbound_order("A", 1, 10, april_date(16)),
        make_inbound_order("B", 1, 10, april_date(16)),
        make_inbound_order("C", 1, 10, april_date(20)),
    ]
    orders += [
        make_inbound_order("D", 2, 5, april_date(13)),
        make_inbound_order("E", 2, 5, april_date(14)),
        make_inbound_order("F", 2, 5, None),
    ]
    tables = {
        "products": [(2, "Lamp", None, 5, 9)],
        "inventory": [(2, 5)],
        "purchase_orders": orders,
    }
    columns = (
        "priority_no",
        "po_id",
        "days_overdue",
        "relieves_stock",
        "awaited_units",
    )
    assert_same_rows(
        run(
            purchasing.expedite_priorities,
            *columns,
            customer_orders=[make_order_line(1, 20, 0, april_datetime(1))],
            **tables,
        ),
        [(1, "D", 3, True, 0), (2, "A", 0, False, 10), (3, "B", 0, False, 10)],
    )


def test_price_variance_uses_lower_median_and_excludes_outliers(run):
    vendor_costs = [
        (1, 8),
        (1, 10),
        (1, 10),
        (2, 12),
        (2, 49),
        (2, 50),
        (2, None),
        (2, 0),
    ]
    orders = [
        order(str(index), vendor=vendor, units=2, cost=cost)
        for index, (vendor, cost) in enumerate(vendor_costs)
    ]
    assert_same_rows(
        run(
            purchasing.purchase_price_variance,
            purchase_orders=orders,
            vendor_profiles=ids(1, 2),
        ),
        [
            (1, 3, 0, Decimal("56.00"), Decimal("-4.00")),
            (2, 2, 1, Decimal("122.00"), Decimal("82.00")),
        ],
    )


def test_large_order_value_does_not_overflow_and_ranks_first(run):
    orders = [
        order("A", units=2**63 - 1, cost="99999999999999.9999"),
        order("B", units=10**12, cost=100_000),
    ]
    orders += [order(f"C{units}", units=units) for units in range(1, 9)]
    tables = {
        "products": ids(1),
        "vendor_profiles": ids(1),
        "purchase_orders": [o | {"days_late": 5} for o in orders],
    }
    assert run(purchasing.late_orders, "order_value", **tables)[:2] == [
        (Decimal("922337203685477579777662796314522.42"),),
        (Decimal("100000000000000000.00"),),
    ]
    assert run(purchasing.top_value_orders, "row_no", "po_id", **tables)[:3] == [
        (1, "A"),
        (2, "B"),
        (3, "C8"),
    ]
    assert run(purchasing.top_late_orders, "value_label", **tables)[1] == (
        "$100,000,000,000,000,000.00",
    )
