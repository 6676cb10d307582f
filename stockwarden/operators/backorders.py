"""Backorder analyses: late delivery impact, allocation of inbound supply, and purchase orders to expedite."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, greatest, lit, when

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import utc_day
from stockwarden.functions.numbers import sum_or_zero
from stockwarden.functions.supply import (
    URGENT_TIERS,
    days_late,
    is_backorder,
    is_delivered,
    units_short,
)
from stockwarden.operators.joins import lookup, union_by_name
from stockwarden.operators.ordering import with_row_number, with_window_columns
from stockwarden.operators.replenishment import inbound_orders
from stockwarden.session import materialize

_IMPACT_METRICS = ("line_count", "backorder_count", "units_short")


def backorders_during_delays(
    orders: DataFrame, lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """For each significantly late delivery, count the product's order lines and backorders while it was overdue.

    To avoid a range join, lines are aggregated into running totals per product and day. Each order's
    result is the total on its delivery date minus the total on its due date.
    """
    delay_boundaries = (
        orders.filter(is_delivered() & (days_late() > thresholds.late_days))
        .filter("product_id IS NOT NULL")
        .selectExpr(
            "*", "stack(2, actual_delivery, 1, expected_delivery, -1) AS (day, sign)"
        )
    )
    demand = lines.dropna(subset=["product_id", "ordered_at"]).select(
        "product_id",
        utc_day("ordered_at").alias("day"),
        lit(1).alias("line_count"),
        when(is_backorder(), 1).alias("backorder_count"),
        when(is_backorder(), units_short()).alias("units_short"),
    )
    # Pre-aggregate so the window processes one row per product and day, regardless of line count.
    running_totals = (
        union_by_name([demand, delay_boundaries.select("product_id", "day", "sign")])
        .groupBy("product_id", "day")
        .agg(
            expr("count(sign) > 0 AS wanted"),
            *(sum_or_zero(name).alias(name) for name in _IMPACT_METRICS),
        )
        .selectExpr(
            "product_id",
            "day",
            "wanted",
            *(
                f"sum({name}) OVER (PARTITION BY product_id ORDER BY day) AS {name}"
                for name in _IMPACT_METRICS
            ),
        )
        .filter("wanted")
    )
    return (
        lookup(delay_boundaries, running_totals, ["product_id", "day"])
        .groupBy("po_id", "product_id", "vendor_id")
        .agg(*(expr(f"sum(sign * {name}) AS {name}") for name in _IMPACT_METRICS))
    )


def _get_open_backorders(lines: DataFrame) -> DataFrame:
    """Return deduplicated backorder lines that still have a shortfall."""
    valid_lines = lines.dropna(subset=["order_id", "product_id", "ordered_at"])
    return valid_lines.filter((units_short() > 0) & is_backorder()).distinct()


def _get_scheduled_inbound_orders(orders: DataFrame) -> DataFrame:
    return inbound_orders(orders).dropna(subset=["product_id", "expected_delivery"])


def backorder_allocation(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocate each product's in-transit units to its backorders in FIFO order and assign promised dates.

    Demand and supply are both sorted by cumulative units. A customer order is completed by the first purchase
    order whose running total is at least its own, so a union and a window replace a join.
    """
    backorders = (
        _get_open_backorders(lines)
        .groupBy("product_id", "order_id")
        .agg(
            F.sum(units_short()).alias("units"),
            F.min("ordered_at").alias("waiting_since"),
        )
        .withColumn("is_supply", lit(False))
    )
    supply = _get_scheduled_inbound_orders(orders).selectExpr(
        "product_id",
        "quantity_ordered AS units",
        "struct(expected_delivery, po_id) AS shipment",
        "true AS is_supply",
    )
    running_totals = with_window_columns(
        materialize(union_by_name([backorders, supply])),
        ["product_id", "is_supply"],
        ["waiting_since", "order_id", "shipment"],
        totals={"reach": "units"},
    )
    merged = with_window_columns(
        materialize(running_totals.drop("waiting_since")),
        ["product_id"],
        ["reach", "is_supply"],
        before={"supplied": "IF(is_supply, reach, NULL)"},
        after={"completing": "shipment"},
    )
    return merged.filter("NOT is_supply").selectExpr(
        "product_id",
        "order_id",
        "units AS shortfall",
        "IF(completing IS NULL, greatest(supplied - (reach - units), 0), units) AS allocated",
        "completing.po_id",
        "completing.expected_delivery AS promised_date",
    )


def expedite_priorities(
    lines: DataFrame, orders: DataFrame, risk: DataFrame, today: date
) -> DataFrame:
    """Return the in-transit orders to expedite, ranked by `priority_no`.

    The next order due for each product in an urgent tier ranks first, then any order that fills backorders.
    Each group is sorted by `awaited_units` descending: the backordered units that the order will
    fill after the orders due before it have been allocated.
    """
    backorders = (
        _get_open_backorders(lines)
        .groupBy("product_id")
        .agg(F.sum(units_short()).alias("waiting"))
    )
    supply = _get_scheduled_inbound_orders(orders).select(
        "po_id", "product_id", "vendor_id", "expected_delivery", "quantity_ordered"
    )
    cumulative_supply = with_window_columns(
        supply,
        ["product_id"],
        ["expected_delivery", "po_id"],
        totals={"reach": "quantity_ordered"},
    )
    product_status = backorders.join(
        risk.select("product_id", "risk_level"), "product_id", "full"
    )
    is_next_due = col("reach") == col("quantity_ordered")
    to_expedite = (
        lookup(cumulative_supply, product_status, ["product_id"])
        .select(
            *supply.columns,
            greatest(datediff(lit(today), "expected_delivery"), lit(0)).alias(
                "days_overdue"
            ),
            "risk_level",
            (is_next_due & col("risk_level").isin(*URGENT_TIERS))
            .eqNullSafe(True)
            .alias("relieves_stock"),
            expr(
                "least(greatest(waiting - (reach - quantity_ordered), 0), quantity_ordered) AS awaited_units"
            ),
        )
        .filter("relieves_stock OR awaited_units > 0")
    )
    return with_row_number(
        to_expedite,
        [desc("relieves_stock"), desc("awaited_units"), "po_id"],
        "priority_no",
    )
