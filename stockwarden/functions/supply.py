"""Supply-chain constants, metrics and predicates, defined once and shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, when

from stockwarden.functions.numbers import as_column, percent, scaled_ratio

# Risk tiers, from most to least urgent.
CRITICAL = "CRITICAL"
STOCKOUT_RISK = "STOCKOUT RISK"
LOW_STOCK = "LOW STOCK"
REORDER_NOW = "REORDER NOW"
OK = "OK"
URGENT_TIERS = (CRITICAL, STOCKOUT_RISK)
WARNING_TIERS = (LOW_STOCK, REORDER_NOW)
TIERS = (*URGENT_TIERS, *WARNING_TIERS, OK)

# Purchase order statuses. Matching is exact, including case and whitespace.
DELIVERED = "Delivered"
IN_TRANSIT = "In Transit"
CANCELLED = "Cancelled"

# EXACT_MONEY fits any order value the input schemas allow. Some output columns use the narrower types.
EXACT_MONEY = "decimal(38,2)"
MONEY_TOTAL = "decimal(28,2)"
MONEY = "decimal(18,2)"


def days_of_supply() -> Column:
    """Return the days until `current_stock` runs out at `weekly_demand_avg`, or null if demand is zero or null."""
    return scaled_ratio(7, "current_stock", "weekly_demand_avg")


def risk_level(
    stockout_days: float | Column,
    low_stock_days: float | Column,
    days_col: str = "days_of_supply",
) -> Column:
    """Return the most urgent risk tier that a product qualifies for. A null value never triggers a rule."""
    stock = col("current_stock")
    supply_days = col(days_col)
    return (
        when(stock <= col("safety_stock"), CRITICAL)
        .when(supply_days <= stockout_days, STOCKOUT_RISK)
        .when(supply_days <= low_stock_days, LOW_STOCK)
        .when(stock <= col("reorder_point"), REORDER_NOW)
        .otherwise(OK)
    )


def is_delivered() -> Column:
    """Check whether a purchase order has been delivered."""
    return col("status") == DELIVERED


def is_in_transit() -> Column:
    """Check whether a purchase order is in transit."""
    return col("status") == IN_TRANSIT


def is_late(grace_days: int | Column = 0) -> Column:
    """Check whether an order's `days_late` exceeds the grace period. A null delay is not late."""
    return coalesce(col("days_late") > grace_days, lit(False))


def is_late_or_in_transit(late_days: int | Column) -> Column:
    """Check whether an order was delivered more than `late_days` late or is in transit, overdue or not."""
    return is_in_transit() | (is_delivered() & (col("days_late") > late_days))


def days_late(floor_at_zero: bool = True) -> Column:
    """Return the days from expected to actual delivery, or null if either date is null."""
    delay = datediff("actual_delivery", "expected_delivery")
    return when(delay < 0, 0).otherwise(delay) if floor_at_zero else delay


def lead_days() -> Column:
    """Return the lead time in days, from order date to actual delivery."""
    return datediff("actual_delivery", "order_date")


def has_positive_amounts() -> Column:
    """Check whether an order's quantity and unit cost are both non-null and positive."""
    return expr("quantity_ordered > 0 AND unit_cost > 0")


def order_value(quantity_col: str = "quantity_ordered") -> Column:
    """Return quantity times `unit_cost`, exact to the cent at any size. Null only if either input is null."""
    return F.round(col(quantity_col) * col("unit_cost"), 2).cast(EXACT_MONEY)


def cast_output_amount(amount: Column | str, data_type: str = MONEY) -> Column:
    """Cast an amount to its output type, returning null on overflow. Rank and aggregate before casting."""
    return as_column(amount).try_cast(data_type)


def on_time_rate(
    delivered: Column | str = "delivered_orders", late: Column | str = "late_deliveries"
) -> Column:
    """Return the percentage of deliveries that were not late."""
    return percent(as_column(delivered) - as_column(late), delivered)


def meets_target(rate: Column | str, target: float) -> Column:
    """Check whether a rate is at or above its target. A null rate neither meets nor misses it."""
    return coalesce(as_column(rate) >= target, lit(False))


def misses_target(rate: Column | str, target: float | Column) -> Column:
    """Check whether a rate is below its target. A null rate neither meets nor misses it."""
    return coalesce(as_column(rate) < target, lit(False))


def is_backorder() -> Column:
    """Check whether an order line's status contains "backorder", ignoring ASCII case."""
    return col("fulfillment_status").rlike("(?i)backorder")


def units_short() -> Column:
    """Return an order line's unfulfilled units, or 0 if it is fulfilled or either quantity is null."""
    return expr("greatest(quantity_requested - quantity_fulfilled, 0)")
