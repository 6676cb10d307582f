"""Allocate reorders across vendors by price and on-time performance, subject to share and capacity limits."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from stockwarden.functions.dates import month_start
from stockwarden.functions.numbers import coalesce_zero
from stockwarden.functions.supply import (
    TIERS,
    has_positive_amounts,
    is_delivered,
    is_late,
    order_value,
)
from stockwarden.operators.joins import filter_by_existing_keys, lookup, union_by_name
from stockwarden.operators.ordering import with_window_columns
from stockwarden.operators.replenishment import inbound_orders
from stockwarden.session import IterationState, materialize

log = logging.getLogger(__name__)

_PRODUCT_VENDOR_KEYS = ["product_id", "vendor_id"]
# After this many passes, remaining demand is weighted by available capacity instead of cost. This allocates
# it at once, whereas trying vendors in order of cost would take one pass per vendor.
_COST_WEIGHTED_PASSES = 3


def _get_vendor_capacity(
    purchases: DataFrame, orders: DataFrame, overrides: DataFrame | None, months: float
) -> DataFrame:
    """Return each vendor's `late_share` and available capacity in units (`room`)."""
    late_count = count_if(is_late())
    stats = (
        purchases.groupBy("vendor_id", month_start("actual_delivery").alias("month"))
        .agg(
            expr("sum(quantity_ordered) AS units"),
            count("*").alias("orders"),
            late_count.alias("late"),
        )
        .groupBy("vendor_id")
        .agg(
            expr("max(IF(month IS NULL, 0, units)) AS peak"),
            expr("sum(late) / sum(orders) AS late_share"),
        )
    )
    backlog = (
        inbound_orders(orders)
        .groupBy("vendor_id")
        .agg(F.sum("quantity_ordered").alias("backlog"))
    )
    stats = stats.join(backlog, "vendor_id", "left")
    capacity = floor(col("peak") * months) - coalesce_zero("backlog")
    if overrides is not None:
        stats = stats.join(overrides, "vendor_id", "left")
        capacity = coalesce("capacity_units", capacity)
    return stats.select(
        "vendor_id", "late_share", greatest(capacity, lit(0)).alias("room")
    )


def _get_median_prices(purchases: DataFrame, outlier_factor: float) -> DataFrame:
    """Return the median price per product and vendor, replacing outliers with the product's overall median."""
    median = percentile_approx("unit_cost", 0.5, 1000)
    vendor_medians = purchases.groupBy(*_PRODUCT_VENDOR_KEYS).agg(median.alias("own"))
    product_medians = purchases.groupBy("product_id").agg(median.alias("general"))
    is_outlier = greatest("own", "general") >= least("own", "general") * outlier_factor
    price = when(is_outlier, col("general")).otherwise(col("own"))
    return lookup(vendor_medians, product_medians, ["product_id"]).select(
        *_PRODUCT_VENDOR_KEYS, price.alias("unit_cost")
    )


def _build_allocation_requests(candidates: DataFrame, weight_col: str) -> DataFrame:
    """Split each product's remaining demand across candidate vendors in proportion to `weight_col`.

    The rounding remainder goes to the top-ranked vendor. While any candidate has `allowance` left under the
    maximum share, only those candidates receive requests, capped at their allowance. If the allowances cannot
    cover the demand, all are used and the excess is requested from the top-ranked vendor in the same pass,
    before a less urgent product takes that capacity.
    """
    usable_expr = "least(greatest(allowance, 0), room)"
    best_vendor = expr(
        f"min_by(vendor_id, struct(allowance <= 0, -{weight_col}, vendor_id))"
    )
    per_product = candidates.groupBy("product_id").agg(
        expr("bool_or(allowance > 0) AS is_capped"),
        expr(
            f"coalesce(sum(IF(allowance > 0, {weight_col}, NULL)), sum({weight_col})) AS all_weight"
        ),
        expr(f"sum({usable_expr}) AS all_usable"),
        best_vendor.alias("best"),
    )
    whole_units = expr(
        f"IF(is_capped AND allowance <= 0, 0, floor(needed * ({weight_col} / all_weight)))"
    )
    shares = lookup(candidates, per_product, ["product_id"]).withColumn(
        "units", whole_units
    )
    share_totals = shares.groupBy("product_id").agg(F.sum("units").alias("dealt"))
    requested_expr = f"""
        CASE
            WHEN NOT is_capped THEN units + IF(vendor_id = best, needed - dealt, 0)
            WHEN all_usable <= needed THEN {usable_expr} + IF(vendor_id = best, needed - all_usable, 0)
            ELSE least(units + IF(vendor_id = best, needed - dealt, 0), greatest(allowance, 0))
        END
    """
    return lookup(shares, share_totals, ["product_id"]).selectExpr(
        *candidates.columns, f"{requested_expr} AS asked"
    )


def _apply_capacity_limits(requests: DataFrame) -> DataFrame:
    """Grant requests up to each vendor's available capacity, most urgent product first."""
    queued = with_window_columns(
        materialize(requests),
        ["vendor_id"],
        ["urgency", "product_id"],
        totals={"queue": "asked"},
    )
    granted = expr("greatest(least(asked, room - (queue - asked)), 0)")
    return queued.withColumn("granted", granted).drop("asked", "queue")


def _filter_open_options(allocations: DataFrame) -> DataFrame:
    """Return the candidates whose product has unmet demand and whose vendor has remaining capacity."""
    demand = (
        allocations.groupBy("product_id")
        .agg(expr("max(needed) - sum(granted) AS needed"))
        .filter("needed > 0")
    )
    capacity = (
        allocations.groupBy("vendor_id")
        .agg(expr("max(room) - sum(granted) AS room"))
        .filter("room > 0")
    )
    candidates = allocations.withColumn("allowance", expr("allowance - granted")).drop(
        "needed", "room", "granted"
    )
    return lookup(lookup(candidates, demand, ["product_id"]), capacity, ["vendor_id"])


def allocate_reorders(
    plan: DataFrame,
    orders: DataFrame,
    vendors: DataFrame,
    capacity: DataFrame | None = None,
    capacity_months: float = 2.0,
    max_share: float = 0.6,
    late_penalty: float = 0.5,
    price_sensitivity: float = 6.0,
    outlier_factor: float = 5.0,
) -> DataFrame:
    """Allocate the quantities in a reorder `plan` to vendors that have delivered each product before.

    A vendor's cost is its median price * (1 + `late_penalty` * its share of late deliveries). A price at least
    `outlier_factor` times above or below the product's median is treated as a data error and replaced by
    that median. Requests are proportional to cost ** -`price_sensitivity`, so 0 splits them evenly.

    No vendor gets more than `max_share` of a product, rounded up to a whole unit, while another with available
    capacity is below that share. Available capacity is the vendor's `capacity_units` in `capacity`, defaulting
    to `capacity_months` times its peak monthly volume minus the units in transit. Requests that exceed it are
    reallocated to other vendors. Unallocated units get a row with a null vendor, so each product's rows sum to
    its order quantity.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"max_share must be above 0 and at most 1, got {max_share}")
    demand = materialize(
        plan.filter("order_quantity > 0").select(
            "product_id", "risk_level", "order_quantity"
        )
    )
    purchases = orders.filter(is_delivered() & has_positive_amounts())
    prices = _get_median_prices(
        lookup(purchases, demand.select("product_id"), ["product_id"]), outlier_factor
    )
    available_capacity = filter_by_existing_keys(
        _get_vendor_capacity(purchases, orders, capacity, capacity_months),
        vendors,
        "vendor_id",
    )
    cost = col("unit_cost") * (1 + col("late_share") * late_penalty)
    candidates = materialize(
        lookup(
            lookup(prices, demand, ["product_id"]), available_capacity, ["vendor_id"]
        ).withColumns(
            {
                "appeal": cost ** -float(price_sensitivity),
                "urgency": array_position(lit(list(TIERS)), col("risk_level")),
                "needed": col("order_quantity"),
                "allowance": ceil(col("order_quantity") * Decimal(str(max_share))).cast(
                    "long"
                ),
                "vendor_room": col("room"),
            }
        )
    ).filter("room > 0")

    # In each pass, a product is fully allocated or one of its vendors reaches its capacity or the maximum share.
    passes, state = [], IterationState()
    while not passes or not candidates.isEmpty():
        passes.append(
            materialize(
                _apply_capacity_limits(
                    _build_allocation_requests(
                        candidates,
                        "appeal" if len(passes) < _COST_WEIGHTED_PASSES else "room",
                    )
                )
            )
        )
        log.info("Reorder allocation: pass %d done", len(passes))
        candidates = state.replace(_filter_open_options(passes[-1]))

    allocated = (
        union_by_name(passes)
        .filter("granted > 0")
        .groupBy(
            *_PRODUCT_VENDOR_KEYS,
            "risk_level",
            "order_quantity",
            "unit_cost",
            "late_share",
            "vendor_room",
        )
        .agg(F.sum("granted").alias("units"))
    )
    unallocated = (
        demand.join(
            allocated.groupBy("product_id").agg(F.sum("units").alias("units")),
            "product_id",
            "left",
        )
        .withColumn("units", col("order_quantity") - coalesce_zero("units"))
        .filter("units > 0")
    )
    return union_by_name([allocated, unallocated]).select(
        *_PRODUCT_VENDOR_KEYS,
        "risk_level",
        "units",
        expr("units / order_quantity AS product_share"),
        "unit_cost",
        order_value("units").alias("order_value"),
        "late_share",
        "vendor_room",
    )
