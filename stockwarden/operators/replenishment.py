"""Replenishment planning: inbound orders, reorder quantities and excess stock."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import in_date_range, utc_day, utc_midnight
from stockwarden.functions.numbers import coalesce_zero, scaled_ratio, sum_or_zero
from stockwarden.functions.supply import (
    TIERS,
    has_positive_amounts,
    is_delivered,
    is_in_transit,
    lead_days,
    order_value,
    cast_output_amount,
    risk_level,
)
from stockwarden.operators.inventory import flagged_inventory
from stockwarden.operators.ordering import latest_per_key


def inbound_orders(orders: DataFrame) -> DataFrame:
    """Return in-transit orders with a positive quantity."""
    return orders.filter(is_in_transit()).filter("quantity_ordered > 0")


def _filter_demand_lines(lines: DataFrame, start_date: date, weeks: int) -> DataFrame:
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, got {weeks}")
    demand_lines = lines.filter("quantity_requested > 0 AND product_id IS NOT NULL")
    return demand_lines.filter(
        in_date_range("ordered_at", start_date, start_date + timedelta(weeks=weeks))
    )


def weekly_demand(lines: DataFrame, start_date: date, weeks: int) -> DataFrame:
    """Aggregate `lines` and requested `units` by product and `week_no` (0 at `start_date`), omitting empty weeks."""
    week_no = floor(datediff(utc_day("ordered_at"), lit(start_date)) / 7).cast("int")
    return (
        _filter_demand_lines(lines, start_date, weeks)
        .groupBy("product_id", week_no.alias("week_no"))
        .agg(F.sum("quantity_requested").alias("units"), count("*").alias("lines"))
    )


def history_start(today: date, weeks: int) -> date:
    """Return the Monday that starts the last `weeks` full weeks before `today`."""
    return today - timedelta(days=today.weekday(), weeks=weeks)


def recent_demand(lines: DataFrame, today: date, weeks: int, *keys: str) -> DataFrame:
    """Sum requested `units` by `keys` over the last `weeks` full weeks before `today`."""
    recent_lines = _filter_demand_lines(lines, history_start(today, weeks), weeks)
    return recent_lines.groupBy(*keys).agg(F.sum("quantity_requested").alias("units"))


def recheck_weekly_demand(
    risk: DataFrame,
    lines: DataFrame,
    today: date,
    weeks: int = 13,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return products whose risk tier changes when computed from recent orders instead of planned demand.

    `understated` is true if observed demand gives the more urgent tier.
    """

    def tier_position(level_col: str) -> Column:
        return array_position(lit(list(TIERS)), col(level_col))

    return (
        risk.join(
            recent_demand(lines, today, weeks, "product_id"), "product_id", "left"
        )
        .withColumn("observed_days", scaled_ratio(7 * weeks, "current_stock", "units"))
        .withColumn(
            "observed_level",
            risk_level(
                thresholds.stockout_days, thresholds.low_stock_days, "observed_days"
            ),
        )
        .filter("observed_level != risk_level")
        .select(
            "product_id",
            "weekly_demand_avg",
            "days_of_supply",
            "risk_level",
            scaled_ratio(1, coalesce_zero("units"), lit(weeks)).alias(
                "observed_demand"
            ),
            "observed_days",
            "observed_level",
            (tier_position("observed_level") < tier_position("risk_level")).alias(
                "understated"
            ),
        )
    )


def inbound_cover(risk: DataFrame, orders: DataFrame, today: date) -> DataFrame:
    """Check whether each flagged product's next open order is due before its stock runs out."""
    due_date = col("expected_delivery")
    inbound = (
        orders.filter(is_in_transit())
        .groupBy("product_id")
        .agg(
            count("*").alias("open_orders"),
            count_if(due_date < today).alias("overdue_orders"),
            F.min(when(due_date >= today, due_date)).alias("next_arrival"),
        )
    )
    verdict_sql = """
        CASE
            WHEN open_orders = 0 THEN 'nothing ordered'
            WHEN gap_days IS NULL THEN 'unknown'
            WHEN gap_days <= 0 THEN 'in time'
            ELSE 'too late'
        END
    """
    return (
        flagged_inventory(risk)
        .join(inbound, "product_id", "left")
        .select(
            "product_id",
            "risk_level",
            "days_of_supply",
            coalesce_zero("open_orders").alias("open_orders"),
            coalesce_zero("overdue_orders").alias("overdue_orders"),
            "next_arrival",
            (datediff("next_arrival", lit(today)) - col("days_of_supply")).alias(
                "gap_days"
            ),
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def reorder_plan(risk: DataFrame, orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Draft an order for each flagged product, using the vendor and unit cost of its latest delivered order.

    The quantity is the reorder point plus lead time demand, minus stock on hand and on order.
    """
    purchases = (
        orders.filter(is_delivered())
        .filter("order_date IS NOT NULL")
        .join(vendors, "vendor_id")
        .select(
            "product_id",
            "order_date",
            "po_id",
            "vendor_id",
            "lead_time_days",
            "unit_cost",
        )
    )
    on_order = (
        inbound_orders(orders)
        .groupBy("product_id")
        .agg(F.sum("quantity_ordered").alias("on_order"))
    )
    lead_time_demand = expr("ceil(weekly_demand_avg * lead_time_days / 7)")
    shortfall = (
        coalesce_zero("reorder_point")
        + coalesce_zero(lead_time_demand)
        - coalesce_zero("current_stock")
        - coalesce_zero("on_order")
    )
    return (
        flagged_inventory(risk)
        .join(
            latest_per_key(purchases, ["product_id"], ["order_date", "po_id"]),
            "product_id",
            "left",
        )
        .join(on_order, "product_id", "left")
        .select(
            "product_id",
            "risk_level",
            "vendor_id",
            "lead_time_days",
            "unit_cost",
            coalesce_zero("on_order").alias("on_order"),
            greatest(shortfall, lit(0)).alias("order_quantity"),
        )
        .withColumn("order_value", cast_output_amount(order_value("order_quantity")))
    )


def projected_stock(
    inventory: DataFrame, orders: DataFrame, today: date, weeks: int = 8
) -> DataFrame:
    """Project each product's weekly closing stock. Unmet demand is treated as lost sales, not backordered."""
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, got {weeks}")
    due_date = col("expected_delivery")
    week_numbers = range(1, weeks + 1)
    arrivals = (
        inbound_orders(orders)
        .filter((due_date > today) & (due_date <= today + timedelta(weeks=weeks)))
        .withColumn("week_no", ceil(datediff(due_date, lit(today)) / 7))
        .groupBy("product_id")
        .agg(
            *(
                expr(f"sum(IF(week_no = {week}, quantity_ordered, 0)) AS due_{week}")
                for week in week_numbers
            )
        )
    )
    balances = (
        inventory.dropna(subset=["current_stock", "weekly_demand_avg"])
        .selectExpr(
            "product_id",
            "current_stock AS net_0",
            "greatest(ceil(weekly_demand_avg), 0) AS demand",
        )
        .join(arrivals, "product_id", "left")
    )
    # A week's net balance is its closing stock if positive, and its unmet demand if negative.
    for week in week_numbers:
        net_balance = expr(
            f"greatest(net_{week - 1}, 0) + coalesce(due_{week}, 0) - demand"
        )
        balances = balances.withColumn(f"net_{week}", net_balance)
    stack_args = ", ".join(f"{week}, due_{week}, net_{week}" for week in week_numbers)
    return balances.selectExpr(
        "product_id", f"stack({weeks}, {stack_args}) AS (week_no, due, net)"
    ).select(
        "product_id",
        "week_no",
        date_add(lit(today), expr("7 * week_no")).alias("week_end"),
        coalesce_zero("due").alias("arriving"),
        expr("greatest(net, 0) AS closing_stock"),
        expr("greatest(-net, 0) AS unmet_demand"),
    )


def safety_stock_review(
    products: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    today: date,
    weeks: int = 52,
    service_factor: float = 1.28,
) -> DataFrame:
    """Compare each product's safety stock with the level suggested by its demand and lead time variability.

    `service_factor` is the z-score of the target service level; 1.28 corresponds to 90%.
    """
    # Weeks without demand have no row, so the variance formula includes them as a second group of zeros.
    active_share = count("*") / weeks
    variance = active_share * (
        var_pop("units") + (1 - active_share) * avg("units") ** 2
    )
    demand_stats = (
        weekly_demand(lines, history_start(today, weeks), weeks)
        .groupBy("product_id")
        .agg(
            (F.sum("units") / weeks).alias("demand_mean"),
            sqrt(variance).alias("demand_sd"),
        )
    )
    lead_time_stats = (
        orders.filter(is_delivered() & (lead_days() >= 0))
        .groupBy("product_id")
        .agg(
            (avg(lead_days()) / 7).alias("lead_mean"),
            (stddev_pop(lead_days()) / 7).alias("lead_sd"),
        )
    )
    lead_time_demand_sd = expr(
        "sqrt(lead_mean * pow(demand_sd, 2) + pow(demand_mean * lead_sd, 2))"
    )
    return (
        products.join(demand_stats, "product_id", "left")
        .join(lead_time_stats, "product_id", "left")
        .fillna(0.0, ["demand_mean", "demand_sd"])
        .withColumn("suggested_stock", lead_time_demand_sd * service_factor)
        .selectExpr(
            "product_id",
            "demand_mean",
            "demand_sd",
            "lead_mean",
            "lead_sd",
            "suggested_stock",
            "safety_stock",
            "safety_stock < suggested_stock AS too_low",
        )
    )


def idle_stock(
    inventory: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    today: date,
    idle_days: int = 90,
    excess_days: float = 180,
) -> DataFrame:
    """Return idle or excess stock, valued at its weighted average purchase cost."""
    last_sales = (
        lines.filter("quantity_requested > 0")
        .filter(col("ordered_at") < utc_midnight(today + timedelta(days=1)))
        .groupBy("product_id")
        .agg(F.max("ordered_at").alias("last_ordered_at"))
    )
    average_costs = (
        orders.filter(is_delivered() & has_positive_amounts())
        .groupBy("product_id")
        .agg(
            (
                expr("double(sum(quantity_ordered * unit_cost))")
                / sum_or_zero("quantity_ordered")
            ).alias("mean_cost")
        )
    )
    last_ordered = utc_day("last_ordered_at")
    is_idle = last_ordered.isNull() | (last_ordered < today - timedelta(days=idle_days))
    finding = when(is_idle, "idle").when(col("days_of_supply") > excess_days, "excess")
    return (
        inventory.filter("current_stock > 0")
        .join(last_sales, "product_id", "left")
        .filter(finding.isNotNull())
        .join(average_costs, "product_id", "left")
        .select(
            "product_id",
            finding.alias("finding"),
            "current_stock",
            "days_of_supply",
            last_ordered.alias("last_ordered"),
            expr("current_stock * mean_cost AS stock_value"),
        )
    )
