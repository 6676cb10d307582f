"""Order fulfillment metrics: fill rates, customer service levels and root causes of low fill rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, rank, row_number, when

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.numbers import coalesce_zero, percent, scaled_ratio
from stockwarden.functions.supply import (
    is_backorder,
    meets_target,
    misses_target,
    on_time_rate,
)
from stockwarden.operators.ordering import in_skewed_partition, with_row_number
from stockwarden.operators.vendors import delivery_counts

_ORDER_KEYS = ("order_id", "customer_id")


def aggregate_fill_metrics(order_lines: DataFrame) -> DataFrame:
    """Aggregate line count, units, fill rate and backorders per product. Supports streaming input."""
    requested = F.sum("quantity_requested")
    fulfilled = F.sum("quantity_fulfilled")
    return order_lines.groupBy("product_id").agg(
        count("order_id").alias("total_orders"),
        requested.alias("total_requested"),
        fulfilled.alias("total_fulfilled"),
        percent(fulfilled, requested).alias("fill_rate_pct"),
        count_if(is_backorder()).alias("backorder_count"),
    )


def fulfillment_rate(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return fill metrics for each catalog product with an order line. Lines are aggregated before the join."""
    return products.select("product_id", "product_name", "category").join(
        aggregate_fill_metrics(order_lines), "product_id"
    )


def worst_fill_first(fill: DataFrame) -> DataFrame:
    """Sort products by ascending fill rate, nulls first, and add row numbers."""
    return with_row_number(fill, ["fill_rate_pct", "product_id"])


def low_fill_products(
    fill: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return products whose fill rate is below the target."""
    return fill.filter(col("fill_rate_pct") < thresholds.fill_target)


def fill_target_status(
    fill: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add a `meets_target` flag to each product. A null fill rate does not count as meeting the target."""
    return fill.withColumn(
        "meets_target", meets_target("fill_rate_pct", thresholds.fill_target)
    )


def classify_root_causes(
    order_lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Attribute each low fill rate to vendor delays, low safety stock, both or neither."""
    has_delays = misses_target("on_time_rate_pct", thresholds.on_time_target)
    has_low_safety_stock = misses_target("safety_days", thresholds.stockout_days)
    cause = (
        when(has_delays & has_low_safety_stock, "both")
        .when(has_delays, "vendor delays")
        .when(has_low_safety_stock, "safety stock")
    )
    return (
        low_fill_products(aggregate_fill_metrics(order_lines), thresholds)
        .join(products, "product_id")
        .join(inventory.filter("weekly_demand_avg > 0"), "product_id", "left")
        .join(delivery_counts(orders, "product_id"), "product_id", "left")
        .select(
            "product_id",
            "fill_rate_pct",
            "backorder_count",
            coalesce_zero("delivered_orders").alias("delivered_orders"),
            on_time_rate().alias("on_time_rate_pct"),
            scaled_ratio(7, "safety_stock", "weekly_demand_avg").alias("safety_days"),
        )
        .withColumn("cause", cause.otherwise("unexplained"))
    )


def _aggregate_orders_two_stage(order_lines: DataFrame) -> DataFrame:
    """Aggregate units and a `complete` flag per order, using two shuffles to spread large orders across tasks."""
    return (
        order_lines.distinct()
        .groupBy(*_ORDER_KEYS)
        .agg(
            expr("bool_and(quantity_fulfilled >= quantity_requested) AS complete"),
            F.sum("quantity_requested").alias("requested"),
            F.sum("quantity_fulfilled").alias("fulfilled"),
        )
    )


def _flag_complete_orders(order_lines: DataFrame) -> DataFrame:
    """Return units per deduplicated line, with `complete` set on one line per order. Shuffles once, by order."""
    is_filled = col("quantity_fulfilled") >= col("quantity_requested")
    # Underfilled lines sort first, so row 1 determines completeness. Duplicates share a rank; only the first is kept.
    order_window = Window.partitionBy(*_ORDER_KEYS).orderBy(
        is_filled, *order_lines.drop(*_ORDER_KEYS).columns
    )
    return (
        order_lines.repartition(*_ORDER_KEYS)
        .withColumns(
            {
                "_row_no": row_number().over(order_window),
                "_rank": rank().over(order_window),
            }
        )
        .filter("_row_no = _rank")
        .select(
            *_ORDER_KEYS,
            when(col("_row_no") == 1, is_filled).alias("complete"),
            col("quantity_requested").alias("requested"),
            col("quantity_fulfilled").alias("fulfilled"),
        )
    )


def customer_service_levels(
    order_lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the complete-order rate and fill rate per customer. Duplicate lines are counted once.

    An initial pass over `order_lines` detects skew. Orders in skewed partitions use a two-stage aggregation.
    """
    valid_lines = order_lines.dropna(
        subset=["customer_id", "order_id", "quantity_requested", "quantity_fulfilled"]
    )
    is_skewed = in_skewed_partition(valid_lines, _ORDER_KEYS)
    order_metrics = _flag_complete_orders(valid_lines.filter(~is_skewed)).unionByName(
        _aggregate_orders_two_stage(valid_lines.filter(is_skewed))
    )
    order_count = count("complete")
    complete_count = count_if("complete")
    requested = F.sum("requested")
    fulfilled = F.sum("fulfilled")
    return (
        order_metrics.groupBy("customer_id")
        .agg(
            order_count.alias("order_count"),
            complete_count.alias("complete_orders"),
            percent(complete_count, order_count).alias("complete_rate_pct"),
            requested.alias("units_requested"),
            fulfilled.alias("units_fulfilled"),
            percent(fulfilled, requested).alias("fill_rate_pct"),
        )
        .withColumn(
            "below_target", misses_target("fill_rate_pct", thresholds.fill_target)
        )
    )
