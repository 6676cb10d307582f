"""Late and open purchase orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc_nulls_last, expr, lit, when

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.labels import format_money
from stockwarden.functions.numbers import coalesce_zero, sum_or_zero
from stockwarden.functions.supply import (
    IN_TRANSIT,
    MONEY_TOTAL,
    URGENT_TIERS,
    days_late,
    is_in_transit,
    is_late_or_in_transit,
    order_value,
    cast_output_amount,
)
from stockwarden.operators.joins import filter_by_existing_keys, lookup
from stockwarden.operators.ordering import with_row_number, get_top_n_rows
from stockwarden.operators.vendors import delivery_counts


def with_days_late(orders: DataFrame, floor_at_zero: bool = True) -> DataFrame:
    """Compute `days_late` from the delivery dates. Early orders get 0 unless `floor_at_zero` is False."""
    return orders.withColumn("days_late", days_late(floor_at_zero))


def late_orders(
    orders: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return significantly late or in-transit orders that have a matching product and vendor."""
    return (
        orders.filter(is_late_or_in_transit(thresholds.late_days))
        .join(vendors, "vendor_id")
        .join(products, "product_id")
        .select(
            "po_id",
            "product_name",
            "vendor_name",
            "order_date",
            "expected_delivery",
            "actual_delivery",
            "days_late",
            "quantity_ordered",
            "status",
            order_value().alias("order_value"),
        )
    )


def _desc_sort_keys(column: str) -> list[Column | str]:
    return [desc_nulls_last(column), "po_id"]


def longest_delay_first(late: DataFrame) -> DataFrame:
    """Sort orders by `days_late` descending, nulls last, and add a row number."""
    return with_row_number(late, _desc_sort_keys("days_late"))


def top_late_orders(
    late: DataFrame, limit: int = DEFAULT_THRESHOLDS.top_late
) -> DataFrame:
    """Return the most delayed orders, with delay and value labels formatted for the report."""
    delay_label = when(coalesce_zero("days_late") == 0, IN_TRANSIT).otherwise(
        col("days_late").cast("string")
    )
    return get_top_n_rows(late, _desc_sort_keys("days_late"), limit).select(
        "row_no",
        "po_id",
        "product_name",
        "vendor_name",
        "status",
        "days_late",
        cast_output_amount("order_value").alias("order_value"),
        delay_label.alias("delay_label"),
        format_money("order_value").alias("value_label"),
    )


def top_value_orders(
    late: DataFrame, limit: int = DEFAULT_THRESHOLDS.top_late
) -> DataFrame:
    """Return the highest-value late or open orders, ranked by exact value before the output cast."""
    top_orders = get_top_n_rows(late, _desc_sort_keys("order_value"), limit).withColumn(
        "order_value", cast_output_amount("order_value")
    )
    return top_orders.select(
        "row_no",
        "po_id",
        "product_name",
        "vendor_name",
        "status",
        "expected_delivery",
        "days_late",
        "order_value",
    )


def open_order_aging(orders: DataFrame, vendors: DataFrame, today: date) -> DataFrame:
    """Count each vendor's in-transit orders in aging buckets by days overdue."""
    order_ages = orders.filter(is_in_transit()).select(
        "vendor_id",
        datediff(lit(today), "expected_delivery").alias("age"),
        order_value().alias("value"),
    )
    aging_buckets = order_ages.groupBy("vendor_id").agg(
        expr("count_if(age <= 0) AS not_due"),
        expr("count_if(age BETWEEN 1 AND 3) AS overdue_1_3"),
        expr("count_if(age BETWEEN 4 AND 14) AS overdue_4_14"),
        expr("count_if(age >= 15) AS overdue_15_up"),
        expr("count_if(age IS NULL) AS no_date"),
        expr("max(IF(age > 0, age, NULL)) AS oldest_days"),
        cast_output_amount(
            sum_or_zero(expr("IF(age > 0, value, NULL)")), MONEY_TOTAL
        ).alias("overdue_value"),
    )
    return vendors.select("vendor_id", "vendor_name").join(aging_buckets, "vendor_id")


def vendor_risk_exposure(
    orders: DataFrame, vendors: DataFrame, risk: DataFrame
) -> DataFrame:
    """Compute each vendor's open order value for urgent products, weighted by its late delivery rate."""
    urgent_products = risk.filter(col("risk_level").isin(*URGENT_TIERS)).selectExpr(
        "product_id", "true AS urgent"
    )
    vendor_product_totals = (
        orders.filter(is_in_transit())
        .groupBy("vendor_id", "product_id")
        .agg(count("*").alias("orders"), F.sum(order_value()).alias("value"))
    )
    vendor_totals = (
        lookup(vendor_product_totals, urgent_products, ["product_id"], "left")
        .groupBy("vendor_id")
        .agg(
            F.sum("orders").alias("open_orders"),
            cast_output_amount(sum_or_zero("value"), MONEY_TOTAL).alias("open_value"),
            count("urgent").alias("urgent_products"),
            cast_output_amount(
                sum_or_zero(expr("IF(urgent, value, NULL)")), MONEY_TOTAL
            ).alias("urgent_value"),
        )
    )
    late_rates = delivery_counts(orders, "vendor_id").selectExpr(
        "vendor_id", "late_deliveries / delivered_orders AS late_share"
    )
    return (
        filter_by_existing_keys(vendor_totals, vendors, "vendor_id")
        .join(late_rates, "vendor_id", "left")
        .withColumn("value_at_risk", expr("urgent_value * late_share"))
    )
