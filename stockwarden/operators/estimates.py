"""Single-pass approximate aggregations. Each group uses fixed-size sketches, regardless of its row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from stockwarden.functions.dates import month_start, utc_day
from stockwarden.functions.supply import is_backorder, is_delivered


def customers_affected(
    lines: DataFrame, products: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct customers, in total and with a backorder, per category and month (null for all time).

    Theta sketches keep the 2 ** `sketch_bits` smallest hashes. They are exact up to that many customers,
    have a standard error of about 1% beyond it at 13 bits, and do not depend on row order.
    """
    monthly_sketches = (
        lines.dropna(subset=["customer_id", "ordered_at"])
        .select(
            "product_id",
            "customer_id",
            month_start(utc_day("ordered_at")).alias("month"),
            is_backorder().alias("backordered"),
        )
        .join(products, "product_id")
        .groupBy("category", "month")
        .agg(
            count("*").alias("lines"),
            theta_sketch_agg("customer_id", sketch_bits).alias("ordering"),
            theta_sketch_agg(
                expr("IF(backordered, customer_id, NULL)"), sketch_bits
            ).alias("affected"),
        )
    )
    return (
        monthly_sketches.selectExpr("*", "explode(array(month, NULL)) AS month_start")
        .groupBy("category", "month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            theta_sketch_estimate(theta_union_agg("ordering", sketch_bits)).alias(
                "customers"
            ),
            theta_sketch_estimate(theta_union_agg("affected", sketch_bits)).alias(
                "affected_customers"
            ),
        )
    )


def delay_quantiles(
    orders: DataFrame, vendors: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of days late and order value for late deliveries, per vendor country.

    The relative rank error is at most 1 / `accuracy`.
    """
    unpivot_expr = "stack(2, 'days_late', double(days_late), 'order_value', double(quantity_ordered * unit_cost))"
    return (
        orders.filter(is_delivered())
        .filter("days_late > 0")
        .join(vendors, "vendor_id")
        .selectExpr("country", f"{unpivot_expr} AS (measure_name, value)")
        .filter("value IS NOT NULL")
        .groupBy("country", "measure_name")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "country",
            "measure_name",
            "value_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def frequent_backordered_products(
    lines: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the products that account for at least `min_share` of a warehouse's backorders.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to overcount
    by at most a tenth of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    sketch = expr(f"approx_top_k(product_id, {top_k}, {20 * top_k})")
    return (
        lines.dropna(subset=["warehouse_id", "product_id"])
        .filter(is_backorder())
        .groupBy("warehouse_id")
        .agg(count("*").alias("warehouse_backorders"), sketch.alias("top"))
        .selectExpr(
            "warehouse_id",
            "inline(top) AS (product_id, estimated_backorders)",
            "warehouse_backorders",
        )
        .filter(expr("estimated_backorders / warehouse_backorders") >= min_share)
    )
