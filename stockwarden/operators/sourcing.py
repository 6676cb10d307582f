"""Sourcing analysis: vendor concentration and backups for underperforming vendors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    struct,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.supply import is_delivered
from stockwarden.operators.joins import filter_by_existing_keys, lookup
from stockwarden.session import materialize


def count_vendor_product_deliveries(orders: DataFrame) -> DataFrame:
    """Count delivered orders per vendor and product as `deliveries`."""
    delivered = orders.filter(is_delivered()).dropna(subset=["vendor_id", "product_id"])
    return delivered.groupBy("vendor_id", "product_id").agg(
        count("*").alias("deliveries")
    )


def _get_rated_suppliers(
    orders: DataFrame, products: DataFrame, scorecard: DataFrame
) -> DataFrame:
    on_time_rates = scorecard.select("vendor_id", "on_time_rate_pct")
    return lookup(
        filter_by_existing_keys(
            count_vendor_product_deliveries(orders), products, "product_id"
        ),
        on_time_rates,
        ["vendor_id"],
    )


def sourcing_concentration(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's vendor `concentration`: the sum of squared shares of delivered units (HHI)."""
    product_stats = (
        orders.filter(is_delivered())
        .filter("vendor_id IS NOT NULL AND quantity_ordered > 0")
        .groupBy("product_id", "vendor_id")
        .agg(F.sum("quantity_ordered").alias("units"))
        .groupBy("product_id")
        .agg(
            expr("sum(units) AS total_units"),
            expr("count(*) AS vendor_count"),
            expr("min_by(vendor_id, struct(-units, vendor_id)) AS top_vendor_id"),
            expr("max(units) / sum(units) AS top_share"),
            expr("sum(pow(units, 2)) / pow(sum(units), 2) AS concentration"),
            expr("count(*) = 1 AS single_source"),
        )
    )
    return filter_by_existing_keys(product_stats, products, "product_id")


def backup_vendors(
    orders: DataFrame,
    products: DataFrame,
    scorecard: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """For each product of an underperforming vendor, find the on-target supplier with the best on-time rate."""
    suppliers = _get_rated_suppliers(orders, products, scorecard)
    meets_target = col("on_time_rate_pct") >= thresholds.on_time_target
    sort_key = expr("struct(-on_time_rate_pct, -deliveries, vendor_id)")
    backups = (
        suppliers.filter(meets_target)
        .groupBy("product_id")
        .agg(
            count("*").alias("candidates"),
            min_by(struct("vendor_id", "on_time_rate_pct"), sort_key).alias("best"),
        )
    )
    return lookup(
        suppliers.filter(~meets_target), backups, ["product_id"], "left"
    ).selectExpr(
        "product_id",
        "vendor_id",
        "on_time_rate_pct",
        "coalesce(candidates, 0) AS candidate_count",
        "best.vendor_id AS backup_vendor_id",
        "best.on_time_rate_pct AS backup_rate_pct",
    )


def backup_vendor_shortlist(
    orders: DataFrame,
    products: DataFrame,
    scorecard: DataFrame,
    max_vendors: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Select up to `max_vendors` on-target vendors to cover the products sourced from underperforming ones.

    Uses greedy set cover: each iteration selects the vendor that supplies the most uncovered products.
    The gains are computed in Spark, and only the top row per iteration is collected to the driver.
    """
    suppliers = materialize(_get_rated_suppliers(orders, products, scorecard))
    meets_target = col("on_time_rate_pct") >= thresholds.on_time_target
    exposed_products = suppliers.filter(~meets_target).select("product_id").distinct()
    candidates = materialize(
        lookup(suppliers.filter(meets_target), exposed_products, ["product_id"]).select(
            "vendor_id", "product_id"
        )
    )

    selected_ids, remaining = [], candidates
    while len(selected_ids) < max_vendors:
        best_vendor = (
            remaining.groupBy("vendor_id")
            .count()
            .orderBy(desc("count"), "vendor_id")
            .first()
        )
        if best_vendor is None:
            break
        selected_ids.append(best_vendor["vendor_id"])
        remaining = candidates.join(
            candidates.filter(col("vendor_id").isin(selected_ids)),
            "product_id",
            "left_anti",
        )

    pick_no = array_position(lit(selected_ids), col("vendor_id")).cast("int")
    return (
        candidates.filter(col("vendor_id").isin(selected_ids))
        .groupBy("product_id")
        .agg(
            F.min(pick_no).alias("pick_no"),
            min_by("vendor_id", pick_no).alias("vendor_id"),
        )
        .groupBy("pick_no", "vendor_id")
        .agg(count("*").alias("new_products"))
        .withColumn(
            "covered_products", F.sum("new_products").over(Window.orderBy("pick_no"))
        )
        .withColumn("exposed_products", exposed_products.agg(count("*")).scalar())
    )
