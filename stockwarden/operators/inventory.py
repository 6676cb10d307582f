"""Stockout risk: which products are about to run out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.supply import (
    OK,
    TIERS,
    URGENT_TIERS,
    days_of_supply,
    risk_level,
)
from stockwarden.operators.ordering import with_row_number


def with_days_of_supply(inventory: DataFrame) -> DataFrame:
    """Set `days_of_supply` from stock and weekly demand."""
    return inventory.withColumn("days_of_supply", days_of_supply())


def inventory_risk(
    products: DataFrame,
    inventory: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Join products to their inventory records and add `risk_level`."""
    return products.join(inventory, "product_id").withColumn(
        "risk_level", risk_level(thresholds.stockout_days, thresholds.low_stock_days)
    )


def fewest_days_first(risk: DataFrame) -> DataFrame:
    """Sort products by ascending days of supply, nulls first, and add row numbers."""
    return with_row_number(risk, ["days_of_supply", "product_id"])


def flagged_inventory(risk: DataFrame) -> DataFrame:
    """Return products in any risk tier other than OK."""
    return risk.filter(col("risk_level") != OK)


def inventory_by_risk(
    risk: DataFrame, levels: Sequence[str] = URGENT_TIERS
) -> DataFrame:
    """Return products in the given risk tiers, with the units needed to reach the reorder point."""
    unknown_levels = sorted(set(levels) - set(TIERS))
    if unknown_levels:
        raise ValueError(
            f"Unknown risk level(s) {unknown_levels}; choose from {list(TIERS)}"
        )
    shortfall = col("reorder_point") - col("current_stock")
    return risk.filter(col("risk_level").isin(*levels)).select(
        "product_id",
        "product_name",
        "category",
        "risk_level",
        "current_stock",
        "safety_stock",
        "weekly_demand_avg",
        "days_of_supply",
        when(shortfall < 0, 0).otherwise(shortfall).alias("units_short"),
    )


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Count products per non-empty risk tier, largest first, with integer percentages (rounded half to even)."""
    tier_counts = [
        struct(
            lit(tier).alias("risk_level"),
            count_if(col("risk_level") == tier).alias("product_count"),
        )
        for tier in TIERS
    ]
    return (
        risk.agg(array(*tier_counts).alias("tiers"), count("*").alias("total_products"))
        .select(inline("tiers"), "total_products")
        .filter("product_count > 0")
        .selectExpr(
            "risk_level",
            "product_count",
            "int(bround(100 * product_count / total_products)) AS share_pct",
            "total_products",
        )
        .orderBy(desc("product_count"), "risk_level")
    )


def recheck_days_of_supply(
    risk: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return products whose stored and recomputed days of supply differ, with the risk level for each value."""
    return (
        risk.withColumn("fresh_days", days_of_supply())
        .filter(
            "isnull(days_of_supply) != isnull(fresh_days) OR abs(days_of_supply - fresh_days) > 0.05D"
        )
        .select(
            "product_id",
            col("days_of_supply").alias("stored_days"),
            "fresh_days",
            col("risk_level").alias("stored_level"),
            risk_level(
                thresholds.stockout_days, thresholds.low_stock_days, "fresh_days"
            ).alias("fresh_level"),
        )
        .withColumn("level_changed", expr("stored_level != fresh_level"))
    )
