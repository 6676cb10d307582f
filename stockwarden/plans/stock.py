"""Inventory queries: stockout risk, reorder rules and replenishment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_REPORT_DATE, DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.supply import (
    CRITICAL,
    LOW_STOCK,
    REORDER_NOW,
    STOCKOUT_RISK,
    URGENT_TIERS,
)
from stockwarden.operators import (
    actions,
    allocation,
    dashboard,
    inventory,
    kpis,
    replenishment,
    spend,
)
from stockwarden.sources.tables import has_table, load_table, load_tables


def load_risk(
    spark: SparkSession, source: str, thresholds: Thresholds, *also: str
) -> list[DataFrame]:
    """Return the unsorted inventory risk DataFrame, followed by the tables named in `also`."""
    products, stock, *extra_tables = load_tables(
        spark, source, "products", "inventory", *also
    )
    return [inventory.inventory_risk(products, stock, thresholds), *extra_tables]


def inventory_risk(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each stocked product with its stockout risk tier, sorted by ascending days of supply."""
    return inventory.fewest_days_first(*load_risk(spark, source, thresholds))


def flagged_inventory(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return products in any risk tier other than OK."""
    return inventory.flagged_inventory(*load_risk(spark, source, thresholds))


def inventory_by_risk(
    spark: SparkSession,
    source: str,
    levels: Sequence[str] = URGENT_TIERS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build a buyer's worklist of products in the given tiers, each with its shortfall against the reorder point."""
    return inventory.inventory_by_risk(*load_risk(spark, source, thresholds), levels)


def risk_distribution(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the count and share of products in each risk tier."""
    return inventory.risk_distribution(*load_risk(spark, source, thresholds))


def inventory_health(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the data for the days-of-supply bar chart."""
    return dashboard.inventory_health(*load_risk(spark, source, thresholds), thresholds)


def days_of_supply(spark: SparkSession, source: str) -> DataFrame:
    """Return the inventory table with days of supply recomputed from stock and demand."""
    return inventory.with_days_of_supply(load_table(spark, source, "inventory"))


def recheck_days_of_supply(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return products whose stored days of supply is stale or missing, and whether their tier would change."""
    return inventory.recheck_days_of_supply(
        *load_risk(spark, source, thresholds), thresholds
    )


def recheck_weekly_demand(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    weeks: int = 13,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find products whose risk tier changes when demand from recent orders replaces planned weekly demand."""
    risk, order_lines = load_risk(spark, source, thresholds, "customer_orders")
    return replenishment.recheck_weekly_demand(
        risk, order_lines, report_date, weeks, thresholds
    )


def emergency_reorders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recommended actions for products at or below their safety stock."""
    return actions.stock_findings(*load_risk(spark, source, thresholds), [CRITICAL])


def stockout_reorders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recommended actions for products at risk of an imminent stockout."""
    return actions.stock_findings(
        *load_risk(spark, source, thresholds), [STOCKOUT_RISK]
    )


def planned_reorders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recommended actions for products with low stock."""
    return actions.stock_findings(*load_risk(spark, source, thresholds), [LOW_STOCK])


def routine_reorders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recommended actions for products that have reached their reorder point but no higher risk tier."""
    return actions.stock_findings(*load_risk(spark, source, thresholds), [REORDER_NOW])


def inbound_cover(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check whether each flagged product has an open order due before its projected stockout."""
    return replenishment.inbound_cover(
        *load_risk(spark, source, thresholds, "purchase_orders"), report_date
    )


def reorder_plan(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build a draft purchase order with vendor, quantity and value for each flagged product."""
    return replenishment.reorder_plan(
        *load_risk(spark, source, thresholds, "purchase_orders", "vendor_profiles")
    )


def allocate_reorders(
    spark: SparkSession,
    source: str,
    capacity_months: float = 2.0,
    max_share: float = 0.6,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Allocate reorders across vendors by price, lateness and concentration, subject to vendor capacity.

    Capacity comes from the `vendor_capacity` table where available, and otherwise from past deliveries.
    """
    risk, orders, vendors = load_risk(
        spark, source, thresholds, "purchase_orders", "vendor_profiles"
    )
    stated_capacity = (
        load_table(spark, source, "vendor_capacity")
        if has_table(spark, source, "vendor_capacity")
        else None
    )
    plan = replenishment.reorder_plan(risk, orders, vendors)
    return allocation.allocate_reorders(
        plan, orders, vendors, stated_capacity, capacity_months, max_share
    )


def projected_stock(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    weeks: int = 8,
) -> DataFrame:
    """Project each product's stock over the coming weeks from average demand and open orders."""
    tables = load_tables(spark, source, "inventory", "purchase_orders")
    return replenishment.projected_stock(*tables, report_date, weeks)


def safety_stock_review(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    service_factor: float = 1.28,
) -> DataFrame:
    """Compare each product's safety stock with the level required by its lead times and the past year's demand."""
    tables = load_tables(
        spark, source, "products", "customer_orders", "purchase_orders"
    )
    return replenishment.safety_stock_review(
        *tables, report_date, service_factor=service_factor
    )


def idle_stock(
    spark: SparkSession, source: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Identify dead or excess stock and its inventory value."""
    tables = load_tables(
        spark, source, "inventory", "customer_orders", "purchase_orders"
    )
    return replenishment.idle_stock(*tables, report_date)


def abc_classes(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each product's ABC classification by spend, along with its risk tier."""
    products, stock, orders = load_tables(
        spark, source, "products", "inventory", "purchase_orders"
    )
    return spend.abc_classes(
        products, orders, inventory.inventory_risk(products, stock, thresholds)
    )


def category_summary(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize stock and fill rate KPIs per category, with a grand total."""
    return kpis.category_summary(
        *load_tables(spark, source, "products", "inventory", "customer_orders"),
        thresholds
    )
