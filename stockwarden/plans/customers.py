"""Customer service level queries: fill rates and backorders."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.operators import actions, backorders, estimates, fulfillment
from stockwarden.sources.tables import load_table, load_tables


def _load_fill_rates(spark: SparkSession, source: str) -> DataFrame:
    return fulfillment.fulfillment_rate(
        *load_tables(spark, source, "customer_orders", "products")
    )


def fulfillment_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the fill rate and backorders per product, lowest fill rate first."""
    return fulfillment.worst_fill_first(_load_fill_rates(spark, source))


def low_fill_products(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return products below the fill rate target."""
    return fulfillment.low_fill_products(_load_fill_rates(spark, source), thresholds)


def fill_target_status(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each product's fill rate metrics and whether it meets the target."""
    return fulfillment.fill_target_status(_load_fill_rates(spark, source), thresholds)


def fill_improvements(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recommended actions for products below the fill rate target."""
    return actions.fill_findings(_load_fill_rates(spark, source), thresholds)


def fill_rate_root_cause(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify the root cause of each low fill rate: vendor delays, insufficient safety stock, both or neither."""
    tables = load_tables(
        spark, source, "customer_orders", "products", "inventory", "purchase_orders"
    )
    return fulfillment.classify_root_causes(*tables, thresholds)


def customer_service_levels(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute complete orders and fill rate per customer to show who is affected by shortages."""
    return fulfillment.customer_service_levels(
        load_table(spark, source, "customer_orders"), thresholds
    )


def backorders_during_delays(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute product demand and backorders during the overdue period of each significantly late delivery."""
    tables = load_tables(spark, source, "purchase_orders", "customer_orders")
    return backorders.backorders_during_delays(*tables, thresholds)


def backorder_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Assign promised dates to backorders by allocating in-transit supply in FIFO order."""
    return backorders.backorder_allocation(
        *load_tables(spark, source, "customer_orders", "purchase_orders")
    )


def approx_customers_affected(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of customers with orders and with backorders, per category and month."""
    return estimates.customers_affected(
        *load_tables(spark, source, "customer_orders", "products")
    )


def frequent_backordered_products(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find products that account for a significant share of each warehouse's backorders."""
    return estimates.frequent_backordered_products(
        load_table(spark, source, "customer_orders"), min_share
    )
