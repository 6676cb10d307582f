"""Sourcing queries: vendor concentration, backup vendors, vendor similarity and supply networks."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.operators import matching, network, sourcing
from stockwarden.operators.vendors import vendor_performance
from stockwarden.sources.tables import load_table, load_tables


def _load_orders_products_scorecard(
    spark: SparkSession, source: str, thresholds: Thresholds
) -> list[DataFrame]:
    orders, products, vendors = load_tables(
        spark, source, "purchase_orders", "products", "vendor_profiles"
    )
    return [orders, products, vendor_performance(orders, vendors, thresholds)]


def sourcing_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure each product's dependence on a single vendor."""
    return sourcing.sourcing_concentration(
        *load_tables(spark, source, "purchase_orders", "products")
    )


def backup_vendors(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the best backup vendor for each product supplied by an underperforming vendor."""
    return sourcing.backup_vendors(
        *_load_orders_products_scorecard(spark, source, thresholds), thresholds
    )


def backup_vendor_shortlist(
    spark: SparkSession,
    source: str,
    max_picks: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Select up to `max_picks` reliable vendors that together cover the most products sourced from underperformers."""
    tables = _load_orders_products_scorecard(spark, source, thresholds)
    return sourcing.backup_vendor_shortlist(*tables, max_picks, thresholds)


def duplicate_vendors(spark: SparkSession, source: str) -> DataFrame:
    """Find firms registered twice under near-duplicate names, which splits their scorecard."""
    return matching.duplicate_vendors(load_table(spark, source, "vendor_profiles"))


def similar_vendors(
    spark: SparkSession, source: str, min_similarity: float = 0.4
) -> DataFrame:
    """Find pairs of vendors with similar product ranges that could substitute for each other."""
    return matching.similar_vendors(
        *load_tables(spark, source, "purchase_orders", "vendor_profiles"),
        min_similarity
    )


def supply_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster vendors connected by shared products to show which have substitutes and which are isolated."""
    return network.supply_clusters(
        *load_tables(spark, source, "purchase_orders", "vendor_profiles", "products")
    )


def supply_risk_spread(spark: SparkSession, source: str, steps: int = 10) -> DataFrame:
    """Compute direct and indirect exposure to late supply for each vendor and product."""
    return network.supply_risk_spread(
        load_table(spark, source, "purchase_orders"), steps
    )
