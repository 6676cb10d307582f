"""Purchase order queries: late deliveries, open orders and spend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_REPORT_DATE, DEFAULT_THRESHOLDS, Thresholds
from stockwarden.operators import backorders, dashboard, purchasing, spend
from stockwarden.operators.vendors import vendor_performance
from stockwarden.plans.stock import load_risk
from stockwarden.sources.tables import load_table, load_tables


def _load_orders_products_vendors(spark: SparkSession, source: str) -> list[DataFrame]:
    return load_tables(spark, source, "purchase_orders", "products", "vendor_profiles")


def _late(spark: SparkSession, source: str, thresholds: Thresholds) -> DataFrame:
    return purchasing.late_orders(
        *_load_orders_products_vendors(spark, source), thresholds
    )


def delivery_delay(
    spark: SparkSession, source: str, keep_early: bool = False
) -> DataFrame:
    """Recompute purchase order delays from their dates. With `keep_early`, early deliveries get a negative delay."""
    return purchasing.with_days_late(
        load_table(spark, source, "purchase_orders"), floor_at_zero=not keep_early
    )


def late_orders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return orders that arrived significantly late or are still in transit, longest delay first."""
    return purchasing.longest_delay_first(_late(spark, source, thresholds))


def top_late_orders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the most delayed orders with their report labels."""
    return purchasing.top_late_orders(
        _late(spark, source, thresholds), thresholds.top_late
    )


def top_value_orders(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the highest-value late or in-transit orders."""
    return purchasing.top_value_orders(
        _late(spark, source, thresholds), thresholds.top_late
    )


def severity_bands(
    spark: SparkSession,
    source: str,
    vendor_cuts: tuple[float, float] = dashboard.VENDOR_BAND_CUTOFFS,
    order_cuts: tuple[float, float] = dashboard.ORDER_BAND_CUTOFFS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign a red, orange or yellow severity band to flagged vendors and late orders."""
    orders, products, vendors = _load_orders_products_vendors(spark, source)
    scorecard = vendor_performance(orders, vendors, thresholds)
    delayed_orders = purchasing.late_orders(orders, products, vendors, thresholds)
    return dashboard.severity_bands(
        scorecard, delayed_orders, thresholds, vendor_cuts, order_cuts
    )


def open_order_aging(
    spark: SparkSession, source: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Group each vendor's in-transit orders by time overdue, for expediting."""
    return purchasing.open_order_aging(
        *load_tables(spark, source, "purchase_orders", "vendor_profiles"), report_date
    )


def vendor_risk_exposure(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize each vendor's open orders for urgently needed products, weighted by its historical lateness."""
    risk, orders, vendors = load_risk(
        spark, source, thresholds, "purchase_orders", "vendor_profiles"
    )
    return purchasing.vendor_risk_exposure(orders, vendors, risk)


def expedite_priorities(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the in-transit orders to expedite first: those that replenish urgent products or fill backorders."""
    risk, order_lines, purchase_orders = load_risk(
        spark, source, thresholds, "customer_orders", "purchase_orders"
    )
    return backorders.expedite_priorities(
        order_lines, purchase_orders, risk, report_date
    )


def purchase_price_variance(
    spark: SparkSession, source: str, suspect_factor: int = 5
) -> DataFrame:
    """Compute each vendor's price variance against median product prices, for negotiations."""
    return spend.price_variance(
        *load_tables(spark, source, "purchase_orders", "vendor_profiles"),
        suspect_factor
    )


def spend_cube(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate delivered spend and its late portion by country, category and quarter, with all subtotals."""
    return spend.spend_cube(*_load_orders_products_vendors(spark, source), thresholds)


def late_delivery_patterns(
    spark: SparkSession, source: str, min_orders: int = 30, min_lift: float = 1.5
) -> DataFrame:
    """Find combinations of country, category, month and rush ordering with unusually high late delivery rates."""
    return spend.late_delivery_patterns(
        *_load_orders_products_vendors(spark, source), min_orders, min_lift
    )
