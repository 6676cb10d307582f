"""Queries on vendor delivery performance."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.operators import actions, estimates, matching, vendors
from stockwarden.sources.tables import load_tables

SCORECARD_VIEW = "vendor_performance"

_PERFORMANCE_BY_COUNTRY_SQL = f"""
    SELECT
        country,
        count(*) AS vendor_count,
        count_if(on_time_rate_pct < :target) AS flagged_vendors,
        sum(delivered_orders) AS delivered_orders,
        sum(late_deliveries) AS late_deliveries,
        round(try_divide(100D * sum(delivered_orders - late_deliveries), sum(delivered_orders)), 1) AS on_time_rate_pct,
        min_by(vendor_id, struct(on_time_rate_pct, vendor_id)) FILTER (WHERE delivered_orders > 0) AS worst_vendor_id
    FROM {SCORECARD_VIEW}
    GROUP BY country
"""


def _load_orders_and_vendors(spark: SparkSession, source: str) -> list[DataFrame]:
    return load_tables(spark, source, "purchase_orders", "vendor_profiles")


def _load_scorecard(
    spark: SparkSession, source: str, thresholds: Thresholds
) -> DataFrame:
    return vendors.vendor_performance(
        *_load_orders_and_vendors(spark, source), thresholds
    )


def publish_scorecard_view(
    orders: DataFrame, profiles: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Register the scorecard as the temporary view `vendor_performance`."""
    vendors.vendor_performance(orders, profiles, thresholds).createOrReplaceTempView(
        SCORECARD_VIEW
    )


def vendor_performance(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the vendor scorecard (deliveries, late deliveries, on-time rate and mean delay), worst first."""
    return vendors.worst_vendors_first(_load_scorecard(spark, source, thresholds))


def vendor_view_by_country(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Register the scorecard view and query it for delivery performance by country."""
    publish_scorecard_view(*_load_orders_and_vendors(spark, source), thresholds)
    return spark.sql(
        _PERFORMANCE_BY_COUNTRY_SQL, args={"target": thresholds.on_time_target}
    )


def underperforming_vendors(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return vendors below the on-time target, with the gap in percentage points."""
    return vendors.underperforming_vendors(
        _load_scorecard(spark, source, thresholds), thresholds
    )


def vendor_target_status(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each vendor's scorecard and whether it meets the on-time target."""
    return vendors.vendor_target_status(
        _load_scorecard(spark, source, thresholds), thresholds
    )


def vendor_evaluations(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recommended actions for vendors below the on-time target."""
    return actions.vendor_findings(
        _load_scorecard(spark, source, thresholds), thresholds
    )


def vendor_flag_confidence(
    spark: SparkSession,
    source: str,
    confidence: float = 0.95,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify vendors as significantly below or above the on-time target, or inconclusive (too few deliveries)."""
    return vendors.flag_confidence(
        _load_scorecard(spark, source, thresholds), confidence, thresholds
    )


def merged_vendor_scorecard(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a combined scorecard for each firm that has duplicate vendor records."""
    orders, profiles = _load_orders_and_vendors(spark, source)
    return vendors.firm_scorecard(
        matching.cluster_duplicate_vendors(profiles), orders, thresholds
    )


def vendor_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each vendor's monthly on-time rate to help detect declining performance."""
    return vendors.monthly_trend(*_load_orders_and_vendors(spark, source))


def vendor_late_streaks(
    spark: SparkSession, source: str, min_length: int = 2
) -> DataFrame:
    """Find streaks of consecutive late deliveries per vendor and flag those that are ongoing."""
    return vendors.late_streaks(*_load_orders_and_vendors(spark, source), min_length)


def vendor_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Compare each vendor's quoted and actual lead times."""
    return vendors.lead_times(*_load_orders_and_vendors(spark, source))


def delivery_audit_sample(
    spark: SparkSession, source: str, per_vendor: int = 5, seed: int = 1
) -> DataFrame:
    """Draw a reproducible, weighted random sample of each vendor's deliveries to audit against paperwork."""
    return vendors.audit_sample(
        *_load_orders_and_vendors(spark, source), per_vendor, seed
    )


def approx_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate delay and order value quantiles for late deliveries, per vendor country."""
    return estimates.delay_quantiles(*_load_orders_and_vendors(spark, source))
