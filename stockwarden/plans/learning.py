"""Model training and scoring jobs. Each `cutoff` separates the training data from the rows to predict."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_REPORT_DATE, DEFAULT_THRESHOLDS, Thresholds
from stockwarden.models import (
    anomalies,
    attribution,
    backorders,
    delivery,
    demand,
    segments,
    stocking,
)
from stockwarden.models.accuracy import accuracy_by_band
from stockwarden.models.odds import DEFAULT_FEATURE_LIMIT, OddsModel
from stockwarden.session import materialize, new_scratch_path
from stockwarden.sources.tables import load_table, load_tables

DELIVERY_CUTOFF = date(2026, 1, 1)
BACKORDER_CUTOFF = date(2026, 2, 1)
DEMAND_CUTOFF = date(2026, 3, 16)


def _load_orders_and_vendors(spark: SparkSession, source: str) -> list[DataFrame]:
    return load_tables(spark, source, "purchase_orders", "vendor_profiles")


def _load_backorder_examples(spark: SparkSession, source: str) -> DataFrame:
    return backorders.build_backorder_cases(
        *load_tables(spark, source, "customer_orders", "products", "purchase_orders")
    )


def late_delivery_model(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    cutoff: date = DELIVERY_CUTOFF,
    feature_limit: float = DEFAULT_FEATURE_LIMIT,
) -> DataFrame:
    """Train the late delivery model, save it to `out`, and score purchase orders from `cutoff` onward."""
    orders, vendors = _load_orders_and_vendors(spark, source)
    model = delivery.train_lateness_model(orders, vendors, cutoff, feature_limit)
    model.save(spark, out or new_scratch_path(spark, "late_delivery_model"))
    return delivery.score_lateness(model, orders, vendors, cutoff)


def score_late_deliveries(
    spark: SparkSession, source: str, model: str, since: date = DELIVERY_CUTOFF
) -> DataFrame:
    """Score purchase orders from `since` onward with the late delivery model saved at the path `model`."""
    return delivery.score_lateness(
        OddsModel.load(spark, model), *_load_orders_and_vendors(spark, source), since
    )


def late_delivery_accuracy(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    since: date = DELIVERY_CUTOFF,
) -> DataFrame:
    """Evaluate late delivery predictions for orders from `since` onward, to help decide when to retrain.

    If no saved `model` is given, one is first trained on the earlier orders.
    """
    if model:
        scored = score_late_deliveries(spark, source, model, since)
    else:
        scored = late_delivery_model(spark, source, cutoff=since)
    return accuracy_by_band(scored, "was_late", "late_probability")


def backorder_risk_model(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    cutoff: date = BACKORDER_CUTOFF,
    feature_limit: float = DEFAULT_FEATURE_LIMIT,
) -> DataFrame:
    """Train the backorder model, save it to `out`, and score customer orders from `cutoff` onward."""
    examples = materialize(_load_backorder_examples(spark, source))
    model = backorders.train_backorder_model(examples, cutoff, feature_limit)
    model.save(spark, out or new_scratch_path(spark, "backorder_risk_model"))
    return backorders.score_backorders(model, examples, cutoff)


def score_backorder_risk(
    spark: SparkSession, source: str, model: str, since: date = BACKORDER_CUTOFF
) -> DataFrame:
    """Score customer orders from `since` onward with the backorder model saved at the path `model`."""
    return backorders.score_backorders(
        OddsModel.load(spark, model), _load_backorder_examples(spark, source), since
    )


def backorder_risk_accuracy(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    since: date = BACKORDER_CUTOFF,
) -> DataFrame:
    """Evaluate backorder predictions for customer orders from `since` onward, to help decide when to retrain.

    If no saved `model` is given, one is first trained on the earlier orders.
    """
    if model:
        scored = score_backorder_risk(spark, source, model, since)
    else:
        scored = backorder_risk_model(spark, source, cutoff=since)
    return accuracy_by_band(scored, "backordered", "backorder_probability")


def arrival_forecast(
    spark: SparkSession, source: str, cutoff: date = DELIVERY_CUTOFF
) -> DataFrame:
    """Forecast the likely and 90th percentile arrival dates for each purchase order from `cutoff` onward."""
    return delivery.arrival_forecast(*_load_orders_and_vendors(spark, source), cutoff)


def demand_forecast(
    spark: SparkSession, source: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Forecast each product's demand for the four weeks starting at `cutoff`."""
    return demand.demand_forecast(
        *load_tables(spark, source, "customer_orders", "products"), cutoff
    )


def vendor_segments(spark: SparkSession, source: str, count: int = 4) -> DataFrame:
    """Cluster vendors by lateness and volume into segments that can be managed together."""
    return segments.vendor_segments(*_load_orders_and_vendors(spark, source), count)


def unusual_purchase_orders(
    spark: SparkSession, source: str, flag_one_in: int = 100
) -> DataFrame:
    """Compute anomaly scores for purchase orders and flag the most likely data entry errors."""
    return anomalies.unusual_purchase_orders(
        load_table(spark, source, "purchase_orders"), flag_one_in
    )


def delay_attribution(
    spark: SparkSession, source: str, penalty: float = 10.0
) -> DataFrame:
    """Estimate the days of delay attributable to each vendor and product, for fairer vendor reviews."""
    return attribution.delay_attribution(
        load_table(spark, source, "purchase_orders"), penalty
    )


def tune_stocking_policy(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    horizon_weeks: int = 13,
    drift: float = 0.2,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find each product's minimum safety stock and reorder point that meet the fill rate target over the horizon."""
    tables = load_tables(
        spark, source, "products", "inventory", "purchase_orders", "customer_orders"
    )
    return stocking.tune_stocking_policy(
        *tables,
        report_date,
        horizon_weeks=horizon_weeks,
        drift=drift,
        thresholds=thresholds
    )
