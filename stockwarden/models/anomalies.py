"""Detect purchase orders whose unit cost or quantity suggests a data entry error."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, percentile_approx

from stockwarden.functions.supply import has_positive_amounts
from stockwarden.operators.joins import lookup
from stockwarden.operators.ordering import with_row_number
from stockwarden.session import materialize, collect_aggregates

# Prior standard deviations on the natural log scale. They dominate the estimate for products with few orders.
_PRIOR_SPREADS = {"unit_cost": 0.25, "quantity_ordered": 0.4}
_PRIOR_ORDER_COUNT = 20
_QUARTILES = [0.25, 0.5, 0.75]
_IQR_PER_STDDEV = 1.349
_SKETCH_ACCURACY = 1000


def _median_and_spread(col_name: str) -> tuple[Column, Column]:
    """Build aggregate expressions for a column's median and its IQR-based spread, shrunk toward the prior."""
    quartiles = percentile_approx(col_name, _QUARTILES, _SKETCH_ACCURACY)
    prior_spread = _PRIOR_SPREADS[col_name]
    sample_spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    spread = (sample_spread * count("*") + prior_spread * _PRIOR_ORDER_COUNT) / (
        count("*") + _PRIOR_ORDER_COUNT
    )
    return quartiles[1].alias(f"{col_name}_median"), greatest(
        spread, lit(prior_spread / 2)
    ).alias(f"{col_name}_spread")


def unusual_purchase_orders(orders: DataFrame, flag_one_in: int = 100) -> DataFrame:
    """Score orders for per-product cost and quantity outliers, and flag the top `1 / flag_one_in` fraction.

    The score is the larger of the two absolute robust z-scores. The log transform makes a misplaced
    decimal point score the same at any price, and medians and quartiles are robust to the outliers.
    """
    valid_orders = orders.filter(has_positive_amounts()).dropna(subset="product_id")
    log_values = valid_orders.selectExpr(
        "po_id", "product_id", *(f"ln({name}) AS {name}" for name in _PRIOR_SPREADS)
    )
    stats = log_values.groupBy("product_id").agg(
        *(expr for name in _PRIOR_SPREADS for expr in _median_and_spread(name))
    )
    z_scores = (
        F.expr(f"abs({name} - {name}_median) / {name}_spread")
        for name in _PRIOR_SPREADS
    )
    score = greatest(*z_scores).alias("anomaly_score")
    return _flag_highest(
        lookup(log_values, stats, ["product_id"]).select("po_id", "product_id", score),
        flag_one_in,
    )


def _flag_highest(scored: DataFrame, flag_one_in: int) -> DataFrame:
    """Flag exactly the top `ceil(count / flag_one_in)` rows by score, breaking ties by lowest `po_id`.

    An approximate percentile gives a lower bound on the threshold, so only the few rows that reach it are sorted.
    """
    lower_quantile = max(1 - 1 / flag_one_in - 2 / _SKETCH_ACCURACY, 0.0)
    scored = materialize(scored)
    stats = collect_aggregates(
        scored,
        size=count("*"),
        floor=percentile_approx("anomaly_score", lower_quantile, _SKETCH_ACCURACY),
    )
    sort_key = F.expr("struct(-anomaly_score AS lack, po_id)")
    candidates = scored.filter(col("anomaly_score") >= lit(stats["floor"]))
    ranked = with_row_number(candidates, [desc("anomaly_score"), "po_id"])
    last_flagged = ranked.filter(
        col("row_no") == math.ceil(stats["size"] / flag_one_in)
    ).select(sort_key)
    return scored.withColumn("flagged", sort_key <= last_flagged.scalar())
