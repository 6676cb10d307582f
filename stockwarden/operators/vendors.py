"""Vendor scorecard and delivery performance metrics for vendor reviews."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import month_start
from stockwarden.functions.numbers import sum_or_zero
from stockwarden.functions.supply import (
    is_delivered,
    is_late,
    lead_days,
    meets_target,
    misses_target,
    on_time_rate,
)
from stockwarden.operators.joins import filter_by_existing_keys
from stockwarden.operators.ordering import with_row_number, with_window_columns


def vendor_performance(
    orders: DataFrame, vendors: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the scorecard for each known vendor with an order. The on-time rate is null without deliveries."""
    totals = orders.groupBy("vendor_id").agg(
        count_if(is_delivered()).alias("delivered_orders"),
        count_if(is_delivered() & is_late(thresholds.vendor_grace_days)).alias(
            "late_deliveries"
        ),
        F.round(avg(when(is_delivered(), col("days_late"))), 1).alias("avg_days_late"),
    )
    return totals.join(vendors, "vendor_id").select(
        "vendor_id",
        "vendor_name",
        "country",
        "delivered_orders",
        "late_deliveries",
        on_time_rate().alias("on_time_rate_pct"),
        "avg_days_late",
    )


def delivery_counts(orders: DataFrame, *keys, grace_days: int = 0) -> DataFrame:
    """Count `delivered_orders` and `late_deliveries` by `keys`, omitting groups with no deliveries."""
    return (
        orders.filter(is_delivered())
        .groupBy(*keys)
        .agg(
            count("*").alias("delivered_orders"),
            count_if(is_late(grace_days)).alias("late_deliveries"),
        )
    )


def worst_vendors_first(scorecard: DataFrame) -> DataFrame:
    """Sort and number vendors by ascending on-time rate, nulls first."""
    return with_row_number(scorecard, ["on_time_rate_pct", "vendor_id"])


def underperforming_vendors(
    scorecard: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return vendors below the on-time target, with the `gap` in percentage points."""
    rate = col("on_time_rate_pct")
    return (
        scorecard.filter(rate < thresholds.on_time_target)
        .drop("avg_days_late")
        .withColumn("gap", F.round(thresholds.on_time_target - rate, 1))
    )


def vendor_target_status(
    scorecard: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add a `meets_target` flag to each vendor. A null on-time rate does not count as meeting the target."""
    return scorecard.withColumn(
        "meets_target", meets_target("on_time_rate_pct", thresholds.on_time_target)
    )


def flag_confidence(
    scorecard: DataFrame,
    confidence: float = 0.95,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute a confidence interval for each vendor's on-time rate and compare it with the target.

    One late delivery out of three puts a vendor below the target but is weak evidence. Uses the Wilson
    score interval, which remains reliable for small samples and for rates of 0% and 100%.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, got {confidence}")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    delivered = col("delivered_orders").cast("double")
    late = col("late_deliveries")
    centre = 100 * (delivered - late + z**2 / 2) / (delivered + z**2)
    margin = (
        100
        * z
        * sqrt((delivered - late) * late / delivered + z**2 / 4)
        / (delivered + z**2)
    )
    lower = centre - margin
    upper = centre + margin
    target = thresholds.on_time_target
    return scorecard.filter("delivered_orders > 0").select(
        "vendor_id",
        "delivered_orders",
        "on_time_rate_pct",
        greatest(lower, lit(0.0)).alias("low_pct"),
        least(upper, lit(100.0)).alias("high_pct"),
        when(upper < target, "under target")
        .when(lower >= target, "meets target")
        .otherwise("unsure")
        .alias("verdict"),
    )


def firm_scorecard(
    firms: DataFrame, orders: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate the scorecard by `firm_id`, using the vendor-to-firm mapping in `firms`."""
    vendor_deliveries = delivery_counts(
        orders, "vendor_id", grace_days=thresholds.vendor_grace_days
    )
    return (
        firms.join(vendor_deliveries, "vendor_id", "left")
        .groupBy("firm_id")
        .agg(
            count("*").alias("registrations"),
            count_if(misses_target(on_time_rate(), thresholds.on_time_target)).alias(
                "flagged_registrations"
            ),
            sum_or_zero("delivered_orders").alias("delivered_orders"),
            sum_or_zero("late_deliveries").alias("late_deliveries"),
        )
        .withColumns(
            {
                "on_time_rate_pct": on_time_rate(),
                "flagged": misses_target(on_time_rate(), thresholds.on_time_target),
            }
        )
    )


def monthly_trend(
    orders: DataFrame, vendors: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute each vendor's monthly on-time rate, pooled trailing rate and month-over-month change."""
    monthly_counts = delivery_counts(
        orders.filter("actual_delivery IS NOT NULL"),
        "vendor_id",
        month_start("actual_delivery").alias("month_start"),
    )
    # Pre-aggregation limits each window partition to one row per month, regardless of order volume.
    month_window = Window.partitionBy("vendor_id").orderBy(
        expr("12 * year(month_start) + month(month_start)")
    )
    trailing_window = month_window.rangeBetween(1 - trailing_months, 0)
    rate = col("on_time_rate_pct")
    return (
        filter_by_existing_keys(monthly_counts, vendors, "vendor_id")
        .withColumn("on_time_rate_pct", on_time_rate())
        .withColumns(
            {
                "trailing_rate_pct": on_time_rate(
                    F.sum("delivered_orders").over(trailing_window),
                    F.sum("late_deliveries").over(trailing_window),
                ),
                "change_points": F.round(
                    rate - F.max(rate).over(month_window.rangeBetween(-1, -1)), 1
                ),
            }
        )
    )


def late_streaks(
    orders: DataFrame, vendors: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find streaks of consecutive late deliveries per vendor, marked `ongoing` if no on-time delivery follows."""
    deliveries = orders.filter(is_delivered()).filter(
        "actual_delivery IS NOT NULL AND vendor_id IS NOT NULL"
    )
    # Gaps and islands: late orders in the same streak share a running count of on-time orders.
    on_time_flag = when(~is_late(), 1).alias("punctual")
    sequenced = with_window_columns(
        deliveries.select(
            "vendor_id", "actual_delivery", "po_id", "days_late", on_time_flag
        ),
        ["vendor_id"],
        ["actual_delivery", "po_id"],
        totals={"run_no": "punctual"},
        after={"next_punctual": "punctual"},
    )
    streaks = (
        sequenced.filter(is_late())
        .groupBy("vendor_id", "run_no")
        .agg(
            expr("min_by(po_id, struct(actual_delivery, po_id)) AS first_po_id"),
            F.min("actual_delivery").alias("first_date"),
            F.max("actual_delivery").alias("last_date"),
            count("*").alias("streak_length"),
            F.sum("days_late").alias("total_days_late"),
            expr("count(next_punctual) = 0 AS ongoing"),
        )
    )
    return filter_by_existing_keys(
        streaks.filter(col("streak_length") >= min_length).drop("run_no"),
        vendors,
        "vendor_id",
    )


def lead_times(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compare each vendor's quoted lead time with its actual mean, exact median, 90th percentile and maximum."""
    # Pre-aggregate into a histogram so each window partition has one row per distinct lead time.
    histogram = (
        orders.filter(is_delivered() & (lead_days() >= 0))
        .groupBy("vendor_id", lead_days().alias("days"))
        .agg(count("*").alias("orders"))
        .join(
            vendors.selectExpr("vendor_id", "lead_time_days AS quoted_days"),
            "vendor_id",
        )
        .selectExpr(
            "*",
            "sum(orders) OVER (PARTITION BY vendor_id ORDER BY days) AS reached",
            "sum(orders) OVER (PARTITION BY vendor_id) AS vendor_orders",
        )
    )
    return histogram.groupBy("vendor_id", "quoted_days").agg(
        expr("sum(orders) AS delivered_orders"),
        expr("sum(days * orders) / sum(orders) AS mean_days"),
        expr("min(IF(2 * reached >= vendor_orders, days, NULL)) AS median_days"),
        expr("min(IF(10 * reached >= 9 * vendor_orders, days, NULL)) AS p90_days"),
        expr("max(days) AS max_days"),
        expr("sum(int(days > quoted_days) * orders) / sum(orders) AS share_over_quote"),
    )


def audit_sample(
    orders: DataFrame, vendors: DataFrame, samples_per_vendor: int = 5, seed: int = 1
) -> DataFrame:
    """Sample each vendor's deliveries uniformly, with weights that sum to its total delivery count.

    Orders are selected by a seeded hash of their ID, so the sample is independent of partitioning and row order.
    """
    deliveries = orders.filter(is_delivered()).select("po_id", "vendor_id", "days_late")
    population = deliveries.groupBy("vendor_id").agg(count("*").alias("vendor_orders"))
    sample_window = Window.partitionBy("vendor_id").orderBy(
        xxhash64(lit(seed), "po_id"), "po_id"
    )
    # Spark applies the row_number limit in each task before the shuffle, which keeps high-volume vendors cheap.
    sampled = deliveries.withColumn("draw_no", row_number().over(sample_window)).filter(
        col("draw_no") <= samples_per_vendor
    )
    return sampled.join(
        filter_by_existing_keys(population, vendors, "vendor_id"), "vendor_id"
    ).select(
        "po_id",
        "vendor_id",
        "days_late",
        "vendor_orders",
        (col("vendor_orders") / least("vendor_orders", lit(samples_per_vendor))).alias(
            "weight"
        ),
    )
