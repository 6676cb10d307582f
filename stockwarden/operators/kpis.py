"""Overall, per-category and weekly KPIs, and threshold sensitivity analysis."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import utc_day, week_start
from stockwarden.functions.numbers import mean_tenths, percent, sum_or_zero
from stockwarden.functions.supply import (
    URGENT_TIERS,
    WARNING_TIERS,
    is_backorder,
    is_delivered,
    is_late,
    is_late_or_in_transit,
    misses_target,
    on_time_rate,
    risk_level,
)
from stockwarden.operators.fulfillment import aggregate_fill_metrics, fulfillment_rate
from stockwarden.operators.joins import filter_by_existing_keys, union_by_name
from stockwarden.operators.purchasing import late_orders
from stockwarden.operators.vendors import delivery_counts

# Values to evaluate for each threshold, with the default first.
SENSITIVITY_SETTINGS = {
    "stockout_days": (14, 7, 21),
    "low_stock_days": (21, 14, 28, 35),
    "late_days": (3, 0, 7, 14),
    "on_time_target": (85, 75, 90, 95),
    "fill_target": (90, 85, 95),
    "vendor_grace_days": (0, 1, 3),
}

_ACTION_COUNT_EXPR = (
    "critical_count + low_count + vendor_flags + low_fill_count AS action_count"
)


def _tier_count_exprs() -> list[Column]:
    level = col("risk_level")
    return [
        count_if(level.isin(*URGENT_TIERS)).alias("critical_count"),
        count_if(level.isin(*WARNING_TIERS)).alias("low_count"),
    ]


def _flag_count_exprs(
    on_time_target: float | Column, fill_target: float | Column
) -> list[Column]:
    return [
        *_tier_count_exprs(),
        count_if(misses_target("on_time_rate_pct", on_time_target)).alias(
            "vendor_flags"
        ),
        count_if(misses_target("fill_rate_pct", fill_target)).alias("low_fill_count"),
    ]


def executive_summary(
    risk: DataFrame,
    scorecard: DataFrame,
    fill: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the report's five top-level KPIs in one row. The average fill rate is unweighted across products."""
    metrics = union_by_name(
        [
            risk.select("risk_level"),
            scorecard.select("on_time_rate_pct"),
            fill.select("fill_rate_pct"),
        ]
    )
    return metrics.agg(
        *_flag_count_exprs(thresholds.on_time_target, thresholds.fill_target),
        (bround(mean_tenths("fill_rate_pct")) / 10).alias("avg_fill_rate_pct"),
    ).selectExpr(
        "critical_count",
        "low_count",
        "vendor_flags",
        "avg_fill_rate_pct",
        _ACTION_COUNT_EXPR,
    )


def category_summary(
    products: DataFrame,
    inventory: DataFrame,
    order_lines: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate stock and fill metrics per category. A grand total row is included even for an empty catalog."""
    level = risk_level(thresholds.stockout_days, thresholds.low_stock_days)
    product_metrics = (
        products.join(inventory.withColumn("stocked", lit(True)), "product_id", "left")
        .join(aggregate_fill_metrics(order_lines), "product_id", "left")
        .withColumn("risk_level", when(col("stocked"), level))
        .withColumn("is_total", explode(lit([False, True])))
    )
    return (
        union_by_name(
            [product_metrics, products.sparkSession.sql("SELECT true AS is_total")]
        )
        .groupBy("is_total", expr("IF(is_total, NULL, category) AS category"))
        .agg(
            count("product_id").alias("product_count"),
            *_tier_count_exprs(),
            count_if(misses_target("fill_rate_pct", thresholds.fill_target)).alias(
                "low_fill_count"
            ),
            sum_or_zero("backorder_count").alias("backorder_count"),
            (mean_tenths("fill_rate_pct") / 10).alias("avg_fill_rate_pct"),
            try_divide(
                sum_or_zero("total_fulfilled") * 100.0, sum_or_zero("total_requested")
            ).alias("pooled_fill_rate_pct"),
        )
    )


def weekly_kpis(
    orders: DataFrame,
    order_lines: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate delivery and fill metrics per week, with counts of vendors and products below target."""
    weekly_deliveries = delivery_counts(
        orders.filter("actual_delivery IS NOT NULL"),
        week_start("actual_delivery").alias("week_start"),
        "vendor_id",
        grace_days=thresholds.vendor_grace_days,
    )
    weekly_fill = (
        order_lines.filter("ordered_at IS NOT NULL")
        .groupBy(week_start(utc_day("ordered_at")).alias("week_start"), "product_id")
        .agg(
            sum_or_zero("quantity_requested").alias("requested"),
            sum_or_zero("quantity_fulfilled").alias("fulfilled"),
            count_if(is_backorder()).alias("backorders"),
        )
    )
    flagged_vendor_id = when(
        misses_target(on_time_rate(), thresholds.on_time_target), col("vendor_id")
    )
    low_fill_product_id = when(
        misses_target(percent("fulfilled", "requested"), thresholds.fill_target),
        col("product_id"),
    )
    delivered = sum_or_zero("delivered_orders")
    late = sum_or_zero("late_deliveries")
    requested = sum_or_zero("requested")
    fulfilled = sum_or_zero("fulfilled")
    return (
        union_by_name([weekly_deliveries, weekly_fill])
        .groupBy("week_start")
        .agg(
            delivered.alias("delivered_orders"),
            late.alias("late_deliveries"),
            on_time_rate(delivered, late).alias("on_time_rate_pct"),
            count(flagged_vendor_id).alias("vendor_flags"),
            requested.alias("units_requested"),
            fulfilled.alias("units_fulfilled"),
            percent(fulfilled, requested).alias("fill_rate_pct"),
            sum_or_zero("backorders").alias("backorder_count"),
            count(low_fill_product_id).alias("low_fill_products"),
        )
    )


def threshold_sensitivity(
    products: DataFrame,
    vendors: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    settings: Mapping[str, Sequence[int]] = SENSITIVITY_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute exception counts for each value in `settings`, varying one threshold at a time.

    The large tables are aggregated once, and only the aggregates are replicated per scenario.
    """
    scenarios = [
        {
            "parameter_name": name,
            "setting": value,
            **asdict(replace(thresholds, **{name: value})),
        }
        for name, values in settings.items()
        for value in dict.fromkeys(values)
    ]
    struct_fields = (
        ", ".join(f"{value!r} AS {name}" for name, value in scenario.items())
        for scenario in scenarios
    )
    exploded_scenarios = inline(
        array(*(expr(f"struct({fields})") for fields in struct_fields))
    )

    grace_periods = sorted({scenario["vendor_grace_days"] for scenario in scenarios})
    deliveries = (
        orders.filter(is_delivered())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("delivered_orders"),
            map_from_arrays(
                lit(grace_periods),
                array(*(count_if(is_late(days)) for days in grace_periods)),
            ).alias("late"),
        )
    )
    strictest_thresholds = replace(
        thresholds, late_days=min(scenario["late_days"] for scenario in scenarios)
    )
    delay_counts = (
        late_orders(orders, products, vendors, strictest_thresholds)
        .groupBy("status", "days_late")
        .count()
    )

    def evaluate_scenarios(
        df: DataFrame, metric_name: str, metric: Column
    ) -> DataFrame:
        return df.select("*", exploded_scenarios).select(
            "parameter_name",
            "setting",
            "on_time_target",
            "fill_target",
            metric.alias(metric_name),
        )

    level = risk_level(col("stockout_days"), col("low_stock_days"))
    on_time_pct = on_time_rate(late=expr("late[vendor_grace_days]"))
    scenario_metrics = [
        products.sparkSession.range(1, numPartitions=1)
        .select(exploded_scenarios)
        .select("parameter_name", "setting"),
        evaluate_scenarios(products.join(inventory, "product_id"), "risk_level", level),
        evaluate_scenarios(
            filter_by_existing_keys(deliveries, vendors, "vendor_id"),
            "on_time_rate_pct",
            on_time_pct,
        ),
        evaluate_scenarios(
            fulfillment_rate(order_lines, products),
            "fill_rate_pct",
            col("fill_rate_pct"),
        ),
        evaluate_scenarios(
            delay_counts,
            "late_orders",
            when(is_late_or_in_transit(col("late_days")), col("count")),
        ),
    ]
    return (
        union_by_name(scenario_metrics)
        .groupBy("parameter_name", "setting")
        .agg(
            *_flag_count_exprs(col("on_time_target"), col("fill_target")),
            sum_or_zero("late_orders").alias("late_order_count"),
        )
        .selectExpr("*", _ACTION_COUNT_EXPR)
    )
