"""Purchasing spend analysis and late delivery patterns."""

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    month,
    struct,
    trunc,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.numbers import coalesce_zero, sum_or_zero
from stockwarden.functions.supply import (
    MONEY_TOTAL,
    has_positive_amounts,
    is_delivered,
    is_late,
    order_value,
    cast_output_amount,
)
from stockwarden.operators.joins import filter_by_existing_keys, lookup
from stockwarden.operators.ordering import with_window_columns
from stockwarden.operators.vendors import delivery_counts
from stockwarden.session import checkpoint, materialize

PATTERN_DIMENSIONS = ("country", "category", "due_month", "rushed")


def _decimal_literal(value: float) -> Column:
    """Return a decimal literal, to avoid floating-point error in boundary comparisons."""
    return lit(Decimal(str(value)))


def abc_classes(
    products: DataFrame,
    orders: DataFrame,
    risk: DataFrame,
    a_share: float = 0.8,
    b_share: float = 0.95,
) -> DataFrame:
    """Rank products by delivered spend: class A until a cumulative `a_share` is reached, B until `b_share`, then C."""
    product_spend = (
        orders.filter(is_delivered() & has_positive_amounts())
        .groupBy("product_id")
        .agg(F.sum(order_value()).alias("spend"))
    )
    tiers = risk.select("product_id", "risk_level")
    catalog = products.join(product_spend, "product_id", "left").join(
        tiers, "product_id", "left"
    )
    catalog = materialize(
        catalog.select(
            "product_id",
            coalesce_zero("spend").cast(MONEY_TOTAL).alias("spend"),
            "risk_level",
        )
    )
    ranked = with_window_columns(
        catalog,
        [],
        ["-spend", "product_id"],
        totals={"spend_rank": "1", "cumulative": "spend"},
    )
    preceding_spend = expr("cumulative - spend")
    total_spend = col("whole")
    abc_class = when(
        preceding_spend < total_spend * _decimal_literal(a_share), "A"
    ).when(preceding_spend < total_spend * _decimal_literal(b_share), "B")
    return ranked.withColumn("whole", catalog.agg(F.sum("spend")).scalar()).select(
        "product_id",
        "spend",
        "spend_rank",
        expr("try_divide(double(cumulative), double(whole)) AS cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
        "risk_level",
    )


def spend_cube(
    orders: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate delivered and late spend by country, category and quarter, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for country, 2 for category and 1 for quarter.
    """
    value = order_value()
    vendor_spend = (
        orders.filter(is_delivered())
        .join(products, "product_id")
        .groupBy(
            "vendor_id",
            "category",
            trunc("order_date", "quarter").alias("quarter_start"),
        )
        .agg(
            count("*").alias("orders"),
            F.sum(value).alias("spend"),
            F.sum(when(is_late(thresholds.late_days), value)).alias("late_spend"),
        )
    )
    # A cube copies each row once per grouping set. A vendor has one country, so four grouping sets per vendor
    # are enough, and counting the resulting rows gives the distinct vendor count.
    vendor_keys = ["vendor_id", "country"]
    grouping_sets = [
        [*vendor_keys, *dims]
        for dims in (["category", "quarter_start"], ["category"], ["quarter_start"], [])
    ]
    sum_exprs = (F.sum(name).alias(name) for name in ("orders", "spend", "late_spend"))
    return (
        vendor_spend.join(vendors, "vendor_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grouping_id().alias("subtotal"), *sum_exprs)
        .withColumn("worldwide", explode(lit([False, True])))
        .groupBy(
            expr("int(subtotal) + IF(worldwide, 4, 0) AS rolled_up"),
            expr("IF(worldwide, NULL, country) AS country"),
            "category",
            "quarter_start",
        )
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("vendor_count"),
            cast_output_amount(sum_or_zero("spend"), MONEY_TOTAL).alias("spend"),
            cast_output_amount(sum_or_zero("late_spend"), MONEY_TOTAL).alias(
                "late_spend"
            ),
        )
    )


def price_variance(
    orders: DataFrame, vendors: DataFrame, outlier_factor: int = 5
) -> DataFrame:
    """Compute each vendor's purchase price variance on delivered orders, against each product's median price.

    A price that differs from the median by a factor of `outlier_factor` or more, in either direction, is most
    likely a data entry error. These orders are counted separately and excluded from the amounts.
    """
    prices = (
        orders.filter(is_delivered() & has_positive_amounts())
        .filter("product_id IS NOT NULL")
        .select("product_id", "vendor_id", "unit_cost", "quantity_ordered")
    )
    histogram = materialize(
        prices.groupBy("product_id", "unit_cost").agg(count("*").alias("orders"))
    )
    cumulative_counts = with_window_columns(
        histogram, ["product_id"], ["unit_cost"], totals={"reached": "orders"}
    )
    medians = (
        lookup(
            cumulative_counts,
            histogram.groupBy("product_id").agg(F.sum("orders").alias("count")),
            ["product_id"],
        )
        .filter("2 * (reached - orders) < count AND count <= 2 * reached")
        .selectExpr("product_id", "unit_cost AS median_cost")
    )
    is_outlier = (
        greatest("unit_cost", "median_cost")
        >= least("unit_cost", "median_cost") * outlier_factor
    )

    def sum_amount(price_sql: str) -> Column:
        return sum_or_zero(
            when(~is_outlier, expr(f"quantity_ordered * ({price_sql})"))
        ).cast(MONEY_TOTAL)

    vendor_totals = (
        lookup(prices, medians, ["product_id"])
        .groupBy("vendor_id")
        .agg(
            count_if(~is_outlier).alias("priced_orders"),
            count_if(is_outlier).alias("suspect_orders"),
            sum_amount("unit_cost").alias("spend"),
            sum_amount("unit_cost - median_cost").alias("variance"),
        )
    )
    return filter_by_existing_keys(vendor_totals, vendors, "vendor_id")


def late_delivery_patterns(
    orders: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    min_orders: int = 30,
    min_lift: float = 1.5,
    rush_ratio: float = 0.8,
) -> DataFrame:
    """Find combinations of up to three dimension values with a late rate at least `min_lift` times the overall rate.

    An order is rushed if its planned lead time is less than `rush_ratio` times the vendor's quoted lead time.
    """
    is_rushed = datediff("expected_delivery", "order_date") < col(
        "lead_time_days"
    ) * _decimal_literal(rush_ratio)
    base_counts = checkpoint(
        delivery_counts(
            orders.filter("days_late IS NOT NULL")
            .join(vendors, "vendor_id")
            .join(products, "product_id"),
            "country",
            "category",
            month("expected_delivery").alias("due_month"),
            is_rushed.alias("rushed"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("delivered_orders", "late_deliveries")
    ]
    grouping_sets = [
        list(dims)
        for size in (1, 2, 3)
        for dims in combinations(PATTERN_DIMENSIONS, size)
    ]
    non_null_sql = " AND ".join(
        f"(grouping({dim}) = 1 OR {dim} IS NOT NULL)" for dim in PATTERN_DIMENSIONS
    )
    # Cross-multiply the counts so that the lift threshold is compared using exact decimals.
    observed = expr("CAST(late_deliveries AS decimal(18)) * overall.delivered_orders")
    expected = expr("CAST(delivered_orders AS decimal(18)) * overall.late_deliveries")
    return (
        base_counts.groupingSets(grouping_sets, *PATTERN_DIMENSIONS)
        .agg(*sum_exprs, expr(non_null_sql).alias("all_known"))
        .filter(col("all_known") & (col("delivered_orders") >= min_orders))
        .withColumn("overall", base_counts.agg(struct(*sum_exprs)).scalar())
        .filter((expected > 0) & (observed >= expected * _decimal_literal(min_lift)))
        .select(
            *PATTERN_DIMENSIONS,
            "delivered_orders",
            "late_deliveries",
            (observed.cast("double") / expected).alias("lift"),
        )
    )
