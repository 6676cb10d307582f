"""The data behind the dashboard. Drawing is left to whichever charting tool reads these tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.labels import format_one_decimal
from stockwarden.operators.fulfillment import fill_target_status
from stockwarden.operators.inventory import risk_distribution
from stockwarden.operators.joins import union_by_name, union_entities
from stockwarden.operators.ordering import with_row_number
from stockwarden.operators.vendors import underperforming_vendors, vendor_target_status

# Where the red and the orange band end: on-time percentages for vendors, days late for orders.
VENDOR_BAND_CUTOFFS = (45, 60)
ORDER_BAND_CUTOFFS = (12, 10)


def inventory_health(
    risk: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """One bar per product: days of supply and tier, with the stockout and low-stock lines."""
    return risk.select(
        col("product_id").alias("entity_id"),
        col("product_name").alias("name"),
        col("days_of_supply").alias("value"),
        col("risk_level").alias("status"),
        format_one_decimal("days_of_supply", "d").alias("label"),
        lit(float(thresholds.stockout_days)).alias("target"),
        lit(float(thresholds.low_stock_days)).alias("second_target"),
    )


def _build_rate_bars(
    rated: DataFrame, entity: str, rate: str, target: float
) -> DataFrame:
    return rated.select(
        col(f"{entity}_id").alias("entity_id"),
        col(f"{entity}_name").alias("name"),
        col(rate).alias("value"),
        expr("IF(meets_target, 'pass', 'fail') AS status"),
        lit(float(target)).alias("target"),
    )


def dashboard_panels(
    risk: DataFrame,
    scorecard: DataFrame,
    fill: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The bars and slices of the four charts, numbered in drawing order. Fill rate bars carry no label."""
    vendors = vendor_target_status(scorecard, thresholds)
    products = fill_target_status(fill, thresholds)
    vendor_bars = _build_rate_bars(
        vendors, "vendor", "on_time_rate_pct", thresholds.on_time_target
    )
    charts = {
        "inventory": inventory_health(risk, thresholds),
        "vendors": vendor_bars.withColumn("label", format_one_decimal("value", "%")),
        "fill": _build_rate_bars(
            products, "product", "fill_rate_pct", thresholds.fill_target
        ),
    }
    bars = union_entities(
        [chart.withColumn("panel", lit(panel)) for panel, chart in charts.items()]
    )
    slices = risk_distribution(risk).selectExpr(
        "'tiers' AS panel",
        "risk_level AS name",
        "double(product_count) AS value",
        "risk_level AS status",
        "concat(share_pct, '%') AS label",
    )
    order = [expr("IF(panel = 'tiers', -value, value)"), "entity_id", "status"]
    return with_row_number(
        union_by_name([bars, slices]), order, "bar_no", restart="panel"
    ).select(
        "panel",
        "bar_no",
        "entity_id",
        "name",
        "value",
        "status",
        "label",
        "target",
        "second_target",
    )


def severity_bands(
    scorecard: DataFrame,
    late: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    vendor_cuts: tuple[float, float] = VENDOR_BAND_CUTOFFS,
    order_cuts: tuple[float, float] = ORDER_BAND_CUTOFFS,
) -> DataFrame:
    """Grade flagged vendors by on-time rate and late orders by delay as red, orange or yellow."""
    metric = col("metric")

    def graded(
        rows: DataFrame,
        subject: str,
        key: str,
        figure: str,
        red: Column,
        orange: Column,
    ) -> DataFrame:
        return rows.selectExpr(
            f"'{subject}' AS subject",
            f"string({key}) AS entity_id",
            f"double({figure}) AS metric",
        ).withColumn(
            "band", when(red, "red").when(orange, "orange").otherwise("yellow")
        )

    flagged = underperforming_vendors(scorecard, thresholds)
    return graded(
        flagged,
        "vendor",
        "vendor_id",
        "on_time_rate_pct",
        *(metric < cut for cut in vendor_cuts),
    ).union(
        graded(
            late, "order", "po_id", "days_late", *(metric >= cut for cut in order_cuts)
        )
    )
