"""The weekly exception report, built as a DataFrame of entries so that it scales to any length."""

from datetime import date
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    expr,
    inline,
    lit,
    struct,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.labels import format_message, format_nullable
from stockwarden.operators.actions import all_findings
from stockwarden.operators.fulfillment import low_fill_products
from stockwarden.operators.inventory import flagged_inventory
from stockwarden.operators.joins import union_by_name, union_entities
from stockwarden.operators.kpis import executive_summary
from stockwarden.operators.ordering import with_row_number
from stockwarden.operators.purchasing import top_late_orders
from stockwarden.operators.vendors import vendor_target_status


class Section(IntEnum):
    """Report sections, in display order."""

    HEADER = 0
    SUMMARY = 1
    INVENTORY = 2
    VENDORS = 3
    LATE_ORDERS = 4
    FULFILLMENT = 5
    ACTIONS = 6
    FOOTER = 7


READING_ORDER = ("section_no", "entry_no")
TITLES = {
    Section.SUMMARY: "Executive summary",
    Section.INVENTORY: "Inventory at risk",
    Section.VENDORS: "Vendor scorecard",
    Section.LATE_ORDERS: "Late and open purchase orders",
    Section.FULFILLMENT: "Products under the fill target",
    Section.ACTIONS: "Actions, most urgent first",
}
ALL_CLEAR_MESSAGES = {
    Section.INVENTORY: "All clear: no product is short of stock.",
    Section.LATE_ORDERS: "All clear: no purchase order is significantly late or in transit.",
    Section.FULFILLMENT: "All clear: no product is under the fill target.",
}


def _build_entries(
    df: DataFrame, section: Section, template: str, **column_map: str
) -> DataFrame:
    """Build one entry per row. `column_map` maps the ID and the sort keys `rank` and `metric` to source columns."""
    return df.select(
        lit(section.value).alias("section_no"),
        format_message(template).alias("text"),
        *(col(source).alias(name) for name, source in column_map.items()),
    )


def _build_static_entries(
    spark: SparkSession, texts: dict[Section, Column | str]
) -> DataFrame:
    entries = (
        struct(lit(section.value).alias("section_no"), lit(text).alias("text"))
        for section, text in texts.items()
    )
    return spark.range(1, numPartitions=1).select(inline(array(*entries)))


def summary_section(summary: DataFrame) -> DataFrame:
    """Build a single entry with the five summary KPIs."""
    template = (
        "{critical_count} products critical or near stockout | {low_count} low or due for reorder | "
        "{vendor_flags} vendors under target | mean fill rate {avg_fill_rate_pct:0.0%} | {action_count} actions"
    )
    return _build_entries(summary, Section.SUMMARY, template)


def inventory_section(risk: DataFrame) -> DataFrame:
    """Build an entry for each product whose risk level is not OK."""
    template = (
        "{risk_level} | {product_name} | stock {current_stock} | {days_of_supply:0.0} days of supply | "
        "demand {weekly_demand_avg} a week | safety stock {safety_stock}"
    )
    return _build_entries(
        flagged_inventory(risk),
        Section.INVENTORY,
        template,
        entity_id="product_id",
        metric="days_of_supply",
    )


def vendor_section(
    scorecard: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build an entry for each vendor, whether or not it meets the on-time target."""
    vendor_status = vendor_target_status(scorecard, thresholds).withColumn(
        "mark", expr("IF(meets_target, 'pass', 'fail')")
    )
    template = (
        "{mark} | {vendor_name} ({country}) | {on_time_rate_pct:0.0%} on time, "
        f"target {thresholds.on_time_target:.1f}% | "
        "mean delay {avg_days_late:0.0} days | {late_deliveries} of {delivered_orders} deliveries late"
    )
    return _build_entries(
        vendor_status,
        Section.VENDORS,
        template,
        entity_id="vendor_id",
        metric="on_time_rate_pct",
    )


def late_orders_section(
    late: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build an entry for each of the most delayed orders."""
    template = "{po_id} | {product_name} | from {vendor_name} | {status} | days late: {delay_label} | {value_label}"
    top_orders = top_late_orders(late, thresholds.top_late)
    return _build_entries(
        top_orders, Section.LATE_ORDERS, template, po_id="po_id", rank="row_no"
    )


def fulfillment_section(
    fill_rates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build an entry for each product below the fill rate target."""
    template = (
        "{product_name} | {fill_rate_pct:0.0%} filled | backorders: {backorder_count}"
    )
    below_target = low_fill_products(fill_rates, thresholds)
    return _build_entries(
        below_target,
        Section.FULFILLMENT,
        template,
        entity_id="product_id",
        metric="fill_rate_pct",
    )


def actions_section(findings: DataFrame) -> DataFrame:
    """Build an entry for each action."""
    template = "{priority} | {rule} | {action}"
    return _build_entries(
        findings,
        Section.ACTIONS,
        template,
        entity_id="entity_id",
        rank="rule_rank",
        metric="metric",
    )


def report_entries(
    risk: DataFrame,
    scorecard: DataFrame,
    late: DataFrame,
    fill_rates: DataFrame,
    report_date: date,
    analyst: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return all report entries as (`section_no`, `entry_no`, `entity_id`, `text`).

    `risk`, `scorecard` and `fill_rates` are each read three times, so persist or checkpoint them first.
    """
    spark = risk.sparkSession
    header = concat(
        lit("Supply chain exceptions for the week of "),
        date_format(lit(report_date), "MMMM dd, yyyy"),
        lit(", prepared by "),
        format_nullable(lit(analyst)),
    )
    entity_entries = union_entities(
        [
            inventory_section(risk),
            vendor_section(scorecard, thresholds),
            fulfillment_section(fill_rates, thresholds),
            actions_section(all_findings(risk, scorecard, fill_rates, thresholds)),
        ]
    )
    entries = union_by_name(
        [
            entity_entries,
            summary_section(executive_summary(risk, scorecard, fill_rates, thresholds)),
            late_orders_section(late, thresholds),
            _build_static_entries(
                spark, {Section.HEADER: header, Section.FOOTER: "End of report."}
            ),
            _build_static_entries(spark, ALL_CLEAR_MESSAGES).withColumn(
                "all_clear", lit(True)
            ),
        ]
    )
    # An all-clear entry sorts last in its section, so its entry_no is 1 only if the section is otherwise empty.
    numbered = with_row_number(
        entries,
        ["all_clear", "rank", "metric", "entity_id"],
        "entry_no",
        restart="section_no",
    )
    return numbered.filter("all_clear IS NULL OR entry_no = 1").selectExpr(
        "section_no",
        "entry_no",
        "coalesce(po_id, string(entity_id)) AS entity_id",
        f"IF(section_no = {Section.ACTIONS.value}, concat(entry_no, '. ', text), text) AS text",
    )


def report_lines(entries: DataFrame) -> DataFrame:
    """Return the printable report lines, adding each section's heading as `entry_no` 0."""
    headings = {
        section: f"\n{title}\n{'-' * len(title)}" for section, title in TITLES.items()
    } | {Section.FOOTER: ""}
    return union_by_name(
        [
            entries,
            _build_static_entries(entries.sparkSession, headings).withColumn(
                "entry_no", lit(0)
            ),
        ]
    )
