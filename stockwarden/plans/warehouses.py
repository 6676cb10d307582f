"""Queries and jobs on the warehouse ledger and physical counts. Book inventory is as of the end of `report_date`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_REPORT_DATE, DEFAULT_THRESHOLDS, Thresholds
from stockwarden.operators import transfers, warehouses
from stockwarden.operators.changes import apply_updates
from stockwarden.plans.stock import load_risk
from stockwarden.session import new_scratch_path
from stockwarden.sources import files
from stockwarden.sources.sinks import write_table
from stockwarden.sources.tables import load_table, load_tables, table_path


def roll_inventory_forward(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    weeks: int = 8,
) -> DataFrame:
    """Apply `weeks` of stock movements after `report_date` and write the resulting inventory snapshot.

    Snapshots are stored at `out/DATE/inventory.parquet`. The job starts from the `report_date` snapshot,
    creating it from the source inventory if it is missing. The opening snapshot is never modified,
    so reruns are idempotent, and the next period can start from this period's closing snapshot.
    """
    out = out or new_scratch_path(spark, "inventory_snapshots")
    opening_path, closing_path = (
        files.child(out, str(day))
        for day in (report_date, report_date + timedelta(weeks=weeks))
    )
    movements = load_table(spark, source, "stock_movements")
    if files.is_complete(spark, table_path(opening_path, "inventory")):
        inventory = load_table(spark, opening_path, "inventory")
    else:
        inventory = write_table(
            load_table(spark, source, "inventory"), opening_path, "inventory"
        )
    closing_stock = warehouses.roll_forward(
        inventory, movements, report_date + timedelta(days=1), weeks
    )
    return write_table(closing_stock, closing_path, "inventory")


def warehouse_reconciliation(
    spark: SparkSession, source: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Reconcile book inventory with physical counts and flag products that are critical only by physical count."""
    tables = load_tables(spark, source, "stock_counts", "inventory", "products")
    return warehouses.reconcile_counts(*tables, report_date)


def count_variances(spark: SparkSession, source: str) -> DataFrame:
    """Return stock variances between consecutive counts that the recorded movements do not explain."""
    return warehouses.count_variances(
        *load_tables(spark, source, "stock_counts", "stock_movements")
    )


def stockout_episodes(
    spark: SparkSession, source: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return stockout periods after `report_date` for each warehouse and product."""
    tables = load_tables(spark, source, "stock_counts", "stock_movements")
    return warehouses.stockout_episodes(*tables, report_date + timedelta(days=1))


def vendor_on_time_in_full(
    spark: SparkSession, source: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute each vendor's on-time in-full (OTIF) rate for deliveries after `report_date`."""
    orders, updates, movements, vendors = load_tables(
        spark,
        source,
        "purchase_orders",
        "po_updates",
        "stock_movements",
        "vendor_profiles",
    )
    order_book = apply_updates(orders, updates)
    return warehouses.on_time_in_full(
        order_book, movements, vendors, report_date + timedelta(days=1)
    )


def transfer_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Find the best warehouse to transfer stock from for each stockout, as an alternative to reordering."""
    return transfers.transfer_candidates(
        *load_tables(spark, source, "stock_counts", "warehouses")
    )


def transfer_plan(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    weeks: int = 13,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute transfer quantities that cover each warehouse's demand without depleting the source warehouses."""
    tables = load_tables(spark, source, "stock_counts", "customer_orders")
    return transfers.transfer_plan(*tables, report_date, weeks, thresholds)


def risk_tier_outcomes(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    weeks: int = 8,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the products in each risk tier that later stocked out, to check that the tiers give enough warning."""
    risk, movements = load_risk(spark, source, thresholds, "stock_movements")
    return warehouses.tier_outcomes(risk, movements, report_date, weeks, thresholds)
