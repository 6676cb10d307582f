"""Data quality checks to run on input tables before reporting, and jobs that write cleaned copies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, size, when

from stockwarden.operators import quality
from stockwarden.session import new_scratch_path
from stockwarden.sources.schemas import CORE_TABLES
from stockwarden.sources.sinks import write_table
from stockwarden.sources.tables import load_tables


def _load_core_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return dict(zip(CORE_TABLES, load_tables(spark, source, *CORE_TABLES)))


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Validate that the five core tables have the required columns, and count their rows."""
    return quality.row_counts(_load_core_tables(spark, source))


def table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute row, null and distinct counts for every column of the five core tables."""
    return quality.profile_tables(_load_core_tables(spark, source))


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report orphaned foreign keys and the volumes that the analyses drop because of them."""
    return quality.orphan_keys(*load_tables(spark, source, *CORE_TABLES))


def _write_clean_and_quarantined(
    checked: DataFrame, is_valid: Column, out: str, name: str, *partition_by: str
) -> DataFrame:
    """Replace the tables `outcome=clean` and `outcome=quarantined` inside the table `name`, both in one pass."""
    labelled = checked.withColumn(
        "outcome", when(is_valid, "clean").otherwise("quarantined")
    )
    return write_table(labelled, out, name, partition_by=["outcome", *partition_by])


def validate_purchase_orders(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write valid purchase orders, quarantine invalid ones, and return the failed checks.

    Output goes to the `outcome=clean` and `outcome=quarantined` partitions of `checked_purchase_orders`.
    """
    tables = load_tables(
        spark, source, "purchase_orders", "products", "vendor_profiles"
    )
    checked = quality.check_purchase_orders(*tables)
    out = out or new_scratch_path(spark, "validated_orders")
    written = _write_clean_and_quarantined(
        checked, size("checks") == 0, out, "checked_purchase_orders"
    )
    return quality.explode_failed_checks(written.filter("outcome = 'quarantined'"))


def clean_customer_orders(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write deduplicated order lines partitioned by month, quarantine invalid ones, and summarize all line outcomes.

    Output goes to the `outcome=clean` and `outcome=quarantined` partitions of `checked_customer_orders`.
    """
    checked = quality.check_order_lines(
        *load_tables(spark, source, "customer_orders", "products")
    )
    out = out or new_scratch_path(spark, "clean_order_lines")
    written = _write_clean_and_quarantined(
        checked, isnull("reason"), out, "checked_customer_orders", "month_start"
    )
    return quality.summarize_line_outcomes(written)
