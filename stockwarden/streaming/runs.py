"""Entry points for the streaming jobs, each callable with `(spark, source)`.

Each processes all available data in approximately `batches` micro-batches and returns the job's output
table. Calling it again with the same `out` resumes from the checkpoint and processes only new rows, so it
can be scheduled at whatever refresh interval is needed.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwarden.config import DEFAULT_REPORT_DATE, DEFAULT_THRESHOLDS, Thresholds
from stockwarden.session import run_concurrently, new_scratch_path
from stockwarden.sources.tables import load_table, load_tables
from stockwarden.streaming.customers import (
    BackorderBursts,
    DailyService,
    FillAlerts,
    FillRates,
)
from stockwarden.streaming.feeds import open_feed
from stockwarden.streaming.job import StreamJob
from stockwarden.streaming.purchasing import LateOrderWatchlist, WeeklyVendorScorecard
from stockwarden.streaming.warehouses import ReceiptMatching, SafetyStockAlerts

DEFAULT_BATCHES = 3


def run_until_caught_up(
    job: StreamJob, source: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Run `job` until it has processed all available feed rows in `source`, and return its output table."""
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    feeds = run_concurrently(
        job.spark,
        *(partial(open_feed, job, source, table, batches) for table in job.feeds),
    )
    job.start(*feeds).awaitTermination()
    return job.result()


def stream_fill_rates(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Update each product's fill rate and backorder count as order lines arrive."""
    products_df = load_table(spark, source, "products")
    return run_until_caught_up(
        FillRates(
            spark, out or new_scratch_path(spark, "fill_rates"), products_df, thresholds
        ),
        source,
        batches,
    )


def stream_fill_alerts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
    close_after_days: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Alert when a product's fill rate over a four-week sliding window is below target.

    Windows accept late data indefinitely unless `close_after_days` sets a watermark.
    """
    out = out or new_scratch_path(spark, "fill_alerts")
    return run_until_caught_up(
        FillAlerts(
            spark, out, close_after_days=close_after_days, thresholds=thresholds
        ),
        source,
        batches,
    )


def stream_daily_service(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Publish daily fill metrics per warehouse, deduplicating order lines and quarantining very late ones."""
    warehouses_df = load_table(spark, source, "warehouses")
    return run_until_caught_up(
        DailyService(
            spark, out or new_scratch_path(spark, "daily_service"), warehouses_df
        ),
        source,
        batches,
    )


def stream_backorder_bursts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Detect shortage incidents by grouping each product's backorders into bursts."""
    return run_until_caught_up(
        BackorderBursts(spark, out or new_scratch_path(spark, "backorder_bursts")),
        source,
        batches,
    )


def stream_late_order_watchlist(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Update the watchlist of late and in-transit orders as orders are placed, delivered and deleted."""
    tables = load_tables(
        spark, source, "purchase_orders", "products", "vendor_profiles"
    )
    job = LateOrderWatchlist(
        spark, out or new_scratch_path(spark, "watchlist"), *tables, thresholds
    )
    return run_until_caught_up(job, source, batches)


def stream_vendor_scorecard(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Maintain a weekly on-time scorecard per vendor, retracting corrected or deleted deliveries."""
    vendors_df = load_table(spark, source, "vendor_profiles")
    job = WeeklyVendorScorecard(
        spark,
        out or new_scratch_path(spark, "weekly_scorecard"),
        vendors_df,
        thresholds,
    )
    return run_until_caught_up(job, source, batches)


def stream_safety_stock_alerts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Alert when stock movements reduce a product to its safety stock level, and again when it recovers."""
    tables = load_tables(spark, source, "inventory", "products")
    job = SafetyStockAlerts(
        spark, out or new_scratch_path(spark, "stock_alerts"), *tables, report_date
    )
    return run_until_caught_up(job, source, batches)


def stream_receipt_matching(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = DEFAULT_BATCHES,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Match delivery notices with warehouse receipts to detect missing, short and excess deliveries."""
    return run_until_caught_up(
        ReceiptMatching(
            spark, out or new_scratch_path(spark, "receipt_matching"), report_date
        ),
        source,
        batches,
    )
