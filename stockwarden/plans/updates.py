"""Jobs that incrementally update stored tables, and queries that compare results between two runs."""

from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from stockwarden.config import DEFAULT_REPORT_DATE, DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import utc_midnight
from stockwarden.operators import actions, changes, kpis
from stockwarden.operators.inventory import inventory_risk
from stockwarden.operators.joins import union_entities
from stockwarden.operators.vendors import vendor_performance
from stockwarden.operators.warehouses import roll_forward
from stockwarden.session import run_concurrently, materialize, new_scratch_path
from stockwarden.sources import files
from stockwarden.sources.keyed_table import KeyedTable
from stockwarden.sources.sinks import write_table
from stockwarden.sources.tables import load_tables


def arrival_batches(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split a feed by `received_at` into at most `batches` batches of similar size, earliest first."""
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    percentiles = [i / batches for i in range(1, batches + 1)]
    cutoffs = (
        feed.agg(
            percentile_approx(unix_micros("received_at"), percentiles, 1000)
        ).first()[0]
        or []
    )
    cutoff_filters = [
        col("received_at") <= timestamp_micros(lit(cutoff))
        for cutoff in sorted(set(cutoffs))[:-1]
    ]
    return [
        feed.filter(~prev & curr)
        for prev, curr in pairwise([lit(False), *cutoff_filters, lit(True)])
    ]


def merge_po_updates(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    batches: int = 3,
    since: date | None = None,
) -> DataFrame:
    """Merge the change feed in batches into an order book initialized from `purchase_orders`.

    Each batch writes only the changed orders and commits atomically. A later run with the same `out`
    resumes from the existing order book, and replaying an update is a no-op. Pass `since` on such a run
    to skip updates received before that date.
    """
    orders, updates = load_tables(spark, source, "purchase_orders", "po_updates")
    if since:
        updates = updates.filter(col("received_at") >= utc_midnight(since))
    seed_df = changes.init_order_book(orders)
    order_book = KeyedTable(
        spark,
        files.child(out or new_scratch_path(spark, "orders"), "order_book"),
        seed_df.schema,
        ["po_id"],
    )
    _, batch_dfs = run_concurrently(
        spark,
        partial(order_book.seed, seed_df),
        partial(arrival_batches, updates, batches),
    )
    for batch_df in batch_dfs:
        existing_df = order_book.find(
            batch_df.select("po_id"), columns=["origin", *changes.UPDATE_ORDER]
        )
        order_book.commit(
            order_book.next_version(), changes.get_upsert_rows(existing_df, batch_df)
        )
    return order_book.read().filter("NOT is_delete").select(*orders.columns, "origin")


def po_version_history(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write the full version history of each purchase order for point-in-time queries."""
    history = changes.version_history(
        *load_tables(spark, source, "purchase_orders", "po_updates")
    )
    return write_table(
        history, out or new_scratch_path(spark, "order_history"), "po_version_history"
    )


def reschedule_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Summarize how often, how far and why vendors postpone promised dates, which the on-time rate does not show."""
    return changes.reschedule_reasons(
        *load_tables(spark, source, "purchase_orders", "po_updates")
    )


def first_promise_scorecard(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare on-time rates by original promised date with the standard rates, for deliveries after `report_date`."""
    tables = load_tables(
        spark, source, "purchase_orders", "po_updates", "vendor_profiles"
    )
    return changes.first_promise_scorecard(
        *tables, report_date + timedelta(days=1), thresholds
    )


def refresh_vendor_scorecard(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Refresh the stored scorecard from the change feed and report which vendors crossed the on-time target.

    Each run writes baseline counts from the current `purchase_orders`, adjusts the vendors affected by the
    feed, and upserts those whose stored counts differ. The job is idempotent, and a rerun matches a fresh
    run even if the orders or thresholds have changed in between.
    """
    orders, updates, vendors = load_tables(
        spark, source, "purchase_orders", "po_updates", "vendor_profiles"
    )
    out = out or new_scratch_path(spark, "scorecard")
    baseline_df = write_table(
        changes.count_vendor_orders(orders, thresholds), out, "old_vendor_tallies"
    )
    table = KeyedTable(
        spark, files.child(out, "vendor_tallies"), baseline_df.schema, ["vendor_id"]
    )
    refreshed_df = changes.refresh_vendor_counts(
        baseline_df, orders, updates, thresholds
    )
    _, new_df = run_concurrently(
        spark, partial(table.seed, baseline_df), partial(materialize, refreshed_df)
    )
    existing_df = table.read()
    table.commit(
        table.next_version(),
        new_df.subtract(existing_df),
        deletes=existing_df.join(new_df, "vendor_id", "left_anti"),
    )
    return changes.compare_vendor_counts(baseline_df, table.read(), vendors, thresholds)


def action_changes(
    spark: SparkSession,
    source: str,
    report_date: date = DEFAULT_REPORT_DATE,
    weeks: int = 8,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare stock and vendor actions before and after applying order updates and `weeks` of stock movements."""
    products, vendors, inventory, orders, updates, movements = load_tables(
        spark,
        source,
        "products",
        "vendor_profiles",
        "inventory",
        "purchase_orders",
        "po_updates",
        "stock_movements",
    )

    def build_findings(stock: DataFrame, order_book: DataFrame) -> DataFrame:
        risk = inventory_risk(products, stock, thresholds)
        scorecard = vendor_performance(order_book, vendors, thresholds)
        return union_entities(
            [
                actions.stock_findings(risk),
                actions.vendor_findings(scorecard, thresholds),
            ]
        )

    closing_stock = roll_forward(
        inventory, movements, report_date + timedelta(days=1), weeks
    )
    return actions.action_changes(
        build_findings(inventory, orders),
        build_findings(closing_stock, changes.apply_updates(orders, updates)),
    )


def backfill_weekly_kpis(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    first_week: date | None = None,
    last_week: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backfill delivery and fill KPIs for a range of weeks and return the full history.

    `first_week` and `last_week` accept any date in the week; omit either to leave that end unbounded. The range
    is replaced atomically, so an interrupted run leaves no gaps or duplicates. Other weeks are unchanged.
    """
    start = first_week and first_week - timedelta(days=first_week.weekday())
    end = last_week and last_week + timedelta(days=7 - last_week.weekday())

    def filter_date_range(df: DataFrame, column: str, to_bound=lit) -> DataFrame:
        df = df.filter(col(column) >= to_bound(start)) if start else df
        return df.filter(col(column) < to_bound(end)) if end else df

    orders, order_lines = load_tables(
        spark, source, "purchase_orders", "customer_orders"
    )
    orders = filter_date_range(orders, "actual_delivery")
    order_lines = filter_date_range(order_lines, "ordered_at", utc_midnight)
    weekly_kpis = kpis.weekly_kpis(orders, order_lines, thresholds)
    folder = files.child(out or new_scratch_path(spark, "kpis"), "weekly_kpis")
    history = KeyedTable(spark, folder, weekly_kpis.schema, ["week_start"])
    history.commit(
        history.next_version(),
        weekly_kpis,
        deletes=filter_date_range(history.read(), "week_start"),
    )
    return history.read()
