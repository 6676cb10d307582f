"""Warehouse stock operators for the movement ledger, physical counts and reconciliation with book stock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import in_date_range, utc_day, utc_midnight
from stockwarden.functions.numbers import coalesce_zero, percent, sum_or_zero
from stockwarden.functions.supply import days_of_supply, is_delivered, is_late
from stockwarden.operators.joins import filter_by_existing_keys, union_by_name
from stockwarden.operators.ordering import latest_per_key, with_window_columns
from stockwarden.session import materialize

STOCK_LOCATION_KEYS = ["product_id", "warehouse_id"]
MOVEMENT_ORDER = ["moved_at", "movement_id"]


def deduplicate_movements(movements: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate movements, dropping rows with a null product or quantity."""
    valid_movements = movements.dropna(subset=["product_id", "quantity"])
    return valid_movements.select(
        "movement_id", "product_id", "quantity", *extra_columns
    ).distinct()


def get_latest_counts(counts: DataFrame, before: date | None = None) -> DataFrame:
    """Return the latest completed count per product and warehouse, optionally before a UTC date (exclusive)."""
    completed = counts.filter("counted_units IS NOT NULL")
    if before:
        completed = completed.filter(col("counted_at") < utc_midnight(before))
    return latest_per_key(completed, STOCK_LOCATION_KEYS, ["counted_at", "count_id"])


def roll_forward(
    inventory: DataFrame, movements: DataFrame, start_date: date, weeks: int
) -> DataFrame:
    """Upsert the period's net movements into the inventory snapshot, setting demand to average weekly units issued."""
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, got {weeks}")
    period_movements = movements.filter(
        in_date_range("moved_at", start_date, start_date + timedelta(weeks=weeks))
    )
    movement_totals = (
        deduplicate_movements(period_movements, "kind")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("net"),
            expr("sum(IF(kind = 'issue', -quantity, 0)) AS issued"),
        )
    )
    has_no_movements = isnull("net")
    return (
        inventory.withColumn("stored", lit(True))
        .join(movement_totals, "product_id", "full")
        .withColumns(
            {
                "current_stock": coalesce(
                    coalesce_zero("current_stock") + col("net"), "current_stock"
                ),
                "weekly_demand_avg": coalesce(
                    F.round(col("issued") / weeks).cast("bigint"), "weekly_demand_avg"
                ),
            }
        )
        .select(
            "product_id",
            "current_stock",
            "weekly_demand_avg",
            when(has_no_movements, col("days_of_supply"))
            .otherwise(days_of_supply())
            .alias("days_of_supply"),
            when(has_no_movements, "kept")
            .when(col("stored"), "updated")
            .otherwise("inserted")
            .alias("origin"),
        )
    )


def reconcile_counts(
    counts: DataFrame, inventory: DataFrame, products: DataFrame, book_date: date
) -> DataFrame:
    """Reconcile book stock with counts through `book_date`, flagging products that only the counts show as critical."""
    count_totals = (
        get_latest_counts(counts, before=book_date + timedelta(days=1))
        .groupBy("product_id")
        .agg(
            count("*").alias("warehouse_count"),
            F.sum("counted_units").alias("counted_stock"),
        )
    )
    return (
        count_totals.join(
            inventory.selectExpr("product_id", "current_stock AS book_stock"),
            "product_id",
            "full",
        )
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(warehouse_count, 0) AS warehouse_count",
            "counted_stock",
            "book_stock",
            "counted_stock - book_stock AS difference",
            """
            CASE
                WHEN counted_stock IS NULL THEN 'not counted'
                WHEN book_stock IS NULL THEN 'not in books'
                WHEN counted_stock = book_stock THEN 'match'
                WHEN counted_stock < book_stock THEN 'short'
                ELSE 'over'
            END AS outcome
            """,
            "coalesce(counted_stock <= safety_stock AND safety_stock < book_stock, false) AS hidden_critical",
        )
    )


def count_variances(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute the variance not explained by movements between consecutive counts of each stock location.

    Counts and movements are unioned into one timeline. Grouping by the previous count produces one row
    per interval, covering the movements since that count and the next count itself.
    """
    count_events = counts.filter("counted_units IS NOT NULL").withColumnRenamed(
        "counted_at", "happened_at"
    )
    movement_events = deduplicate_movements(
        movements, "warehouse_id", "moved_at"
    ).withColumnRenamed("moved_at", "happened_at")
    # A movement has a null count_id, so it sorts before a count with the same timestamp and is included in that count.
    timeline = with_window_columns(
        materialize(union_by_name([count_events, movement_events])),
        STOCK_LOCATION_KEYS,
        ["happened_at", "count_id", "movement_id"],
        before={"previous_count_id": "count_id", "previous_units": "counted_units"},
    )
    return (
        timeline.filter("previous_count_id IS NOT NULL")
        .groupBy(*STOCK_LOCATION_KEYS, "previous_count_id", "previous_units")
        .agg(
            F.max("count_id").alias("count_id"),
            F.max("counted_units").alias("counted_units"),
            sum_or_zero("quantity").alias("net_movement"),
        )
        .filter("count_id IS NOT NULL")
        .selectExpr(
            "count_id",
            *STOCK_LOCATION_KEYS,
            "previous_count_id",
            "net_movement",
            "previous_units + net_movement AS expected_units",
            "counted_units",
            "counted_units - previous_units - net_movement AS unexplained_units",
        )
    )


def stockout_episodes(
    counts: DataFrame, movements: DataFrame, start_date: date
) -> DataFrame:
    """Find intervals of zero or negative balance from `start_date` onward for stock locations with a prior count."""
    start_ts = utc_midnight(start_date)
    opening_balances = get_latest_counts(counts, before=start_date).select(
        *STOCK_LOCATION_KEYS,
        start_ts.alias("moved_at"),
        col("counted_units").alias("quantity"),
        lit(1).alias("is_opening"),
    )
    period_movements = deduplicate_movements(
        movements.filter(col("moved_at") >= start_ts), "warehouse_id", "moved_at"
    )
    entries = materialize(union_by_name([opening_balances, period_movements]))
    ledger = with_window_columns(
        entries,
        STOCK_LOCATION_KEYS,
        MOVEMENT_ORDER,
        totals={"balance": "quantity", "opened": "is_opening"},
    )
    # Keep only entries that start, continue or end a stockout before numbering the episodes.
    stockout_entries = materialize(
        ledger.withColumn(
            "was_out", expr("is_opening IS NULL AND balance - quantity <= 0")
        )
        .filter("opened = 1 AND (was_out OR balance <= 0)")
        .selectExpr(
            *STOCK_LOCATION_KEYS,
            *MOVEMENT_ORDER,
            "balance",
            "int(NOT was_out) AS begins",
        )
    )
    return (
        with_window_columns(
            stockout_entries,
            STOCK_LOCATION_KEYS,
            MOVEMENT_ORDER,
            totals={"episode_no": "begins"},
        )
        .groupBy(*STOCK_LOCATION_KEYS, expr("int(episode_no) AS episode_no"))
        .agg(
            F.min("moved_at").alias("started_at"),
            expr("max(IF(balance > 0, moved_at, NULL)) AS ended_at"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def safety_stock_alerts(movements: DataFrame) -> DataFrame:
    """Return movements that take a product's balance to or below its safety stock, or back above it.

    `movements` must hold each product's latest movements, deduplicated, with its `safety_stock` and `closing`
    balance. Running balances are derived backwards from `closing`, so earlier history is not needed.
    """
    newest_first = ["-unix_micros(moved_at)", "~movement_id"]
    return (
        with_window_columns(
            materialize(movements),
            ["product_id"],
            newest_first,
            totals={"from_here_on": "quantity"},
        )
        .withColumn("balance", expr("closing - from_here_on + quantity"))
        .filter("(balance <= safety_stock) != (balance - quantity <= safety_stock)")
        .selectExpr(
            "movement_id",
            "product_id",
            "moved_at",
            "IF(balance <= safety_stock, 'critical', 'recovered') AS alert",
            "balance",
            "safety_stock",
        )
    )


def on_time_in_full(
    orders: DataFrame, movements: DataFrame, vendors: DataFrame, start_date: date
) -> DataFrame:
    """Compute on-time in-full (OTIF) metrics per vendor for deliveries on or after `start_date`.

    Unlike the scorecard, this verifies delivered quantities against warehouse receipts.
    """
    receipt_totals = (
        movements.filter("kind = 'receipt' AND po_id IS NOT NULL")
        .select("movement_id", "po_id", "quantity")
        .distinct()
        .groupBy("po_id")
        .agg(F.sum("quantity").alias("received"))
    )
    on_time = ~is_late()
    in_full = col("received") >= col("quantity_ordered")
    vendor_metrics = (
        orders.filter(
            is_delivered()
            & (col("actual_delivery") >= start_date)
            & (col("quantity_ordered") > 0)
        )
        .join(receipt_totals, "po_id", "left")
        .groupBy("vendor_id")
        .agg(
            count("*").alias("delivered_orders"),
            count_if(on_time).alias("on_time"),
            count_if(in_full).alias("in_full"),
            percent(count_if(on_time & in_full), count("*")).alias(
                "on_time_in_full_pct"
            ),
        )
    )
    return filter_by_existing_keys(vendor_metrics, vendors, "vendor_id")


def tier_outcomes(
    risk: DataFrame,
    movements: DataFrame,
    book_date: date,
    weeks: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backtest the risk tiers as of `book_date` against actual stockouts in the following `weeks`.

    A stockout is the first day a product closes with no stock. Products that start with none are counted as
    `already_out` and excluded from the stockout metrics. `ran_out_soon` counts stockouts within
    `thresholds.stockout_days`. Products with null stock are dropped.
    """
    start_date = book_date + timedelta(days=1)
    period_movements = movements.filter(
        in_date_range("moved_at", start_date, start_date + timedelta(weeks=weeks))
    )
    opening_stock = risk.filter("current_stock IS NOT NULL").select(
        "product_id", "risk_level", "current_stock"
    )
    daily_totals = (
        deduplicate_movements(period_movements, "moved_at")
        .groupBy(
            "product_id", datediff(utc_day("moved_at"), lit(book_date)).alias("day_no")
        )
        .agg(F.sum("quantity").alias("net"))
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of movement volume.
    product_outcomes = (
        opening_stock.join(daily_totals, "product_id", "left")
        .withColumn(
            "balance",
            expr(
                "current_stock + sum(net) OVER (PARTITION BY product_id ORDER BY day_no)"
            ),
        )
        .groupBy("product_id", "risk_level", expr("current_stock > 0 AS had_stock"))
        .agg(expr("min(IF(current_stock > 0 AND balance <= 0, day_no, NULL)) AS days"))
    )
    return product_outcomes.groupBy("risk_level").agg(
        count("*").alias("product_count"),
        count_if(~col("had_stock")).alias("already_out"),
        count_if(col("days") <= thresholds.stockout_days).alias("ran_out_soon"),
        count("days").alias("ran_out"),
        percent(count("days"), count_if("had_stock")).alias("ran_out_pct"),
        avg("days").alias("mean_days_to_stockout"),
    )
