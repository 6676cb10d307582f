"""Streaming jobs that maintain purchasing tables from the purchase order change feed.

The state store holds the latest update for each changed order, including deletes, so a batch sees an order's
current state even when updates arrive out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import week_start
from stockwarden.functions.numbers import scaled_ratio
from stockwarden.functions.supply import (
    EXACT_MONEY,
    is_delivered,
    is_late,
    meets_target,
    on_time_rate,
    cast_output_amount,
)
from stockwarden.operators.changes import UPDATE_ORDER, get_latest_updates
from stockwarden.operators.joins import filter_by_existing_keys, union_by_name
from stockwarden.operators.purchasing import late_orders
from stockwarden.session import run_concurrently
from stockwarden.streaming.job import StreamJob

_DELIVERY_COLUMNS = (
    "po_id",
    *UPDATE_ORDER,
    "is_delete",
    "vendor_id",
    "status",
    "expected_delivery",
    "actual_delivery",
)


class LateOrderWatchlist(StreamJob):
    """Maintain a table of late and in-transit orders, seeded from `orders` and updated from the change feed."""

    feeds = {
        "po_updates": (
            *_DELIVERY_COLUMNS,
            "product_id",
            "order_date",
            "quantity_ordered",
            "unit_cost",
        )
    }
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        orders: DataFrame,
        products: DataFrame,
        vendors: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, out)
        self.orders = orders
        self.products = products
        self.vendors = vendors
        self.thresholds = thresholds
        self.table = self.keyed_table(
            "late_order_watchlist",
            "po_id string, product_name string, vendor_name string, status string, expected_delivery date, "
            f"days_late int, order_value {EXACT_MONEY}",
            ["po_id"],
        )

    def _watched(self, orders: DataFrame) -> DataFrame:
        return late_orders(orders, self.products, self.vendors, self.thresholds)

    def start(self, *feeds: DataFrame, interval: str | None = None) -> StreamingQuery:
        self.table.seed(self._watched(self.orders))
        return super().start(*feeds, interval=interval)

    def transform(self, updates_df: DataFrame) -> DataFrame:
        return get_latest_updates(updates_df)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        changes_df = self.stage(batch_df)
        self.table.commit(
            version,
            self._watched(changes_df.filter("NOT is_delete")),
            deletes=changes_df,
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "order_value", cast_output_amount("order_value")
        )


class WeeklyVendorScorecard(StreamJob):
    """Maintain on-time metrics per vendor and delivery week, retracting corrected or deleted deliveries.

    The job stores each order's latest contribution, so a batch updates only the affected weeks.
    """

    feeds = {"po_updates": _DELIVERY_COLUMNS}
    output_mode = "update"
    _KEYS = ("week_start", "vendor_id")
    _SUMS = ("delivered_orders", "late_deliveries", "total_days_late")

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        vendors: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, out)
        self.vendors = vendors
        self.thresholds = thresholds
        self.counted = self.keyed_table(
            "counted_deliveries",
            "po_id string, vendor_id bigint, week_start date, days_late int",
            ["po_id"],
        )
        self.table = self.keyed_table(
            "weekly_vendor_scorecard",
            "vendor_id bigint, week_start date, delivered_orders bigint, late_deliveries bigint, "
            "total_days_late bigint, on_time_rate_pct double, avg_days_late double, meets_target boolean",
            self._KEYS,
        )

    def transform(self, updates_df: DataFrame) -> DataFrame:
        return get_latest_updates(updates_df)

    def _contribution(self, deliveries_df: DataFrame, sign: int) -> DataFrame:
        metrics = (
            lit(1),
            is_late(self.thresholds.vendor_grace_days).cast("int"),
            col("days_late"),
        )
        return deliveries_df.select(
            *self._KEYS,
            *((metric * sign).alias(name) for metric, name in zip(metrics, self._SUMS)),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        changes_df = self.stage(batch_df)
        delivered_df = changes_df.filter(is_delivered()).filter(
            "NOT is_delete AND days_late IS NOT NULL"
        )
        with_week_df = delivered_df.withColumn(
            "week_start", week_start("actual_delivery")
        )
        upserted_df, retracted_df = run_concurrently(
            self.spark,
            lambda: self.counted.commit(
                version,
                filter_by_existing_keys(with_week_df, self.vendors, "vendor_id"),
                deletes=changes_df,
            ),
            lambda: self.stage(
                self.counted.find(changes_df.select("po_id"), before=version)
            ),
        )

        deltas_df = union_by_name(
            [self._contribution(upserted_df, 1), self._contribution(retracted_df, -1)]
        )
        weekly_metrics_df = (
            union_by_name(
                [
                    deltas_df,
                    self.table.find(deltas_df.select(*self._KEYS), before=version),
                ]
            )
            .groupBy(*self._KEYS)
            .agg(*(F.sum(name).alias(name) for name in self._SUMS))
            .withColumns(
                {
                    "on_time_rate_pct": on_time_rate(),
                    "avg_days_late": scaled_ratio(
                        1, "total_days_late", "delivered_orders"
                    ),
                    "meets_target": meets_target(
                        on_time_rate(), self.thresholds.on_time_target
                    ),
                }
            )
        )
        self.table.commit(version, weekly_metrics_df, keep=col("delivered_orders") > 0)

    def result(self) -> DataFrame:
        return self.table.read().drop("total_days_late")
