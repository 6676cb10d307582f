"""Streaming checks on warehouse stock movements."""

import math
import sys
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros

from stockwarden.functions.dates import MICROS_PER_HOUR, utc_midnight
from stockwarden.functions.supply import is_delivered
from stockwarden.operators.changes import UPDATE_ORDER
from stockwarden.operators.joins import (
    broadcast_if_small,
    lookup,
    filter_matching_rows,
    union_by_name,
)
from stockwarden.operators.ordering import earliest_per_key
from stockwarden.operators.warehouses import safety_stock_alerts
from stockwarden.session import run_concurrently
from stockwarden.streaming.job import StreamJob
from stockwarden.streaming.journal import Journal, count_rows_per_day


class SafetyStockAlerts(StreamJob):
    """Alert when movements after `book_date` take a product down to its safety stock or back above it.

    A late-arriving movement changes every subsequent balance. Each batch therefore replays a product's ledger
    from its earliest new movement and replaces the alerts in that time range; older history is not read.
    """

    feeds = {"stock_movements": ("movement_id", "product_id", "quantity", "moved_at")}

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        inventory: DataFrame,
        products: DataFrame,
        book_date: date,
    ) -> None:
        super().__init__(spark, out)
        self.first_day = book_date + timedelta(days=1)
        stock = inventory.join(products, "product_id")
        self.stock = stock.select(
            "product_id", "current_stock", "safety_stock"
        ).dropna()
        columns = self.feeds["stock_movements"]
        self.ledger = Journal(
            spark, self.path("ledger"), "stock_movements", "moved_at", columns
        )
        self.balances = self.keyed_table(
            "balances",
            "product_id bigint, closing bigint, safety_stock bigint, since timestamp",
            ["product_id"],
        )
        self.table = self.keyed_table(
            "safety_stock_alerts",
            "movement_id bigint, product_id bigint, moved_at timestamp, alert string, balance bigint, "
            "safety_stock bigint",
            ["product_id", "movement_id"],
        )

    def transform(self, movements: DataFrame) -> DataFrame:
        valid_movements = movements.dropna(subset=["product_id", "quantity"])
        return valid_movements.filter(col("moved_at") >= utc_midnight(self.first_day))

    def apply(self, batch: DataFrame, version: int) -> None:
        if not (daily_counts := count_rows_per_day(batch, "moved_at")):
            return
        new_movements = self.ledger.append_unseen(version, batch, daily_counts)
        previous_balances = self.balances.find(
            new_movements.select("product_id"), before=version, columns=["closing"]
        )
        updated_balances = self.balances.commit(
            version,
            new_movements.groupBy("product_id")
            .agg(F.min("moved_at").alias("since"), F.sum("quantity").alias("added"))
            .join(self.stock, "product_id")
            .join(previous_balances, "product_id", "left")
            .withColumn("closing", expr("coalesce(closing, current_stock) + added")),
        )

        def filter_to_replay_range(df: DataFrame, *columns: str) -> DataFrame:
            replay_ranges = broadcast_if_small(
                updated_balances.select("product_id", "since", *columns),
                sum(daily_counts.values()),
            )
            return (
                lookup(df, replay_ranges, ["product_id"])
                .filter("moved_at >= since")
                .drop("since")
            )

        replayed_movements = filter_to_replay_range(
            self.ledger.read(version + 1, range(min(daily_counts), sys.maxsize)),
            "safety_stock",
            "closing",
        )
        stale_alerts = filter_to_replay_range(
            self.table.find(
                updated_balances.select("product_id"),
                before=version,
                columns=["moved_at"],
            )
        )
        self.table.commit(
            version, safety_stock_alerts(replayed_movements), deletes=stale_alerts
        )


class ReceiptMatching(StreamJob):
    """Match each order's first delivery notice after `book_date` to receipts in the surrounding time window.

    Either side may arrive first, and notices may arrive out of order, which requires retractions that a
    stream-stream join cannot emit. Each batch recomputes the matches for every order it references.
    """

    _NOTICE = ("po_id", "vendor_id", "noticed_at", "update_id", "quantity_ordered")
    _RECEIPT = ("po_id", "movement_id", "quantity", "moved_at")
    _UPDATE = (
        "po_id",
        *UPDATE_ORDER,
        "is_delete",
        "status",
        "actual_delivery",
        "vendor_id",
        "quantity_ordered",
    )
    feeds = {"po_updates": _UPDATE, "stock_movements": (*_RECEIPT, "kind")}

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        book_date: date,
        hours_before: int = 24,
        hours_after: int = 72,
    ) -> None:
        super().__init__(spark, out)
        self.book_date = book_date
        self.hours_before = hours_before
        self.hours_after = hours_after
        self.receipts = Journal(
            spark, self.path("receipts"), "stock_movements", "moved_at", self._RECEIPT
        )
        self.table = self.keyed_table(
            "receipt_matches",
            "po_id string, vendor_id bigint, noticed_at timestamp, update_id bigint, quantity_ordered bigint, "
            "receipt_count bigint, units_received bigint, outcome string",
            ["po_id"],
        )

    def transform(self, updates: DataFrame, movements: DataFrame) -> DataFrame:
        notices = (
            updates.filter(is_delivered() & (col("actual_delivery") > self.book_date))
            .filter("NOT is_delete AND quantity_ordered > 0")
            .withColumnRenamed("changed_at", "noticed_at")
        )
        receipts = movements.filter("kind = 'receipt'").dropna(
            subset=["po_id", "quantity"]
        )
        return union_by_name(
            [notices.select(*self._NOTICE), receipts.select(*self._RECEIPT)]
        )

    def _record_receipts(self, batch: DataFrame, version: int) -> None:
        receipts = batch.filter("movement_id IS NOT NULL")
        if daily_counts := count_rows_per_day(receipts, "moved_at"):
            self.receipts.append_unseen(version, receipts, daily_counts)

    def _first_notices(
        self, batch: DataFrame, version: int
    ) -> tuple[DataFrame, set[int]]:
        """Return the earliest notice for each order in the batch, and the days to scan for matching receipts."""
        existing_matches = self.table.find(batch.select("po_id"), before=version)
        candidates = union_by_name(
            [existing_matches, batch.filter("update_id IS NOT NULL")]
        ).select(*self._NOTICE)
        notices = self.stage(
            earliest_per_key(candidates, ["po_id"], ["noticed_at", "update_id"])
        )
        day_offsets = range(
            -math.ceil(self.hours_before / 24), math.ceil(self.hours_after / 24) + 1
        )
        return notices, {
            day + offset
            for day in count_rows_per_day(notices, "noticed_at")
            for offset in day_offsets
        }

    def apply(self, batch: DataFrame, version: int) -> None:
        batch = self.stage(batch)
        _, (notices, receipt_days) = run_concurrently(
            self.spark,
            partial(self._record_receipts, batch, version),
            partial(self._first_notices, batch, version),
        )
        if not receipt_days:
            return

        candidate_receipts = filter_matching_rows(
            self.receipts.read(version + 1, receipt_days), notices.select("po_id")
        )
        offset_micros = unix_micros("moved_at") - unix_micros("noticed_at")
        receipt_totals = (
            lookup(candidate_receipts, notices, ["po_id"])
            .filter(
                offset_micros.between(
                    -self.hours_before * MICROS_PER_HOUR,
                    self.hours_after * MICROS_PER_HOUR,
                )
            )
            .groupBy("po_id")
            .agg(
                count("*").alias("receipt_count"),
                F.sum("quantity").alias("units_received"),
            )
        )
        outcome_expr = """
            CASE
                WHEN receipt_count = 0 THEN 'missing'
                WHEN units_received < quantity_ordered THEN 'short'
                WHEN units_received = quantity_ordered THEN 'complete'
                ELSE 'excess'
            END
        """
        matches = notices.join(receipt_totals, "po_id", "left").fillna(
            0, ["receipt_count", "units_received"]
        )
        self.table.commit(version, matches.withColumn("outcome", expr(outcome_expr)))

    def result(self) -> DataFrame:
        return self.table.read().drop("update_id")
