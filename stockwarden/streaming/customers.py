"""Streaming service-level metrics computed from customer order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.dates import MICROS_PER_HOUR, epoch_period_index, utc_day
from stockwarden.functions.numbers import percent, sum_or_zero
from stockwarden.functions.supply import is_backorder, misses_target, units_short
from stockwarden.operators.fulfillment import aggregate_fill_metrics
from stockwarden.operators.joins import filter_by_existing_keys, union_by_name
from stockwarden.session import run_concurrently
from stockwarden.sources.schemas import SCHEMAS
from stockwarden.streaming.job import StreamJob
from stockwarden.streaming.journal import Journal, count_rows_per_day

_QUANTITY_COLUMNS = ("quantity_requested", "quantity_fulfilled")


class FillRates(StreamJob):
    """Maintain a running fill rate per known product. The state store holds one aggregate row per product."""

    feeds = {
        "customer_orders": (
            "order_id",
            "product_id",
            *_QUANTITY_COLUMNS,
            "fulfillment_status",
        )
    }
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        products: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, out)
        self.products = products
        self.thresholds = thresholds
        self.table = self.keyed_table(
            "fill_rates",
            "product_id bigint, total_orders bigint, total_requested bigint, total_fulfilled bigint, "
            "fill_rate_pct double, backorder_count bigint, below_target boolean",
            ["product_id"],
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return aggregate_fill_metrics(lines_df).withColumn(
            "below_target", misses_target("fill_rate_pct", self.thresholds.fill_target)
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.commit(
            version,
            filter_by_existing_keys(self.stage(batch_df), self.products, "product_id"),
        )


class FillAlerts(StreamJob):
    """Alert on products below the fill target over multi-week sliding windows that start every Monday.

    An alert is retracted if later order lines invalidate it. The state store holds sums per product and window.
    By default, arbitrarily late data is accepted, so state is never evicted. Setting `close_after_days` adds a
    watermark that finalizes a window and evicts its state once event time is that many days past its end.
    """

    feeds = {"customer_orders": ("product_id", "ordered_at", *_QUANTITY_COLUMNS)}
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        window_weeks: int = 4,
        min_lines: int = 5,
        close_after_days: int | None = None,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, out)
        self.window_weeks = window_weeks
        self.min_lines = min_lines
        self.close_after_days = close_after_days
        self.thresholds = thresholds
        self.table = self.keyed_table(
            "fill_alerts",
            "product_id bigint, window_start date, line_count bigint, units_requested bigint, "
            "units_fulfilled bigint, fill_rate_pct double",
            ["window_start", "product_id"],
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        if self.close_after_days is not None:
            lines_df = lines_df.withWatermark(
                "ordered_at", f"{self.close_after_days} days"
            )
        # Windows align to the Unix epoch, a Thursday; a four-day offset starts them on Monday 00:00 UTC.
        window = F.window(
            "ordered_at", f"{self.window_weeks} weeks", "1 week", startTime="4 days"
        )
        requested = F.sum("quantity_requested")
        fulfilled = F.sum("quantity_fulfilled")
        return (
            lines_df.dropna()
            .groupBy("product_id", window)
            .agg(
                count("*").alias("line_count"),
                requested.alias("units_requested"),
                fulfilled.alias("units_fulfilled"),
                percent(fulfilled, requested).alias("fill_rate_pct"),
            )
            .withColumn("window_start", utc_day("window.start"))
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        windows_df = self.stage(batch_df.filter(col("line_count") >= self.min_lines))
        should_alert = (col("units_requested") > 0) & misses_target(
            "fill_rate_pct", self.thresholds.fill_target
        )
        non_alerting_keys_df = windows_df.filter(~should_alert).select(
            "product_id", "window_start"
        )
        retracted_df = self.table.find(non_alerting_keys_df, before=version, columns=[])
        self.table.commit(
            version, windows_df.filter(should_alert), deletes=retracted_df
        )


class DailyService(StreamJob):
    """Maintain daily fill metrics per warehouse, deduplicating lines and quarantining undated or very late ones."""

    feeds = {"customer_orders": tuple(SCHEMAS["customer_orders"])}
    _KEYS = ("order_day", "warehouse_id")
    _SUMS = ("line_count", "units_requested", "units_fulfilled", "backorder_count")

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        warehouses: DataFrame,
        max_delay_hours: int = 72,
    ) -> None:
        super().__init__(spark, out)
        self.warehouses = warehouses
        self.max_delay_hours = max_delay_hours
        columns = self.feeds["customer_orders"]
        self.seen = Journal(
            spark, self.path("seen_lines"), "customer_orders", "received_at", columns
        )
        self.table = self.keyed_table(
            "daily_service",
            "warehouse_id bigint, order_day date, territory string, line_count bigint, units_requested bigint, "
            "units_fulfilled bigint, fill_rate_pct double, backorder_count bigint",
            self._KEYS,
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if not (daily_counts := count_rows_per_day(batch_df, "received_at")):
            return
        delay_micros = unix_micros("received_at") - unix_micros("ordered_at")
        is_on_time = coalesce(
            delay_micros <= self.max_delay_hours * MICROS_PER_HOUR, lit(False)
        )
        new_lines_df = self.seen.append_unseen(
            version, batch_df, daily_counts, flag=~is_on_time
        )
        run_concurrently(
            self.spark,
            partial(self._add, new_lines_df.filter("NOT flagged"), version),
            partial(
                self._set_aside, new_lines_df.filter("flagged").drop("flagged"), version
            ),
        )

    def _set_aside(self, lines_df: DataFrame, version: int) -> None:
        lines_df.write.mode("overwrite").parquet(
            self.path(f"set_aside_lines/version={version}")
        )

    def _add(self, lines_df: DataFrame, version: int) -> None:
        deltas_df = lines_df.select(
            "warehouse_id",
            utc_day("ordered_at").alias("order_day"),
            lit(1).alias("line_count"),
            col("quantity_requested").alias("units_requested"),
            col("quantity_fulfilled").alias("units_fulfilled"),
            is_backorder().cast("int").alias("backorder_count"),
            lit(True).alias("changed"),
        )
        daily_metrics_df = (
            union_by_name([deltas_df, self.table.read(before=version)])
            .groupBy(*self._KEYS)
            .agg(
                *(sum_or_zero(name).alias(name) for name in self._SUMS),
                F.max("changed").alias("changed"),
            )
            .filter("changed")
            .withColumn("fill_rate_pct", percent("units_fulfilled", "units_requested"))
        )
        self.table.commit(
            version, daily_metrics_df.join(self.warehouses, "warehouse_id")
        )


class BackorderBursts(StreamJob):
    """Detect shortages by sessionizing each product's backorders into bursts with no gap over `gap_hours`.

    A late-arriving line can merge two bursts. Single-line bursts are also stored, since they may grow later.
    """

    feeds = {
        "customer_orders": (
            "product_id",
            "ordered_at",
            *_QUANTITY_COLUMNS,
            "fulfillment_status",
        )
    }

    def __init__(
        self, spark: SparkSession, out: str, gap_hours: int = 168, min_lines: int = 2
    ) -> None:
        super().__init__(spark, out)
        self.gap_micros = gap_hours * MICROS_PER_HOUR
        self.min_lines = min_lines
        self.table = self.keyed_table(
            "backorder_bursts",
            "product_id bigint, first_at timestamp, last_at timestamp, line_count bigint, units_short bigint",
            ["product_id", "first_at"],
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.dropna(subset=["product_id", "ordered_at"]).filter(
            is_backorder()
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # Lines in the same gap-length period always belong to the same burst. Pre-aggregating them limits the
        # window below to two rows per period, regardless of how many lines a product has.
        period_totals_df = self.stage(
            batch_df.groupBy(
                "product_id",
                epoch_period_index("ordered_at", self.gap_micros).alias("period"),
            ).agg(
                F.min("ordered_at").alias("first_at"),
                F.max("ordered_at").alias("last_at"),
                count("*").alias("line_count"),
                F.sum(units_short()).alias("units_short"),
            )
        )
        product_window = Window.partitionBy("product_id").orderBy("first_at", "period")
        previous_end = F.max("last_at").over(
            product_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = unix_micros("first_at") - unix_micros(previous_end)
        burst_window = Window.partitionBy("product_id", "burst_no")
        # Upsert each burst's first row with the burst totals, and delete the stored bursts merged into it.
        changes_df = (
            union_by_name(
                [
                    period_totals_df,
                    self.table.find(
                        period_totals_df.select("product_id").distinct(), before=version
                    ),
                ]
            )
            .withColumn("begins", coalesce(gap > self.gap_micros, lit(True)))
            .withColumn("burst_no", count_if("begins").over(product_window))
            .withColumns(
                {
                    "new_pieces": count("period").over(burst_window),
                    "last_at": F.max("last_at").over(burst_window),
                    "line_count": F.sum("line_count").over(burst_window),
                    "units_short": F.sum("units_short").over(burst_window),
                }
            )
            .filter("new_pieces > 0 AND (begins OR period IS NULL)")
        )
        self.table.commit(version, changes_df, keep=col("begins"))

    def result(self) -> DataFrame:
        return self.table.read().filter(col("line_count") >= self.min_lines)
