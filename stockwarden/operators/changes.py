"""Purchase order change data capture (CDC): current state, version history, and scorecard impact.

Each update contains the full order after the change. Updates are applied by `changed_at` and then
`update_id` rather than arrival time, so late-arriving and duplicate updates are safe.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.labels import ascii_lower
from stockwarden.functions.numbers import coalesce_zero
from stockwarden.functions.supply import (
    is_delivered,
    is_late,
    meets_target,
    misses_target,
    on_time_rate,
)
from stockwarden.operators.joins import filter_by_existing_keys, union_by_name
from stockwarden.operators.ordering import (
    earliest_per_key,
    latest_per_key,
    with_window_columns,
)
from stockwarden.operators.purchasing import with_days_late
from stockwarden.session import materialize

UPDATE_ORDER = ("changed_at", "update_id")
VENDOR_COUNT_COLUMNS = ("orders", "delivered", "late")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's latest update, including deletes, with `days_late` added. `updates` may be a stream."""
    return with_days_late(
        latest_per_key(updates.drop("received_at", "note"), ["po_id"], UPDATE_ORDER)
    )


def apply_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the purchase order table with all updates applied."""
    latest_updates = get_latest_updates(updates)
    unchanged = orders.join(latest_updates, "po_id", "left_anti")
    return unchanged.unionByName(
        latest_updates.filter("NOT is_delete").select(*orders.columns)
    )


def init_order_book(orders: DataFrame) -> DataFrame:
    """Create a merge target from stored orders, with metadata columns that track each row's last update."""
    return orders.selectExpr(
        "*",
        "'kept' AS origin",
        "false AS is_delete",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS update_id",
    )


def get_upsert_rows(order_book: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows from `updates` to upsert into the order book.

    Deleted orders are kept as tombstones so that an older, late-arriving update cannot restore them.
    """
    existing = order_book.select(
        "po_id",
        col("origin").alias("held_origin"),
        struct(*UPDATE_ORDER).alias("held_since"),
    )
    return (
        get_latest_updates(updates)
        .join(existing, "po_id", "left")
        .filter(isnull("held_since") | (struct(*UPDATE_ORDER) > col("held_since")))
        .withColumn(
            "origin",
            expr("IF(held_origin IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
        .drop("held_origin", "held_since")
    )


def _union_orders_and_updates(
    orders: DataFrame, updates: DataFrame, columns: list[str], *feed_columns: str
) -> DataFrame:
    """Union stored orders with deduplicated updates. Stored rows have a null `changed_at`, so they sort first."""
    changes = updates.select("po_id", *UPDATE_ORDER, *columns, *feed_columns).distinct()
    return materialize(union_by_name([changes, orders.select("po_id", *columns)]))


def version_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every order version with its validity period (SCD Type 2). A delete only closes a version."""
    tracked_cols = [
        "status",
        "expected_delivery",
        "actual_delivery",
        "quantity_ordered",
        "unit_cost",
    ]
    changed_ids = updates.select("po_id").distinct()
    states = _union_orders_and_updates(
        orders.join(changed_ids, "po_id", "left_semi"),
        updates,
        tracked_cols,
        "is_delete",
    )
    versions = with_window_columns(
        states,
        ["po_id"],
        UPDATE_ORDER,
        totals={"version_no": "IF(is_delete, 0, 1)"},
        after={"valid_to": "changed_at"},
    ).filter("is_delete IS NOT TRUE")
    # Most orders never change. They have a single version, so skip the sort for them.
    unchanged = orders.join(changed_ids, "po_id", "left_anti").selectExpr(
        "po_id", "1 AS version_no", *tracked_cols
    )
    return union_by_name([versions, unchanged]).selectExpr(
        "po_id",
        "int(version_no) AS version_no",
        "update_id",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *tracked_cols,
    )


def reschedule_reasons(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate the number and length of delivery postponements by vendor and reason."""
    reason = coalesce(nullif(ascii_lower(trim("note")), lit("")), lit("unknown"))
    upserts = updates.filter("NOT is_delete")
    changed_orders = orders.join(
        upserts.select("po_id").distinct(), "po_id", "left_semi"
    )
    states = _union_orders_and_updates(
        changed_orders, upserts, ["expected_delivery"], "vendor_id", "note"
    )
    # Wrap the date in a struct, which is never null, so a previous version with a null date is not skipped.
    return (
        with_window_columns(
            states,
            ["po_id"],
            UPDATE_ORDER,
            before={"previous": "struct(expected_delivery)"},
        )
        .withColumn("days", datediff("expected_delivery", "previous.expected_delivery"))
        .filter("days > 0 AND vendor_id IS NOT NULL")
        .groupBy("vendor_id", reason.alias("reason"))
        .agg(
            count("*").alias("push_count"),
            countDistinct("po_id").alias("order_count"),
            F.sum("days").alias("days_added"),
            F.max("days").alias("longest_push"),
        )
    )


def first_promise_scorecard(
    orders: DataFrame,
    updates: DataFrame,
    vendors: DataFrame,
    start_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute vendor on-time rates against the latest and first promised dates, for deliveries from `start_date` on.

    A vendor is `masked` if it meets the target only because it rescheduled deliveries.
    """
    states = union_by_name([orders, updates.filter("NOT is_delete")]).filter(
        "expected_delivery IS NOT NULL"
    )
    promises = states.selectExpr(
        "po_id", *UPDATE_ORDER, "expected_delivery AS first_promise"
    )
    grace_days = thresholds.vendor_grace_days
    target = thresholds.on_time_target
    missed_first_promise = datediff("actual_delivery", "first_promise") > grace_days
    per_vendor = (
        apply_updates(orders, updates)
        .filter(
            is_delivered()
            & (col("actual_delivery") >= start_date)
            & isnotnull("expected_delivery")
        )
        .join(earliest_per_key(promises, ["po_id"], UPDATE_ORDER), "po_id")
        .groupBy("vendor_id")
        .agg(
            count("*").alias("delivered_orders"),
            expr("count_if(expected_delivery > first_promise) AS pushed_orders"),
            on_time_rate(count("*"), count_if(is_late(grace_days))).alias(
                "on_time_rate_pct"
            ),
            on_time_rate(count("*"), count_if(missed_first_promise)).alias(
                "first_promise_rate_pct"
            ),
        )
    )
    return filter_by_existing_keys(per_vendor, vendors, "vendor_id").withColumn(
        "masked",
        meets_target("on_time_rate_pct", target)
        & misses_target("first_promise_rate_pct", target),
    )


def count_vendor_orders(
    orders: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, weight: str = "1"
) -> DataFrame:
    """Return `orders`, `delivered` and `late` counts per vendor, weighted by the SQL expression `weight`."""
    conditions = {
        "orders": lit(True),
        "delivered": is_delivered(),
        "late": is_delivered() & is_late(thresholds.vendor_grace_days),
    }
    return (
        orders.filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id")
        .agg(
            *(
                F.sum(when(conditions[name], expr(weight)).otherwise(0)).alias(name)
                for name in VENDOR_COUNT_COLUMNS
            )
        )
    )


def refresh_vendor_counts(
    counts: DataFrame,
    orders: DataFrame,
    updates: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Incrementally apply `updates` to the vendor `counts` computed from the stored `orders`.

    For each changed order, subtract the contribution of its stored row and add that of its latest update.
    """
    latest_updates = get_latest_updates(updates)
    deltas = [
        orders.join(latest_updates, "po_id", "left_semi").selectExpr(
            "vendor_id", "status", "days_late", "-1 AS sign"
        ),
        latest_updates.filter("NOT is_delete").selectExpr(
            "vendor_id", "status", "days_late", "1 AS sign"
        ),
    ]
    combined = counts.unionByName(
        count_vendor_orders(union_by_name(deltas), thresholds, "sign")
    )
    return combined.groupBy("vendor_id").agg(
        *(F.sum(name).alias(name) for name in VENDOR_COUNT_COLUMNS)
    )


def compare_vendor_counts(
    old: DataFrame,
    new: DataFrame,
    vendors: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return old and new delivery metrics for each vendor in `vendors`, and whether it crossed the on-time target."""
    joined = (
        old.alias("old")
        .join(new.alias("new"), "vendor_id", "full")
        .filter("old.orders > 0 OR new.orders > 0")
    )
    metrics = [
        metric
        for side in ("old", "new")
        for metric in (
            coalesce_zero(f"{side}.delivered").alias(f"{side}_delivered"),
            coalesce_zero(f"{side}.late").alias(f"{side}_late"),
            on_time_rate(f"{side}.delivered", f"{side}.late").alias(f"{side}_rate"),
        )
    ]
    was_flagged, is_flagged = (
        misses_target(rate, thresholds.on_time_target)
        for rate in ("old_rate", "new_rate")
    )
    outcome = (
        when(was_flagged & is_flagged, "still flagged")
        .when(was_flagged, "cleared")
        .when(is_flagged, "newly flagged")
    )
    return filter_by_existing_keys(
        joined.select("vendor_id", *metrics), vendors, "vendor_id"
    ).withColumn("outcome", outcome.otherwise("not flagged"))
