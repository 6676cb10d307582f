"""Predict customer backorders from features available at order time.

A case is one (order, product) pair, dated by its earliest order line.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from stockwarden.functions.dates import utc_day
from stockwarden.functions.supply import is_backorder
from stockwarden.models.odds import DEFAULT_FEATURE_LIMIT, OddsModel, feature_columns
from stockwarden.operators.joins import lookup, union_by_name

# Inclusive range of days overdue for each bucket. The model weights the buckets separately, since a very
# old order may indicate a long outage or may just have been forgotten.
_AGE_BUCKETS = {"just": (1, 7), "long": (8, 21), "stale": (22, None)}

# Null features are imputed with 0.
_FEATURES = {
    "order_size": "ln(quantity / 40)",
    "reserve_strain": "ln(try_divide(quantity, safety_stock + 1D))",
    "reserve_share": "ln(try_divide(safety_stock + 1D, reorder_point + 1D) / 0.25)",
    "just_overdue": "int(just_orders > 0)",
    "long_overdue": "int(long_orders > 0 AND just_orders = 0)",
    "stale_overdue": "int(stale_orders > 0)",
    "overdue_cover": "ln(1 + try_divide(just_units + long_units, reorder_point + 1D))",
    "stale_cover": "ln(1 + try_divide(stale_units, reorder_point + 1D))",
}
_EFFECT_SPREADS = {"warehouse_id": 0.3, "product_id": 0.5}


def _overdue_supply(orders: DataFrame, product_days: DataFrame) -> DataFrame:
    """Count overdue purchase orders and units per age bucket, as of each (product, day) in `product_days`.

    An order emits a +1 event when it enters a bucket and a -1 event when it exits, so a running sum gives
    point-in-time totals. Events are pre-aggregated, so the window processes one row per product and day.
    Only dates are used, because the status column holds the current value and would leak future cancellations.
    """
    event_structs = []
    for bucket, (min_days, max_days) in _AGE_BUCKETS.items():
        start = greatest(
            date_add("expected_delivery", min_days), date_add("order_date", 1)
        )
        end = date_add(
            least(
                "actual_delivery",
                date_add("expected_delivery", lit(max_days).cast("int")),
            ),
            1,
        )
        for day, sign in ((start, 1), (end, -1)):
            event_day = when(end.isNull() | (start < end), day)
            event_structs.append(
                struct(
                    event_day.alias("day"),
                    lit(bucket).alias("age"),
                    lit(sign).alias("sign"),
                )
            )
    dated_orders = orders.dropna(
        subset=["product_id", "order_date", "expected_delivery"]
    )
    events = dated_orders.select(
        "product_id", "quantity_ordered", inline(array(*event_structs))
    ).filter("day IS NOT NULL")
    metrics = {"orders": "sign", "units": "sign * greatest(quantity_ordered, 0)"}
    deltas = {
        f"{bucket}_{metric}": f"sum(IF(age = '{bucket}', {metrics[metric]}, 0))"
        for bucket in _AGE_BUCKETS
        for metric in metrics
    }
    running_window = (
        Window.partitionBy("product_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name([events, product_days.withColumn("wanted", lit(True))])
        .groupBy("product_id", "day")
        .agg(
            F.max("wanted").alias("wanted"),
            *(expr(delta).alias(name) for name, delta in deltas.items()),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in deltas})
        .filter("wanted")
        .filter(" OR ".join(f"{bucket}_orders > 0" for bucket in _AGE_BUCKETS))
    )


def build_backorder_cases(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build one row per case with its `day`, `backordered` label and model features."""
    cases = (
        lines.dropna(subset=["order_id", "product_id", "ordered_at"])
        .groupBy("order_id", "product_id")
        .agg(
            F.min(utc_day("ordered_at")).alias("day"),
            F.max("quantity_requested").alias("quantity"),
            F.min("warehouse_id").alias("warehouse_id"),
            (count_if(is_backorder()) > 0).alias("backordered"),
        )
    )
    overdue = _overdue_supply(
        orders, lines.select("product_id", utc_day("ordered_at").alias("day")).dropna()
    )
    enriched = lookup(
        cases.join(products, "product_id", "left"),
        overdue,
        ["product_id", "day"],
        "left",
    )
    return enriched.select(
        "order_id",
        "product_id",
        "warehouse_id",
        "day",
        "backordered",
        *feature_columns(_FEATURES),
    )


def train_backorder_model(
    cases: DataFrame, cutoff: date, feature_limit: float = DEFAULT_FEATURE_LIMIT
) -> OddsModel:
    """Train the backorder classifier on cases before `cutoff`."""
    history = cases.filter(col("day") < cutoff)
    return OddsModel.fit(
        history, "backordered", list(_FEATURES), _EFFECT_SPREADS, feature_limit
    )


def score_backorders(model: OddsModel, cases: DataFrame, since: date) -> DataFrame:
    """Return `backorder_probability` and the actual label for each case on or after `since`."""
    scored = model.score(cases.filter(col("day") >= since), "backorder_probability")
    return scored.select(
        "order_id", "product_id", "backordered", "backorder_probability"
    )
