"""Stock transfers between warehouses, which are faster and cheaper than reordering."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest, lit

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.numbers import coalesce_zero
from stockwarden.operators.joins import lookup
from stockwarden.operators.ordering import with_window_columns
from stockwarden.operators.replenishment import recent_demand
from stockwarden.operators.warehouses import STOCK_LOCATION_KEYS, get_latest_counts
from stockwarden.session import materialize


def transfer_candidates(counts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Find a donor warehouse for each out-of-stock location, preferring the same territory, then the most units."""
    stock_levels = get_latest_counts(counts).join(
        warehouses.select("warehouse_id", "territory"), "warehouse_id"
    )
    # The struct sorts by units descending, then warehouse ID ascending, so its minimum is the best donor.
    territory_donors = (
        stock_levels.filter("counted_units > 0")
        .groupBy("product_id", "territory")
        .agg(
            count("*").alias("donors"),
            expr("min(struct(-counted_units AS lack, warehouse_id)) AS nearby"),
        )
    )
    product_donors = territory_donors.groupBy("product_id").agg(
        F.sum("donors").alias("donors"), F.min("nearby").alias("best")
    )
    stockouts = lookup(
        stock_levels.filter("counted_units <= 0"),
        product_donors,
        ["product_id"],
        "left",
    )
    return lookup(
        stockouts, territory_donors.drop("donors"), ["product_id", "territory"], "left"
    ).selectExpr(
        *STOCK_LOCATION_KEYS,
        "coalesce(donors, 0) AS donor_count",
        "coalesce(nearby, best).warehouse_id AS donor_warehouse_id",
        "-coalesce(nearby, best).lack AS donor_units",
        "IF(best IS NULL, NULL, nearby IS NOT NULL) AS same_territory",
    )


def _compute_stock_imbalances(
    counts: DataFrame,
    lines: DataFrame,
    book_date: date,
    weeks: int,
    thresholds: Thresholds,
) -> DataFrame:
    """Return the counted locations with a shortfall or surplus of `units`; `is_donor` marks a surplus."""

    def demand_for_days(days: float) -> Column:
        return ceil(coalesce_zero("units") * float(days) / (7 * weeks))

    shortfall = demand_for_days(thresholds.stockout_days) - greatest(
        "counted_units", lit(0)
    )
    surplus = col("counted_units") - demand_for_days(
        max(thresholds.low_stock_days, thresholds.stockout_days)
    )
    return (
        get_latest_counts(counts, before=book_date + timedelta(days=1))
        .join(
            recent_demand(lines, book_date, weeks, *STOCK_LOCATION_KEYS),
            STOCK_LOCATION_KEYS,
            "left",
        )
        .select(
            *STOCK_LOCATION_KEYS,
            (surplus > 0).alias("is_donor"),
            greatest(shortfall, surplus).alias("units"),
        )
        .filter("units > 0")
    )


def transfer_plan(
    counts: DataFrame,
    lines: DataFrame,
    book_date: date,
    weeks: int = 13,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Plan the `units` of each product to transfer between warehouses, using stock counts as of `book_date`.

    Based on its own demand over the last `weeks` weeks, a location is replenished up to the stockout threshold
    and donates only stock above the low-stock threshold. The largest shortfalls are filled first, from the
    largest surpluses. The running totals of both are merged in sort order, and each interval between consecutive
    totals is one transfer, which avoids a cross join of warehouses. Locations that were never counted are
    excluded, even if they have demand, since their stock is unknown.
    """
    imbalances = materialize(
        _compute_stock_imbalances(counts, lines, book_date, weeks, thresholds)
    )
    running_totals = with_window_columns(
        imbalances,
        ["product_id", "is_donor"],
        ["-units", "warehouse_id"],
        totals={"reach": "units"},
    )
    intervals = with_window_columns(
        materialize(running_totals.drop("units")),
        ["product_id"],
        ["reach", "is_donor"],
        before={"start": "reach"},
        after={
            "next_donor": "IF(is_donor, warehouse_id, NULL)",
            "next_taker": "IF(is_donor, NULL, warehouse_id)",
        },
    )
    return intervals.selectExpr(
        "product_id",
        "IF(is_donor, warehouse_id, next_donor) AS from_warehouse_id",
        "IF(is_donor, next_taker, warehouse_id) AS to_warehouse_id",
        "reach - coalesce(start, 0) AS units",
    ).filter(
        "units > 0 AND from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL"
    )
