"""Tune the lowest reorder point that meets the fill rate target over the forecast horizon, and backtest it.

Spark aggregates demand by product and week, seasonality by category, and deliveries into lead time histograms.
Each product is then a single compact row for the vectorised calculations in `reorder_points`.
"""

import sys
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    ceil,
    coalesce,
    count,
    expr,
    greatest,
    lit,
    nvl,
    pandas_udf,
    percentile_approx,
    posexplode,
    rint,
    struct,
    transform,
    trim,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.labels import ascii_lower
from stockwarden.functions.supply import is_delivered, lead_days
from stockwarden.models import reorder_points
from stockwarden.models.reorder_points import (
    CATEGORY_SPREADS,
    LeadTimeHistograms,
    Outlook,
    fit_seasons,
    backtest_reorder_points,
    tune_reorder_points,
)
from stockwarden.operators.joins import lookup
from stockwarden.operators.replenishment import history_start, weekly_demand
from stockwarden.session import run_concurrently, materialize, collect_aggregates

# Pickle the solver by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(reorder_points)

# Default lead time and lot size (in weeks of demand) when there is no delivery history.
_FALLBACK_WEEKS = 4
# Maximum weight of one product, in order lines, when fitting its category's seasonality.
_MAX_SEASON_WEIGHT = 100
# Products per solver batch, small enough for their scenarios to fit in the CPU cache.
_PRODUCTS_IN_CACHE = 128
_TUNED_POLICY_SCHEMA = (
    "weekly_demand double, tuned_safety_stock long, tuned_reorder_point long, "
    "tuned_fill_pct double, current_fill_pct double"
)


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _to_lead_time_histograms(histograms: pd.Series) -> LeadTimeHistograms:
    product_idx = np.repeat(np.arange(len(histograms)), histograms.map(len) // 2)
    days, counts = np.concatenate(histograms.to_list()).reshape(-1, 2).T
    return LeadTimeHistograms(
        product_idx, days / 7, counts / np.bincount(product_idx, counts)[product_idx]
    )


def _with_supply_stats(
    df: DataFrame, orders: DataFrame, cutoff_date: date
) -> DataFrame:
    """Add the median lot size (`usual_lot`) and the lead time histogram (`leads`).

    `leads` is a flattened array of (mean days, delivery count) pairs, one per lead time rounded to whole weeks.
    Products with no deliveries on or before `cutoff_date` fall back to the histogram across all products.
    """
    deliveries = orders.where(
        is_delivered() & (lead_days() >= 0) & (F.col("actual_delivery") <= cutoff_date)
    )

    def build_histogram(*keys: str) -> DataFrame:
        bins = deliveries.groupBy(*keys, rint(lead_days() / 7))
        bin_stats = bins.agg(array(avg(lead_days()), count("*")).alias("bar"))
        return bin_stats.groupBy(*keys).agg(
            expr("nullif(flatten(sort_array(collect_list(bar))), array()) AS leads")
        )

    lots = deliveries.where("quantity_ordered > 0").groupBy("product_id")
    return (
        df.join(build_histogram("product_id"), "product_id", "left")
        .join(
            lots.agg(
                percentile_approx("quantity_ordered", 0.5, 1000).alias("usual_lot")
            ),
            "product_id",
            "left",
        )
        .withColumn(
            "leads",
            coalesce(
                "leads", build_histogram().scalar(), lit([7.0 * _FALLBACK_WEEKS, 1.0])
            ),
        )
    )


def _compute_policies(
    history: DataFrame, weeks: int, horizon: int, drift: float, target: float
) -> DataFrame:
    """Compute stocking policies for the next `horizon` weeks, training only on the first `weeks` of `history`."""

    @pandas_udf("array<double>")
    def fit_seasons_udf(lines: pd.Series) -> pd.Series:
        flat_prior = np.zeros((len(lines), len(CATEGORY_SPREADS)))
        return pd.Series(
            list(fit_seasons(np.stack(lines), flat_prior, CATEGORY_SPREADS)[0])
        )

    def tune_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        forecast = Outlook.learn(
            np.stack(pdf.units),
            np.stack(pdf.lines),
            np.stack(pdf.season),
            horizon,
            drift,
        )
        lot_sizes = pdf.lot_size.to_numpy(float)
        current_points = pdf.reorder_point.to_numpy(float)
        return tune_reorder_points(
            forecast,
            _to_lead_time_histograms(pdf.leads),
            lot_sizes,
            current_points,
            target,
        )

    @pandas_udf(_TUNED_POLICY_SCHEMA)
    def tune_udf(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            tune_batch(pdf[i:][:_PRODUCTS_IN_CACHE])
            for i in range(0, len(pdf), _PRODUCTS_IN_CACHE)
        )

    training = history.withColumns(
        {name: F.slice(name, 1, weeks) for name in ("units", "lines")}
    )
    training = training.withColumn("line_count", _array_sum("lines"))
    seasonality = (
        training.select(
            "category", "line_count", posexplode("lines").alias("week_no", "count")
        )
        .groupBy("category", "week_no")
        .agg(
            expr(
                f"sum(count / greatest(line_count / {_MAX_SEASON_WEIGHT}, 1)) AS count"
            )
        )
        .groupBy("category")
        .agg(expr("sort_array(collect_list(struct(week_no, count))).count AS lines"))
        .select("category", fit_seasons_udf("lines").alias("season"))
    )
    planned = greatest("weekly_demand_avg", lit(0.0))
    has_history = F.col("line_count") > 0
    return (
        lookup(training, seasonality, ["category"])
        .withColumns(
            {
                "basis": when(has_history, "order history")
                .when(planned > 0, "planner")
                .otherwise("no demand"),
                "units": when(has_history, F.col("units")).otherwise(
                    array_repeat(planned, weeks)
                ),
                "lines": when(has_history, F.col("lines")).otherwise(
                    array_repeat(lit(1.0), weeks)
                ),
            }
        )
        .withColumn(
            "fallback_lot",
            greatest(ceil(_array_sum("units") * _FALLBACK_WEEKS / weeks), lit(1)),
        )
        .withColumn("lot_size", coalesce("usual_lot", "fallback_lot"))
        .withColumn(
            "tuned",
            tune_udf(
                struct("units", "lines", "season", "leads", "lot_size", "reorder_point")
            ),
        )
        .select("product_id", "basis", "lot_size", "leads", "tuned.*")
    )


def tune_stocking_policy(
    products: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    today: date,
    weeks: int = 52,
    horizon_weeks: int = 13,
    drift: float = 0.2,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Tune each product's safety stock and reorder point for the next `horizon_weeks` using the last `weeks`.

    Tuning accounts for seasonality, all observed lead times, and two sources of forecast error: limited history
    and a typical relative demand `drift` that history cannot reveal. Safety stock is the part of the reorder
    point above mean lead time demand. `basis` indicates whether demand comes from order history or falls back
    to the planner's estimate. `tuned_fill_pct` and `current_fill_pct` are expected values.

    The `held_out_*` columns are backtest results. Tuning is repeated with the last `horizon_weeks` held out, or
    the second half of a short history. The resulting and current reorder points are then evaluated on the actual
    demand in those weeks (`held_out_units`), giving a fill rate and a mean stock level for each.
    If the tuned fill rate, weighted by those units, stays below the target, increase `drift`.
    """
    if horizon_weeks < 1:
        raise ValueError(f"horizon_weeks must be at least 1, got {horizon_weeks}")
    demand = materialize(weekly_demand(lines, history_start(today, weeks), weeks))
    # Weeks before the first order of any product are missing history, not a low season.
    week_numbers = range(
        collect_aggregates(demand, first=F.min("week_no"))["first"] or 0, weeks
    )
    holdout_weeks = min(horizon_weeks, len(week_numbers) // 2)
    demand_by_week = demand.groupBy("product_id").agg(
        expr(
            "map_from_entries(collect_list(struct(week_no, struct(units, lines)))) AS sold"
        )
    )

    def to_weekly_array(name: str) -> Column:
        return transform(
            lit(list(week_numbers)),
            lambda week: nvl(F.col("sold")[week][name], lit(0.0)),
        )

    history = materialize(
        products.join(inventory, "product_id", "left")
        .join(demand_by_week, "product_id", "left")
        .withColumn("category", coalesce(ascii_lower(trim("category")), lit("")))
        .withColumns({name: to_weekly_array(name) for name in ("units", "lines")})
        .select(
            "product_id",
            "category",
            "safety_stock",
            "reorder_point",
            "weekly_demand_avg",
            "units",
            "lines",
        )
    )

    def tune_with_holdout(excluded_weeks: int, cutoff_date: date) -> DataFrame:
        training_weeks = len(week_numbers) - excluded_weeks
        horizon = excluded_weeks or horizon_weeks
        enriched = _with_supply_stats(history, orders, cutoff_date)
        return materialize(
            _compute_policies(
                enriched, training_weeks, horizon, drift, thresholds.fill_target / 100
            )
        )

    @pandas_udf("units double, fill_pct double, stock double")
    def backtest_udf(
        units: pd.Series,
        leads: pd.Series,
        lot_size: pd.Series,
        reorder_point: pd.Series,
    ) -> pd.DataFrame:
        return backtest_reorder_points(
            np.stack(units),
            _to_lead_time_histograms(leads),
            lot_size.to_numpy(float),
            reorder_point.to_numpy(float),
            holdout_weeks,
        )

    tuned_policies, backtest_policies = run_concurrently(
        products.sparkSession,
        lambda: tune_with_holdout(0, today),
        lambda: tune_with_holdout(
            holdout_weeks, history_start(today, holdout_weeks) - timedelta(days=1)
        ),
    )
    point_cols = {"tuned": "earlier_point", "current": "reorder_point"}
    return (
        history.join(tuned_policies, "product_id")
        .join(
            backtest_policies.selectExpr(
                "product_id", "tuned_reorder_point AS earlier_point"
            ),
            "product_id",
        )
        .withColumns(
            {
                policy: backtest_udf("units", "leads", "lot_size", col)
                for policy, col in point_cols.items()
            }
        )
        .selectExpr(
            *tuned_policies.drop("leads").columns,
            "safety_stock",
            "reorder_point",
            "tuned.units AS held_out_units",
            *(
                f"{policy}.{name} AS held_out_{policy}_{name}"
                for name in ("fill_pct", "stock")
                for policy in point_cols
            ),
        )
    )
