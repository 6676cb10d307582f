"""Attribute delivery delays to vendor and product effects."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockwarden.functions.numbers import coalesce_zero, sum_or_zero
from stockwarden.operators.joins import laid_out
from stockwarden.operators.network import (
    union_vendor_product_metrics,
    build_delivery_edges,
)
from stockwarden.session import IterationState, materialize, collect_aggregates

log = logging.getLogger(__name__)

_MAX_STEPS = 500

# Joins per-vendor or per-product values to the edges without reshuffling the edges.
_LinkJoin = Callable[[DataFrame], DataFrame]


def delay_attribution(
    orders: DataFrame, penalty: float = 10.0, tolerance_days: float = 0.005
) -> DataFrame:
    """Decompose mean-centered delivery delays into vendor and product effects.

    The effects minimize the squared errors plus `penalty` times the squared effects (ridge regression).
    Each returned effect is within `tolerance_days` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, got {penalty}")
    edges = materialize(build_delivery_edges(orders))
    global_stats = collect_aggregates(edges, mean=expr("sum(days) / sum(orders)"))
    edges = edges.withColumn(
        "excess", col("days") - col("orders") * (global_stats["mean"] or 0.0)
    )
    with laid_out(edges, "vendor_id") as join_on_vendor, laid_out(
        edges, "product_id"
    ) as join_on_product:
        equations = _build_vendor_equations(edges, join_on_product, penalty)
        vendors = _solve_vendor_effects(
            equations, join_on_vendor, join_on_product, penalty, tolerance_days
        )
        products = materialize(
            join_on_vendor(vendors.select("vendor_id", "effect"))
            .groupBy("product_id")
            .agg(
                expr("sum(orders) AS order_count"),
                expr("sum(days) / sum(orders) AS mean_days_late"),
                (
                    expr("sum(excess - orders * effect)") / (F.sum("orders") + penalty)
                ).alias("effect_days"),
            )
        )
    return union_vendor_product_metrics(
        vendors.selectExpr(
            "vendor_id", "order_count", "mean_days_late", "effect AS effect_days"
        ),
        products,
    )


def _build_vendor_equations(
    edges: DataFrame, join_on_product: _LinkJoin, penalty: float
) -> DataFrame:
    """Build one linear equation per vendor by eliminating the product effects (Schur complement).

    `residual` is initialized to the right-hand side. `margin` is the row's diagonal dominance margin,
    so `max(abs(residual) / margin)` bounds the error of every effect.
    """
    products = edges.groupBy("product_id").agg(
        (F.sum("orders") + penalty).alias("product_weight"),
        F.sum("excess").alias("product_excess"),
    )
    return (
        join_on_product(products)
        .groupBy("vendor_id")
        .agg(
            expr("sum(orders) AS order_count"),
            expr("sum(days) / sum(orders) AS mean_days_late"),
            expr("sum(excess - orders * product_excess / product_weight) AS residual"),
            (expr("sum(orders * (1 - orders / product_weight))") + penalty).alias(
                "diagonal"
            ),
            ((expr("sum(orders / product_weight)") + 1) * penalty).alias("margin"),
        )
    )


def _with_matvec_product(
    state: DataFrame,
    join_on_vendor: _LinkJoin,
    join_on_product: _LinkJoin,
    penalty: float,
) -> DataFrame:
    """Add `response`, the system matrix times the `nudge` column, using two joins and two aggregations over the edges."""
    per_product = (
        join_on_vendor(state.select("vendor_id", "nudge"))
        .groupBy("product_id")
        .agg(
            (expr("sum(orders * nudge)") / (F.sum("orders") + penalty)).alias(
                "absorbed"
            )
        )
    )
    per_vendor = (
        join_on_product(per_product)
        .groupBy("vendor_id")
        .agg(expr("sum(orders * absorbed) AS absorbed"))
    )
    matvec = (col("order_count") + penalty) * col("nudge") - col("absorbed")
    return (
        state.join(per_vendor, "vendor_id")
        .withColumn("response", matvec)
        .drop("absorbed")
    )


def _solve_vendor_effects(
    equations: DataFrame,
    join_on_vendor: _LinkJoin,
    join_on_product: _LinkJoin,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve the vendor equations by conjugate gradients with a Jacobi (diagonal) preconditioner.

    Uses the Chronopoulos and Gear (1989) variant, which computes both inner products together,
    so each iteration gets them in a single pass over the state.
    """
    state = equations.selectExpr("*", "0D AS effect", "0D AS direction", "0D AS pull")
    prev_sq_norm = alpha = None
    iteration_state = IterationState()
    for _ in range(_MAX_STEPS):
        preconditioned = state.withColumn("nudge", expr("residual / diagonal"))
        state = iteration_state.replace(
            _with_matvec_product(
                preconditioned, join_on_vendor, join_on_product, penalty
            )
        )
        stats = collect_aggregates(
            state,
            size=sum_or_zero(expr("residual * nudge")),
            curvature=sum_or_zero(expr("response * nudge")),
            error_bound=coalesce_zero(expr("max(abs(residual) / margin)")),
        )
        log.info("Delay effects are within %.4f days", stats["error_bound"])
        if stats["error_bound"] <= tolerance:
            return state
        beta = stats["size"] / prev_sq_norm if prev_sq_norm else 0.0
        alpha = stats["size"] / (
            stats["curvature"] - (beta * stats["size"] / alpha if alpha else 0.0)
        )
        prev_sq_norm = stats["size"]
        direction = col("nudge") + col("direction") * beta
        direction_matvec = col("response") + col("pull") * beta
        state = state.withColumns(
            {
                "direction": direction,
                "pull": direction_matvec,
                "effect": col("effect") + direction * alpha,
                "residual": col("residual") - direction_matvec * alpha,
            }
        )
    raise RuntimeError(
        f"Delay effects were not within {tolerance} days after {_MAX_STEPS} steps"
    )
