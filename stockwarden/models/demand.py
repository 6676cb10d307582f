"""Top-down demand forecasts per product.

Sales are too sparse to estimate seasonality per product, but not per category. The forecast is therefore
the category's current level, extrapolated by its trend, times the product's smoothed share of the category.
"""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    trim,
    try_divide,
    when,
)

from stockwarden.functions.dates import utc_day, utc_midnight
from stockwarden.functions.labels import ascii_lower
from stockwarden.operators.joins import lookup
from stockwarden.session import materialize

# Hyperparameter grid: weekly exponential decay factors and trend damping exponents.
_DECAY_FACTORS = (0.8, 0.9, 0.95)
_TREND_WEIGHTS = (0.0, 0.5)


def _forecast(lag: int, decay_idx: int, trend_weight: float) -> Column:
    """Forecast the period `lag` periods before the upcoming one, using only earlier periods."""
    recent, earlier = (col(f"all_units_{lag + offset}") for offset in (1, 2))
    trend = when(
        earlier > 0, least(greatest(recent / earlier, lit(0.5)), lit(2.0))
    ).otherwise(1.0)
    smoothed_col = f"smoothed_{lag}_{decay_idx}"
    return coalesce(
        try_divide(smoothed_col, f"all_{smoothed_col}") * recent * trend**trend_weight,
        lit(0.0),
    )


def demand_forecast(
    lines: DataFrame, products: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each product's demand for `horizon_days` from `cutoff`, alongside previous-period and actual units.

    The forecast uses only lines before `cutoff`. Hyperparameters are chosen to minimize absolute error on
    the previous period. `lines` is scanned once.
    """
    age = datediff(lit(cutoff), utc_day("ordered_at"))
    lines_with_age = (
        lines.filter("quantity_requested > 0")
        .filter(col("ordered_at") < utc_midnight(cutoff + timedelta(days=horizon_days)))
        .select(
            "product_id",
            "quantity_requested",
            age.alias("age"),
            ceil(age / horizon_days).alias("periods_back"),
        )
    )
    sums = {
        f"units_{lag}": f"IF(periods_back = {lag}, quantity_requested, 0)"
        for lag in range(4)
    }
    for lag, (decay_idx, decay) in product((0, 1), enumerate(_DECAY_FACTORS)):
        past_units = f"IF(periods_back > {lag}, quantity_requested, 0)"
        sums[f"smoothed_{lag}_{decay_idx}"] = f"{past_units} * pow({decay}D, age / 7)"
    per_product = lines_with_age.groupBy("product_id").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items())
    )
    catalog = products.select(
        "product_id", coalesce(ascii_lower(trim("category")), lit("")).alias("category")
    )
    history = materialize(
        catalog.join(per_product, "product_id", "left").fillna(0, list(sums))
    )
    per_category = history.groupBy("category").agg(
        *(F.expr(f"sum({name}) AS all_{name}") for name in sums)
    )
    history = lookup(history, per_category, ["category"])

    param_grid = list(product(range(len(_DECAY_FACTORS)), _TREND_WEIGHTS))
    errors = history.agg(
        *(F.sum(F.abs(_forecast(1, *params) - col("units_1"))) for params in param_grid)
    ).first()
    _, best_params = min(zip((error or 0.0 for error in errors), param_grid))
    return history.select(
        "product_id",
        col("units_1").alias("previous_units"),
        col("units_0").alias("actual_units"),
        _forecast(0, *best_params).alias("forecast_units"),
    )
