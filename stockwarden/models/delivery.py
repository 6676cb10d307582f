"""Predict purchase order lateness and arrival dates using only features available at order time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    get,
    greatest,
    least,
    lit,
    trim,
    when,
)

from stockwarden.functions.labels import ascii_lower
from stockwarden.functions.supply import days_late, is_delivered, lead_days
from stockwarden.models.odds import DEFAULT_FEATURE_LIMIT, OddsModel, feature_columns
from stockwarden.session import materialize

# Null features are imputed with 0, so each feature is centered on a typical value.
_FEATURES = {
    "rushed": "int(datediff(expected_delivery, order_date) < 0.8 * lead_time_days)",
    "season_sin": "sin(2 * pi() * dayofyear(expected_delivery) / 365.25)",
    "season_cos": "cos(2 * pi() * dayofyear(expected_delivery) / 365.25)",
    "order_size": "ln(quantity_ordered / 200)",
    "buyer_doubt": "ln(greatest(1 - reliability_score, 0.01) / 0.15) * int(reliability_score IS NOT NULL)",
}
_EFFECT_SPREADS = {"country": 0.3, "vendor_id": 0.5, "product_id": 0.3}
_DELAY_QUANTILE_POINTS = 100


def order_features(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the lateness model's features to every order, including orders with no matching vendor."""
    return orders.join(vendors, "vendor_id", "left").select(
        *orders.columns,
        ascii_lower(trim("country")).alias("country"),
        *feature_columns(_FEATURES),
    )


def _was_late() -> Column:
    return when(is_delivered(), col("days_late") > 0)


def train_lateness_model(
    orders: DataFrame,
    vendors: DataFrame,
    cutoff: date,
    feature_limit: float = DEFAULT_FEATURE_LIMIT,
) -> OddsModel:
    """Train the late delivery classifier on delivered orders placed before `cutoff`."""
    history = (
        orders.filter(col("order_date") < cutoff)
        .withColumn("was_late", _was_late())
        .dropna(subset="was_late")
    )
    train_df = materialize(
        order_features(history, vendors).select(
            "was_late", *_FEATURES, *_EFFECT_SPREADS
        )
    )
    return OddsModel.fit(
        train_df, "was_late", list(_FEATURES), _EFFECT_SPREADS, feature_limit
    )


def score_lateness(
    model: OddsModel, orders: DataFrame, vendors: DataFrame, since: date
) -> DataFrame:
    """Return `late_probability` and the actual label, if known, for each order placed on or after `since`."""
    scored = model.score(
        order_features(orders.filter(col("order_date") >= since), vendors),
        "late_probability",
    )
    return scored.select("po_id", _was_late().alias("was_late"), "late_probability")


def _arrival_quantile(level: float) -> Column:
    """Return the `level` quantile of an order's arrival date, clamped to be no earlier than its order date.

    The delay is a mixture of the late and on-time distributions, weighted by `probability` and its complement.
    """
    on_time_prob = 1 - col("probability")

    def delay_quantile(quantiles_col: str, q: Column) -> Column:
        return get(
            col(quantiles_col),
            least(
                floor(q * _DELAY_QUANTILE_POINTS), lit(_DELAY_QUANTILE_POINTS - 1)
            ).cast("int"),
        )

    delay = when(
        on_time_prob >= level, delay_quantile("slips.punctual", level / on_time_prob)
    ).otherwise(
        delay_quantile("slips.late", (level - on_time_prob) / col("probability"))
    )
    return greatest(
        "order_date", date_add("expected_delivery", coalesce(delay, lit(0)))
    )


def arrival_forecast(
    orders: DataFrame, vendors: DataFrame, cutoff: date, safe_level: float = 0.9
) -> DataFrame:
    """Train on orders placed before `cutoff`, then forecast median and `safe_level` quantile arrival dates for the rest."""
    dated_orders = orders.dropna(subset=["order_date", "expected_delivery"])
    history = dated_orders.filter(
        is_delivered() & (lead_days() >= 0) & (col("order_date") < cutoff)
    ).withColumn("days_late", days_late(floor_at_zero=False))
    model = train_lateness_model(history, vendors, cutoff)
    levels = f"array({', '.join(f'{(i + 0.5) / _DELAY_QUANTILE_POINTS}D' for i in range(_DELAY_QUANTILE_POINTS))})"
    delay_quantiles = history.selectExpr(f"""
        struct(
            percentile_approx(days_late, {levels}) FILTER (WHERE days_late <= 0) AS punctual,
            percentile_approx(days_late, {levels}) FILTER (WHERE days_late > 0) AS late
        )
        """)
    return (
        model.score(
            order_features(dated_orders.filter(col("order_date") >= cutoff), vendors)
        )
        .withColumn("slips", delay_quantiles.scalar())
        .select(
            "po_id",
            "expected_delivery",
            _arrival_quantile(0.5).alias("likely_date"),
            _arrival_quantile(safe_level).alias("safe_date"),
        )
    )
