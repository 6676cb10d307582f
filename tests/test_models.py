"""Evaluate models on held-out data and check for target leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, when
from stockwarden.models import backorders
from stockwarden.models.accuracy import accuracy_by_band
from stockwarden.models.odds import OddsModel
from stockwarden.models.reorder_points import (
    LeadTimeHistograms,
    Outlook,
    backtest_reorder_points,
    tune_reorder_points,
)
from stockwarden.models.stocking import tune_stocking_policy
from stockwarden.plans import learning
from stockwarden.sources.tables import SourceError, load_tables
from tests.support import assert_same_rows, connect_duckdb, collect_rows


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_accuracy_matches(
    bands_df, labels: pd.Series, probabilities: pd.Series
) -> None:
    predictions_pdf = pd.DataFrame({"hit": labels, "chance": probabilities})
    roc_auc = area_under_roc(labels, probabilities)
    base_rate = labels.mean()
    expected = [
        (
            int(band),
            len(band_pdf),
            band_pdf.chance.mean(),
            band_pdf.hit.mean(),
            band_pdf.hit.mean() / base_rate,
            roc_auc,
        )
        for band, band_pdf in predictions_pdf.groupby(
            (probabilities.rank(method="min") - 1) * 10 // len(probabilities) + 1
        )
    ]
    assert_same_rows(collect_rows(bands_df), expected)


def overwrite_columns_where(df, condition, **values):
    return df.withColumns(
        {
            name: when(condition, lit(value)).otherwise(col(name))
            for name, value in values.items()
        }
    )


def test_late_delivery_model_auc_calibration_and_reload(spark, sample_source, out):
    scored_df = learning.late_delivery_model(spark, sample_source, out)
    labeled_pdf = scored_df.dropna(subset="was_late").toPandas()
    assert area_under_roc(labeled_pdf.was_late, labeled_pdf.late_probability) >= 0.62
    assert labeled_pdf.late_probability.mean() == pytest.approx(
        labeled_pdf.was_late.mean(), abs=0.05
    )
    assert_same_rows(
        collect_rows(learning.score_late_deliveries(spark, sample_source, out)),
        collect_rows(scored_df),
    )
    bands_df = learning.late_delivery_accuracy(spark, sample_source)
    assert_accuracy_matches(
        bands_df, labeled_pdf.was_late, labeled_pdf.late_probability
    )


def test_load_rejects_partially_saved_model(spark, out):
    effects_df = spark.range(3).selectExpr(
        "id AS vendor_id", "0.5D AS vendor_id_effect"
    )
    OddsModel(1.0, {}, {"vendor_id": effects_df}).save(spark, out)
    assert OddsModel.load(spark, out).intercept == 1.0
    failing_df = effects_df.withColumn(
        "vendor_id_effect", expr("IF(vendor_id = 2, raise_error('lost executor'), 0D)")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        OddsModel(2.0, {}, {"vendor_id": failing_df}).save(spark, out)
    with pytest.raises(SourceError, match="no complete model"):
        OddsModel.load(spark, out)


def test_accuracy_handles_ties_boundary_probabilities_and_null_labels(spark):
    scored_df = spark.range(500).selectExpr(
        "IF(id % 9 = 0, NULL, id % 7 > id % 5) AS hit", "id % 7 / 6 AS chance"
    )
    labeled_pdf = scored_df.dropna().toPandas()
    assert_accuracy_matches(
        accuracy_by_band(scored_df, "hit", "chance"),
        labeled_pdf.hit,
        labeled_pdf.chance,
    )
    all_negative_bands_df = accuracy_by_band(
        scored_df.where("NOT hit"), "hit", "chance", bands=1
    )
    assert collect_rows(
        all_negative_bands_df, "observed_rate", "lift", "area_under_roc"
    ) == [(0.0, None, None)]
    assert (
        collect_rows(accuracy_by_band(scored_df.where("hit IS NULL"), "hit", "chance"))
        == []
    )


def test_accuracy_distinguishes_nearly_equal_predictions(harsh_spark):
    scored_df = harsh_spark.range(200).selectExpr(
        "id >= 150 AS hit", "0.5D + id * 1e-12 AS chance"
    )
    assert collect_rows(
        accuracy_by_band(scored_df, "hit", "chance", 2), "lift", "area_under_roc"
    ) == [(0.0, 1.0), (2.0, 1.0)]


def test_model_fits_unrounded_features_and_clips_to_saved_limit(spark, out):
    train_df = spark.range(2000).selectExpr(
        "id % 10 < 2 + 6 * (id div 1000) AS hit", "id div 1000 / 100 AS slight"
    )
    OddsModel.fit(train_df, "hit", ["slight"], {}, feature_limit=0.01).save(spark, out)
    scored_df = OddsModel.load(spark, out).score(
        spark.sql("SELECT explode(array(0D, 0.01D, 50D)) AS slight")
    )
    assert [probability for _, probability in collect_rows(scored_df)] == pytest.approx(
        [0.2, 0.8, 0.8], abs=0.01
    )


def test_overdue_features_count_purchase_order_until_delivery(spark, make_source):
    due_at = datetime(2026, 1, 10)
    day_offsets = [0, 1, 7, 8, 21, 22, 400, 401]
    order = {
        "po_id": "PO-1",
        "product_id": 1,
        "order_date": date(2026, 1, 1),
        "expected_delivery": due_at.date(),
    }
    source = make_source(
        purchase_orders=[
            order | {"actual_delivery": due_at.date() + timedelta(days=400)}
        ],
        customer_orders=[
            {
                "order_id": offset,
                "product_id": 1,
                "ordered_at": due_at + timedelta(days=offset),
            }
            for offset in day_offsets
        ],
    )
    features_df = backorders.build_backorder_cases(
        *load_tables(spark, source, "customer_orders", "products", "purchase_orders")
    )
    overdue_buckets = collect_rows(
        features_df.orderBy("order_id"), "just_overdue", "long_overdue", "stale_overdue"
    )
    assert overdue_buckets == [
        (0, 0, 0),
        (1, 0, 0),
        (1, 0, 0),
        (0, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, 0, 1),
        (0, 0, 0),
    ]


def test_arrival_forecast_outperforms_promised_date_baseline(spark, sample_source):
    deliveries = connect_duckdb(sample_source).sql(
        "SELECT po_id, actual_delivery FROM purchase_orders "
        "WHERE status = 'Delivered' AND actual_delivery >= order_date"
    )
    actual_dates = dict(deliveries.fetchall())
    forecasts = [
        row
        for row in collect_rows(learning.arrival_forecast(spark, sample_source))
        if row[0] in actual_dates
    ]
    promised_errors, likely_errors, safe_errors = np.array(
        [
            [(actual_dates[po_id] - day).days for day in dates]
            for po_id, *dates in forecasts
        ]
    ).T

    def pinball_loss(errors):
        return np.maximum(0.9 * errors, -0.1 * errors).sum()

    assert 0.85 <= (safe_errors <= 0).mean() <= 0.96
    assert pinball_loss(safe_errors) <= 0.9 * pinball_loss(promised_errors)
    assert abs(likely_errors).mean() <= 1.1 * abs(promised_errors).mean()


def test_backorder_model_auc_calibration_and_reload(spark, sample_source, out):
    scored_df = learning.backorder_risk_model(spark, sample_source, out)
    scored_pdf = scored_df.toPandas()
    assert (
        area_under_roc(scored_pdf.backordered, scored_pdf.backorder_probability) >= 0.6
    )
    assert scored_pdf.backorder_probability.mean() == pytest.approx(
        scored_pdf.backordered.mean(), abs=0.02
    )
    assert_same_rows(
        collect_rows(learning.score_backorder_risk(spark, sample_source, out)),
        collect_rows(scored_df),
    )
    bands_df = learning.backorder_risk_accuracy(spark, sample_source, out)
    assert_accuracy_matches(
        bands_df, scored_pdf.backordered, scored_pdf.backorder_probability
    )


def test_backorder_features_do_not_leak_future_data(spark, sample_source):
    cutoff_date = date(2026, 3, 2)
    order_lines_df, products_df, orders_df = load_tables(
        spark, sample_source, "customer_orders", "products", "purchase_orders"
    )
    masked_lines_df = order_lines_df.withColumns(
        {"fulfillment_status": lit("Backorder"), "quantity_fulfilled": lit(0)}
    )
    prior_orders_df = orders_df.where(col("order_date") < cutoff_date).drop(
        "status", "days_late"
    )
    as_of_orders_df = overwrite_columns_where(
        prior_orders_df, col("actual_delivery") >= cutoff_date, actual_delivery=None
    )

    def collect_features(*tables):
        return collect_rows(
            backorders.build_backorder_cases(*tables)
            .where(col("day") <= cutoff_date)
            .drop("backordered")
        )

    assert_same_rows(
        collect_features(masked_lines_df, products_df, as_of_orders_df),
        collect_features(order_lines_df, products_df, orders_df),
    )


def test_orders_without_any_history_still_get_predictions(spark, make_source):
    order_date = date(2026, 2, 1)
    source = make_source(
        purchase_orders=[
            ("PO-1", None, None, order_date, order_date - timedelta(days=3))
        ]
    )
    assert collect_rows(learning.late_delivery_model(spark, source)) == [
        ("PO-1", None, 0.5)
    ]
    assert collect_rows(
        learning.arrival_forecast(spark, source), "likely_date", "safe_date"
    ) == [(order_date, order_date)]


def test_demand_forecast_outperforms_naive_baseline(spark, sample_source):
    forecast_pdf = learning.demand_forecast(spark, sample_source).toPandas()
    errors = (
        forecast_pdf[["forecast_units", "previous_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.previous_units
    assert forecast_pdf.forecast_units.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.3
    )


def test_vendor_segments_have_low_inertia_and_are_ordered_by_late_share(
    spark, sample_source
):
    vendors_pdf = learning.vendor_segments(spark, sample_source).toPandas()
    features = np.column_stack(
        [
            vendors_pdf.late_share,
            vendors_pdf.mean_days_late,
            np.log(vendors_pdf.delivered_orders),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[vendors_pdf.segment == segment].mean(axis=0)
            for segment in (1, 2, 3, 4)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == vendors_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), vendors_pdf.segment - 1].sum()
        <= 0.45 * (features**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("delays", "segments"), [([], []), ([2, 2], [1, 1]), ([3, 0, 3], [2, 1, 2])]
)
def test_vendor_segments_with_fewer_distinct_points_than_clusters(
    spark, make_source, delays, segments
):
    orders = [
        {
            "po_id": f"{vendor}-{i}",
            "vendor_id": vendor,
            "status": "Delivered",
            "days_late": delay if i else None,
        }
        for vendor, delay in enumerate(delays)
        for i in range(6)
    ]
    source = make_source(
        purchase_orders=orders, vendor_profiles=[(vendor,) for vendor in range(5)]
    )
    assert [
        row[-1] for row in sorted(collect_rows(learning.vendor_segments(spark, source)))
    ] == segments


def test_flags_tenfold_cost_and_quantity_outliers(spark, sample_source):
    outliers = connect_duckdb(sample_source).execute("""
        SELECT po_id FROM purchase_orders WHERE product_id IS NOT NULL AND quantity_ordered > 0 AND unit_cost > 0
        WINDOW product AS (PARTITION BY product_id)
        QUALIFY count(*) OVER product >= 5
            AND (unit_cost >= 10 * median(unit_cost) OVER product
                OR quantity_ordered >= 10 * median(quantity_ordered) OVER product)
        """).fetchall()
    flagged = collect_rows(
        learning.unusual_purchase_orders(spark, sample_source).where("flagged"), "po_id"
    )
    assert len(set(outliers) & set(flagged)) >= 0.8 * len(outliers) > 0


def simulate_reorder_policy(
    weekly_demand, lead_weeks: int, lot_size: int, reorder_point: int
) -> tuple[float, float]:
    """Simulate the reorder policy week by week and return (units filled from stock, units demanded)."""
    on_hand = reorder_point + lot_size / 2
    scheduled_receipts = {}
    filled_units = 0.0
    for week, demand in enumerate(weekly_demand):
        inventory_position = on_hand + sum(scheduled_receipts.values())
        if inventory_position <= reorder_point:
            scheduled_receipts[week + lead_weeks] = lot_size * (
                (reorder_point - inventory_position) // lot_size + 1
            )
        on_hand += scheduled_receipts.pop(week, 0)
        filled_units += min(max(on_hand, 0), demand)
        on_hand -= demand
    return filled_units, sum(weekly_demand)


def test_tuned_reorder_point_is_minimum_that_meets_target_fill_rate():
    rng = np.random.default_rng(1)
    line_counts = rng.poisson(2, (30, 52)).astype(float)
    forecast = Outlook.learn(
        line_counts * rng.integers(0, 40, (30, 1)),
        line_counts,
        np.zeros((30, 4)),
        13,
        0.2,
    )
    lead_times = LeadTimeHistograms(
        np.repeat(np.arange(30), 3), rng.uniform(0, 70, 90), np.full(90, 1 / 3)
    )
    lot_sizes = rng.integers(1, 300, 30).astype(float)
    tuned_pdf = tune_reorder_points(forecast, lead_times, lot_sizes, np.zeros(30), 0.9)
    decremented_pdf = tune_reorder_points(
        forecast,
        lead_times,
        lot_sizes,
        tuned_pdf.tuned_reorder_point.to_numpy() - 1.0,
        0.9,
    )
    assert (tuned_pdf.tuned_fill_pct >= 90).all()
    assert (
        decremented_pdf.current_fill_pct[tuned_pdf.tuned_reorder_point > 0] < 90
    ).all()


def test_rare_long_lead_time_raises_the_reorder_point():
    line_counts = np.full((2, 52), 50.0)
    lead_times = LeadTimeHistograms(
        np.array([0, 1, 1]), np.array([2.0, 2.0, 12.0]), np.array([1, 0.95, 0.05])
    )
    forecast = Outlook.learn(2 * line_counts, line_counts, np.zeros((2, 4)), 13, 0.2)
    baseline_point, long_tail_point = tune_reorder_points(
        forecast, lead_times, np.full(2, 100.0), np.zeros(2), 0.98
    ).tuned_reorder_point
    assert baseline_point < 500 < 1000 < long_tail_point


def test_forecast_captures_seasonality():
    rates = 100 * np.exp(0.6 * np.sin(2 * np.pi * np.arange(65) / 52))[None]
    forecast = Outlook.learn(rates[:, :52], rates[:, :52], np.zeros((1, 4)), 13, 0)
    assert forecast.pace[0] * rates[0, :52].mean() == pytest.approx(
        rates[0, 52:].mean(), rel=0.1
    )


def test_backtest_matches_weekly_simulation():
    rng = np.random.default_rng(3)
    weekly_demand = rng.poisson(2, (20, 30)) * 9.0
    lead_weeks = rng.integers(0, 8, 20)
    lot_sizes = rng.integers(10, 90, 20).astype(float)
    reorder_points = rng.integers(0, 150, 20).astype(float)
    backtest = backtest_reorder_points(
        weekly_demand,
        LeadTimeHistograms(np.arange(20), lead_weeks, np.ones(20)),
        lot_sizes,
        reorder_points,
        20,
    )
    for i, (lead_time, *policy) in enumerate(
        zip(lead_weeks, lot_sizes, reorder_points)
    ):
        overall_totals, warmup_totals = (
            simulate_reorder_policy(weekly_demand[i, 10:end], lead_time, *policy)
            for end in (30, 10 + lead_time)
        )
        filled_units, demanded_units = np.subtract(overall_totals, warmup_totals)
        assert (backtest.units[i], backtest.fill_pct[i]) == pytest.approx(
            (demanded_units, 100 * filled_units / demanded_units)
        )


def test_tuned_policy_meets_target_fill_rate_on_held_out_sample_weeks(spark, data_root):
    policies_pdf = (
        learning.tune_stocking_policy(spark, str(data_root / "sf0.1"))
        .toPandas()
        .dropna()
    )
    tuned_fill_pct, current_fill_pct = (
        np.average(
            policies_pdf[f"held_out_{policy}_fill_pct"],
            weights=policies_pdf.held_out_units,
        )
        for policy in ("tuned", "current")
    )
    assert current_fill_pct < 90 <= tuned_fill_pct <= 93


def test_tuned_policy_meets_target_fill_rate_on_future_demand(spark, make_source):
    rng = np.random.default_rng(2)
    start_time = datetime(2025, 4, 14)
    weekly_demand = rng.poisson(3, (40, 52 + 300)) * 10
    lead_weeks = rng.integers(1, 4, 40).tolist()
    lot_sizes = rng.integers(60, 200, 40).tolist()
    order_date = start_time.date()
    source = make_source(
        products=[(product,) for product in range(40)],
        customer_orders=[
            (
                week,
                product,
                int(weekly_demand[product, week]),
                0,
                None,
                1,
                1,
                start_time + timedelta(weeks=week),
            )
            for product in range(40)
            for week in range(52)
        ],
        purchase_orders=[
            (
                str(product),
                product,
                1,
                order_date,
                None,
                order_date + timedelta(weeks=lead_time),
                0,
                lot_size,
                None,
                "Delivered",
            )
            for product, (lead_time, lot_size) in enumerate(zip(lead_weeks, lot_sizes))
        ],
    )
    reorder_points = dict(
        collect_rows(
            learning.tune_stocking_policy(spark, source),
            "product_id",
            "tuned_reorder_point",
        )
    )
    simulations = [
        simulate_reorder_policy(
            weekly_demand[product, 52:], lead_weeks[product], lot_sizes[product], point
        )
        for product, point in reorder_points.items()
    ]
    filled_units, demanded_units = np.sum(simulations, axis=0)
    assert filled_units / demanded_units == pytest.approx(0.9, abs=0.02)
