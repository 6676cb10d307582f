"""Calibration, lift and ROC AUC metrics for evaluating predicted probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide

from stockwarden.functions.numbers import sum_or_zero
from stockwarden.operators.ordering import with_window_columns
from stockwarden.session import materialize, collect_aggregates


def accuracy_by_band(
    scored: DataFrame, label_col: str, probability_col: str, bands: int = 10
) -> DataFrame:
    """Compare predicted and observed rates in `bands` quantile bins, ordered by ascending probability.

    Rows with a null in the boolean `label_col` are dropped, and tied predictions share a band. `lift` is a
    band's observed rate divided by the overall rate. `area_under_roc` is the exact ROC AUC over all rows,
    with ties counted as 0.5, and is repeated in every band.
    """
    if bands < 1:
        raise ValueError(f"bands must be at least 1, got {bands}")
    score_counts = materialize(
        scored.dropna(subset=label_col)
        .groupBy(col(probability_col).alias("chance"))
        .agg(count("*").alias("cases"), count_if(label_col).alias("hits"))
    )
    total, positives = collect_aggregates(
        score_counts, cases=sum_or_zero("cases"), hits=sum_or_zero("hits")
    ).values()
    return (
        with_window_columns(
            score_counts,
            [],
            ["chance"],
            totals={"cases_so_far": "cases", "others_so_far": "cases - hits"},
        )
        .groupBy(
            expr(
                f"int((cases_so_far - cases) * {bands} div {max(total, 1)}) + 1"
            ).alias("band")
        )
        .agg(
            F.sum("cases").alias("cases"),
            expr("sum(chance * cases) / sum(cases) AS predicted_rate"),
            expr("sum(hits) / sum(cases) AS observed_rate"),
            expr("sum(hits * (others_so_far - (cases - hits) / 2)) AS outranked"),
        )
        .withColumn("lift", try_divide(col("observed_rate") * total, lit(positives)))
        .withColumn(
            "area_under_roc",
            try_divide(
                expr("sum(outranked) OVER ()"),
                lit(positives * float(total - positives)),
            ),
        )
        .drop("outranked")
        .orderBy("band")
    )
