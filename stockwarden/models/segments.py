"""Segment vendors by lateness and order volume so that similar vendors can be managed together."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
)

from stockwarden.functions.supply import is_delivered, is_late
from stockwarden.operators.joins import filter_by_existing_keys
from stockwarden.session import materialize, collect_aggregates

_CLUSTER_FEATURES = ("late_share", "mean_days_late", "ln(delivered_orders)")


def vendor_segments(
    orders: DataFrame,
    vendors: DataFrame,
    num_segments: int = 4,
    min_deliveries: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster vendors with k-means on standardized late share, mean delay and log volume.

    Segments are numbered from 1 by ascending late share, so the labels are comparable across runs.
    """
    vendor_stats = (
        orders.filter(is_delivered())
        .filter("days_late IS NOT NULL")
        .groupBy("vendor_id")
        .agg(
            count("*").alias("delivered_orders"),
            (count_if(is_late()) / count("*")).alias("late_share"),
            avg("days_late").alias("mean_days_late"),
        )
        .filter(col("delivered_orders") >= min_deliveries)
    )
    vendor_stats = materialize(
        filter_by_existing_keys(vendor_stats, vendors, "vendor_id")
    )
    feature_stats = collect_aggregates(
        vendor_stats,
        means=array(*(expr(f"avg({feature})") for feature in _CLUSTER_FEATURES)),
        deviations=array(
            *(expr(f"stddev_pop({feature})") for feature in _CLUSTER_FEATURES)
        ),
    )
    if not any(feature_stats["deviations"]):
        return vendor_stats.withColumn("segment", lit(1))
    scaled_features = [
        (expr(feature) - mean) / stddev
        for feature, mean, stddev in zip(
            _CLUSTER_FEATURES, feature_stats["means"], feature_stats["deviations"]
        )
        if stddev
    ]
    features_df = vendor_stats.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroids = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].tolist()
    )
    segment = array_position(lit(sorted_clusters), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *vendor_stats.columns, segment.alias("segment")
    )
