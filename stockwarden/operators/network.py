"""Graph algorithms on the supply network, where vendors are linked by shared products."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from stockwarden.functions.numbers import sum_or_zero
from stockwarden.functions.supply import is_delivered, is_late
from stockwarden.operators.joins import (
    laid_out,
    filter_by_existing_keys,
    lookup,
    union_entities,
)
from stockwarden.operators.sourcing import count_vendor_product_deliveries
from stockwarden.session import IterationState, materialize

log = logging.getLogger(__name__)

_STEPS_PER_PLAN = 3


def build_delivery_edges(orders: DataFrame) -> DataFrame:
    """Aggregate order count, late count and total days late per vendor and product, for deliveries with a known delay."""
    return (
        orders.filter(is_delivered())
        .dropna(subset=["vendor_id", "product_id", "days_late"])
        .groupBy("vendor_id", "product_id")
        .agg(
            count("*").alias("orders"),
            count_if(is_late()).alias("late"),
            F.sum("days_late").alias("days"),
        )
    )


def union_vendor_product_metrics(
    vendor_metrics: DataFrame, product_metrics: DataFrame
) -> DataFrame:
    """Union vendor and product metrics, keyed by `subject` and `entity_id`."""
    return union_entities(
        [
            df.withColumnRenamed(f"{subject}_id", "entity_id").select(
                lit(subject).alias("subject"), "*"
            )
            for subject, df in (
                ("vendor", vendor_metrics),
                ("product", product_metrics),
            )
        ]
    )


def _count_unconverged_nodes(edges: DataFrame) -> int:
    """Count nodes with a lower-ID neighbor and degree above 1. Zero means every component is a star."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS moves"))
        .filter("moves")
        .count()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node ID in its connected component.

    `edges` must be materialized (`high`, `low`) pairs with `high > low`. The minimum node itself gets no row.
    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even long chains converge in few iterations. Each step is a min
    aggregation and a join, so adjacency lists are never collected.
    """
    state = IterationState()
    while unconverged_count := _count_unconverged_nodes(edges):
        log.info("Connected components: %d nodes are unsettled", unconverged_count)
        # Large star: replace each edge's lower endpoint with that node's minimum neighbor.
        min_neighbors = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        large_star_edges = (
            lookup(edges, min_neighbors, ["low"], "left")
            .selectExpr("high", "coalesce(lowest, low) AS low")
            .distinct()
        )
        # Small star: connect each node and its other lower-ID neighbors to its minimum neighbor.
        min_neighbors = large_star_edges.groupBy("high").agg(
            F.min("low").alias("lowest")
        )
        edges = state.replace(
            lookup(large_star_edges, min_neighbors, ["high"]).selectExpr(
                "IF(low = lowest, high, low) AS high", "lowest AS low"
            )
        )
    return edges


def supply_clusters(
    orders: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Cluster vendors into connected components by shared products, with vendor and product counts per cluster."""
    vendor_products = filter_by_existing_keys(
        filter_by_existing_keys(
            count_vendor_product_deliveries(orders), products, "product_id"
        ),
        vendors,
        "vendor_id",
    )
    # Link each product's vendors to its minimum vendor ID to connect them without generating all pairs.
    min_vendors = materialize(
        vendor_products.groupBy("product_id").agg(F.min("vendor_id").alias("low"))
    )
    edges = (
        lookup(vendor_products, min_vendors, ["product_id"])
        .selectExpr("vendor_id AS high", "low")
        .filter("high > low")
        .distinct()
    )
    components = connected_components(materialize(edges)).withColumnRenamed(
        "high", "vendor_id"
    )
    product_counts = min_vendors.groupBy(col("low").alias("vendor_id")).agg(
        count("*").alias("products")
    )
    members = vendors.join(components, "vendor_id", "left").selectExpr(
        "vendor_id", "coalesce(low, vendor_id) AS cluster_id"
    )
    cluster_sizes = (
        members.join(product_counts, "vendor_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("vendor_count"),
            sum_or_zero("products").alias("product_count"),
        )
    )
    return lookup(members, cluster_sizes, ["cluster_id"]).select(
        "vendor_id", *cluster_sizes.columns
    )


def supply_risk_spread(
    orders: DataFrame, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Score late-delivery risk per vendor and product, before and after propagation through shared products.

    A product's score is the mean of its vendors' scores, weighted by order count. Each iteration blends a
    vendor's own late rate, weighted by `own_weight`, with the weighted mean of its products' scores. Edges
    are partitioned once by vendor and once by product, so only the scores are shuffled in each iteration.
    """
    edges = materialize(build_delivery_edges(orders))
    late_rate = expr("sum(late) / sum(orders)")
    weighted_means = [
        expr(f"sum(orders * {name}) / sum(orders) AS {name}")
        for name in ("direct_risk", "spread_risk")
    ]
    blended_risk = own_weight * late_rate + (1 - own_weight) * expr(
        "sum(orders * spread_risk) / sum(orders)"
    )
    vendor_scores = edges.groupBy("vendor_id").agg(
        late_rate.alias("direct_risk"), late_rate.alias("spread_risk")
    )
    state = IterationState()
    with laid_out(edges, "vendor_id") as join_on_vendor, laid_out(
        edges, "product_id"
    ) as join_on_product:
        for step in range(1, steps + 1):
            scored_edges = join_on_product(
                join_on_vendor(vendor_scores).groupBy("product_id").agg(*weighted_means)
            )
            vendor_scores = scored_edges.groupBy("vendor_id").agg(
                late_rate.alias("direct_risk"), blended_risk.alias("spread_risk")
            )
            if step % _STEPS_PER_PLAN == 0 or step == steps:
                vendor_scores = state.replace(vendor_scores)
        return union_vendor_product_metrics(
            vendor_scores,
            materialize(
                join_on_vendor(vendor_scores).groupBy("product_id").agg(*weighted_means)
            ),
        )
