"""Compare graph and similarity jobs with brute-force reference implementations."""

import random
from itertools import combinations

import pytest

from stockwarden.models.attribution import delay_attribution
from stockwarden.operators.network import supply_risk_spread
from stockwarden.plans import sourcing
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)


def make_delivered_orders(vendor_product_pairs):
    return [
        {
            "po_id": str(i),
            "vendor_id": vendor,
            "product_id": product,
            "status": "Delivered",
        }
        for i, (vendor, product) in enumerate(vendor_product_pairs)
    ]


def compute_reference_clusters(source):
    conn = connect_duckdb(source)
    edges = conn.execute(
        "SELECT vendor_id, product_id FROM purchase_orders JOIN products USING (product_id) "
        "JOIN vendor_profiles USING (vendor_id) WHERE status = 'Delivered'"
    ).fetchall()
    vendor_ids = [row[0] for row in conn.table("vendor_profiles").fetchall()]
    initial_clusters = [
        ({vendor}, {product for edge_vendor, product in edges if edge_vendor == vendor})
        for vendor in vendor_ids
    ]
    clusters = []
    for vendors, products in initial_clusters:
        for overlapping in [cluster for cluster in clusters if cluster[1] & products]:
            clusters.remove(overlapping)
            vendors, products = vendors | overlapping[0], products | overlapping[1]
        clusters.append((vendors, products))
    return [
        (vendor, min(vendors), len(vendors), len(products))
        for vendors, products in clusters
        for vendor in vendors
    ]


def test_each_long_chain_forms_one_connected_component(spark, make_source):
    chains = [list(range(150)), random.Random(1).sample(range(150, 300), 150)]
    edges = [
        (vendor, first_product + i + offset)
        for first_product, chain in zip((0, 200), chains)
        for i, vendor in enumerate(chain)
        for offset in (0, 1)
    ]
    source = make_source(
        purchase_orders=make_delivered_orders(edges),
        products=[(product,) for product in range(400)],
        vendor_profiles=[(vendor,) for vendor in range(301)],
    )
    clusters = set(
        collect_rows(
            sourcing.supply_clusters(spark, source),
            "cluster_id",
            "vendor_count",
            "product_count",
        )
    )
    assert clusters == {(0, 150, 151), (150, 150, 151), (300, 1, 0)}


@pytest.mark.parametrize("threshold", [0.25, 0.4, 1.0])
def test_similar_vendors_finds_all_pairs_when_all_vendors_share_a_product(
    spark, make_source, threshold
):
    rng = random.Random(3)
    product_sets = {
        vendor: {
            0,
            *rng.sample(range(14), rng.randrange(8)),
            *[100 + vendor] * (vendor % 2),
        }
        for vendor in range(80)
    }
    source = make_source(
        purchase_orders=make_delivered_orders(
            (vendor, product)
            for vendor, products in product_sets.items()
            for product in products
        ),
        vendor_profiles=[(vendor,) for vendor in product_sets],
    )
    pairs = [
        (
            a,
            b,
            len(product_sets[a] & product_sets[b]),
            len(product_sets[a] | product_sets[b]),
        )
        for a, b in combinations(product_sets, 2)
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in pairs
        if intersection / union >= threshold
    ]
    assert_same_rows(
        collect_rows(sourcing.similar_vendors(spark, source, threshold)), expected
    )


def test_finds_duplicate_names_regardless_of_length_or_edit_position(
    spark, make_source
):
    # Synthetic names: short random strings over a two-letter alphabet, and long names that differ at either end.
    rng = random.Random(4)
    long_name = "long name " * 60
    names = ["".join(rng.choices("aAb .", k=rng.randrange(8))) for _ in range(120)]
    names += [
        long_name,
        long_name + "x",
        "x" + long_name,
        long_name + "y",
        long_name + "xy",
        long_name.upper(),
    ]
    source = make_source(
        vendor_profiles=[
            (vendor_id, name, "Northland") for vendor_id, name in enumerate(names)
        ]
    )
    assert_matches_reference_sql(
        sourcing.duplicate_vendors(spark, source), "duplicate_vendors", source
    )


@pytest.mark.parametrize("job", [supply_risk_spread, delay_attribution])
def test_edges_are_shuffled_once_to_build_and_once_per_vertex_type(
    harsh_spark, work_of, job
):
    num_edges = 90_000
    orders_df = harsh_spark.range(num_edges).selectExpr(
        "id % 300 AS vendor_id",
        "id div 300 AS product_id",
        "'Delivered' AS status",
        "pmod(hash(id), 7) AS days_late",
    )
    assert work_of(lambda: job(orders_df).collect()).shuffled < 3.5 * num_edges
