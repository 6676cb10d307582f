"""Vendor similarity joins on names and product sets. Both return exact results, with no approximation."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace, xxhash64

from stockwarden.functions.labels import ascii_lower
from stockwarden.operators.joins import filter_by_existing_keys, lookup, tiled_join
from stockwarden.operators.network import connected_components
from stockwarden.operators.ordering import with_window_columns
from stockwarden.operators.sourcing import count_vendor_product_deliveries
from stockwarden.session import materialize


def _find_candidate_name_pairs(distinct_names: DataFrame) -> DataFrame:
    """Return hash pairs (`spelling`, `other_spelling`) of same-country normalized names that may be one edit apart.

    Deleting one character from a name yields either a shorter match, or the same string as a same-length
    match with that position deleted. The 36-character alphabet bounds the names per variant and position.
    """
    deletion_variants = distinct_names.selectExpr(
        "*", "explode(sequence(1, length(folded))) AS place"
    ).selectExpr(
        "spelling",
        "place",
        "xxhash64(country, overlay(folded PLACING '' FROM place FOR 1)) AS remainder",
    )
    other_variants = deletion_variants.withColumnRenamed("spelling", "other_spelling")
    substitution_pairs = deletion_variants.join(
        other_variants, ["remainder", "place"]
    ).filter("spelling < other_spelling")
    deletion_pairs = deletion_variants.join(
        distinct_names.selectExpr(
            "spelling AS remainder", "spelling AS other_spelling"
        ),
        "remainder",
    )
    return substitution_pairs.select("spelling", "other_spelling").union(
        deletion_pairs.select("spelling", "other_spelling")
    )


def _with_normalized_name(vendors: DataFrame) -> DataFrame:
    """Add the lowercase alphanumeric name as `folded`, dropping vendors without a country or a usable name."""
    return (
        vendors.select("vendor_id", "country", "vendor_name")
        .withColumn(
            "folded", ascii_lower(regexp_replace("vendor_name", "[^A-Za-z0-9]", ""))
        )
        .filter("country IS NOT NULL AND folded != ''")
    )


def duplicate_vendors(vendors: DataFrame) -> DataFrame:
    """Return pairs of vendors in the same country whose normalized names are within Levenshtein distance 1."""
    normalized = materialize(
        _with_normalized_name(vendors).withColumn(
            "spelling", xxhash64("country", "folded")
        )
    )
    # Compare each distinct name once, however many vendors share it, and shuffle hashes instead of strings.
    distinct_names = normalized.groupBy("spelling", "country", "folded").count()
    exact_matches = distinct_names.filter("count > 1").selectExpr(
        "spelling", "spelling AS other_spelling"
    )
    candidates = (
        _find_candidate_name_pairs(distinct_names).union(exact_matches).distinct()
    )
    vendor_struct = "struct(vendor_id, country, vendor_name, folded)"
    pairs = tiled_join(
        lookup(
            normalized.selectExpr("spelling", f"{vendor_struct} AS one"),
            candidates,
            ["spelling"],
        ),
        normalized.selectExpr(
            "spelling AS other_spelling", f"{vendor_struct} AS other"
        ),
        ["other_spelling"],
    )
    return (
        pairs.filter(
            "one.country = other.country AND (spelling != other_spelling OR one.vendor_id < other.vendor_id)"
        )
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .selectExpr(
            "one.vendor_id",
            "other.vendor_id AS other_vendor_id",
            "one.country",
            "one.vendor_name",
            "other.vendor_name AS other_vendor_name",
            "levenshtein(one.folded, other.folded, 1) AS distance",
        )
        .filter("distance >= 0")
    )


def cluster_duplicate_vendors(vendors: DataFrame) -> DataFrame:
    """Assign each vendor that has a duplicate a `firm_id`, the minimum vendor ID in its connected component.

    Only one representative per country and normalized name is compared, which avoids pairing exact duplicates.
    """
    normalized = _with_normalized_name(vendors)
    name_keys = ["country", "folded"]
    representatives = materialize(
        normalized.groupBy(*name_keys).agg(F.min("vendor_id").alias("low"))
    )
    exact_edges = (
        lookup(normalized, representatives, name_keys)
        .selectExpr("vendor_id AS high", "low")
        .filter("high > low")
    )
    fuzzy_matches = duplicate_vendors(
        representatives.selectExpr(
            "low AS vendor_id", "country", "folded AS vendor_name"
        )
    )
    components = connected_components(
        materialize(
            exact_edges.union(fuzzy_matches.select("other_vendor_id", "vendor_id"))
        )
    )
    return components.selectExpr(
        "explode(array(high, low)) AS vendor_id", "low AS firm_id"
    ).distinct()


def _jaccard_threshold_sql(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    """Build a SQL predicate for whether two sets meet the Jaccard threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"{overlap} * {numerator + denominator} >= ({size} + {other_size}) * {numerator}"


def _get_shared_products(vendor_products: DataFrame) -> DataFrame:
    """Return each vendor's products that other vendors also sell, with the `size` of its full product set.

    `remaining` counts the product and all more frequent ones in the set. It is an upper bound on the
    overlap with another set when this is their rarest shared product.
    """
    vendor_counts = (
        vendor_products.groupBy("product_id")
        .agg(count("*").alias("sellers"))
        .filter("sellers > 1")
    )
    set_sizes = vendor_products.groupBy("vendor_id").agg(count("*").alias("size"))
    shared_products = materialize(
        lookup(
            lookup(vendor_products, vendor_counts, ["product_id"]),
            set_sizes,
            ["vendor_id"],
        )
    )
    return with_window_columns(
        shared_products,
        ["vendor_id"],
        ["-sellers", "product_id"],
        totals={"remaining": "1"},
    ).drop("sellers")


def _find_candidate_pairs(shared_products: DataFrame, threshold: Fraction) -> DataFrame:
    """Return vendor pairs that pass the prefix and positional filters, with the smaller product set first."""
    index_prefixes = shared_products.filter(
        _jaccard_threshold_sql("remaining", "size", "size", threshold)
    )
    probe_prefixes = shared_products.filter(
        _jaccard_threshold_sql("remaining", "size", "remaining", threshold)
    ).selectExpr(
        "product_id",
        "vendor_id AS other_id",
        "size AS other_size",
        "remaining AS other_remaining",
    )
    return (
        tiled_join(index_prefixes, probe_prefixes, ["product_id"])
        .filter("size < other_size OR (size = other_size AND vendor_id < other_id)")
        .filter(
            _jaccard_threshold_sql(
                "least(remaining, other_remaining)", "size", "other_size", threshold
            )
        )
        .select("vendor_id", "other_id", "size", "other_size")
        .distinct()
    )


def similar_vendors(
    orders: DataFrame, vendors: DataFrame, min_similarity: float = 0.4
) -> DataFrame:
    """Return vendor pairs whose delivered product sets have a Jaccard similarity of at least `min_similarity`.

    Candidates come from prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). With each set sorted rarest product first, similar sets must have overlapping
    prefixes, so a product that nearly every vendor sells does not generate candidate pairs on its own.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    vendor_products = materialize(
        filter_by_existing_keys(
            count_vendor_product_deliveries(orders), vendors, "vendor_id"
        ).select("vendor_id", "product_id")
    )
    shared_products = materialize(_get_shared_products(vendor_products))
    return (
        tiled_join(
            _find_candidate_pairs(shared_products, threshold),
            shared_products.select("vendor_id", "product_id"),
            ["vendor_id"],
        )
        .join(
            shared_products.selectExpr("vendor_id AS other_id", "product_id"),
            ["other_id", "product_id"],
        )
        .groupBy("vendor_id", "other_id", "size", "other_size")
        .agg(count("*").alias("shared_products"))
        .filter(
            _jaccard_threshold_sql("shared_products", "size", "other_size", threshold)
        )
        .selectExpr(
            "least(vendor_id, other_id) AS vendor_id",
            "greatest(vendor_id, other_id) AS other_vendor_id",
            "shared_products",
            "shared_products / (size + other_size - shared_products) AS similarity",
        )
    )
