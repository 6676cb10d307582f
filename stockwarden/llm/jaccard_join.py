"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012).
Documents with the same prefix and size are grouped together. Groups that share a prefix shingle are
filtered by size and position, and only the remaining candidate group pairs are expanded and verified.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockwarden.llm.runtime import get_partition_count, store
from stockwarden.llm.shingles import shingle_profiles
from stockwarden.operators.joins import broadcast_if_small, lookup, tiled_join
from stockwarden.operators.network import connected_components
from stockwarden.session import collect_aggregates

BLOCK_BYTES = 16 << 20

_SHINGLE_BYTES = 8
# Posting lists and groups with more sets than this are split across several tasks.
_TILE_ROWS = 100
_LINK_SCHEMA = pa.schema(
    {"low": pa.int64(), "high": pa.int64(), "similarity": pa.float64()}
)


def _verify_partition(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare each set with its `partners` and yield the matches. Build-side rows (null `partners`) must come first."""
    sets_by_id = {}
    for batch in batches:
        links = []
        for set_id, size, packed, partners in zip(
            *(batch[name] for name in ("id", "size", "shared", "partners"))
        ):
            set_id = set_id.as_py()
            size = size.as_py()
            shingles = np.frombuffer(packed.as_py(), np.uint64)
            if not partners.is_valid:
                sets_by_id[set_id] = size, shingles
                continue
            for partner_id in partners.as_py():
                partner_size, partner_set = sets_by_id[partner_id]
                overlap = np.count_nonzero(
                    partner_set.take(
                        np.searchsorted(partner_set, shingles), mode="clip"
                    )
                    == shingles
                )
                union = size + partner_size - overlap
                if 100 * overlap >= min_percent * union:
                    low, high = sorted((set_id, partner_id))
                    links.append(
                        {"low": low, "high": high, "similarity": overlap / union}
                    )
        yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)


class JaccardJoin:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `min_percent`.

    Text is split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than `width` words has one shingle. Null texts and texts without words never match.
    Rows that share an id are merged into one document with all their shingles, rows with a null id are
    ignored, and empty input gives empty output. Each task holds about `block_bytes` of text.

    Documents with identical sets are represented by their smallest id, so exact duplicates generate no pairs.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        min_percent: int = 75,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError("width must be positive, and min_percent from 1 to 100.")
        self._min_percent = min_percent
        self._profiles = store(shingle_profiles(docs, width, min_percent, block_bytes))
        self._described = self._profiles.where(
            "group_key IS NOT NULL"
        ).withColumnRenamed("doc_id", "id")
        sets = self._described.groupBy("set_key", "group_key", "size").agg(
            F.min("id").alias("id")
        )
        groups = sets.groupBy("group_key").agg(
            F.min("id").alias("group"), count("*").alias("members")
        )
        self._members = store(lookup(sets, groups, ["group_key"]).drop("group_key"))
        set_bytes = collect_aggregates(
            self._members, size=F.sum("size") * _SHINGLE_BYTES
        )["size"]
        self._parts = get_partition_count(docs.sparkSession, set_bytes, block_bytes)
        self._postings = store(self._useful_postings())

    def _useful_postings(self) -> DataFrame:
        """Return one posting per group and prefix shingle, for shingles in the prefix of more than one set.

        If a shingle is the first that two sets share, only it and later shingles can overlap. This gives
        `reach`, the maximum size of a matching set, which combines the length and position filters.
        `position` also counts the shingles unique to the document, which sort first and are not stored.
        """
        representatives = self._members.where("id = group").select(
            "id", "group", "members"
        )
        percent = self._min_percent
        unique_count = expr(
            f"{100 - percent} * size div 100 + 1 - cardinality(prefix)"
        ).alias("unlisted")
        postings = (
            self._described.join(representatives, "id")
            .select(
                "group",
                "members",
                "size",
                unique_count,
                posexplode("prefix").alias("place", "shingle"),
            )
            .selectExpr(
                "group", "members", "size", "shingle", "unlisted + place AS position"
            )
            .withColumn(
                "reach",
                expr(f"(100 * size - {100 + percent}L * position) div {percent}"),
            )
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.sum("members").alias("crowd"),
            F.min(struct("position", "group", "size", "reach")).alias("pivot"),
        )
        return lookup(postings, shingle_stats.where("crowd > 1"), ["shingle"]).drop(
            "members"
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each set with its group representative and the pivots of its rarest and most frequent shingles.

        This gives at most three candidate pairs per set. A shingle's pivot is the group that has it at the
        earliest position, which among near-duplicates is the least modified.
        """
        pivots = (
            self._postings.where(
                "group != pivot.group AND size <= pivot.reach AND pivot.size <= reach"
            )
            .groupBy("group")
            .agg(
                min_by("pivot.group", "position").alias("rare"),
                max_by("pivot.group", "crowd").alias("common"),
            )
        )
        return (
            lookup(self._members, pivots, ["group"], "left")
            .select(
                explode(array("group", "rare", "common")).alias("id"),
                col("id").alias("partner"),
            )
            .where("id != partner")
        )

    def _pairs_across(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs of sets that pass the filters and have different `cluster` values in `members`."""
        clustered_postings = lookup(
            self._postings, members.select("group", "cluster").distinct(), ["group"]
        )
        cross_cluster_shingles = (
            clustered_postings.groupBy("shingle", "cluster")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "cluster"))["cluster"].alias("main"),
                count("*").alias("clusters"),
            )
            .where("clusters > 1")
        )
        cell = struct("group", "cluster")
        postings = store(
            lookup(clustered_postings, cross_cluster_shingles, ["shingle"]).select(
                "shingle",
                "size",
                "reach",
                cell.alias("cell"),
                expr("cluster != main AS is_stray"),
            )
        )
        if postings.isEmpty():
            return members.selectExpr("id", "id AS partner").limit(0)

        # Probe only with postings outside a shingle's largest cluster, so that cluster is never self-joined.
        # Each probe joins only the set sizes that pass the length and position filters (`reach`).
        minority_postings = postings.where("is_stray").select(
            "shingle", struct("size", "reach", "cell").alias("stray")
        )
        sizes = postings.groupBy("shingle", "size").agg(
            F.max("reach").alias("best_reach")
        )
        probes = lookup(minority_postings, sizes, ["shingle"]).where(
            "size <= stray.reach AND stray.size <= best_reach"
        )
        cell_pairs = (
            tiled_join(probes, postings, ["shingle", "size"], _TILE_ROWS)
            .where(
                "stray.size <= reach AND (NOT is_stray OR stray.cell.cluster < cell.cluster)"
            )
            .selectExpr("stray.cell AS first", "cell AS second")
            .distinct()
        )
        expanded = cell_pairs.join(members.select(cell.alias("first"), "id"), "first")
        partners = members.select(cell.alias("second"), col("id").alias("partner"))
        return tiled_join(store(expanded), partners, ["second"], _TILE_ROWS).select(
            "id", "partner"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return links for the candidate pairs (`id`, `partner`) that meet the similarity threshold.

        Each set is shuffled once per task that needs it, rather than once per pair.
        """
        routed = pairs.withColumn(
            "part", pmod(xxhash64("partner"), lit(self._parts)).cast("int")
        )
        probe_side = store(
            routed.groupBy("id", "part").agg(collect_set("partner").alias("partners"))
        )
        build_side = probe_side.select(
            explode("partners").alias("id"), "part"
        ).distinct()
        required_sets = probe_side.unionByName(build_side, allowMissingColumns=True)
        min_percent = self._min_percent
        return store(
            required_sets.join(self._described.select("id", "size", "shared"), "id")
            .repartitionById(self._parts, "part")
            .sortWithinPartitions(isnotnull("partners"))
            .mapInArrow(
                lambda batches: _verify_partition(batches, min_percent),
                from_arrow_schema(_LINK_SCHEMA),
            )
        )

    def _labelled(self, roots: DataFrame, label_col: str) -> DataFrame:
        joined = self._members.join(roots.withColumnRenamed("high", "id"), "id", "left")
        return joined.withColumn(label_col, coalesce("low", "id")).drop("low")

    def _per_document(self, sets: DataFrame, label_col: str) -> DataFrame:
        docs = self._profiles.select(
            "doc_id", col("size").alias("n_shingles"), "set_key"
        )
        singletons = docs.where("set_key IS NULL").withColumn(label_col, col("doc_id"))
        return (
            docs.join(sets.select("set_key", label_col), "set_key")
            .unionByName(singletons)
            .drop("set_key")
        )

    def membership(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and the `representative_id` of its shingle set."""
        return self._per_document(
            self._members.withColumnRenamed("id", "representative_id"),
            "representative_id",
        )

    def links(self) -> DataFrame:
        """Return every link between two representatives, with their ids (`low`, `high`) and `similarity`."""
        return self._verified(
            self._pairs_across(self._members.withColumn("cluster", col("id")))
        )

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, its connected component's smallest id.

        A few likely pairs per set are verified first, which connects most near-duplicates. All candidates
        between the resulting clusters are verified next. Pairs within a cluster cannot change the result and
        are never generated, which avoids quadratic cost on large clusters of near-duplicates.
        """
        roots = connected_components(
            self._verified(self._likely_pairs()).select("high", "low")
        )
        cross_cluster_links = self._verified(
            self._pairs_across(store(self._labelled(roots, "cluster")))
        )
        if not cross_cluster_links.isEmpty():
            roots = connected_components(
                roots.unionByName(cross_cluster_links.select("high", "low"))
            )
        return self._per_document(self._labelled(roots, "component_id"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the rows of `docs` with the smallest id in each `JaccardJoin` component, plus rows with a null id."""
    components = JaccardJoin(docs, width, min_percent).components()
    duplicate_ids = store(components.where("doc_id != component_id").select("doc_id"))
    rows = docs.select(struct("*").alias("row"), "doc_id")
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti").select(
        "row.*"
    )
