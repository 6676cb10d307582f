"""Exact deduplication against a minimal perfect hash index of previously seen digests.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The
history's distinct SHA-256 digests are split into shards of bounded size. Each shard is one row holding a
perfect hash function and, for each slot, the full digest and the canonical document's id. New documents
are routed to their shard as digests, so the history is never re-aggregated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    expr,
    floor,
    isnull,
    length,
    lit,
    min_by,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from stockwarden.llm.perfect_hash import PerfectHash, as_keys
from stockwarden.llm.runtime import (
    id_and_text,
    get_partition_count,
    store,
    ship_package,
    text_or_empty,
)
from stockwarden.llm.words import WHITESPACE, concat_utf8
from stockwarden.operators.joins import broadcast_if_small, lookup
from stockwarden.session import collect_aggregates

SHARD_KEYS = 250_000

_SHARD_SCHEMA = "shard int, shard_count int, levels array<binary>, digests binary, winners array<long>"


def _normalise_text(text: Column) -> Column:
    for char in WHITESPACE.decode():
        text = replace(text, lit(char))
    return text


def _digest(normalised: Column) -> Column:
    return unhex(sha2(normalised, 256))


def _fingerprint_columns(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Return the columns that identify a document. The id is wrapped in a struct to make joins null-safe."""
    return [
        struct(col(doc_id).cast("long").alias("id")).alias("doc"),
        _digest(_normalise_text(text_or_empty(text))).alias("digest"),
        length(text_or_empty(text)).alias("chars"),
    ]


def _fingerprints(docs: DataFrame) -> DataFrame:
    return store(docs.groupBy(*_fingerprint_columns()).agg(count("*").alias("rows")))


def _select_canonical_docs(fingerprints: DataFrame) -> DataFrame:
    """Select the document with the most code points for each digest, breaking ties by smallest id."""
    precedence = struct(-col("chars"), isnull("doc.id"), "doc.id")
    return fingerprints.groupBy("digest").agg(min_by("doc", precedence).alias("winner"))


def _shard_of_digest(shard_count: int) -> Column:
    return pmod(xxhash64("digest"), lit(shard_count)).cast("int")


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return as_keys(concat_utf8(digests.combine_chunks())[0])


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    found = np.zeros(len(probes), bool)
    canonical_ids = pa.nulls(len(probes), pa.int64())
    if len(shard) and len(probes):
        keys = _keys(probes["digest"])
        slots = PerfectHash(shard["levels"][0].as_py()).slots(keys).clip(min=0)
        found = (as_keys(shard["digests"][0].as_buffer())[slots] == keys).all(axis=1)
        canonical_ids = shard["winners"][0].values.take(slots)
    matches = pa.StructArray.from_arrays([canonical_ids], ["id"], mask=pa.array(~found))
    return probes.drop_columns(["shard", "lane"]).append_column("winner", matches)


@dataclass(frozen=True)
class DigestIndex:
    """Index from a corpus's distinct digests to their canonical document ids, at about 41 bytes per entry."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, history: DataFrame, shard_keys: int = SHARD_KEYS) -> "DigestIndex":
        """Build an index from documents, with up to roughly `shard_keys` digests per shard."""
        return cls.of_fingerprints(_fingerprints(history), shard_keys)

    @classmethod
    def of_fingerprints(cls, fingerprints: DataFrame, shard_keys: int) -> "DigestIndex":
        """Build an index from already materialised fingerprints."""
        ship_package(fingerprints.sparkSession)
        shard_count = get_partition_count(
            fingerprints.sparkSession, fingerprints.count(), shard_keys
        )

        def build_shard(entries: pa.Table) -> pa.Table:
            keys = _keys(entries["digest"])
            perfect_hash = PerfectHash.build(keys)
            by_slot = np.argsort(perfect_hash.slots(keys))
            return pa.table(
                {
                    "shard": entries["shard"][:1],
                    "shard_count": pa.array([shard_count], pa.int32()),
                    "levels": [perfect_hash.levels],
                    "digests": [keys[by_slot].tobytes()],
                    "winners": pa.ListArray.from_arrays(
                        [0, len(keys)], entries["id"].take(by_slot).combine_chunks()
                    ),
                }
            )

        entries = _select_canonical_docs(fingerprints).select(
            _shard_of_digest(shard_count).alias("shard"), "digest", "winner.id"
        )
        by_shard = entries.repartitionById(shard_count, "shard").groupBy("shard")
        return cls(
            store(by_shard.applyInArrow(build_shard, _SHARD_SCHEMA)), shard_count
        )

    def save(self, path: str) -> None:
        """Write the index to a new Parquet directory."""
        self.shards.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load a saved index."""
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        return cls(
            shards, collect_aggregates(shards, count=F.max("shard_count"))["count"] or 1
        )

    def probe(self, fingerprints: DataFrame, bucket_rows: int) -> DataFrame:
        """Look up each row's digest and add its canonical document as `winner`, or null without an exact match.

        Each shard's rows are salted by id into buckets (`lane`) and the shard is replicated per bucket, which
        spreads a heavily duplicated text over many tasks. A bucket holds up to roughly `bucket_rows` rows or
        twice the average partition size, whichever is smaller.
        """
        ship_package(fingerprints.sparkSession)
        row_count = fingerprints.count()
        bucket_rows = min(
            bucket_rows,
            2
            * row_count
            // get_partition_count(fingerprints.sparkSession, row_count, bucket_rows)
            + 1,
        )
        sharded = fingerprints.withColumn("shard", _shard_of_digest(self.shard_count))
        bucket_counts = sharded.groupBy("shard").agg(
            ceil(count("*") / bucket_rows).alias("lanes")
        )
        bucket_lookup = broadcast_if_small(store(bucket_counts))
        probes = sharded.join(bucket_lookup, "shard").select(
            *sharded.columns, pmod(xxhash64("doc", "chars"), "lanes").alias("lane")
        )
        replicas = self.shards.join(bucket_lookup, "shard").withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            _probe_shard,
            fingerprints.withColumn("winner", col("doc")).schema.toNullable(),
        )


def _lookup_texts(docs: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the normalised `text` of each requested `doc`, setting `holder` to it if it is canonical (`has_won`)."""
    ids = broadcast_if_small(
        store(requested_ids.groupBy("doc").agg(bool_or("has_won").alias("has_won")))
    )
    texts = (
        id_and_text(docs)
        .select(struct(col("doc_id").alias("id")).alias("doc"), "text")
        .join(ids, "doc")
    )
    return texts.select(
        _normalise_text(col("text")).alias("text"),
        expr("IF(has_won, doc, NULL) AS holder"),
    )


def _verify_exact_matches(
    probed: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Set `winner` to null unless it is the document itself or has the same normalised text in `history`.

    Duplicates and their canonical documents are grouped by normalised text. With map-side aggregation, even
    a text that makes up a third of the corpus is shuffled only once per task.
    """
    duplicates = probed.filter("winner != doc")
    duplicate_ids = duplicates.selectExpr("doc", "false AS has_won")
    canonical_ids = duplicates.selectExpr("winner AS doc", "true AS has_won")
    if history is docs:
        texts = _lookup_texts(docs, duplicate_ids.union(canonical_ids))
    else:
        texts = _lookup_texts(docs, duplicate_ids).union(
            _lookup_texts(history, canonical_ids)
        )
    confirmed = (
        texts.groupBy("text")
        .agg(collect_set("holder").alias("holders"))
        .groupBy(_digest(col("text")).alias("digest"))
        .agg(
            expr(
                "IF(count(*) = 1, first(holders), raise_error('Two texts share a SHA-256 digest.')) AS holders"
            )
        )
        .selectExpr("explode(holders) AS winner", "digest", "false AS refuted")
    )
    candidates = duplicates.selectExpr("winner", "digest", "true AS refuted").union(
        confirmed
    )
    mismatches = store(
        candidates.groupBy("winner", "digest")
        .agg(bool_and("refuted").alias("refuted"))
        .filter("refuted")
    )
    if mismatches.isEmpty():
        return probed
    flagged = lookup(probed, mismatches, ["winner", "digest"], "left")
    return flagged.withColumn(
        "winner", expr("IF(refuted AND winner != doc, NULL, winner)")
    ).drop("refuted")


def _resolve_duplicates(
    fingerprints: DataFrame,
    docs: DataFrame,
    index: DigestIndex,
    history: DataFrame,
    shard_keys: int,
) -> DataFrame:
    """Add `winner`, `group_size` and the `kept` and `in_history` flags to each fingerprint."""
    verified = _verify_exact_matches(
        store(index.probe(fingerprints, shard_keys)), docs, history
    )
    matched = verified.filter("winner IS NOT NULL").withColumn("in_history", lit(True))
    unmatched = (
        verified.filter("winner IS NULL")
        .drop("winner")
        .withColumn("in_history", lit(False))
    )
    assigned = store(
        matched.unionByName(
            lookup(unmatched, _select_canonical_docs(unmatched), ["digest"])
        )
    )
    duplicate_groups = (
        assigned.groupBy("winner", "digest")
        .agg(
            F.sum("rows").alias("size"),
            expr("max(chars) FILTER (WHERE doc = winner) AS winning_chars"),
        )
        .filter("size > 1")
    )
    return lookup(assigned, duplicate_groups, ["winner", "digest"], "left").selectExpr(
        *assigned.columns,
        "coalesce(size, 1) AS group_size",
        "doc = winner AND chars = coalesce(winning_chars, chars) AS kept",
    )


def _resolve_duplicates_without_history(docs: DataFrame, shard_keys: int) -> DataFrame:
    fingerprints = _fingerprints(docs)
    mean_chars = collect_aggregates(fingerprints, mean=floor(avg("chars")))["mean"] or 0
    index = DigestIndex.of_fingerprints(
        fingerprints.filter(col("chars") >= mean_chars), shard_keys
    )
    return _resolve_duplicates(fingerprints, docs, index, docs, shard_keys)


def _build_duplicate_report(resolved: DataFrame) -> DataFrame:
    return resolved.selectExpr(
        "doc.id AS doc_id",
        "winner.id AS keep_id",
        "group_size",
        "kept",
        "digest",
        "in_history",
    )


def find_duplicates_incremental(
    docs: DataFrame,
    index: DigestIndex,
    history: DataFrame,
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Deduplicate new documents against an indexed `history`, returning the same schema as `find_duplicates`.

    A text already in the history maps to its canonical document there. That document is first read and
    compared byte for byte, so the text is treated as new if the document has since been changed or deleted.
    New texts are deduplicated against each other. `group_size` counts rows of `docs` only.
    """
    return _build_duplicate_report(
        _resolve_duplicates(_fingerprints(docs), docs, index, history, shard_keys)
    )


def find_duplicates(docs: DataFrame, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `in_history` for each document.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id, nulls last.
    Documents of at least the mean length are indexed first and serve as the history, since shorter ones
    cannot outrank them. All documents are then looked up, and unmatched ones are grouped separately.

    Rows with the same id, length and normalised text are one document with one result row, though all
    count towards `group_size`. Null and empty texts are equal. Empty input returns an empty DataFrame.
    """
    return _build_duplicate_report(
        _resolve_duplicates_without_history(docs, shard_keys)
    )


def drop_duplicates(docs: DataFrame, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Return exactly one row of `docs` per distinct text: the one that `find_duplicates` keeps."""
    duplicates = store(
        _resolve_duplicates_without_history(docs, shard_keys)
        .filter("group_size > 1")
        .select("doc", "digest", "chars", "kept")
    )
    duplicate_ids = broadcast_if_small(store(duplicates.select("doc").distinct()))
    rows = docs.select(struct("*").alias("row")).select(
        "row", _fingerprint_columns("row.doc_id")[0]
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc")
        .select("row", *_fingerprint_columns("row.doc_id", "row.text"))
        .join(broadcast_if_small(duplicates), ["doc", "digest", "chars"], "left")
        .filter("kept IS NOT FALSE")
        .dropDuplicates(["doc", "digest"])
    )
    return (
        rows.join(duplicate_ids, "doc", "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
