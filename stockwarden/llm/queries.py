"""Queries that run each corpus operator on a full table, given a Spark session and a table source.

Results are compact summaries, with digests instead of text, that are cheap to store and compare
across runs. Call the operators directly to get the texts, spans, token ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha1,
    sha2,
    size,
    transform,
)

from stockwarden.llm.chat_formatting import audit_formatted, format_conversations
from stockwarden.llm.decontamination import find_contamination
from stockwarden.llm.exact_dedup import find_duplicates
from stockwarden.llm.jaccard_join import JaccardJoin
from stockwarden.llm.language_id import identify_languages, train_language_filters
from stockwarden.llm.lm_scoring import score_documents, train_masked_model
from stockwarden.llm.packing import pack_documents, explode_pieces
from stockwarden.llm.secret_scan import (
    MODEL_KIND,
    PATTERN_KINDS,
    RandomnessModel,
    find_secrets,
    build_training_samples,
)
from stockwarden.llm.sharding import assign_shards
from stockwarden.llm.web_archive import archive_pages, read_pages
from stockwarden.session import get_shared_folder
from stockwarden.sources.files import ScratchFolder
from stockwarden.sources.tables import open_table


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_duplicates(open_table(spark, source, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
        "in_history",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the smallest id in its connected component (Jaccard >= 75% on 5-word shingles)."""
    return JaccardJoin(open_table(spark, source, "documents")).components()


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set reserved for measuring accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents outside the holdout set."""
    docs = open_table(spark, source, "documents")
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, source: str, shard_count: int = 24
) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding a shard reassigns documents."""
    return assign_shards(
        open_table(spark, source, "documents"), shard_count=shard_count
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = open_table(spark, source, "documents")
    return score_documents(docs, train_masked_model(docs))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts per kind and a digest of the pattern spans.

    Pattern spans cover the whole match, so an assignment's span starts at the name.
    """
    docs = open_table(spark, source, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(
        docs, RandomnessModel.train(build_training_samples(docs)), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(MODEL_KIND)).cast("long").alias(f"n_{MODEL_KIND}"),
    )


def archived_pages(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to `out` or a scratch folder, then read back and list the records."""
    folder = out or ScratchFolder(spark, get_shared_folder(spark)).location
    archive_pages(open_table(spark, source, "pages"), folder)
    pages = read_pages(
        spark,
        folder,
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha1("payload"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format all conversations and return digests of the turns and loss mask read back from the output."""
    return audit_formatted(
        format_conversations(open_table(spark, source, "conversations"))
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return explode_pieces(pack_documents(open_table(spark, source, "documents"))).drop(
        "token_ids"
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's overlapping words and matched benchmark items, using word 10-grams."""
    overlap = find_contamination(
        open_table(spark, source, "documents"), open_table(spark, source, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
