"""Write web pages to WARC files with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from stockwarden.llm.runtime import store, text_or_empty
from stockwarden.llm.warc_source import read_warc, write_warc
from stockwarden.operators.joins import broadcast_if_small, lookup

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNKNOWN_URI = "about:blank"


def _record_id(*key_columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same ids."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    **options
) -> None:
    """Append one record per (`page_id`, `url`, `html`) row to the directory `path`, passing `options` to `write_warc`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response and the others as revisits that refer to it. Null ids sort first, and exact
    duplicate rows produce identical records. A null `html` becomes an empty payload and a null `url`
    becomes `about:blank`. Empty input produces an empty directory. `captured_at` defaults to now.
    """
    date = lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    ).alias("date")
    captures = (
        pages.select(
            col("page_id").cast("long"),
            "url",
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumn("content_key", unhex(sha2("payload", 256)))
        .withColumn("record_id", _record_id("page_id", "url", "content_key", date))
    )
    originals = store(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(
            F.max(struct("page_id", "record_id"))["record_id"].alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = col("original") != col("record_id")
    records = captures.join(
        broadcast_if_small(originals), "content_key", "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        date,
        coalesce("url", lit(_UNKNOWN_URI)).alias("target_uri"),
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        when(is_revisit, col("original")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            lit(_PAGE_ID_FIELD),
            col("page_id").cast("string"),
            lit("WARC-Profile"),
            when(is_revisit, _REVISIT_PROFILE),
        ).alias("other_fields"),
        format_string(_HTTP_HEAD, length("payload")).cast("binary").alias("http_head"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def _read_captures(
    spark: SparkSession, path: str, record_type: str, *columns: str
) -> DataFrame:
    type_filter = col("record_type") == record_type
    records = read_warc(
        spark,
        path,
        ["record_type", "target_uri", "other_fields", *columns],
        where=type_filter,
    )
    page_id = col("other_fields")[_PAGE_ID_FIELD.lower()].cast("long").alias("page_id")
    return records.select(
        page_id, col("target_uri").alias("url"), "record_type", *columns
    )


def read_pages(spark: SparkSession, path: str, **content: Column) -> DataFrame:
    """Return one row per archived page with `page_id`, `url`, `record_type`, `refers_to` and the content columns.

    For a revisit, `refers_to` is the id of the original page. `content` maps column names to expressions
    over the full `payload` and defaults to an `html` column. The expressions are evaluated once per
    response and joined to its revisits, which get nulls if their response is missing.
    """
    content = content or {"html": col("payload").cast("string")}
    responses = store(
        _read_captures(spark, path, "response", "record_id", "payload").select(
            "page_id",
            "url",
            "record_type",
            "record_id",
            *(expr.alias(name) for name, expr in content.items())
        )
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *content
    )
    revisits = (
        _read_captures(spark, path, "revisit", "refers_to")
        .withColumnRenamed("refers_to", "record_id")
        .transform(
            lookup, originals.dropDuplicates(["record_id"]), ["record_id"], "left"
        )
    )
    pages = revisits.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", *content)
