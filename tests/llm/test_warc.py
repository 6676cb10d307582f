"""Tests for the WARC data source: round trips, predicate pushdown, and third-party or corrupt archives."""

import gzip
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import datasource as ds

from stockwarden.llm.warc_records import WarcError, encode_record, gzip_member
from stockwarden.llm.warc_source import WarcReader, WarcWriter, read_warc
from stockwarden.llm.web_archive import archive_pages, read_pages
from tests.llm.corpus import make_df, sort_rows
from tests.support import collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(kind: str, name: str, block: bytes = b"", **fields: str) -> bytes:
    return encode_record({"WARC-Type": kind, "WARC-Record-ID": name, **fields}, block)


def read_without_spark(
    archive_dir: Path, columns: list[str], *predicates: ds.Filter
) -> list[tuple]:
    reader = WarcReader(
        archive_dir.as_uri(), columns, 1 << 20, min_partitions=1, push_down=True
    )
    assert reader.pushFilters(list(predicates)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("compression_level", [0, 1])
def test_pages_round_trip_with_large_payloads_deduplicated(
    spark, tmp_path, compression_level
):
    # Synthetic pages, including one that embeds a WARC record and one that attempts header injection.
    large_html = "é" * 500
    small_html = "s" * 999
    embedded_warc = (
        make_warc_record("response", "<urn:x>", b"inner").decode() + "x" * 3_000_000
    )
    rows = [
        (1, "u", large_html),
        (3, "u", large_html),
        (3, "u", large_html),
        (None, "u", large_html),
        (4, "u", small_html),
        (5, "u", small_html),
    ]
    rows += [
        (6, None, None),
        (7, "a\r\nWARC-Type: revisit", ""),
        (8, "u/ü", embedded_warc),
    ]
    archive_dir = tmp_path / "two wörds"
    archive_pages(
        make_df(spark, rows, PAGE_SCHEMA),
        str(archive_dir),
        compression_level=compression_level,
        file_bytes=600,
    )
    assert sort_rows(collect_rows(read_pages(spark, str(archive_dir)))) == [
        (1, "u", "revisit", 3, large_html),
        *[(3, "u", "response", None, large_html)] * 2,
        (4, "u", "response", None, small_html),
        (5, "u", "response", None, small_html),
        (6, "about:blank", "response", None, ""),
        (7, "a%0D%0AWARC-Type: revisit", "response", None, ""),
        (8, "u/ü", "response", None, embedded_warc),
        (None, "u", "revisit", 3, large_html),
    ]
    file_contents = [
        (gzip.decompress if compression_level else bytes)(path.read_bytes())
        for path in archive_dir.iterdir()
    ]
    assert (
        len(file_contents) > 3
        and b"".join(file_contents).count(large_html.encode()) == 2
    )


def test_empty_input_returns_no_rows(spark, out):
    archive_pages(make_df(spark, [], PAGE_SCHEMA), out)
    assert collect_rows(read_pages(spark, out)) == []


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    uris = [{"WARC-Target-URI": "http://a/x"}, {"WARC-Target-URI": "https://b/y"}, {}]
    record_specs = [(kind, uri) for kind in ("request", "response") for uri in uris]
    records = [
        make_warc_record(kind, f"<{index}>", b"x" * index, **uri)
        for index, (kind, uri) in enumerate(record_specs)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    read_archive = partial(
        read_warc,
        spark,
        str(tmp_path),
        ["record_id", "record_type", "target_uri", "content_length"],
    )
    for predicate, expected_indices in {
        "record_type = 'response' AND content_length >= 4": [4, 5],
        "NOT target_uri LIKE 'https%'": [0, 3],
        "NOT target_uri <=> 'http://a/x' AND record_type IN ('request', 'other')": [
            1,
            2,
        ],
        "target_uri IS NULL OR content_length < 1": [0, 2, 5],
        "true": range(6),
    }.items():
        assert sorted(collect_rows(read_archive(where=predicate), "record_id")) == [
            (f"<{index}>",) for index in expected_indices
        ]


@pytest.mark.parametrize("where", [None, "content_length = 0"])
def test_filters_do_not_leak_between_queries(spark, tmp_path, where):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("request", "<1>") + make_warc_record("response", "<2>")
    )
    archive_df = read_warc(spark, str(tmp_path), where=where)
    union_df = archive_df.filter("record_type = 'request'").union(
        archive_df.filter("record_type = 'response'")
    )
    assert (
        collect_rows(union_df, "record_id")
        == collect_rows(archive_df, "record_id")
        == [("<1>",), ("<2>",)]
    )


def test_filtered_or_pruned_payload_is_not_decoded(spark, tmp_path):
    # The request's checksum is deliberately corrupted, so fully decompressing it fails.
    corrupt_member = gzip_member(
        make_warc_record("request", "<1>", random.Random(0).randbytes(100_000)), 1
    )[:-8] + bytes(8)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(make_warc_record("response", "<2>", b"fine"), 1)
    )
    assert collect_rows(
        read_warc(spark, str(tmp_path), where="record_type = 'response'"), "payload"
    ) == [(b"fine",)]
    assert read_without_spark(tmp_path, ["record_id"]) == [("<1>",), ("<2>",)]
    with pytest.raises(WarcError, match="a.warc.gz"):
        read_without_spark(tmp_path, ["payload"])


def test_reads_third_party_archives(tmp_path):
    folded_header_record = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    skipped_record = make_warc_record("metadata", "<1>", b"WARC/1.1\r\n" * 9000)
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(skipped_record) + gzip.compress(folded_header_record)
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(skipped_record + folded_header_record)
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    rows = read_without_spark(
        tmp_path, ["other_fields", "payload"], ds.EqualTo(("record_type",), "resource")
    )
    assert rows == [([("x-note", "one two")], b"hi")] * 2


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda content: gzip_member(content, 1)]
)
@pytest.mark.parametrize("column", ["record_id", "payload"])
def test_truncated_archive_raises_error(tmp_path, pack, column):
    (tmp_path / "cut.warc").write_bytes(
        pack(make_warc_record("resource", "<1>", random.Random(0).randbytes(9000)))[
            :5000
        ]
    )
    with pytest.raises(WarcError, match="cut.warc"):
        read_without_spark(tmp_path, [column])


def test_groups_files_into_partitions_by_size(tmp_path):
    for name, size in {"a": 60, "b": 40, "c": 500, "d": 1}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    make_reader = partial(WarcReader, tmp_path.as_uri(), ["file"], push_down=False)
    partitions = make_reader(partition_bytes=100, min_partitions=1).partitions()
    assert [
        [Path(path).stem for path in partition.value] for partition in partitions
    ] == [["a", "b"], ["c"], ["d"]]
    assert len(make_reader(partition_bytes=1000, min_partitions=8).partitions()) == 4


def test_only_committed_task_attempt_is_visible(spark, tmp_path):
    schema = "record_type string, record_id string, date string"
    records_df = make_df(spark, [("resource", "<1>", "2026-01-01T00:00:00Z")], schema)
    writer = WarcWriter(tmp_path.as_uri(), 1 << 20, 1)
    _, aborted_attempt, committed_attempt = (
        writer.write(iter(records_df.toArrow().to_batches())) for _ in range(3)
    )
    writer.abort([aborted_attempt, None])
    assert read_without_spark(tmp_path, ["record_id"]) == []
    writer.commit([committed_attempt])
    assert read_without_spark(tmp_path, ["record_id"]) == [("<1>",)]
