"""Build per-document word shingle profiles for a prefix-filtered similarity join.

The join orders shingles by document frequency. One row per shingle would be many times the size of the
corpus, so frequencies are counted on packed arrays. Documents are hash-partitioned into blocks. Each
block sends its distinct shingles and local counts to their hash buckets, and receives the global totals
in the same order. This avoids skew: a shingle in a third of all documents is still one entry per block.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stockwarden.llm.runtime import id_and_text, get_partition_count, ship_package
from stockwarden.llm.words import (
    Words,
    lengths_to_offsets,
    mix64,
    split_buffer,
    run_starts,
    iter_slices,
    value_counts,
    concat_utf8,
    window_hashes,
)
from stockwarden.session import collect_aggregates

_ROW_OVERHEAD_BYTES = 64
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "group_key": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Texts of 1 to `width` words yield one shingle."""
    sets = []
    for row_slice in iter_slices(texts):
        words = Words.of(texts[row_slice])
        word_hashes = mix64(words.hashes())
        offsets = words.bounds.tolist()
        shingles = window_hashes(word_hashes, width)
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= width:
                sets.append(_distinct(shingles[start : end - width + 1]))
            else:
                sets.append(window_hashes(word_hashes[start:end], width)[:1])
    return sets


def _compress_counts(counts: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    clipped_counts = counts.clip(max=np.iinfo(np.uint32).max).astype("<u4")
    return [
        compressor.compress(chunk) for chunk in np.split(clipped_counts, offsets[1:-1])
    ]


def _decompress_counts(chunks: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, chunks.to_pylist())),
        "<u4",
    )


def _aggregate_bucket_counts(counted: pa.Table) -> pa.Table:
    """Sum a bucket's counts across blocks and return the corpus-wide totals for each block's codes."""
    codes, byte_offsets = concat_utf8(counted["codes"].combine_chunks())
    code_ids, _ = pd.factorize(np.frombuffer(codes, "<u4"))
    totals = np.bincount(code_ids, _decompress_counts(counted["counts"]))[code_ids]
    return counted.select(["block", "bucket"]).append_column(
        "totals", pa.array(_compress_counts(totals, byte_offsets // 4))
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Processes a block of documents in two passes: count shingles, then build profiles."""

    width: int
    min_percent: int
    buckets: int

    def _sets(self, docs: pa.Table) -> dict[int, np.ndarray]:
        sets_by_id: dict[int, list[np.ndarray]] = {}
        row_sets = shingle_sets(docs["text"].combine_chunks(), self.width)
        for doc_id, shingles in zip(docs["doc_id"].to_pylist(), row_sets):
            sets_by_id.setdefault(doc_id, []).append(shingles)
        return {
            doc_id: (
                doc_sets[0]
                if len(doc_sets) == 1
                else _distinct(np.concatenate(doc_sets))
            )
            for doc_id, doc_sets in sorted(sets_by_id.items())
        }

    def _codes(self, sets: dict[int, np.ndarray]) -> np.ndarray:
        """Encode each shingle as its bucket and low 32 hash bits. Collisions only overestimate frequencies."""
        shingles = np.concatenate(list(sets.values()))
        return ((shingles >> 32) * self.buckets >> 32 << 32) | (shingles & 0xFFFFFFFF)

    def count(self, docs: pa.Table) -> pa.Table:
        """Return the block's distinct codes and their local document frequencies, grouped by bucket."""
        codes, counts = value_counts(self._codes(self._sets(docs)))
        bucket_starts = np.flatnonzero(run_starts(codes >> 32))
        offsets = np.append(bucket_starts, len(codes))
        return pa.table(
            {
                "block": pa.repeat(docs["block"][0], len(bucket_starts)),
                "bucket": (codes[bucket_starts] >> 32).astype(np.int32),
                "codes": split_buffer(codes.astype("<u4").tobytes(), 4 * offsets).cast(
                    pa.binary()
                ),
                "counts": pa.array(
                    _compress_counts(counts, offsets)[: len(bucket_starts)], pa.binary()
                ),
            }
        )

    def profile(self, docs: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        """Build the `shingle_profiles` rows for the block's documents."""
        sets = self._sets(docs)
        totals = _decompress_counts(bucket_totals.sort_by("bucket")["totals"])
        codes = self._codes(sets)
        is_shared = totals > 1
        shared_indices = pd.Index(_distinct(codes)[is_shared]).get_indexer(codes)
        frequencies = np.append(totals[is_shared], np.uint32(1))[shared_indices]
        offsets = lengths_to_offsets(list(map(len, sets.values())))
        seen_set_keys = set()
        rows = []
        for (doc_id, shingles), frequency in zip(
            sets.items(), np.split(frequencies, offsets[1:-1])
        ):
            size = len(shingles)
            shared = shingles[frequency > 1]
            row = {"doc_id": doc_id, "size": size}
            min_overlap = -(-size * self.min_percent // 100)
            if len(shared) >= min_overlap > 0:
                row["set_key"] = xxhash.xxh3_128_digest(shingles)
                if row["set_key"] not in seen_set_keys:
                    seen_set_keys.add(row["set_key"])
                    rarest = np.argsort(frequency[frequency > 1], kind="stable")[
                        : len(shared) - min_overlap + 1
                    ]
                    prefix = shared[rarest].view(np.int64)
                    row.update(
                        group_key=xxhash.xxh3_128_digest(prefix, size),
                        prefix=prefix,
                        shared=shared.tobytes(),
                    )
            rows.append(row)
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)


def shingle_profiles(
    docs: DataFrame, width: int, min_percent: int, block_bytes: int
) -> DataFrame:
    """Return `doc_id` and the shingle set `size` for each document with a non-null id.

    Documents that share enough shingles with the corpus to be match candidates also get a `set_key`, a hash
    of the set. The first candidate per set in each block also carries its `shared` shingles, its `prefix`,
    and a `group_key` hashed from the prefix and size. The prefix holds enough of the rarest shingles to
    overlap the prefix of any matching set, excluding shingles that are unique to the document.
    """
    ship_package(docs.sparkSession)
    texts = id_and_text(docs).where("doc_id IS NOT NULL")
    size = collect_aggregates(
        texts, size=F.sum(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
    )["size"]
    num_partitions = get_partition_count(docs.sparkSession, size, block_bytes)
    processor = _BlockProcessor(width, min_percent, num_partitions)

    texts_with_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")
    )
    blocks = texts_with_block.repartitionById(num_partitions, "block").groupBy("block")
    totals_by_block = (
        blocks.applyInArrow(
            lambda block: processor.count(block),
            "block int, bucket int, codes binary, counts binary",
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, "block int, bucket int, totals binary")
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )
    return blocks.cogroup(totals_by_block).applyInArrow(
        lambda block, totals: processor.profile(block, totals),
        from_arrow_schema(_PROFILE_SCHEMA),
    )
