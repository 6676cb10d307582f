"""Find and remove benchmark passages by streaming documents through a suffix automaton of the benchmark items.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased, so matching ignores
ASCII case, punctuation and whitespace. The automaton is broadcast, so documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from stockwarden.llm.runtime import store, ship_package, text_or_empty
from stockwarden.llm.suffix_automaton import SuffixAutomaton
from stockwarden.llm.window_screen import WindowPrefilter
from stockwarden.llm.words import ALPHANUMERIC_OR_NOT_ASCII, Words, mix64, iter_slices
from stockwarden.operators.ordering import with_window_columns
from stockwarden.session import IterationState, collect_aggregates

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_PAIR_SLOT_BITS = 23
_ITEM_BYTES_SQL = "octet_length(item_id) + octet_length(text) + 1"


def _split_words(texts: pa.Array) -> Words:
    return Words.of(texts, ALPHANUMERIC_OR_NOT_ASCII)


@dataclass
class _Findings:
    """Benchmark matches for one document: (start, end) word ranges, item ids and the longest match length."""

    stretches: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest_match: int = 0

    @classmethod
    def resumed(cls, overlap: dict | None) -> "_Findings":
        """Restore the findings from an earlier pass's `overlap`, or start empty if there is none."""
        if not overlap:
            return cls()
        word_ranges = [
            (span["first_word"], span["end_word"]) for span in overlap["spans"]
        ]
        return cls(word_ranges, set(overlap["item_ids"]), overlap["longest_match"])

    def overlap(self, words: Words, doc_idx: int) -> dict:
        """Build an `_OVERLAP_TYPE` value, merging overlapping or adjacent ranges and adding code point offsets."""
        merged: list[list[int]] = []
        for start, end in sorted(self.stretches):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        word_offset = words.bounds[doc_idx]
        byte_offset = words.origins[doc_idx]
        char_offset = 0
        for span in merged:
            for boundary in (
                words.starts[word_offset + span[0]],
                words.ends[word_offset + span[1] - 1],
            ):
                char_offset += len(
                    words.data[byte_offset:boundary].decode(errors="replace")
                )
                byte_offset = boundary
                span.append(char_offset)
        return {
            "n_words": words.bounds[doc_idx + 1] - word_offset,
            "n_hit": sum(span[1] - span[0] for span in merged),
            "longest_match": self.longest_match,
            "item_ids": sorted(self.item_ids),
            "spans": list(map(tuple, merged)),
        }


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    return ((mix64(hashes[:-1]) ^ hashes[1:]) >> (64 - _PAIR_SLOT_BITS)).view(np.int64)


class BenchmarkMatcher:
    """Suffix automaton over benchmark items, with a vectorised bigram prefilter to skip text that cannot match."""

    def __init__(self, item_ids: list[str], texts: pa.Array, window: int) -> None:
        words = _split_words(texts)
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        word_ids, vocabulary = pd.factorize(hashes)
        self._item_ids = item_ids
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(
            [item.tolist() for item in np.split(word_ids, words.bounds[1:-1])], window
        )
        self._known_pairs = np.zeros(1 << _PAIR_SLOT_BITS, bool)
        self._known_pairs[_pair_slots(hashes)] = True
        # Size of the smallest window that can start with each word. The last entry is for out-of-vocabulary words.
        self._smallest_window = np.append(
            np.full(len(vocabulary), window), np.iinfo(np.int64).max
        )
        np.minimum.at(
            self._smallest_window,
            word_ids[words.bounds[:-1][lengths > 0]],
            lengths[lengths > 0],
        )

    def _promising_runs(
        self, hashes: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return candidate (start, end) runs whose bigrams all pass the prefilter and that can fit a window."""
        if not len(hashes):
            return np.empty((0, 2), np.int64)
        is_break = np.concatenate(
            [[True], ~self._known_pairs[_pair_slots(hashes)], [True]]
        )
        is_break[bounds] = True
        breaks = np.flatnonzero(is_break)
        remaining = np.repeat(breaks[1:], np.diff(breaks)) - np.arange(len(hashes))
        runs = np.unique(
            np.searchsorted(
                breaks,
                np.flatnonzero(remaining >= self._smallest_window[word_ids]),
                "right",
            )
        )
        return np.column_stack([breaks[runs - 1], breaks[runs]])

    def overlaps(
        self, texts: pa.Array, prior_overlaps: list[dict | None]
    ) -> list[dict]:
        """Return each text's overlap with these items, merged with its `prior_overlaps` entry from earlier passes."""
        words = _split_words(texts)
        hashes = words.hashes()
        word_ids = self._vocabulary.get_indexer(hashes)
        findings = [_Findings.resumed(overlap) for overlap in prior_overlaps]
        runs = self._promising_runs(hashes, word_ids, words.bounds)
        for (start, end), doc_idx in zip(
            runs.tolist(), np.searchsorted(words.bounds, runs[:, 0], "right") - 1
        ):
            self._stream(
                word_ids[start:end].tolist(),
                start - int(words.bounds[doc_idx]),
                findings[doc_idx],
            )
        return [
            doc_findings.overlap(words, doc_idx)
            for doc_idx, doc_findings in enumerate(findings)
        ]

    def _stream(
        self, word_ids: list[int], word_offset: int, findings: _Findings
    ) -> None:
        windows = set()
        for end, (state, length) in enumerate(
            self._automaton.matches(word_ids), word_offset + 1
        ):
            for window, size in self._automaton.windows_ending(state, length):
                windows.add(window)
                findings.stretches.append((end - size, end))
                findings.longest_match = max(findings.longest_match, length)
        findings.item_ids.update(
            self._item_ids[item]
            for window in windows
            for item in self._automaton.owners(window)
        )


def _parts(items_df: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the deduplicated items into partitions, each smaller than `part_bytes` excluding its last item."""
    cumulative_df = with_window_columns(
        store(items_df.distinct()),
        [],
        ["item_id", "sha2(text, 256)"],
        totals={"through": _ITEM_BYTES_SQL},
    )
    partitioned_df = store(
        cumulative_df.withColumn(
            "part", expr(f"(through - ({_ITEM_BYTES_SQL})) div {part_bytes}")
        )
    )
    partition_ids = sorted(
        row.part for row in partitioned_df.select("part").distinct().collect()
    )
    return [
        partitioned_df.where(col("part") == partition_id)
        for partition_id in partition_ids
    ]


def _match_benchmark_partition(
    df: DataFrame, partition_df: DataFrame, window: int
) -> DataFrame:
    """Update each row's `overlap` with matches from a benchmark partition that is small enough to broadcast."""
    items = partition_df.toArrow()
    matcher = BenchmarkMatcher(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), window
    )
    matcher_bc = df.sparkSession.sparkContext.broadcast(matcher)

    @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def match_benchmark(texts: pa.Array, prior_overlaps: pa.Array) -> pa.Array:
        results = (
            matcher_bc.value.overlaps(texts[batch], prior_overlaps[batch].to_pylist())
            for batch in iter_slices(texts)
        )
        return pa.array(list(chain.from_iterable(results)), _OVERLAP_TYPE)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return df.withColumn(
        "overlap",
        match_benchmark.asNondeterministic()(text_or_empty("doc.text"), "overlap"),
    )


def _apply_prefilter(df: DataFrame, prefilter: WindowPrefilter) -> DataFrame:
    """Set an empty `overlap` on rows that the prefilter rules out, and leave it null for candidate matches."""
    prefilter_bc = df.sparkSession.sparkContext.broadcast(prefilter)

    def init_overlaps(words: Words) -> Iterator[dict | None]:
        for doc_idx, is_candidate in enumerate(prefilter_bc.value.suspects(words)):
            yield None if is_candidate else _Findings().overlap(words, doc_idx)

    @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def screen_benchmark(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                overlap
                for batch in iter_slices(texts)
                for overlap in init_overlaps(_split_words(texts[batch]))
            ],
            _OVERLAP_TYPE,
        )

    return df.withColumn(
        "overlap", screen_benchmark.asNondeterministic()(text_or_empty("doc.text"))
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Wrap each input row in a `doc` struct and add its benchmark `overlap`."""
    if window < 1:
        raise ValueError("window must be positive.")
    ship_package(docs.sparkSession)
    df = docs.select(
        struct("*").alias("doc"),
        lit(None).cast(from_arrow_type(_OVERLAP_TYPE)).alias("overlap"),
    )
    items_df = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    )
    total_bytes = (
        collect_aggregates(items_df, size=F.sum(expr(_ITEM_BYTES_SQL)))["size"] or 0
    )
    if total_bytes <= part_bytes:
        return _match_benchmark_partition(df, items_df, window)

    partitions = _parts(items_df, part_bytes)
    prefilter = WindowPrefilter(total_bytes, window)
    for partition_df in partitions:
        prefilter.add(_split_words(partition_df.toArrow()["text"].combine_chunks()))
    prefiltered_df = _apply_prefilter(df, prefilter)
    iteration_state = IterationState()
    candidates_df = prefiltered_df.where("overlap IS NULL")
    for partition_df in partitions:
        # Materialize the candidates between passes so that a worker holds only one automaton in memory at a time.
        candidates_df = _match_benchmark_partition(
            iteration_state.replace(candidates_df), partition_df, window
        )
    return prefiltered_df.where("overlap IS NOT NULL").union(candidates_df)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 4 << 20
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (`item_id`, `text`).

    A window is an n-gram of `window` words from an item, or the whole item if it is shorter. A word inside
    any matching window counts as a hit. The result has `doc_id`, `n_words`, `n_hit`, `longest_match` (word
    length of the longest match ending in a window), `item_ids` (matched items, as sorted strings) and
    `spans` (ranges of hit words, as word and code point offsets with exclusive ends).

    There is one output row per input row, including duplicate rows and rows with a null id. Null and empty
    texts have no words, in either table. Items that share an id count as one item, and a null item id is
    treated as an empty string. An empty benchmark matches nothing. A benchmark larger than `part_bytes` is
    partitioned, with identical results: the corpus is scanned twice through a Bloom filter, and only the
    few candidate documents are matched against each partition's automaton in turn.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window, part_bytes
    )
    return overlap_df.select("doc.doc_id", "overlap.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    gap: str = " […] ",
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove the benchmark passages detected by `find_contamination` from `docs`, preserving all columns.

    A document is dropped if its fraction of hit words exceeds `max_coverage`, so 0 drops any with a hit.
    In the rest, each span is replaced with `gap` so that the surrounding text cannot join into a new
    passage. Only `text` is modified, and clean rows, including those with null text, are returned unchanged.
    """
    text = col("doc.text")
    spans = col("overlap.spans")
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(text)))
    clean_text = array_join(
        zip_with(starts, ends, lambda start, end: text.substr(start + 1, end - start)),
        gap,
    )
    return (
        _with_overlap(docs, benchmark, window, part_bytes)
        .where(col("overlap.n_hit") <= max_coverage * col("overlap.n_words"))
        .select(
            col("doc")
            .withField("text", when(F.size(spans) > 0, clean_text).otherwise(text))
            .alias("doc")
        )
        .select("doc.*")
    )
