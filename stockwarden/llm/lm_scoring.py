"""Score documents by masked pseudo-likelihood: each token is predicted from its left and right context.

Text is tokenised on ASCII whitespace with A to Z lowercased. The network operates on symbols: the most
frequent tokens each have their own, and the rest are bucketed by their two-byte suffix. A token's probability
is the network's probability for its symbol times the token's relative corpus frequency within that symbol.

The token count table grows with the corpus. Counts for a limited number of frequent tokens are broadcast with
the network and the rest are joined, so the limit changes the query plan but not a token's relative frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from stockwarden.llm.runtime import (
    id_and_text,
    map_texts,
    store,
    ship_package,
    slice_text_batches,
)
from stockwarden.llm.window_network import SYMBOLS, Adam, WindowNetwork
from stockwarden.llm.words import (
    SLICE_BYTES,
    Words,
    lengths_to_offsets,
    iter_slices,
    value_counts,
)

_SUFFIX_BITS = 8
_SUFFIX_BUCKETS = 1 << _SUFFIX_BITS
_TOKEN_SYMBOLS = SYMBOLS - _SUFFIX_BUCKETS
_BATCH_TOKENS = 4096
_SCORE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "listed_score": pa.float64(),
        "unlisted": pa.list_(pa.int64()),
    }
)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys and each text's offsets into them. A key is a hash with the suffix bucket in its low bits."""
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    suffix_buckets = data[words.ends - 2] * np.uint8(37) + data[words.ends - 1]
    return (words.hashes() << _SUFFIX_BITS | suffix_buckets).view(
        np.int64
    ), words.bounds


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 32 * SLICE_BYTES):
        texts = batch["text"]
        keys, counts = value_counts(
            np.concatenate([token_keys(texts[rows])[0] for rows in iter_slices(texts)])
        )
        yield pa.record_batch({"token": keys, "n": counts})


def _token_counts(docs: DataFrame, lexicon_size: int) -> DataFrame:
    """Return each `token` with its count `n`, flagging up to `lexicon_size` of the most frequent as `is_listed`."""
    partial_counts = docs.select("text").mapInArrow(_count_tokens, "token long, n long")
    counts = store(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    # Compute the count threshold first so that each task does not have to send its own top-k list.
    ranks = (
        counts.groupBy("n")
        .count()
        .selectExpr("n", "sum(count) OVER (ORDER BY n DESC) AS rank")
    )
    min_count = ranks.where(col("rank") <= lexicon_size).agg(F.min("n")).first()[0]
    return counts.withColumn(
        "is_listed", lit(False) if min_count is None else col("n") >= min_count
    )


@dataclass(frozen=True)
class Lexicon:
    """Mapping from each in-vocabulary token to its symbol and its log relative frequency within that symbol.

    These entries are followed by one per suffix bucket, representing an out-of-vocabulary (OOV) token seen once.
    """

    listed: pd.Index
    symbols: np.ndarray
    log_shares: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def of_counts(cls, counts: DataFrame) -> "Lexicon":
        """Collect the in-vocabulary tokens and the OOV totals, adding one per suffix bucket for unseen tokens."""
        top_tokens = (
            counts.where("is_listed")
            .toArrow()
            .sort_by([("n", "descending"), ("token", "ascending")])
        )
        keys = top_tokens["token"].to_numpy()
        vocab_counts = top_tokens["n"].to_numpy()
        oov_counts = np.ones(_SUFFIX_BUCKETS)
        by_suffix = (
            counts.where("NOT is_listed")
            .groupBy(col("token").bitwiseAND(_SUFFIX_BUCKETS - 1))
            .agg(F.sum("n"))
        )
        for suffix_bucket, occurrences in by_suffix.collect():
            oov_counts[suffix_bucket] += occurrences

        symbols = _TOKEN_SYMBOLS + np.concatenate(
            [keys & (_SUFFIX_BUCKETS - 1), np.arange(_SUFFIX_BUCKETS)]
        )
        n_token_symbols = min(len(keys), _TOKEN_SYMBOLS)
        symbols[:n_token_symbols] = np.arange(n_token_symbols)
        symbol_counts = np.bincount(
            symbols, np.concatenate([vocab_counts, oov_counts]), SYMBOLS
        )
        relative_freqs = (
            np.concatenate([vocab_counts, np.ones(_SUFFIX_BUCKETS)])
            / symbol_counts[symbols]
        )
        return cls(
            pd.Index(keys),
            symbols.astype(np.int16),
            np.log(relative_freqs).astype(np.float32),
            symbol_counts,
        )

    def entries(self, keys: np.ndarray) -> np.ndarray:
        """Return each token's index into `symbols` and `log_shares`."""
        indices = self.listed.get_indexer(keys)
        return np.where(
            indices >= 0, indices, len(self.listed) + (keys & (_SUFFIX_BUCKETS - 1))
        )


@dataclass(frozen=True)
class Predictor:
    """Model state broadcast to every task: a lexicon, at 14 bytes per token, and a fixed-size trained network."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray

    def batches(
        self, entries: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (positions, windows, targets) for all tokens. Batches are strided to mix tokens across texts."""
        symbols = self.lexicon.symbols[entries]
        windows = self.network.windows(symbols, offsets)
        stride = -(-len(symbols) // _BATCH_TOKENS)
        for start in range(stride):
            positions = slice(start, None, stride)
            yield positions, np.ascontiguousarray(windows[positions]), symbols[
                positions
            ].copy()

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's token count, summed log-probability and the OOV tokens whose counts the sum omits."""
        keys, offsets = token_keys(texts)
        entries = self.lexicon.entries(keys)
        scores = self.lexicon.log_shares[entries].astype(np.float64)
        counts = np.diff(offsets)
        for positions, windows, targets in self.batches(entries, offsets):
            scores[positions] += self.network.log_probabilities(
                self.weights, windows, targets
            )
        is_oov = entries >= len(self.lexicon.listed)
        oov_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(is_oov)[offsets].astype(np.int32), keys[is_oov]
        )
        return (
            counts,
            np.bincount(np.repeat(np.arange(len(texts)), counts), scores, len(texts)),
            oov_tokens,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A predictor and the count `n` of every out-of-vocabulary `token` seen more than once."""

    predictor: Predictor
    rare_counts: DataFrame


def _train_stage(
    predictor: Predictor, texts: DataFrame, learning_rate: float
) -> Predictor:
    """Train one model replica per partition and average their parameters, weighted by token count."""
    broadcast_predictor = texts.sparkSession.sparkContext.broadcast(predictor)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_predictor = broadcast_predictor.value
        n_tokens = 0
        optimiser = Adam(base_predictor.weights, learning_rate)
        for batch in slice_text_batches(batches):
            keys, offsets = token_keys(batch["text"])
            for _, windows, targets in base_predictor.batches(
                base_predictor.lexicon.entries(keys), offsets
            ):
                optimiser.step(
                    base_predictor.network.gradient(optimiser.weights, windows, targets)
                )
                n_tokens += len(targets)
        if n_tokens:
            yield pa.record_batch(
                {"tokens": [float(n_tokens)], "weights": [optimiser.weights]}
            )

    averaged = (
        texts.mapInArrow(train_partition, "tokens double, weights array<float>")
        .select("tokens", posexplode("weights").alias("position", "weight"))
        .groupBy("position")
        .agg(expr("float(sum(weight * tokens) / sum(tokens)) AS weight"))
        .toArrow()
    )
    broadcast_predictor.destroy()
    if not len(averaged):
        return predictor
    return replace(predictor, weights=averaged.sort_by("position")["weight"].to_numpy())


def train_masked_model(
    docs: DataFrame,
    lexicon_size: int = 1 << 18,
    network: WindowNetwork = WindowNetwork(),
    stages: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.02,
) -> MaskedModel:
    """Train on every token of every row, including duplicates. If there are no tokens, the network stays untrained.

    Each epoch processes the corpus in `stages` disjoint splits, averaging the tasks' weights after each one.
    The learning rate decays at each stage. Weights vary slightly with the input's partitioning.
    At most `lexicon_size` tokens are broadcast, and tokens with equal counts are all included or all excluded.
    """
    ship_package(docs.sparkSession)
    texts = id_and_text(docs)
    counts = _token_counts(texts, lexicon_size)
    lexicon = Lexicon.of_counts(counts)
    predictor = Predictor(
        lexicon, network, network.initial_weights(lexicon.symbol_counts)
    )
    for step in range(epochs * stages):
        stage_texts = texts.where(
            pmod(xxhash64("doc_id"), lit(stages)) == step % stages
        ).select("text")
        predictor = _train_stage(
            predictor, stage_texts, learning_rate * (1 - step / (epochs * stages))
        )
    return MaskedModel(
        predictor, counts.where("NOT is_listed AND n > 1").select("token", "n")
    )


def _with_rare_score(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Add `rare_score`, the sum of the log counts of each row's out-of-vocabulary (`unlisted`) tokens.

    Frequent tokens would be hot keys, but they are in the lexicon and never reach this join. Document ids may
    be duplicated or null, so rows get a surrogate key, which is materialised to stay stable across task retries.
    """
    if rare_counts.isEmpty():
        return scored.withColumn("rare_score", lit(0.0))
    with_row_id = store(scored.withColumn("row", monotonically_increasing_id()))
    rare_scores = (
        with_row_id.select("row", explode("unlisted").alias("token"))
        .join(rare_counts, "token")
        .groupBy("row")
        .agg(F.sum(log("n")).alias("rare_score"))
    )
    return with_row_id.join(store(rare_scores), "row", "left").fillna(0.0, "rare_score")


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, total `pseudo_log_likelihood` and per-token `pseudo_perplexity`.

    Texts are scored in full. Null texts and texts without tokens have log-likelihood 0 and a null perplexity.
    Unseen tokens are treated as seen once. Every row is scored, including duplicates and rows with a null id.
    Empty input returns an empty DataFrame.
    """
    broadcast_predictor = docs.sparkSession.sparkContext.broadcast(model.predictor)
    scored = map_texts(
        docs, lambda texts: broadcast_predictor.value.score(texts), _SCORE_SCHEMA
    )
    return (
        _with_rare_score(scored, model.rare_counts)
        .selectExpr(
            "doc_id", "n_tokens", "listed_score + rare_score AS pseudo_log_likelihood"
        )
        .withColumn(
            "pseudo_perplexity",
            expr("exp(-try_divide(pseudo_log_likelihood, n_tokens))"),
        )
    )
