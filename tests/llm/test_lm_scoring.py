"""Tests that the window network has normalised probabilities, correct gradients and bidirectional context."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from stockwarden.llm.lm_scoring import score_documents, token_keys, train_masked_model
from stockwarden.llm.queries import document_likelihoods
from stockwarden.llm.window_network import PADDING_SYMBOL, SYMBOLS, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    generate_words,
    read_table_rows,
)
from tests.support import collect_rows

NETWORK = WindowNetwork()


def generate_paired_words(seed: int) -> list[str]:
    """Generate a word sequence in which each `left` word is followed by its matching `right` word."""
    pair_ids = random.Random(seed).choices(range(12), k=400)
    return [
        word for pair_id in pair_ids for word in (f"left{pair_id}", f"right{pair_id}")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            seed,
            " ".join(
                generate_paired_words(seed) + generate_words(random.Random(seed), 5)
            ),
        )
        for seed in range(900)
    ]
    return train_masked_model(make_df(spark, rows + [(None, None)]), lexicon_size=800)


def test_probabilities_of_all_symbols_sum_to_one():
    weights = NETWORK.initial_weights(np.arange(SYMBOLS))
    windows = np.tile([5, PADDING_SYMBOL, 9, 700], (SYMBOLS, 1))
    assert np.exp(
        NETWORK.log_probabilities(weights, windows, np.arange(SYMBOLS))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = NETWORK.initial_weights(np.ones(SYMBOLS)) * 4
    batch = rng.integers(0, SYMBOLS + 1, (20, 4)), rng.integers(0, SYMBOLS, 20)
    gradient = NETWORK.gradient(weights, *batch)
    for position in np.flatnonzero(abs(gradient) > 0.02)[::25]:
        perturbation = np.where(
            np.arange(len(weights)) == position, np.float32(2e-3), np.float32(0)
        )
        log_prob_plus, log_prob_minus = (
            NETWORK.log_probabilities(weights + sign * perturbation, *batch).mean()
            for sign in (1, -1)
        )
        assert (log_prob_minus - log_prob_plus) / 4e-3 == pytest.approx(
            gradient[position], abs=5e-3, rel=0.05
        )


def test_window_masks_target_token_and_respects_document_boundaries():
    pad = PADDING_SYMBOL
    windows = NETWORK.windows(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    assert windows.tolist() == [
        [pad, pad, 2, 3],
        [pad, 1, 3, pad],
        [1, 2, pad, pad],
        [pad] * 4,
    ]


def test_predicts_held_out_text_using_bidirectional_context(spark, model):
    words = generate_paired_words(seed=-1_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scores = dict(
        collect_rows(
            score_documents(make_df(spark, rows), model), "doc_id", "pseudo_perplexity"
        )
    )
    # With unidirectional context, every second word would have twelve equally likely candidates.
    assert scores[1] < 0.5 * math.sqrt(12)
    assert scores[2] > 24


def test_score_is_sum_of_token_log_probabilities(model):
    texts = pa.array(["left1 right1 NEVER-SEEN bako left2", "right3"])
    (keys, offsets), predictor = token_keys(texts), model.predictor
    entries = predictor.lexicon.entries(keys)
    symbols = predictor.lexicon.symbols[entries]
    log_shares = predictor.lexicon.log_shares[entries]
    token_log_probs = [
        NETWORK.log_probabilities(predictor.weights, window[None], symbol[None])[0]
        + log_share
        for window, symbol, log_share in zip(
            NETWORK.windows(symbols, offsets), symbols, log_shares
        )
    ]
    assert predictor.score(texts)[1] == pytest.approx(
        [sum(token_log_probs[:5]), token_log_probs[5]], rel=1e-4
    )


def test_scores_are_independent_of_broadcast_lexicon_size(harsh_spark):
    frequent_text = " ".join(f"common{index}" for index in range(SYMBOLS))
    rare_texts = [
        " ".join(f"rare{index}" for index in range(600) if index % 5 >= min_remainder)
        for min_remainder in range(5)
    ]
    corpus = make_df(harsh_spark, list(enumerate([frequent_text] * 6 + rare_texts)))
    rows = [
        (1, "rare4 rare4 common1 rare0"),
        (1, "rare3 unseen"),
        (None, rare_texts[0]),
        (None, rare_texts[0]),
        (2, None),
    ]

    def compute_scores(lexicon_size: int) -> list[float]:
        scored = score_documents(
            make_df(harsh_spark, rows),
            train_masked_model(corpus, lexicon_size, epochs=0),
        )
        return [
            score
            for _, score in sorted(
                collect_rows(scored, "n_tokens", "pseudo_log_likelihood")
            )
        ]

    assert compute_scores(SYMBOLS) == pytest.approx(
        compute_scores(10 * SYMBOLS), rel=1e-6
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "left1 " * 300_000)]
    scored = collect_rows(score_documents(make_df(spark, rows), model))
    expected_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    ]
    assert sort_rows([row[:2] for row in scored]) == sort_rows(expected_counts)
    for _, num_tokens, log_likelihood, perplexity in scored:
        assert (
            -math.inf < log_likelihood < 0 < perplexity
            if num_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_empty_input_returns_untrained_model_and_no_scores(spark):
    untrained_model = train_masked_model(make_df(spark, []))
    assert collect_rows(score_documents(make_df(spark, []), untrained_model)) == []
    assert np.isfinite(
        untrained_model.predictor.score(pa.array(["some words"]))[1]
    ).all()


def test_scores_every_token_in_sample_documents(spark, sample_source):
    rows = read_table_rows(sample_source, "documents", "doc_id", "text")
    scored = collect_rows(
        document_likelihoods(spark, sample_source), "doc_id", "n_tokens"
    )
    assert sorted(scored) == sorted(
        (doc_id, len(text.encode().split())) for doc_id, text in rows
    )
