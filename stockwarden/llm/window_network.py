"""A small neural network that predicts a symbol from its left and right context.

The context embeddings feed one ReLU hidden layer. The output is a two-level hierarchical softmax, first
over groups of symbols and then within the group, which costs 64 exponentials instead of 1,024.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stockwarden.llm.words import lengths_to_offsets

GROUP_SIZE = 32
SYMBOLS = GROUP_SIZE * GROUP_SIZE
# Pads context windows that extend past either end of a text.
PADDING_SYMBOL = SYMBOLS


class _Layers(NamedTuple):
    """Per-layer views into a flat weight vector. The last column of `groups` and of `members` is the bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    groups: np.ndarray
    members: np.ndarray


class _ForwardPass(NamedTuple):
    """Forward pass results for a batch, sorted by target group. The batch dimension is the last axis."""

    order: np.ndarray
    runs: list[tuple[int, slice]]
    inputs: np.ndarray
    activations: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are stored separately, as one float32 vector for easy transfer and averaging."""

    radius: int = 2
    embedding_size: int = 8
    hidden_size: int = 23

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (SYMBOLS + 1, self.embedding_size),
            (self.hidden_size, 2 * self.radius * self.embedding_size),
            (self.hidden_size, 1),
            (GROUP_SIZE, self.hidden_size + 1),
            (GROUP_SIZE, GROUP_SIZE, self.hidden_size + 1),
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        parts = np.split(
            weights, lengths_to_offsets(list(map(math.prod, self._shapes())))[1:-1]
        )
        return _Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def initial_weights(self, symbol_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return small random weights, with output biases initialised from the symbols' log frequencies."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, sum(map(math.prod, self._shapes())))
            .astype(np.float32)
        )
        layers = self._layers(weights)
        counts = symbol_counts.reshape(GROUP_SIZE, GROUP_SIZE).clip(min=1e-3)
        layers.groups[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.members[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def windows(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's context window, excluding the symbol itself. `offsets` delimits the texts."""
        text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        positions = np.arange(len(symbols)) + self.radius * (text_indices + 1)
        padded = np.full(
            len(symbols) + self.radius * len(offsets), PADDING_SYMBOL, symbols.dtype
        )
        padded[positions] = symbols
        return np.column_stack(
            [
                padded[positions + shift]
                for shift in range(-self.radius, self.radius + 1)
                if shift
            ]
        )

    def _forward(
        self, layers: _Layers, windows: np.ndarray, targets: np.ndarray
    ) -> _ForwardPass:
        batch_size = len(targets)
        order = np.argsort(targets, kind="stable")
        groups, members = np.divmod(targets[order].astype(np.int64), GROUP_SIZE)
        offsets = np.searchsorted(groups, np.arange(GROUP_SIZE + 1)).tolist()
        spans = [
            (group, slice(start, stop))
            for group, (start, stop) in enumerate(pairwise(offsets))
            if start < stop
        ]

        inputs = (
            layers.embeddings.take(windows.take(order, axis=0), axis=0)
            .reshape(batch_size, -1)
            .T
        )
        activations = np.ones((self.hidden_size + 1, batch_size), np.float32)
        np.maximum(layers.hidden @ inputs + layers.hidden_bias, 0, out=activations[:-1])
        scores = np.empty((2, GROUP_SIZE, batch_size), np.float32)
        np.matmul(layers.groups, activations, out=scores[0])
        for group, span in spans:
            np.matmul(
                layers.members[group], activations[:, span], out=scores[1, :, span]
            )
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        target_indices = np.stack(
            [groups, GROUP_SIZE + members]
        ) * batch_size + np.arange(batch_size)
        return _ForwardPass(
            order,
            spans,
            inputs,
            activations,
            scores,
            scores.sum(axis=1),
            target_indices,
        )

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context window."""
        forward = self._forward(self._layers(weights), windows, targets)
        probabilities = (forward.odds.take(forward.chosen) / forward.total_odds).clip(
            min=np.finfo(np.float32).tiny
        )
        log_probs = np.empty(len(targets))
        log_probs[forward.order] = np.log(probabilities).sum(axis=0)
        return log_probs

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the targets' mean negative log-likelihood."""
        layers = self._layers(weights)
        gradient = np.zeros_like(weights)
        forward = self._forward(layers, windows, targets)
        layer_grads = self._layers(gradient)
        logit_grads = forward.odds
        logit_grads *= 1 / forward.total_odds[:, None]
        logit_grads.ravel()[forward.chosen] -= 1

        layer_grads.groups[:] = logit_grads[0] @ forward.activations.T
        hidden_grads = layers.groups.T @ logit_grads[0]
        for group, span in forward.runs:
            layer_grads.members[group] = (
                logit_grads[1, :, span] @ forward.activations[:, span].T
            )
            hidden_grads[:, span] += layers.members[group].T @ logit_grads[1, :, span]
        hidden_grads = hidden_grads[:-1] * (forward.activations[:-1] > 0)
        layer_grads.hidden[:] = hidden_grads @ forward.inputs.T
        layer_grads.hidden_bias[:, 0] = hidden_grads.sum(axis=1)

        input_grads = (layers.hidden.T @ hidden_grads).reshape(
            2 * self.radius, self.embedding_size, -1
        )
        context_ids = windows.take(forward.order, axis=0).T.ravel().astype(np.intp)
        for dim in range(self.embedding_size):
            layer_grads.embeddings[:, dim] = np.bincount(
                context_ids, input_grads[:, dim].ravel(), SYMBOLS + 1
            )
        return gradient / len(targets)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). It updates its own copy of the weights."""

    _MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-5

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update to the weights."""
        self._steps += 1
        self._mean += (1 - self._MOMENTUM) * (gradient - self._mean)
        self._square += (1 - self._SMOOTHING) * (gradient * gradient - self._square)
        denominator = (
            np.sqrt(self._square / (1 - self._SMOOTHING**self._steps)) + self._EPSILON
        )
        self.weights -= (
            self._learning_rate
            / (1 - self._MOMENTUM**self._steps)
            * self._mean
            / denominator
        )
