"""A linear-chain conditional random field, vectorised over a batch of sequences.

Each token is a row of feature ids. Sequences are concatenated, with their offsets in ``bounds``.
Scores are laid out as (label, token), so each recurrence step is a few long vector operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np

from linkloom.llm.arrays import lengths_to_bounds, segment_ids, concat_ranges

# Longer sequences are decoded in parallel chunks of this size. This doesn't affect the labels.
PIECE_TOKENS = 128


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights[feature, label]`` and ``transitions[previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 6,
        batch_size: int = 64,
        learning_rate: float = 0.3,
        dropout: float = 0.0,
    ) -> ChainCrf:
        """Maximise the likelihood of the labels with AdaGrad. ``shape`` is the shape of the weights.

        In each epoch, a fraction ``dropout`` of each sequence's feature columns is masked with
        feature 0, which makes the model robust to missing features.
        """
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        grad_squares = cls(np.ones_like(model.weights), np.ones_like(model.transitions))
        lengths = np.diff(bounds)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            order = rng.permutation(len(lengths))
            for start in range(0, len(order), batch_size):
                batch = order[start : start + batch_size]
                tokens = concat_ranges(bounds[batch], lengths[batch])
                keep_mask = rng.random((len(batch), features.shape[1])) >= dropout
                masked_features = features[tokens] * np.repeat(
                    keep_mask, lengths[batch], axis=0
                )
                feature_ids, weight_grad, transition_grad = model.gradient(
                    masked_features, labels[tokens], lengths_to_bounds(lengths[batch])
                )
                grad_squares.weights[feature_ids] += weight_grad**2
                grad_squares.transitions[:] += transition_grad**2
                model.weights[feature_ids] += (
                    learning_rate
                    * weight_grad
                    / np.sqrt(grad_squares.weights[feature_ids])
                )
                model.transitions[:] += (
                    learning_rate * transition_grad / np.sqrt(grad_squares.transitions)
                )
        return model

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's label on the Viterbi path. Ties go to the lower label."""
        emissions = self.emissions(features)
        # Score of the best path ending in each (token, label), up to a per-token constant.
        path_scores = emissions.copy()

        def forward_step(prev_scores: np.ndarray, tokens: np.ndarray) -> np.ndarray:
            scores = prev_scores[0] + self.transitions[0, :, None]
            for score, transition_row in zip(prev_scores[1:], self.transitions[1:]):
                np.maximum(scores, score + transition_row[:, None], out=scores)
            scores += emissions[tokens].T
            return scores - scores.max(0)

        def backtrack_step(next_labels: np.ndarray, tokens: np.ndarray) -> np.ndarray:
            return (path_scores[tokens] + self.transitions.T[next_labels]).argmax(1)

        n_transitions = np.maximum(np.diff(bounds) - 1, 0)
        _recur(path_scores, forward_step, bounds[:-1], n_transitions, 1)
        labels = path_scores.argmax(1)
        _recur(labels, backtrack_step, bounds[1:] - 1, n_transitions, -1)
        return labels

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each label for each token."""
        scores = np.zeros((len(features), len(self.transitions)), self.weights.dtype)
        for column in features.T:
            scores += self.weights.take(column, axis=0)
        return scores

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return active feature ids and log-likelihood gradients for their weights and transitions.

        Each gradient is an observed count minus the expected count from forward-backward.
        """
        scores = self.emissions(features).astype(float)
        exp_emissions = np.exp(scores - scores.max(1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        steps = _tokens_by_position(bounds)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        for tokens in steps[1:]:
            forward[tokens] = _normalise_rows(
                forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
            )
        transition_grad = np.zeros(exp_transitions.shape)
        for tokens in reversed(steps[1:]):
            message = _normalise_rows(exp_emissions[tokens] * backward[tokens])
            backward[tokens - 1] = message @ exp_transitions.T
            normaliser = (forward[tokens - 1] * backward[tokens - 1]).sum(
                1, keepdims=True
            )
            transition_grad -= (
                (forward[tokens - 1] / normaliser).T @ message * exp_transitions
            )
            np.add.at(transition_grad, (labels[tokens - 1], labels[tokens]), 1)

        residuals = np.eye(len(exp_transitions))[labels] - _normalise_rows(
            forward * backward
        )
        feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
        label_grads = [
            np.bincount(inverse, np.repeat(row, features.shape[1]))
            for row in residuals.T
        ]
        return feature_ids, np.column_stack(label_grads), transition_grad


def _recur(
    states: np.ndarray,
    step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    origins: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> None:
    """Run the recurrence ``step`` over ``lengths`` tokens from each origin, updating ``states``.

    All chunks start speculatively from the current state just before them, and a chunk is rerun if
    that state changes. Best paths converge, so the second pass usually matches the first quickly
    and stops early (Maleki, Musuvathi and Mytkowicz, 2014). Otherwise, later chunks run in order.
    """
    n_chunks = -(-lengths // PIECE_TOKENS)
    sequence_ids = segment_ids(lengths_to_bounds(n_chunks))
    offsets = concat_ranges(0, n_chunks) * PIECE_TOKENS
    origins = origins[sequence_ids] + direction * offsets
    lengths = np.minimum(lengths[sequence_ids] - offsets, PIECE_TOKENS)
    start_states = states[origins]
    pending = np.arange(len(origins))
    for n_passes in count():
        if not len(pending):
            return
        pending = pending[np.argsort(-lengths[pending], kind="stable")]
        starts = origins[pending]
        start_states[pending] = states[starts]
        current = start_states[pending].T.copy()
        n_active = np.searchsorted(-lengths[pending], -np.arange(lengths[pending[0]]))
        for distance, n in enumerate(n_active, 1):
            tokens = starts[:n] + direction * distance
            current = step(current[..., :n], tokens)
            if n_passes and np.array_equal(states[tokens], current.T):
                break
            states[tokens] = current.T
        is_stale = (start_states != states[origins]).reshape(len(origins), -1).any(1)
        pending = np.flatnonzero(
            is_stale & ~np.roll(is_stale, 1) if n_passes else is_stale
        )


def _tokens_by_position(bounds: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each position, longest sequence first so rows stay aligned."""
    order = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:n] + position for position, n in enumerate(n_active)]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(1, keepdims=True)
