"""A linear-chain conditional random field over hashed features: inference and training."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np

NUM_FEATURES = 1 << 18

_MIN_SCORE = -30.0
# Transfer matrix cost is cubic in the label count; above this limit, a single lane is cheaper.
_MAX_LANE_LABELS = 48


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated word sequences.

    ``word`` holds the distinct-word index at each position, and ``is_first`` marks the start of
    each sequence. Distinct word ``feature_word[i]`` has feature ``feature[i]``.
    """

    word: np.ndarray
    is_first: np.ndarray
    feature_word: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[label, feature]`` and ``transitions[previous_label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Compute marginal probabilities, indexed by (label, position), using forward-backward."""
        forward, potentials, backward = self._messages(batch)
        return _normalise(forward * potentials * backward)

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients for ``labels``: observed minus expected feature counts."""
        forward, potentials, backward = self._messages(batch)
        observed = np.eye(len(self.weights))[:, labels]
        errors = observed - _normalise(forward * potentials * backward)
        word_errors = [np.bincount(batch.word, error) for error in errors]
        feature_grads = [
            np.bincount(batch.feature, error[batch.feature_word], NUM_FEATURES)
            for error in word_errors
        ]
        next_idx = np.flatnonzero(~batch.is_first)
        exp_transitions = np.exp(self.transitions)
        left = (forward * potentials)[:, next_idx - 1]
        right = (potentials * backward)[:, next_idx]
        expected = exp_transitions * (
            left / (left * (exp_transitions @ right)).sum(axis=0) @ right.T
        )
        return (
            np.array(feature_grads),
            observed[:, next_idx - 1] @ observed[:, next_idx].T - expected,
        )

    def _messages(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.array(
            [
                np.bincount(batch.feature_word, row[batch.feature])
                for row in self.weights
            ]
        )
        word_potentials = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
        potentials = word_potentials.take(batch.word, axis=1)
        exp_transitions = np.exp(self.transitions)
        is_last = np.roll(batch.is_first, -1)
        forward = _forward_messages(potentials, batch.is_first, exp_transitions.T)
        backward = _forward_messages(
            potentials[:, ::-1], is_last[::-1], exp_transitions
        )[:, ::-1]
        return forward, potentials, backward


def fit(
    batches: Iterable[tuple[SequenceBatch, np.ndarray]],
    num_labels: int,
    rate: float = 0.1,
) -> Crf:
    """Maximise the likelihood of labelled sequences using AdaGrad, with one step per batch."""
    model = Crf(
        np.zeros((num_labels, NUM_FEATURES), np.float32),
        np.zeros((num_labels, num_labels)),
    )
    # A word has tens of features but only one transition, so transitions need a higher learning rate.
    param_groups = [(model.weights, rate), (model.transitions, 5 * rate)]
    # Update one label at a time to limit intermediate arrays to a single row.
    parameters = [(row, lr) for values, lr in param_groups for row in values]
    squared_grad_sums = [np.ones_like(values) for values, _ in parameters]
    for batch in batches:
        grads = chain.from_iterable(model.gradients(*batch))
        for (values, lr), grad, squared_grad_sum in zip(
            parameters, grads, squared_grad_sums
        ):
            squared_grad_sum += grad * grad
            values += lr * grad / np.sqrt(squared_grad_sum)
    return model


def _forward_messages(
    potentials: np.ndarray, is_first: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message into each position of each sequence.

    Positions are split into about sqrt(n) contiguous lanes that are processed in lockstep. The
    first pass accumulates each lane's transfer matrix to get the exact message entering every lane.
    The second pass propagates those messages within the lanes. This keeps the cost per word the
    same for one long text as for many short ones.
    """
    num_labels, num_positions = potentials.shape
    num_steps = (
        math.isqrt(num_positions // 4) + 1
        if num_labels <= _MAX_LANE_LABELS
        else num_positions
    )
    num_lanes = -(-num_positions // num_steps)
    padding = num_lanes * num_steps - num_positions
    potentials = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    potentials = np.ascontiguousarray(
        potentials.reshape(num_labels, num_lanes, num_steps).transpose(2, 0, 1)
    )
    resets_by_step = [
        np.flatnonzero(row)
        for row in np.pad(is_first, (0, padding)).reshape(-1, num_steps).T
    ]

    def propagate(beliefs: np.ndarray, reset_lanes: np.ndarray) -> np.ndarray:
        messages = exp_transitions @ beliefs
        messages[..., reset_lanes] = beliefs[..., reset_lanes].sum(
            axis=-2, keepdims=True
        )
        return messages

    transfer = np.repeat(np.eye(num_labels)[:, :, None], num_lanes, axis=2)
    for potential, reset_lanes in zip(
        potentials, resets_by_step if num_lanes > 1 else ()
    ):
        transfer = propagate(transfer, reset_lanes)
        transfer *= potential / transfer.sum(axis=(0, 1))
    beliefs = np.ones((num_labels, num_lanes))
    for lane in range(1, num_lanes):
        beliefs[:, lane] = _normalise(beliefs[:, lane - 1] @ transfer[:, :, lane - 1])
    messages = np.empty_like(potentials)
    for step, reset_lanes in enumerate(resets_by_step):
        messages[step] = _normalise(propagate(beliefs, reset_lanes))
        beliefs = messages[step] * potentials[step]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
