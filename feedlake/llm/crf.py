"""A linear-chain conditional random field (CRF) with binary labels.

A position's emission score for label 1 is the sum of its active feature weights. Transition scores
depend on the two labels and the transition type. Training runs forward-backward over all sequences
at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled sequences concatenated into flat arrays."""

    lengths: np.ndarray
    steps: np.ndarray
    """The type of the transition into each position."""
    labels: np.ndarray
    positions: np.ndarray
    features: np.ndarray
    """Feature indices, parallel to ``positions``: one entry per active (position, feature) pair."""


def compute_gradients(
    sequences: LabelledSequences, weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients as expected minus observed counts."""
    num_positions = len(sequences.labels)
    scores = np.bincount(
        sequences.positions, weights[sequences.features], num_positions
    ).clip(-50, 50)
    emissions = np.exp(np.column_stack([-scores, scores]) / 2)
    factors = np.exp(transitions)[sequences.steps] * emissions[:, None, :]
    starts = np.cumsum(sequences.lengths) - sequences.lengths
    timestep_indices = [
        starts[sequences.lengths > t] + t for t in range(1, sequences.lengths.max())
    ]

    forward = _normalise_rows(emissions)
    backward = np.ones((num_positions, 2))
    for idx in timestep_indices:
        forward[idx] = _normalise_rows(
            np.einsum("ni,nij->nj", forward[idx - 1], factors[idx])
        )
    for idx in reversed(timestep_indices):
        backward[idx - 1] = _normalise_rows(
            np.einsum("nij,nj->ni", factors[idx], backward[idx])
        )

    errors = _normalise_rows(forward * backward)[:, 1] - sequences.labels
    transition_grad = np.zeros_like(transitions)
    if timestep_indices:
        idx = np.concatenate(timestep_indices)
        pair_scores = (
            forward[idx - 1][:, :, None] * factors[idx] * backward[idx][:, None, :]
        )
        np.add.at(
            transition_grad,
            sequences.steps[idx],
            pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True),
        )
        np.add.at(
            transition_grad,
            (sequences.steps[idx], sequences.labels[idx - 1], sequences.labels[idx]),
            -1,
        )
    return (
        np.bincount(sequences.features, errors[sequences.positions], len(weights)),
        transition_grad,
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def fit(
    sequences: LabelledSequences,
    num_features: int,
    num_transition_types: int,
    *,
    penalty: float = 1.0,
    rounds: int = 120
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by L2-regularised maximum likelihood with Adam."""
    params = np.zeros(num_features + 4 * num_transition_types)
    weights = params[:num_features]
    transitions = params[num_features:].reshape(num_transition_types, 2, 2)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for iteration in range(1, rounds + 1) if len(sequences.labels) else ():
        weight_grad, transition_grad = compute_gradients(
            sequences, weights, transitions
        )
        grad = np.concatenate([weight_grad, transition_grad.ravel()]) + penalty * params
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (grad**2 - second_moment)
        step_size = 0.4 * (1 - iteration / (rounds + 1)) / (1 - _MOMENTUM**iteration)
        params -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**iteration)) + 1e-9)
        )
    return weights, transitions


def viterbi(
    scores: Sequence[float],
    transition_types: Sequence[int],
    transitions: Sequence[Sequence[Sequence[float]]],
) -> list[bool]:
    """Return the highest-scoring label sequence. Ties resolve to label 0."""
    if not scores:
        return []
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score, transition_type in zip(scores[1:], transition_types[1:], strict=True):
        (trans_00, trans_01), (trans_10, trans_11) = transitions[transition_type]
        backpointers.append(
            (
                best_1 + trans_10 > best_0 + trans_00,
                best_1 + trans_11 > best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + score,
        )
    labels = [best_1 > best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]
