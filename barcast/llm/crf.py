"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array, and the recursions are vectorised across them, one position at a time.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from barcast.llm.words import counts_to_offsets

MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 12
TOLERANCE = 1e-7


class Marginals(NamedTuple):
    """The probability of label 1 per position, the expected count of each label pair, and the summed log partition."""

    positive: np.ndarray
    pairs: np.ndarray
    log_partition: float


class Crf(NamedTuple):
    """Scores a label sequence as `features @ weights` at each label 1, plus `transitions[a, b]` where b follows a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> Marginals:
        """Run forward-backward over sequences of the given lengths. Messages are log odds of label 1 versus label 0."""
        scores = features @ self.weights
        steps = _indexes_by_step(lengths)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        log_partition = 0.0
        for idx in steps:
            to_zero, to_one = _propagate_messages(forward[idx - 1], self.transitions)
            forward[idx] += to_one - to_zero
            log_partition += to_zero.sum()
        for idx in reversed(steps):
            to_zero, to_one = _propagate_messages(
                scores[idx] + backward[idx], self.transitions.T
            )
            backward[idx - 1] = to_one - to_zero
        log_partition += np.logaddexp(
            0, forward[np.cumsum(lengths)[lengths > 0] - 1]
        ).sum()

        to_idx = np.concatenate([np.empty(0, int), *steps])
        pairs = np.tile(self.transitions, (len(to_idx), 1, 1))
        pairs[:, 1, :] += forward[to_idx - 1, None]
        pairs[:, :, 1] += (scores + backward)[to_idx, None]
        pairs = np.exp(
            pairs - np.logaddexp.reduce(pairs.reshape(-1, 4), axis=1)[:, None, None]
        )
        return Marginals(
            np.exp(-np.logaddexp(0, -forward - backward)),
            pairs.sum(axis=0),
            log_partition,
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    stickiness: float,
) -> Crf:
    """Fit a CRF by maximum likelihood with L2 regularisation.

    The transition penalty grows with the data size and decreases with `stickiness`. Without it, training on sequences
    with constant labels would make the model rule out label changes.
    """
    to_idx = np.concatenate([np.empty(0, int), *_indexes_by_step(lengths)])
    observed = np.concatenate(
        [
            labels @ features,
            np.bincount(2 * labels[to_idx - 1] + labels[to_idx], minlength=4),
        ]
    )
    penalties = np.concatenate(
        [
            np.full(features.shape[1], penalty),
            np.full(4, penalty + len(to_idx) / stickiness),
        ]
    )

    def unpack(parameters: np.ndarray) -> Crf:
        return Crf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        marginals = unpack(parameters).marginals(features, lengths)
        expected = np.concatenate(
            [marginals.positive @ features, marginals.pairs.ravel()]
        )
        value = (
            marginals.log_partition
            - observed @ parameters
            + penalties @ parameters**2 / 2
        )
        return value, expected - observed + penalties * parameters

    return unpack(_minimise_lbfgs(loss, np.zeros(len(observed))))


def _indexes_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the indexes of every sequence's second element, then of every third element, and so on."""
    order = np.argsort(-lengths, kind="stable")
    starts = counts_to_offsets(lengths)[order]
    positions = np.arange(1, lengths.max(initial=0))
    return [
        starts[:count] + pos
        for pos, count in zip(positions, np.searchsorted(-lengths[order], -positions))
    ]


def _propagate_messages(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(transitions[0, :, None], transitions[1, :, None] + log_odds)


def _minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search on a strictly convex loss that also returns its gradient."""
    value, gradient = loss(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= TOLERANCE * max(value, 1):
            break
        while (trial := loss(point + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        if step @ (trial[1] - gradient) <= 0:
            break
        history = [*history, (step, trial[1] - gradient)][-LBFGS_HISTORY_SIZE:]
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
