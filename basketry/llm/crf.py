"""A linear-chain conditional random field with binary labels, bad (0) and good (1), vectorized across sequences.

With two labels, each forward-backward message is a scalar: the log-odds of the good label.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """`features @ weights` is the emission score of the good label; `transitions[a, b]` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of the good label at each position, given its whole sequence."""
        # Unlike with a matrix product, rounding here does not depend on a row's position in the block.
        emissions = (features * self.weights).sum(axis=1)
        left_messages, right_messages = _forward_backward(
            emissions, self.transitions, offsets
        )
        return _sigmoid(left_messages + emissions + right_messages)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = negative_log_likelihood(
            _unpack_model(params), features, labels, offsets
        )
        return loss + l2_penalty * params @ params / 2, grad + l2_penalty * params

    return _unpack_model(_minimize_lbfgs(objective, np.zeros(features.shape[1] + 4)))


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient (weights first, then transitions). Sequences must be non-empty."""
    emissions = features @ model.weights
    trans = model.transitions
    left_messages, right_messages = _forward_backward(emissions, trans, offsets)
    forward = left_messages + emissions
    backward = emissions + right_messages
    last = offsets[1:] - 1
    non_last = np.delete(np.arange(len(emissions)), last)
    alpha = forward[non_last]
    beta = backward[non_last + 1]

    log_partition = (
        np.logaddexp(trans[0, 0], alpha + trans[1, 0]).sum()
        + np.logaddexp(0, forward[last]).sum()
    )
    observed_counts = np.bincount(
        2 * labels[non_last] + labels[non_last + 1], minlength=4
    )
    pair_scores = np.stack(
        [np.zeros(len(non_last)), beta, alpha, alpha + beta]
    ) + trans.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    grad = np.concatenate(
        [
            (_sigmoid(forward + right_messages) - labels) @ features,
            expected_counts - observed_counts,
        ]
    )
    return log_partition - emissions @ labels - trans.ravel() @ observed_counts, grad


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute the forward and backward messages into each position, advancing all sequences in lockstep."""
    lengths, messages = np.diff(offsets), []
    for positions, step, trans in (
        (offsets[:-1], 1, transitions),
        (offsets[1:] - 1, -1, transitions.T),
    ):
        message = np.zeros(len(emissions))
        remaining = lengths - 1
        while len(positions := positions[remaining > 0]):
            belief = message[positions] + emissions[positions]
            positions = positions + step
            remaining = remaining[remaining > 0] - 1
            message[positions] = np.logaddexp(trans[0, 1], belief + trans[1, 1])
            message[positions] -= np.logaddexp(trans[0, 0], belief + trans[1, 0])
        messages.append(message)
    return messages


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective returning (loss, gradient), using L-BFGS with backtracking line search."""
    (loss, grad), history = objective(params), deque(maxlen=20)
    for _ in range(150):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(grad), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -grad @ direction < 1e-5 * max(loss, 1):
            break
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params


def _unpack_model(params: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
