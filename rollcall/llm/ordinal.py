"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

An example's score is the weighted sum of its features, and the probability that its label exceeds
``k`` is ``sigmoid(score - thresholds[k])``. All classes share the same weights and the thresholds
are increasing, so the cumulative probabilities are always monotonic.
"""

from dataclasses import dataclass

import numpy as np

NUM_STEPS = 600
INITIAL_LEARNING_RATE = 0.3
MOMENTUM = 0.9
SECOND_MOMENT_DECAY = 0.95


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    features: SparseMatrix, labels: np.ndarray, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximizing the penalized likelihood with projected Adam.

    ``labels`` must be consecutive integers starting at 0, with at least two classes. Weights are
    constrained to be non-negative.
    """
    n_weights = features.shape[1]
    n_thresholds = int(labels.max())
    # Parameter layout: weights, first threshold, then the log gaps between consecutive thresholds.
    parameters, first_moment, second_moment = np.zeros((3, n_weights + n_thresholds))
    weights = parameters[:n_weights]
    threshold_params = parameters[n_weights:]

    def get_threshold_increments() -> np.ndarray:
        return np.append(threshold_params[0], np.exp(threshold_params[1:]))

    for step in range(NUM_STEPS):
        score_grad, threshold_grad = compute_loss_gradients(
            features.times(weights), np.cumsum(get_threshold_increments()), labels
        )
        gradient = np.append(
            features.transposed_times(score_grad) + lasso + ridge * weights,
            np.cumsum(threshold_grad[::-1])[::-1]
            * np.append(1, get_threshold_increments()[1:]),
        )
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
        parameters -= (
            INITIAL_LEARNING_RATE
            * (1 - step / NUM_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return weights, np.cumsum(get_threshold_increments())


def compute_loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = sigmoid(bounds[labels] - scores)
    upper_cdf = sigmoid(bounds[labels + 1] - scores)
    gap_term = (1 / np.expm1(np.diff(bounds)))[labels]
    bound_grad = np.bincount(labels, lower_cdf + gap_term, len(bounds))
    bound_grad += np.bincount(labels + 1, upper_cdf - 1 - gap_term, len(bounds))
    return 1 - upper_cdf - lower_cdf, bound_grad[1:-1]
