"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one weight vector w but have separate thresholds:
P(grade > k) = sigmoid(w.x - t[k]) with t[0] < t[1] < ...
The model is fitted by maximum likelihood with an elastic-net penalty.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-4
_MAX_STEPS = 20_000
# Weak L2 penalty that keeps a threshold finite when its grade has no training examples.
_THRESHOLD_PRIOR = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    row_count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.row_count
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to ascending thresholds: the first value, then softplus steps."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def negative_log_likelihood(
    features: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    raw_thresholds: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to `weights`, then `raw_thresholds`."""
    edges = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    scores = features.times(weights)
    gaps = np.maximum(np.diff(edges), 1e-12)[grades]
    upper_logits = scores - edges[grades + 1]
    lower_logits = edges[grades] - scores
    # Compute a grade's probability as the product of three numerically stable factors.
    gap_factor = -np.expm1(-gaps)
    loss = (
        np.logaddexp(0, upper_logits)
        + np.logaddexp(0, lower_logits)
        - np.log(gap_factor)
    )
    grad_upper = 1 - 1 / gap_factor - sigmoid(upper_logits)
    grad_lower = 1 / gap_factor - 1 + sigmoid(lower_logits)

    grad_entries = -(grad_upper + grad_lower)[features.rows] * features.values
    grad_edges = np.bincount(
        np.append(grades + 1, grades), np.append(grad_upper, grad_lower), len(edges)
    )
    grad_raw = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.append(
        1, sigmoid(raw_thresholds[1:])
    )
    return loss.sum(), np.append(
        np.bincount(features.columns, grad_entries, len(weights)), grad_raw
    )


def _minimise(
    smooth_loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    l1: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with backtracking line search to convergence."""
    params = lookahead = np.zeros(len(scale))
    step, momentum_iters = 1.0, 0
    for _ in range(_MAX_STEPS):
        loss, gradient = smooth_loss(lookahead)
        while True:
            updated = lookahead - step * gradient / scale
            trial = np.sign(updated) * np.maximum(
                np.abs(updated) - step * l1 / scale, 0
            )
            delta = trial - lookahead
            loss_bound = loss + (gradient * delta + scale * delta**2 / (2 * step)).sum()
            if smooth_loss(trial)[0] <= loss_bound + 1e-12 * loss:
                break
            step /= 2
        if np.abs(delta).max() <= _TOLERANCE * step:
            return trial
        momentum_iters = (
            0 if (scale * delta * (trial - params)).sum() < 0 else momentum_iters + 1
        )
        params, lookahead, step = (
            trial,
            trial + momentum_iters / (momentum_iters + 3) * (trial - params),
            step * 1.1,
        )
    raise RuntimeError(
        f"The ordinal regression has not converged after {_MAX_STEPS} steps"
    )


def fit(
    features: SparseRows, grades: np.ndarray, grade_count: int, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the feature weights and thresholds for grades 0 to `grade_count` - 1."""
    num_features = features.columns.max(initial=-1) + 1
    is_weight = np.arange(num_features + grade_count - 1) < num_features
    ridge = np.where(is_weight, l2, _THRESHOLD_PRIOR)

    def smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            features, grades, params[:num_features], params[num_features:]
        )
        return loss + (ridge * params**2).sum() / 2, gradient + ridge * params

    tail_counts = [
        np.count_nonzero(grades >= grade) for grade in range(grade_count - 1)
    ]
    curvature = np.append(
        np.bincount(features.columns, features.values**2, num_features), tail_counts
    )
    params = _minimise(smooth_loss, l1 * is_weight, curvature + 1)
    return params[:num_features], _to_ordered_thresholds(params[num_features:])
