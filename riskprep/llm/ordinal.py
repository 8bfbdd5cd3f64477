"""Cumulative-link (proportional odds) regression on sparse features, fitted by L-BFGS.

All grades share one weight vector, and ordered thresholds separate them:
``P(grade > k) = sigmoid(weights . features - thresholds[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskprep.llm.ragged import Ragged


class SparseRows(NamedTuple):
    """Sparse matrix in CSR layout: each row's non-zero feature indices and the corresponding values."""

    features: Ragged
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return Ragged(
            weights[self.features.values] * self.values, self.features.offsets
        ).sums()

    def transposed_times(self, vector: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.features.values,
            np.repeat(vector, self.features.sizes) * self.values,
            n_features,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model. ``grades`` are the distinct training ratings, ascending; ``thresholds`` separate adjacent ones."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, ratings: np.ndarray, n_features: int, penalty: float
    ) -> OrdinalModel:
        """Fit by maximum likelihood with an L2 regularisation term of ``penalty / 2 * ||weights||^2``."""
        grades, grade_indices = np.unique(ratings, return_inverse=True)
        if len(grades) < 2:
            return cls(np.zeros(n_features), np.empty(0), grades)

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return weights and thresholds. Thresholds are stored as the first value and log gaps to stay ordered."""
            return params[:n_features], np.cumsum(
                np.append(params[n_features], np.exp(params[n_features + 1 :]))
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, thresholds = unpack_params(params)
            loss, score_grad, threshold_grad = _negative_log_likelihood(
                rows.times(weights), grade_indices, thresholds
            )
            weight_grad = (
                rows.transposed_times(score_grad, n_features) + penalty * weights
            )
            threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, np.diff(thresholds)
            )
            return loss + penalty * (weights @ weights) / 2, np.concatenate(
                [weight_grad, threshold_param_grad]
            )

        return cls(
            *unpack_params(
                _minimise_lbfgs(objective, np.zeros(n_features + len(grades) - 1))
            ),
            grades,
        )

    def grade_chances(self, rows: SparseRows) -> np.ndarray:
        """Return predicted probabilities, with one row per input row and one column per grade."""
        cumulative_probs = sigmoid(self.thresholds - rows.times(self.weights)[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)[
            :, : len(self.grades)
        ]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _negative_log_likelihood(
    scores: np.ndarray, grade_indices: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to the scores and the thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    z_upper = scores - bounds[grade_indices + 1]
    z_lower = bounds[grade_indices] - scores
    gaps = np.diff(bounds)[grade_indices]
    loss = np.sum(
        np.logaddexp(0, z_upper) + np.logaddexp(0, z_lower) - np.log(-np.expm1(-gaps))
    )
    gap_term = np.exp(-gaps) / -np.expm1(-gaps)
    lower_grad = np.bincount(grade_indices, sigmoid(z_lower) + gap_term)[1:]
    neg_upper_grad = np.bincount(grade_indices, sigmoid(z_upper) + gap_term)[:-1]
    return loss, sigmoid(z_upper) - sigmoid(z_lower), lower_grad - neg_upper_grad


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the relative decrease in loss is within ``tolerance``."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= tolerance * max(loss, 1):
            return params + step
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
