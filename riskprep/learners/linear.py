"""Linear classifiers that score rows with a native Spark SQL expression."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.sql import DataFrame

from riskprep.arrays import list_array_to_matrix
from riskprep.errors import ModelRejected
from riskprep.frames import aggregate, project
from riskprep.functions.literals import number, double_array
from riskprep.functions.numbers import sigmoid
from riskprep.learners.base import Classifier, TrainingSet
from riskprep.schema import LABEL

# Newton's method converges quadratically, so the remaining error is on the order of the last step squared.
_STEP_TOLERANCE = 1e-3
# Conjugate gradient stops when the squared residual falls to this fraction of its initial value.
_RESIDUAL_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Margin(Classifier):
    """A linear model that scores each row as the intercept plus the weighted sum of its features."""

    cutoff = 0.0

    weights: list[float]
    intercept: float

    def margin(self) -> str:
        terms = f"zip_with(inputs, {double_array(self.weights)}, (input, weight) -> input * weight)"
        return f"aggregate({terms}, {number(self.intercept)}, (total, term) -> total + term)"

    def with_score(self, rows: DataFrame) -> DataFrame:
        return project(rows, "*", score=self.margin())


class Logistic(Margin):
    """A linear model whose margin is the log odds of the positive class and whose score is its probability."""

    cutoff = 0.5

    def with_score(self, rows: DataFrame) -> DataFrame:
        return project(rows, "*", score=sigmoid(self.margin()))


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises the total log loss plus ``penalty`` times half the squared L2 norm of the weights.

    Rare dummy variables make this problem ill-conditioned: Spark ML's L-BFGS needs over a hundred passes for their
    weights to converge, while Newton's method needs fewer than ten. The Hessian grows quadratically with the feature
    count, so only the block for the first ``dense_inputs`` features is aggregated. With more features, each step is
    solved by conjugate gradient, at one pass per iteration. Both paths converge to the same optimum.
    """

    penalty: float = 1.0
    dense_inputs: int = 500

    def fit(self, training_set: TrainingSet) -> Logistic:
        """Fit with Newton's method, halving any step that fails to reduce the loss. Weight 0 is the intercept."""
        training_set.require_both_classes()
        l2_penalty = np.append(0.0, np.full(training_set.n_inputs, self.penalty))
        weights = np.zeros_like(l2_penalty)
        step = np.zeros_like(l2_penalty)
        best_loss = np.inf
        while True:
            objective = _LogLoss(
                training_set.rows,
                weights - step,
                l2_penalty,
                min(1 + self.dense_inputs, len(l2_penalty)),
            )
            if objective.loss < best_loss:
                weights = weights - step
                best_loss = objective.loss
                step = objective.newton_step()
            else:
                step = step / 2
            if np.abs(step).max() < _STEP_TOLERANCE:
                intercept, *coefficients = (weights - step).tolist()
                return Logistic(coefficients, intercept)


@dataclass(frozen=True)
class LinearSvm:
    """Minimises the mean hinge loss plus an L2 penalty on the standardized weights.

    Fitting raises ``ModelRejected`` if it does not converge to ``tolerance`` before reaching ``max_iterations``.
    """

    penalty: float = 0.01
    max_iterations: int = 1000
    tolerance: float = 1e-4

    def fit(self, training_set: TrainingSet) -> Margin:
        training_set.require_both_classes()
        estimator = classification.LinearSVC(
            regParam=self.penalty, maxIter=self.max_iterations, tol=self.tolerance
        )
        model = estimator.fit(training_set.as_vectors())
        if model.summary().totalIterations >= self.max_iterations:
            raise ModelRejected(
                f"The support vector fit did not converge in {self.max_iterations} iterations."
            )
        return Margin(model.coefficients.toArray().tolist(), model.intercept)


class _LogLoss:
    """The regularised log loss at the given weights, with its gradient and its Hessian's leading block and diagonal."""

    def __init__(
        self, rows: DataFrame, weights: np.ndarray, l2_penalty: np.ndarray, n_dense: int
    ) -> None:
        def compute_terms(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
            margins = inputs @ weights
            loss = (np.logaddexp(0, margins) - labels * margins).sum()
            weighted_inputs = inputs.T * _sigmoid_derivative(margins)
            gradient = inputs.T @ (_sigmoid(margins) - labels)
            diagonal = (weighted_inputs * inputs.T).sum(axis=1)
            return np.concatenate(
                [
                    [loss],
                    gradient,
                    diagonal,
                    (weighted_inputs[:n_dense] @ inputs[:, :n_dense]).ravel(),
                ]
            )

        (loss,), gradient, diagonal, block = np.split(
            _sum_over_batches(rows, compute_terms), 1 + len(weights) * np.arange(3)
        )
        self._rows = rows
        self._weights = weights
        self._ridge = l2_penalty
        self.loss = loss + l2_penalty @ weights**2 / 2
        self._gradient = gradient + l2_penalty * weights
        self._block = block.reshape(n_dense, n_dense) + np.diag(l2_penalty[:n_dense])
        self._tail = (diagonal + l2_penalty)[n_dense:]

    def newton_step(self) -> np.ndarray:
        """Solve for the Newton step by conjugate gradient, preconditioned with the Hessian's block and diagonal."""
        residual = self._gradient
        direction = self._roughly_solved(self._gradient)
        if not len(self._tail):
            return direction
        step = np.zeros_like(residual)
        sq_norm = residual @ direction
        tolerance = _RESIDUAL_TOLERANCE * sq_norm
        while sq_norm > tolerance:
            hessian_product = self._hessian_times(direction)
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            preconditioned = self._roughly_solved(residual)
            direction = preconditioned + residual @ preconditioned / sq_norm * direction
            sq_norm = residual @ preconditioned
        return step

    def _roughly_solved(self, vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [len(self._block)])
        return np.append(np.linalg.solve(self._block, head), tail / self._tail)

    def _hessian_times(self, vector: np.ndarray) -> np.ndarray:
        weights = self._weights
        product = _sum_over_batches(
            self._rows,
            lambda inputs, _: inputs.T
            @ (_sigmoid_derivative(inputs @ weights) * (inputs @ vector)),
        )
        return product + self._ridge * vector


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _sigmoid_derivative(margins: np.ndarray) -> np.ndarray:
    return _sigmoid(margins) * _sigmoid(-margins)


def _sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(inputs, labels)`` over all batches in one pass, prepending a column of ones to ``inputs``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1)
        for batch in batches:
            sums = sums + batch_fn(
                np.insert(list_array_to_matrix(batch["inputs"]), 0, 1, axis=1),
                batch[LABEL].to_numpy(),
            )
        yield pa.record_batch({"cell": np.arange(len(sums)), "term": sums})

    totals_df = aggregate(
        rows.mapInArrow(sum_partition, "cell bigint, term double"),
        ["cell"],
        term="sum(term)",
    )
    return totals_df.toArrow().sort_by("cell")["term"].to_numpy()
