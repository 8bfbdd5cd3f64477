"""A support vector classifier with a Gaussian (RBF) kernel, approximated with random Fourier features.

The exact kernel requires every pair of rows. Following Rahimi and Recht (2007), rows are mapped to a
fixed number of random Fourier features whose dot product approximates the kernel, and a linear classifier
is fitted to them. Cost is linear in the row count, and the model stores no patient data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.arrays import matrix_to_list_array, list_array_to_matrix
from riskprep.learners.base import SEED, Classifier, TrainingSet
from riskprep.learners.linear import LinearSvm


@dataclass(frozen=True)
class KernelMargin(Classifier):
    """A fitted kernel SVM that scores each row as a linear margin over its random Fourier features."""

    cutoff = 0.0

    frequencies: list[list[float]]
    weights: list[float]
    intercept: float

    def with_score(self, rows: DataFrame) -> DataFrame:
        frequencies = np.asarray(self.frequencies)
        weights = np.asarray(self.weights)
        intercept = self.intercept

        def compute_margin(inputs: pa.Array) -> pa.Array:
            return pa.array(
                (_compute_fourier_features(inputs, frequencies) * weights).sum(axis=1)
                + intercept
            )

        return rows.withColumn("score", F.arrow_udf(compute_margin, "double")("inputs"))


@dataclass(frozen=True)
class KernelSvm:
    """An SVM learner with the kernel ``exp(-gamma * squared distance)``. ``gamma`` defaults to ``1 / n_inputs``."""

    n_frequencies: int = 100
    gamma: float | None = None
    penalty: float = 0.01
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> KernelMargin:
        stddev = np.sqrt(2 * (self.gamma or 1 / training_set.n_inputs))
        frequencies = np.random.default_rng(self.seed).normal(
            0, stddev, (training_set.n_inputs, self.n_frequencies)
        )

        def to_fourier_features(inputs: pa.Array) -> pa.Array:
            return matrix_to_list_array(_compute_fourier_features(inputs, frequencies))

        fourier_df = training_set.rows.withColumn(
            "inputs", F.arrow_udf(to_fourier_features, "array<double>")("inputs")
        )
        model = LinearSvm(self.penalty).fit(
            replace(training_set, rows=fourier_df, n_inputs=2 * self.n_frequencies)
        )
        return KernelMargin(frequencies.tolist(), model.weights, model.intercept)


def _compute_fourier_features(inputs: pa.Array, frequencies: np.ndarray) -> np.ndarray:
    phases = np.einsum("ri,if->rf", list_array_to_matrix(inputs), frequencies)
    return np.hstack([np.cos(phases), np.sin(phases)])
