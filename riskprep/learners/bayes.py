"""Gaussian naive Bayes, fitted with one aggregation and scored with one SQL expression.

Spark ML's implementation smooths variances by a non-configurable fraction of the largest variance; this
one adds a constant instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, project
from riskprep.functions.literals import number
from riskprep.functions.numbers import balanced_sum
from riskprep.learners.base import Classifier, TrainingSet
from riskprep.schema import LABEL


@dataclass(frozen=True)
class GaussianOdds(Classifier):
    """Scores each row as the log odds of class 1. Each field has one entry per class.

    Densities are computed in log space, so extreme feature values still get a finite score.
    """

    cutoff = 0.0

    priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]

    def with_score(self, df: DataFrame) -> DataFrame:
        return project(df, "*", score=f"{self._log_joint(1)} - {self._log_joint(0)}")

    def _log_joint(self, label: int) -> str:
        means = self.means[label]
        variances = self.variances[label]
        constant = (
            math.log(self.priors[label])
            - sum(math.log(2 * math.pi * variance) for variance in variances) / 2
        )
        distances = [
            f"pow(inputs[{feature_idx}] - {number(mean)}, 2) / {number(2 * variance)}"
            for feature_idx, (mean, variance) in enumerate(
                zip(means, variances, strict=True)
            )
        ]
        return f"({number(constant)} - {balanced_sum(distances)})"


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes learner. Adds ``smoothing`` to every population variance so that constant features have a density."""

    smoothing: float = 1e-9

    def fit(self, train_set: TrainingSet) -> GaussianOdds:
        train_set.require_both_classes()
        values_df = train_set.rows.selectExpr(
            LABEL, "posexplode(inputs) AS (place, value)"
        )
        moments = aggregate(
            values_df, [LABEL, "place"], mean="avg(value)", variance="var_pop(value)"
        ).collect()
        moments_by_class = [
            sorted(row for row in moments if row[LABEL] == label) for label in (0, 1)
        ]
        positive_rate = train_set.n_positive / train_set.n_rows
        return GaussianOdds(
            priors=[1 - positive_rate, positive_rate],
            means=[[row.mean for row in rows] for rows in moments_by_class],
            variances=[
                [row.variance + self.smoothing for row in rows]
                for rows in moments_by_class
            ],
        )
