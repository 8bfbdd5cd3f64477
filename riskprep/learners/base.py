"""Training data and model interfaces shared by all learners."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.errors import ValidationError
from riskprep.frames import collect_aggregates, project
from riskprep.runtime import materialize
from riskprep.schema import LABEL

SEED = 101

# Learners draw random numbers per partition. The partition count depends only on the row count, so
# that a given seed produces the same model on any cluster.
_ROWS_PER_PARTITION = 100_000
_TARGET_PARALLELISM = 8
_MIN_ROWS_PER_PARTITION = 500


@dataclass(frozen=True)
class TrainingSet:
    """Training data (a 0/1 label and an ``inputs`` feature array) with its row, positive and feature counts."""

    rows: DataFrame
    n_rows: int
    n_positive: int
    n_inputs: int

    @classmethod
    def of(cls, df: DataFrame, key: str, features: str) -> TrainingSet:
        """Repartition prepared rows evenly, sort them within partitions and checkpoint the result.

        Learners make many passes over the data and draw random numbers by row position. The checkpoint
        restores a lost executor's rows in the same order, without recomputing the preprocessing.
        """
        if not (n_rows := df.count()):
            raise ValidationError("There are no labelled rows to train on.")
        partitioned_df = project(df, LABEL, key=key, inputs=features).repartition(
            math.ceil(n_rows / _ROWS_PER_PARTITION), "key"
        )
        train_df = materialize(partitioned_df.sortWithinPartitions("key").drop("key"))
        return cls(
            train_df,
            n_rows,
            *collect_aggregates(
                train_df, n_positive=f"sum({LABEL})", n_inputs="max(array_size(inputs))"
            ),
        )

    def spread(self) -> TrainingSet:
        """Repartition if there are too few partitions, to increase parallelism for compute-heavy learners."""
        target_partitions = min(
            _TARGET_PARALLELISM, self.n_rows // _MIN_ROWS_PER_PARTITION
        )
        if target_partitions <= self.rows.rdd.getNumPartitions():
            return self
        partitioned_df = self.rows.repartition(target_partitions).sortWithinPartitions(
            "inputs", LABEL
        )
        return replace(self, rows=materialize(partitioned_df))

    def require_both_classes(self) -> None:
        if self.n_positive in (0, self.n_rows):
            raise ValidationError("The train set lacks one of the two classes.")

    def as_vectors(self) -> DataFrame:
        """Return the ``label`` and ``features`` columns that Spark ML estimators expect."""
        return self.rows.select(
            F.col(LABEL).alias("label"), array_to_vector("inputs").alias("features")
        )


class Classifier(ABC):
    """A fitted model that maps a row's ``inputs``, an array of non-null doubles, to a ``score``."""

    # Decision threshold: scores above this predict class 1.
    cutoff: ClassVar[float] = 0.5

    @abstractmethod
    def with_score(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with a ``score`` column added."""


class Learner(Protocol):
    """A dataclass of hyperparameters that fits a classifier."""

    def fit(self, train_set: TrainingSet) -> Classifier: ...
