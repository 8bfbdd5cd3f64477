"""Random forests and gradient-boosted trees, fitted with Spark ML except for forests on large datasets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from riskprep.frames import project
from riskprep.learners.base import SEED, TrainingSet
from riskprep.learners.binned_forest import BinnedForest
from riskprep.learners.bins import BinnedTrainingSet
from riskprep.learners.trees import BoostedTrees, Forest
from riskprep.runtime import new_shared_path

# Spark ML caches a weight and a node ID per row per tree, which only scales to about this many rows.
_MAX_SPARK_ML_ROWS = 100_000


@dataclass(frozen=True)
class RandomForest:
    """A random forest of bootstrapped trees that consider ``sqrt(n_inputs)`` features at each node.

    Large datasets use :class:`BinnedForest`, which follows Spark ML's algorithm with its own sampling and bin edges.
    """

    n_trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 6
    impurity: str = "entropy"
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> Forest:
        if training_set.n_rows > _MAX_SPARK_ML_ROWS:
            return BinnedForest(**vars(self)).fit(BinnedTrainingSet.of(training_set))
        model = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            impurity=self.impurity,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            # Cache each row's node ID to avoid traversing every tree from the root at each level.
            cacheNodeIds=True,
        ).fit(training_set.spread().as_vectors())
        weights = "nodeData.impurityStats"
        positive_rate_expr = f"coalesce(try_divide(get({weights}, 1), {weights}[0] + get({weights}, 1)), 0D)"
        return Forest.from_nodes(
            _extract_nodes(training_set.rows.sparkSession, model, positive_rate_expr)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient boosting with shallow trees, each fitted to the log loss gradient of the ensemble so far."""

    n_trees: int = 20
    max_depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 20
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> BoostedTrees:
        model = GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        ).fit(training_set.as_vectors())
        nodes = _extract_nodes(
            training_set.rows.sparkSession, model, "nodeData.prediction"
        )
        # Spark ML's margin is half the log odds.
        nodes["value"] *= 2 * np.asarray(model.treeWeights)[nodes["tree_no"]]
        return BoostedTrees.from_nodes(nodes)


def _extract_nodes(
    spark: SparkSession, model: MLWritable, leaf_value_expr: str
) -> pd.DataFrame:
    """Save a fitted ensemble and read back its nodes, which Spark ML only exposes in the saved model.

    The result size is bounded by the number and depth of the trees, regardless of the training row count.
    """
    path = new_shared_path(spark, "ensemble")
    model.save(path)
    is_internal = "nodeData.leftChild >= 0"
    nodes_df = project(
        spark.read.parquet(f"{path}/data"),
        tree_no="treeID",
        node_no="nodeData.id",
        input_no=f"IF({is_internal}, nodeData.split.featureIndex, NULL)",
        threshold="get(nodeData.split.leftCategoriesOrThreshold, 0)",
        left_no=f"IF({is_internal}, nodeData.leftChild, NULL)",
        right_no=f"IF({is_internal}, nodeData.rightChild, NULL)",
        value=f"IF({is_internal}, NULL, {leaf_value_expr})",
    )
    return nodes_df.toArrow().to_pandas()
