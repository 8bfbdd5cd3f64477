"""Test the binned random forest used for large datasets against Spark ML on synthetic data."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.errors import PythonException
from pyspark.ml.classification import RandomForestClassifier

from riskprep.arrays import matrix_to_list_array
from riskprep.learners import binned_forest, bins
from riskprep.learners.base import SEED, TrainingSet
from riskprep.learners.binned_forest import BinnedForest
from riskprep.learners.bins import N_BINS, BinnedTrainingSet
from riskprep.learners.ensembles import RandomForest
from tests.support import auc, settings


def table(spark, features: np.ndarray, labels: np.ndarray):
    columns = {
        "id": np.arange(len(labels)),
        "heart_flag": labels.astype(np.int32),
        "inputs": matrix_to_list_array(features),
    }
    return spark.createDataFrame(pa.table(columns))


def examples(spark, features: np.ndarray, labels: np.ndarray) -> TrainingSet:
    return TrainingSet.of(table(spark, features, labels), "id", "inputs")


def compute_scores(spark, forest, features: np.ndarray) -> np.ndarray:
    scored_df = forest.with_score(table(spark, features, np.zeros(len(features))))
    return scored_df.toArrow().sort_by("id")["score"].to_numpy()


def make_noisy_saddle_data(seed: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 5))
    return (
        features,
        features[:, 0] + features[:, 1] * features[:, 2] + rng.normal(size=n_rows) > 0,
    )


def test_large_dataset_matches_spark_ml_auc_without_its_per_row_per_tree_cache(spark):
    train, (features, labels) = examples(
        spark, *make_noisy_saddle_data(0, 100_001)
    ), make_noisy_saddle_data(1, 5000)
    with patch.object(
        RandomForestClassifier,
        "fit",
        side_effect=AssertionError("too many rows for Spark ML"),
    ):
        forest = RandomForest(30, 7).fit(train)

    spark_ml_estimator = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=6, impurity="entropy", seed=SEED
    )
    spark_ml_predictions = (
        spark_ml_estimator.fit(train.as_vectors())
        .transform(examples(spark, features, labels).as_vectors())
        .collect()
    )
    expected = auc(
        np.array([row.label for row in spark_ml_predictions]),
        np.array([row.probability[1] for row in spark_ml_predictions]),
    )
    assert len(forest.roots) == 30
    assert (
        0.8
        < auc(labels.astype(int), compute_scores(spark, forest, features))
        == pytest.approx(expected, abs=0.01)
    )


@pytest.mark.parametrize("impurity", ["entropy", "gini"])
def test_tree_matches_spark_ml_without_row_or_feature_sampling(spark, impurity):
    features, labels = make_noisy_saddle_data(0, 5000)
    train = examples(spark, np.round(3 * features), labels)
    with (
        patch.object(bins, "_BLOCK_CODES", 0),
        patch.object(binned_forest, "_bootstrap", lambda _, n_rows: np.ones(n_rows)),
        patch.object(
            binned_forest,
            "_draw_inputs",
            lambda _, n_nodes, n: np.tile(np.arange(n), (n_nodes, 1)),
        ),
    ):
        tree = BinnedForest(1, 6, 20, impurity, SEED).fit(BinnedTrainingSet.of(train))

    single_tree_params = {
        "numTrees": 1,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
        "impurity": impurity,
    }
    spark_ml_model = RandomForestClassifier(
        maxDepth=6, minInstancesPerNode=20, **single_tree_params
    ).fit(train.as_vectors())
    spark_ml_predictions = spark_ml_model.transform(train.as_vectors()).collect()
    assert len(tree.value) == spark_ml_model.totalNumNodes > 30
    actual = compute_scores(
        spark, tree, np.array([row.features.toArray() for row in spark_ml_predictions])
    )
    assert actual == pytest.approx([row.probability[1] for row in spark_ml_predictions])


def test_forest_depends_on_seed_but_not_parallelism_or_batch_size(spark):
    train = examples(spark, *make_noisy_saddle_data(0, 5000))
    forests = []
    for parallelism, batch_size, seed in ((1, 10_000, 1), (7, 333, 1), (1, 10_000, -1)):
        with (
            settings(
                spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
            ),
            patch.object(SparkContext, "defaultParallelism", parallelism),
            patch.object(bins, "_BLOCK_CODES", 0),
        ):
            forests.append(
                BinnedForest(4, 3, 6, "entropy", seed).fit(BinnedTrainingSet.of(train))
            )
    assert forests[0] == forests[1] != forests[2]


def test_assigns_all_rows_to_approximately_equal_frequency_bins(spark):
    features, labels = make_noisy_saddle_data(0, 6400)
    features[:, 3], features[:, 4] = np.arange(6400) == 17, 2.5
    with patch.object(bins, "_BLOCK_CODES", 0):
        binned = BinnedTrainingSet.of(examples(spark, features, labels))

    codes = np.frombuffer(
        b"".join(row.codes for row in sorted(binned.blocks.collect())), np.uint8
    ).reshape(-1, 5)
    assert (
        codes
        == 2 * (features[..., None] > binned.thresholds).sum(axis=2) + labels[:, None]
    ).all()
    assert np.bincount(codes[:, 0] // 2) == pytest.approx(
        [6400 / N_BINS] * N_BINS, rel=0.15
    )
    assert [edges[np.isfinite(edges)].tolist() for edges in binned.thresholds[3:]] == [
        [0.5],
        [],
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_input_produces_single_leaf_trees(spark, label):
    train = BinnedTrainingSet.of(examples(spark, np.eye(40), np.full(40, label)))
    assert BinnedForest(3, 4, 1, "gini", SEED).fit(train).value == [label] * 3


def test_rejects_non_finite_features(spark):
    with pytest.raises(PythonException, match="NaN or infinite"):
        BinnedTrainingSet.of(examples(spark, np.array([[1.0], [np.nan]]), np.arange(2)))
