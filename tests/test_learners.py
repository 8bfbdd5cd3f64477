"""Check each learner against a brute-force reference or its expected optimum on synthetic data."""

import json
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from riskprep.errors import ModelRejected, ValidationError
from riskprep.frames import project, create_small_dataframe
from riskprep.learners.adaboost import AdaBoost
from riskprep.learners.base import SEED, TrainingSet
from riskprep.learners.bayes import NaiveBayes
from riskprep.learners.ensembles import GradientBoosting, RandomForest
from riskprep.learners.extra_trees import ExtraTrees
from riskprep.learners.kernel_svm import KernelSvm
from riskprep.learners.linear import LinearSvm, LogisticRegression
from riskprep.learners.model import RiskModel
from riskprep.learners.trees import Forest
from riskprep.operators.compact import CompactPreparation
from riskprep.operators.neighbors import find_nearest_neighbors
from riskprep.plans.trial import Trial
from riskprep.schema import CATEGORICAL_COLUMNS, HAS_BINARY_LABEL, NUMERIC_COLUMNS
from riskprep.sources.tables import Tables
from tests.support import auc, settings


def table(spark, features: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(labels)), map(int, labels), features.tolist(), strict=True)
    return create_small_dataframe(
        spark, rows, "id int, heart_flag int, x array<double>"
    )


def examples(spark, features: np.ndarray, labels: np.ndarray) -> TrainingSet:
    return TrainingSet.of(table(spark, features, labels), "id", "x")


def score_after_reload(spark, classifier, features: np.ndarray) -> np.ndarray:
    model = RiskModel.from_dict(
        json.loads(
            json.dumps(RiskModel({}, "x", classifier).to_dict(), allow_nan=False)
        )
    )
    scored = sorted(
        model.score(table(spark, features, np.zeros(len(features))), "id").collect()
    )
    assert all(row.prediction == (row.risk_score > classifier.cutoff) for row in scored)
    return np.array([row.risk_score for row in scored])


def make_noisy_linear_data(
    seed: int, size: int = 1200
) -> tuple[np.ndarray, np.ndarray]:
    """Generate continuous, discrete, rare binary and constant features, with labels from a noisy linear model."""
    rng = np.random.default_rng(seed)
    columns = [
        rng.normal(size=size),
        rng.integers(0, 4, size),
        rng.random(size) < 0.01,
        np.ones(size),
    ]
    features = np.column_stack(columns)
    return features, (
        2 * features[:, 0] - features[:, 1] + 1.5 + rng.logistic(size=size) > 0
    ).astype(int)


def make_ring_data(seed: int) -> tuple[np.ndarray, np.ndarray]:
    features = np.random.default_rng(seed).normal(size=(1200, 2))
    return features, ((features**2).sum(axis=1) > 1.4).astype(int)


@pytest.mark.parametrize(
    "learner", [LogisticRegression(), LinearSvm(), NaiveBayes(), AdaBoost(10)], ids=repr
)
def test_learns_linear_decision_boundary(spark, learner):
    features, labels = make_noisy_linear_data(1)
    assert (
        auc(
            labels,
            score_after_reload(
                spark,
                learner.fit(examples(spark, *make_noisy_linear_data(0))),
                features,
            ),
        )
        > 0.85
    )


@pytest.mark.parametrize("learner", [KernelSvm(), ExtraTrees(20, 6)], ids=repr)
def test_learns_nonlinear_decision_boundary(spark, learner):
    features, labels = make_ring_data(1)
    assert (
        auc(
            labels,
            score_after_reload(
                spark, learner.fit(examples(spark, *make_ring_data(0))), features
            ),
        )
        > 0.97
    )


@pytest.mark.parametrize("n_dummies", [0, 600])
def test_logistic_regression_reaches_regularized_optimum_with_few_or_many_features(
    spark, n_dummies
):
    features, labels = make_noisy_linear_data(0)
    levels = np.random.default_rng(0).integers(0, 602, len(labels))
    features = np.column_stack([levels[:, None] == np.arange(n_dummies), features])
    model = LogisticRegression().fit(examples(spark, features, labels))
    probabilities = score_after_reload(spark, model, features)
    assert features.T @ (probabilities - labels) + model.weights == pytest.approx(
        0, abs=1e-3
    )
    assert (probabilities - labels).sum() == pytest.approx(0, abs=1e-3)


def test_linear_svm_rejects_unconverged_fit(spark):
    with pytest.raises(ModelRejected, match="did not converge"):
        LinearSvm(max_iterations=2).fit(examples(spark, *make_noisy_linear_data(0)))


def test_random_forest_is_deterministic_across_cluster_sizes(spark):
    forests = []
    for cores in (2, 13):
        conf = {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, conf), patch.object(
            SparkContext, "defaultParallelism", cores
        ):
            df = table(spark, *make_noisy_linear_data(0, size=2000)).repartition(cores)
            forests.append(RandomForest(5, 4).fit(TrainingSet.of(df, "id", "x")))
    assert forests[0] == forests[1]


@pytest.mark.parametrize(
    "learner", [LogisticRegression(), LinearSvm(), NaiveBayes()], ids=repr
)
def test_rejects_single_class_training_set(spark, learner):
    with pytest.raises(ValidationError, match="lacks one of the two classes"):
        learner.fit(examples(spark, np.eye(3), np.ones(3)))


@pytest.mark.parametrize(
    ("learner", "estimator", "settings"),
    [
        (
            RandomForest(5, 4, 1),
            RandomForestClassifier,
            {"numTrees": 5, "impurity": "entropy"},
        ),
        (
            GradientBoosting(3, 4, 0.5, 1),
            GBTClassifier,
            {"maxIter": 3, "stepSize": 0.5},
        ),
    ],
)
def test_flattened_tree_scores_match_spark_ml(spark, learner, estimator, settings):
    train = examples(spark, *make_noisy_linear_data(0, size=400))
    vectors_df = train.as_vectors()
    reference_rows = (
        estimator(maxDepth=4, seed=SEED, **settings)
        .fit(vectors_df)
        .transform(vectors_df)
        .collect()
    )
    flattened_model = learner.fit(train)
    actual = score_after_reload(
        spark,
        flattened_model,
        np.array([row.features.toArray() for row in reference_rows]),
    )
    assert actual == pytest.approx([row.probability[1] for row in reference_rows])


def test_truncated_boosted_model_matches_fit_with_fewer_iterations(spark):
    features, labels = make_noisy_linear_data(0, size=400)
    train = examples(spark, features, labels)
    truncated = GradientBoosting(4, 2).fit(train).first(2)
    refit = GradientBoosting(2, 2).fit(train)
    assert score_after_reload(spark, truncated, features) == pytest.approx(
        score_after_reload(spark, refit, features)
    )


def test_extra_tree_leaf_scores_equal_positive_rate_of_training_rows(spark):
    features, labels = make_noisy_linear_data(0)
    scores = score_after_reload(
        spark, ExtraTrees(1, 5).fit(examples(spark, features, labels)), features
    )
    assert len(set(scores)) > 4
    for score in set(scores):
        assert labels[scores == score].mean() == pytest.approx(score)


def test_forest_rejects_cyclic_nodes():
    with pytest.raises(ValueError, match="cycle"):
        Forest([0], [0, 0], [0.0, 0.0], [1, 0], [1, 0], [0.0, 0.0]).leaf_sum()


@pytest.mark.parametrize("n_bins", [128, 1])
def test_adaboost_rule_errors_match_reference_and_are_near_optimal(spark, n_bins):
    features, labels = make_noisy_linear_data(0, size=500)
    rules = (
        AdaBoost(n_rules=25, n_bins=n_bins)
        .fit(examples(spark, features, labels))
        .as_rules()
    )
    misclassified_by_split = np.vstack(
        [(column > column[:, None]) != labels for column in features.T]
    )

    assert len(rules) == 25
    weights = np.full(len(labels), 1 / len(labels))
    for rule in rules:
        is_misclassified = (features[:, rule.input_no] > rule.threshold) != (
            labels == rule.class_above
        )
        error = weights[is_misclassified].sum()
        split_errors = misclassified_by_split @ weights
        assert rule.weighted_error == pytest.approx(error, abs=1e-9)
        assert error <= min(split_errors.min(), 1 - split_errors.max()) + 0.01
        weights[is_misclassified] *= (1 - error) / error
        weights /= weights.sum()


@pytest.mark.parametrize("labels", [[0, 0, 1, 1], [0, 1, 0, 1], [1, 1, 1, 1]])
def test_adaboost_stops_early_on_perfect_or_chance_level_rule(spark, labels):
    assert (
        not AdaBoost()
        .fit(examples(spark, np.array([[1.0], [1.0], [2.0], [2.0]]), np.array(labels)))
        .rules
    )


@pytest.mark.usefixtures("both_plans")
def test_reloaded_model_preserves_target_encoding_of_rare_categories(spark, workspace):
    exprs = {
        **dict.fromkeys(NUMERIC_COLUMNS, "1D"),
        **dict.fromkeys(CATEGORICAL_COLUMNS, "'usual'"),
        "data_split": "'train'",
    }
    exprs["race"] = "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'rare' ELSE 'usual' END"
    train_df = project(
        spark.range(10_000), record_id="id", heart_flag="int(id % 2)", **exprs
    )
    workspace.write_json(
        "model", Trial.compact(train_df, workspace).fit(NaiveBayes()).to_dict()
    )

    prepared_df = RiskModel.from_dict(workspace.read_json("model")).prepare(
        train_df.filter("record_id < 3")
    )
    assert dict(prepared_df.select("record_id", "race").collect()) == pytest.approx(
        {0: -0.5 / 21, 1: 0.5 / 21, 2: 0}
    )


@pytest.mark.usefixtures("both_plans")
def test_ordered_target_encoding_uses_only_preceding_rows(spark, awkward_data):
    train_df = Tables(spark, awkward_data)["curated_records"].filter(HAS_BINARY_LABEL)
    preprocessor = CompactPreparation.fit(train_df)
    actual = dict(
        preprocessor.ordered_rows(train_df, "record_id", seed=5)
        .select("record_id", "race")
        .collect()
    )

    labels_by_category: dict[str, list[int]] = {}
    for row in sorted(
        train_df.selectExpr(
            "xxhash64(5, record_id)", "record_id", "race", "heart_flag"
        ).collect()
    ):
        preceding_labels = labels_by_category.setdefault(row.race, [])
        smoothed_mean = (sum(preceding_labels) + 20 * preprocessor.prior) / (
            len(preceding_labels) + 20
        )
        assert actual.pop(row.record_id) == pytest.approx(
            smoothed_mean - preprocessor.prior
        )
        preceding_labels.append(row.heart_flag)
    assert not actual


@pytest.mark.usefixtures("both_plans")
@pytest.mark.parametrize("n_points", [3, 2000])
def test_nearest_neighbors_are_exact_with_duplicates_ties_and_outliers(spark, n_points):
    rng = np.random.default_rng(0)
    points = rng.random((n_points, 4))
    queries = rng.random((600, 4))
    points[:, 0], queries[:40] = points[:, 0].round(), 30 * queries[:40] - 10
    points[::3] = queries[::3] = 0.5

    actual = find_nearest_neighbors(
        create_small_dataframe(
            spark, enumerate(queries.tolist()), "query_id int, position array<double>"
        ),
        create_small_dataframe(
            spark, enumerate(points.tolist()), "payload int, position array<double>"
        ),
        k=5,
    ).collect()

    assert sorted(row.query_id for row in actual) == list(range(len(queries)))
    for query_id, neighbors in actual:
        distances = np.linalg.norm(points - queries[query_id], axis=1)
        assert len(set(neighbors)) == min(5, n_points)
        assert distances[neighbors] == pytest.approx(np.sort(distances)[:5], abs=1e-10)


def test_nearest_neighbors_are_returned_when_distance_overflows(spark):
    queries_df = create_small_dataframe(
        spark, [(0, [1e300])], "query_id int, position array<double>"
    )
    points_df = spark.range(9).selectExpr(
        "id AS payload", "array(double(id)) AS position"
    )
    assert (
        len(find_nearest_neighbors(queries_df, points_df, k=5).first().neighbors) == 5
    )
