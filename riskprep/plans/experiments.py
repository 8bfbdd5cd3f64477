"""Jobs that evaluate alternative models, using the curated records unless stated otherwise.

All jobs use the standard train/test split and records labelled 0 or 1, and fit on training rows only. Single-learner
jobs write ``sets``, ``test_scores``, ``metrics`` and ``model``, which includes its preprocessing steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import project, create_small_dataframe, union_all
from riskprep.learners.adaboost import AdaBoost
from riskprep.learners.base import TrainingSet, Learner
from riskprep.learners.bayes import NaiveBayes
from riskprep.learners.ensembles import GradientBoosting, RandomForest
from riskprep.learners.extra_trees import ExtraTrees
from riskprep.learners.kernel_svm import KernelSvm
from riskprep.learners.linear import LinearSvm, LogisticRegression
from riskprep.operators.joins import lookup_join
from riskprep.operators.metrics import (
    CONFUSION_AGGREGATES,
    RATE_METRICS,
    compute_ranking_metrics,
)
from riskprep.operators.neighbors import find_nearest_neighbors
from riskprep.operators.preprocessing import NUMERICS_ONLY_CONFIG, Preprocessor
from riskprep.operators.sampling import with_split
from riskprep.plans.cohort import balanced_cohort, first_day_features, split_cohort
from riskprep.plans.preparation import materialize_splits
from riskprep.plans.trial import Trial, prepare_labelled_features
from riskprep.runtime import run_concurrently, materialize
from riskprep.schema import (
    ADMISSION_CATEGORIES,
    DEMOGRAPHICS,
    EXTRA_MEASURES,
    HAS_BINARY_LABEL,
    IS_TEST,
    IS_TRAIN,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    SPLIT,
    max_column,
)
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace

COMPARED_LEARNERS: Mapping[str, Learner] = {
    "logistic": LogisticRegression(),
    "forest": RandomForest(n_trees=50, max_depth=8),
    "boosted": GradientBoosting(),
    "bayes": NaiveBayes(),
    "svm": LinearSvm(),
}


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression as the linear baseline and return a risk score for each test row."""
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.standard(splits, workspace, with_categories=True)
    return trial.publish(trial.fit(LogisticRegression()), workspace)


def train_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear support vector classifier and return the margin for each test row."""
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.standard(splits, workspace, with_categories=True)
    return trial.publish(trial.fit(LinearSvm()), workspace, "margin")


def train_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Gaussian naive Bayes on the numeric features and return the log odds for each test row."""
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.standard(splits, workspace, with_categories=False)
    return trial.publish(trial.fit(NaiveBayes()), workspace, "log_odds")


def train_kernel_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a support vector classifier with a Gaussian (RBF) kernel and return the margin for each test row."""
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.compact(splits, workspace)
    return trial.publish(trial.fit(KernelSvm()), workspace, "margin")


def train_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees and return a risk score for each test row."""
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.compact(splits, workspace)
    return trial.publish(trial.fit(GradientBoosting()), workspace)


def train_categorical_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees with ordered target encoding of the raw categories and score the test rows.

    Each training row is encoded using only the labels of rows that precede it in the sampled order.
    Test rows and later inference requests are encoded using the full training set.
    """
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.compact(splits, workspace, ordered=True)
    return trial.publish(trial.fit(GradientBoosting()), workspace)


def train_extra_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train extremely randomised trees and return a risk score for each test row."""
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.compact(splits, workspace)
    return trial.publish(trial.fit(ExtraTrees()), workspace)


def train_adaboost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train AdaBoost on the numeric features and return its decision stumps in boosting order.

    Uses the training rows of ``transform_features``, imputed but unscaled, so that thresholds stay
    in each feature's original unit and clinicians can interpret the ensemble.
    """
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    preprocessor = Preprocessor.fit(splits.filter(IS_TRAIN), NUMERICS_ONLY_CONFIG)
    labelled = splits.filter(HAS_BINARY_LABEL)
    imputer = preprocessor.fills
    columns = preprocessor.usable_numerics()
    features_expr = f"array({', '.join(columns)})"
    training_set = TrainingSet.of(
        imputer.apply(preprocessor.training_rows(labelled.filter(IS_TRAIN))),
        KEY,
        features_expr,
    )
    trial = Trial(
        imputer.expressions(),
        features_expr,
        training_set,
        imputer.apply(labelled.filter(IS_TEST)),
    )
    model = trial.fit(AdaBoost())
    trial.publish(model, workspace, "vote_margin")
    return create_small_dataframe(
        spark,
        (
            (
                round_no,
                columns[rule.input_no],
                rule.threshold,
                rule.class_above,
                rule.weighted_error,
                rule.vote_weight,
            )
            for round_no, rule in enumerate(model.classifier.as_rules(), 1)
        ),
        """round_no int, column_name string, threshold double, class_above int,
        weighted_error double, vote_weight double""",
    )


def train_first_day_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression that identifies heart attack stays from their first 24 hours.

    Maxima over a patient's full history leak post-event values and overstate early-warning performance,
    so this model uses only data available at prediction time. The split is by patient rather than by stay,
    so no patient is in both sets; stays with no matching patient are used for training, without demographics.
    Heart attacks are rare, so the decision threshold is the positive rate of the training set.
    Returns a risk score for each test stay.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    patients = split_cohort(project(tables["patients"], "subject_id", *DEMOGRAPHICS))
    categories = project(tables["admissions"], "hadm_id", *ADMISSION_CATEGORIES)
    stays = lookup_join(
        first_day_features(spark, data_dir).join(categories, "hadm_id"),
        patients,
        ["subject_id"],
        "left",
    )
    trial = Trial.compact(
        materialize(stays.fillna({SPLIT: "train"})), workspace, "hadm_id"
    )
    model = replace(
        trial.fit(LogisticRegression()),
        cutoff=trial.examples.n_positive / trial.examples.n_rows,
    )
    return trial.publish(model, workspace)


def classify_nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Classify each test patient by majority vote of the ``k`` nearest neighbors in the training set.

    Uses an exact search by Euclidean distance over the scaled numeric features of ``transform_features``.
    """
    splits, workspace = _load_splits_and_workspace(spark, data_dir, None)
    preprocessor, features = prepare_labelled_features(
        splits, NUMERICS_ONLY_CONFIG, workspace
    )
    patient_expr = f"struct({KEY}, {LABEL})"
    features_expr = f"array({', '.join(preprocessor.usable_numerics())})"
    neighbors = find_nearest_neighbors(
        project(
            features.filter(IS_TEST), query_id=patient_expr, position=features_expr
        ),
        project(
            features.filter(IS_TRAIN), payload=patient_expr, position=features_expr
        ),
        k,
    )
    scores = project(
        neighbors,
        "query_id.*",
        neighbor_ids=f"neighbors.{KEY}",
        risk_score=f"array_size(array_remove(neighbors.{LABEL}, 0)) / array_size(neighbors)",
    )
    return project(scores, "*", prediction="int(risk_score > 0.5D)")


def compare_learners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Mapping[str, Learner] = COMPARED_LEARNERS,
) -> DataFrame:
    """Train several learners concurrently on the same split and select the model with the highest test F1.

    Writes all ``test_scores``, each learner's metrics and hyperparameters to ``comparison``, and the best ``model``.
    """
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    trial = Trial.compact(splits, workspace)
    fitted = run_concurrently(
        spark, *(partial(trial.fit, learner) for learner in learners.values())
    )
    models = dict(zip(learners, fitted, strict=True))
    scores = workspace.write("test_scores", trial.score_each(models, "learner"))
    comparison = project(
        compute_ranking_metrics(scores, ["learner"]),
        "learner",
        "n_positive + n_negative AS n_test",
        "n_positive",
        *CONFUSION_AGGREGATES,
        *RATE_METRICS,
        "auc",
        is_best="row_number() OVER (ORDER BY f1_score DESC, learner) = 1",
    )
    hyperparameters = {name: vars(learner) for name, learner in learners.items()}
    comparison = workspace.write(
        "comparison", comparison, notes={"settings": hyperparameters}
    )
    if best := comparison.filter("is_best").first():
        workspace.write_json("model", models[best.learner].to_dict())
    return comparison


def compare_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the effect of adding the nine extra measures, such as troponin, to the model's core eight.

    Trains the same boosted trees on the balanced hospital cohort with and without them. Writes
    ``test_scores`` for both models and returns test metrics for the 'core' and 'extended' feature sets.
    """
    workspace = Workspace.open(spark, output_dir)
    splits = split_cohort(
        materialize(balanced_cohort(Tables(spark, data_dir), EXTRA_MEASURES))
    )
    feature_sets = {
        "core": NUMERIC_COLUMNS,
        "extended": (*NUMERIC_COLUMNS, *map(max_column, EXTRA_MEASURES)),
    }

    def fit_and_score(name: str) -> DataFrame:
        trial = Trial.compact(splits, workspace, "subject_id", feature_sets[name])
        return trial.score_each({name: trial.fit(GradientBoosting())}, "feature_set")

    scores = union_all(
        run_concurrently(
            spark, *(partial(fit_and_score, name) for name in feature_sets)
        )
    )
    return compute_ranking_metrics(
        workspace.write("test_scores", scores), ["feature_set"]
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (2, 4, 6),
    sizes: Sequence[int] = (10, 20),
) -> DataFrame:
    """Grid search tree depth and count on a validation set, then refit the best model and test it once.

    A quarter of the training set is held out for validation. Each depth is fitted once, since a smaller ensemble
    is a prefix of a larger one. Writes ``candidates`` and the standard outputs for the refitted model.
    """
    splits, workspace = _load_splits_and_workspace(spark, data_dir, output_dir)
    train = splits.filter(f"{IS_TRAIN} AND {HAS_BINARY_LABEL}").drop(SPLIT)
    search_trial, final_trial = run_concurrently(
        spark,
        lambda: Trial.compact(with_split(train, KEY, salt="validation:"), workspace),
        lambda: Trial.compact(splits, workspace),
    )
    aucs = _compute_validation_aucs(search_trial, depths, sizes)
    best_depth, best_size = best_params = min(
        aucs, key=lambda params: (-(aucs[params] or 0), params)
    )

    final_trial.publish(
        final_trial.fit(GradientBoosting(n_trees=best_size, max_depth=best_depth)),
        workspace,
    )
    test_metrics = workspace.read_json("metrics")["test"]
    n_test = test_metrics.get("n_positive", 0) + test_metrics.get("n_negative", 0)
    results = [
        (
            *params,
            auc,
            params == best_params,
            n_test,
            test_metrics.get("auc") if params == best_params else None,
        )
        for params, auc in aucs.items()
    ]
    schema = "max_depth int, n_trees int, validation_auc double, is_best boolean, n_test bigint, test_auc double"
    return workspace.write("candidates", create_small_dataframe(spark, results, schema))


def _load_splits_and_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Workspace]:
    workspace = Workspace.open(spark, output_dir)
    return materialize_splits(Tables(spark, data_dir), workspace), workspace


def _compute_validation_aucs(
    trial: Trial, depths: Sequence[int], sizes: Sequence[int]
) -> dict[tuple[int, int], float | None]:
    learners = (
        GradientBoosting(n_trees=max(sizes), max_depth=depth) for depth in depths
    )
    full_models = run_concurrently(
        trial.held_out.sparkSession,
        *(partial(trial.fit, learner) for learner in learners),
    )
    models = {
        f"{depth}/{size}": replace(model, classifier=model.classifier.first(size))
        for depth, model in zip(depths, full_models, strict=True)
        for size in sizes
    }
    aucs = dict(
        compute_ranking_metrics(trial.score_each(models, "setting"), ["setting"])
        .select("setting", "auc")
        .collect()
    )
    return {
        (depth, size): aucs.get(f"{depth}/{size}") for depth in depths for size in sizes
    }
