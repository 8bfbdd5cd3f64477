"""Jobs that evaluate logged experiments and saved models, and decide which model to promote.

When given a ``registry_dir``, a job evaluates that registry's live model instead of the latest saved model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import with_columns, melt, project, create_small_dataframe
from riskprep.functions.literals import string_array
from riskprep.functions.numbers import is_finite
from riskprep.operators.metrics import (
    compute_calibration_bins,
    compute_confusion_metrics,
    compute_ranking_metrics,
    estimate_auc,
    sweep_thresholds,
)
from riskprep.plans.preparation import split_records
from riskprep.runtime import run_concurrently, ensure_parallelism
from riskprep.schema import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    HAS_BINARY_LABEL,
    IS_TEST,
    LABEL,
)
from riskprep.sources.registry import (
    Registry,
    load_live_model,
    load_model,
    list_model_ids,
)
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace

# A challenger must beat the champion's F1 by more than this margin, so that noise does not trigger a promotion.
MIN_F1_GAIN = 0.02

_MODELS_PER_PASS = 8


class PromotionDecision(NamedTuple):
    """The champion a model was compared against, if any, and whether the model was promoted."""

    champion_id: int | None
    champion_f1: float | None
    accepted: bool


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 of every logged experiment."""
    return compute_confusion_metrics(
        _load_logged_predictions(spark, data_dir), ["run_name"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every logged experiment, and rank the experiments by it."""
    return project(
        compute_ranking_metrics(
            _load_logged_predictions(spark, data_dir), ["run_name"]
        ),
        "run_name",
        "n_positive",
        "n_negative",
        "auc",
        auc_rank="row_number() OVER (ORDER BY round(auc, 12) DESC NULLS LAST, run_name)",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every logged experiment's AUC to within 0.002, without ranking its scores."""
    return estimate_auc(
        _load_logged_predictions(spark, data_dir), ["run_name"]
    ).withColumnRenamed("auc", "approx_auc")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every experiment's precision, recall and false alarm rate at each alert threshold."""
    return sweep_thresholds(_load_logged_predictions(spark, data_dir), ["run_name"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration bins per experiment to check whether clinicians can treat its scores as probabilities.

    In a well-calibrated experiment, each bin's positive rate is close to its mean score.
    """
    return compute_calibration_bins(
        _load_logged_predictions(spark, data_dir), ["run_name"]
    )


def missing_feature_impact(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest saved model with each feature in turn set to null and imputed.

    This ablation shows which results are worth waiting for before a patient is scored. A single scan scores
    every labelled record once unchanged, for the baseline row 'none', and once with each feature masked.
    """
    tables = Tables(spark, data_dir)
    labelled = ensure_parallelism(tables["curated_records"].filter(HAS_BINARY_LABEL))
    exploded = project(
        labelled, "*", missing_feature=f"explode({string_array(['none', *FEATURES])})"
    )
    masked = with_columns(
        exploded,
        **{name: f"IF(missing_feature = '{name}', NULL, {name})" for name in FEATURES},
    )
    _, model = load_live_model(tables, registry_dir)
    scored = model.score(masked, "missing_feature", LABEL)
    return compute_confusion_metrics(scored, ["missing_feature"])


def subgroup_metrics(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest saved model on each demographic and admission subgroup."""
    tables = Tables(spark, data_dir)
    labelled = tables["curated_records"].filter(HAS_BINARY_LABEL)
    _, model = load_live_model(tables, registry_dir)
    scored = model.score(labelled, LABEL, *CATEGORICAL_COLUMNS)
    subgroups = melt(
        scored, CATEGORICAL_COLUMNS, [LABEL, "prediction"]
    ).withColumnRenamed("value", "category")
    return compute_confusion_metrics(
        subgroups.filter("category IS NOT NULL"), ["column_name", "category"]
    )


def evaluate_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_f1_gain: float = MIN_F1_GAIN,
) -> DataFrame:
    """Compare each saved model with the preceding champion, and publish only clear improvements.

    All models are scored on the same test set. The oldest is the initial champion, and a challenger is promoted
    if it improves F1 by more than ``min_f1_gain``. Writes ``evaluation``, and adds the accepted models to
    ``registry`` unless they are already registered.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    return run_promotion(
        workspace,
        tables["saved_models"],
        split_records(tables).filter(IS_TEST),
        min_f1_gain,
    )


def run_promotion(
    workspace: Workspace,
    models: DataFrame,
    test: DataFrame,
    min_f1_gain: float = MIN_F1_GAIN,
) -> DataFrame:
    """Run the champion/challenger workflow of :func:`evaluate_and_promote` on the given models and raw records."""
    ids = list_model_ids(models)
    test = test.filter(HAS_BINARY_LABEL)
    results: dict[int, tuple[int, float]] = {}
    for start in range(0, len(ids), _MODELS_PER_PASS):
        results |= _evaluate_models(models, ids[start : start + _MODELS_PER_PASS], test)

    decisions = evaluate_challengers(
        {model_id: f1_score for model_id, (_, f1_score) in results.items()}, min_f1_gain
    )
    accepted_ids = [model_id for model_id in ids if decisions[model_id].accepted]
    report = create_small_dataframe(
        workspace.spark,
        (
            (
                model_id,
                *results[model_id],
                *decisions[model_id],
                model_id == accepted_ids[-1],
            )
            for model_id in ids
        ),
        """model_id bigint, n_test bigint, f1_score double, champion_id bigint, champion_f1 double,
        accepted boolean, is_live boolean""",
    )
    report = workspace.write("evaluation", report)
    Registry(workspace).publish(models, accepted_ids)
    return report


def evaluate_challengers(
    f1_scores: Mapping[int, float], min_f1_gain: float = MIN_F1_GAIN
) -> dict[int, PromotionDecision]:
    """Compare each model with the current champion, in id order, and return the promotion decisions."""
    decisions, champion_id = {}, None
    for model_id, f1_score in sorted(f1_scores.items()):
        is_accepted = (
            champion_id is None
            or round(f1_score - f1_scores[champion_id], 9) > min_f1_gain
        )
        decisions[model_id] = PromotionDecision(
            champion_id, f1_scores.get(champion_id), is_accepted
        )
        champion_id = model_id if is_accepted else champion_id
    return decisions


def _evaluate_models(
    models: DataFrame, ids: Sequence[int], test: DataFrame
) -> dict[int, tuple[int, float]]:
    """Return the scored row count and F1 of each model in a batch, using a single pass over the test set."""
    loaded_models = run_concurrently(
        test.sparkSession, *(partial(load_model, models, model_id) for model_id in ids)
    )
    prediction_columns = [f"prediction_{i}" for i in range(len(ids))]
    scored = project(test, LABEL, *FEATURES)
    for column, model in zip(prediction_columns, loaded_models, strict=True):
        scored = project(
            model.score(scored, *scored.columns),
            *scored.columns,
            **{column: "prediction"},
        )
    predictions = melt(scored, prediction_columns, [LABEL]).withColumnRenamed(
        "value", "prediction"
    )
    metrics = compute_confusion_metrics(predictions, ["column_name"])
    results = {
        row.column_name: (row.tp + row.fp + row.fn + row.tn, row.f1_score)
        for row in metrics.collect()
    }
    return {
        model_id: results.get(column, (0, 0.0))
        for model_id, column in zip(ids, prediction_columns, strict=True)
    }


def _load_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the logged predictions that have a binary label and a finite score."""
    valid_predictions = Tables(spark, data_dir)["run_predictions"].filter(
        f"{HAS_BINARY_LABEL} AND {is_finite('logged_score')}"
    )
    return project(
        valid_predictions.distinct(),
        "run_name",
        LABEL,
        score="logged_score",
        prediction="int(logged_score > 0.5D)",
    )
