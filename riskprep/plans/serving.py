"""Champion/challenger jobs that promote a newly trained model only if it clearly outperforms the live model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import project, union_all
from riskprep.learners.ensembles import GradientBoosting, RandomForest
from riskprep.learners.model import RiskModel
from riskprep.plans.cohort import build_all_patient_features
from riskprep.plans.evaluation import MIN_F1_GAIN, run_promotion
from riskprep.plans.preparation import materialize_splits
from riskprep.plans.training import PRODUCTION_FOREST, train_forest
from riskprep.plans.trial import Trial
from riskprep.schema import FEATURES, HAS_BINARY_LABEL, IS_TEST, KEY, LABEL
from riskprep.sources.registry import (
    Registry,
    load_live_model,
    build_model_row,
    get_latest_model_id,
)
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    forest: RandomForest = PRODUCTION_FOREST,
    min_f1_gain: float = MIN_F1_GAIN,
) -> DataFrame:
    """Train a new random forest on the curated records, and evaluate it for promotion against the live model.

    Returns the ``evaluate_and_promote`` report for the champion and the challenger; see :func:`challenge_live_model`.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    run_workspace = workspace.for_run(run_id)
    train_forest(spark, data_dir, run_workspace.root, forest)
    return challenge_live_model(
        workspace, run_workspace, tables["saved_models"], min_f1_gain
    )


def serve_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    min_f1_gain: float = MIN_F1_GAIN,
) -> DataFrame:
    """Evaluate a gradient boosting challenger, then score test records, requests and patients with the selected model.

    The model is selected by :func:`challenge_live_model` and reloaded from the registry. Any scoring job can load it
    by using the output directory as its ``registry_dir``. Writes and returns ``served_scores``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    run_workspace = workspace.for_run(run_id)
    sets = materialize_splits(tables, run_workspace)
    trial = Trial.compact(sets, run_workspace)
    trial.publish(trial.fit(GradientBoosting()), run_workspace)
    challenge_live_model(workspace, run_workspace, tables["saved_models"], min_f1_gain)

    model_id, model = load_live_model(tables, workspace.root)
    sources = {
        "test": (sets.filter(f"{IS_TEST} AND {HAS_BINARY_LABEL}"), KEY, LABEL),
        "request": (
            project(tables["score_requests"], "request_id", *FEATURES).distinct(),
            "request_id",
            "int(NULL)",
        ),
        "patient": (
            build_all_patient_features(tables, extra_measures=()),
            "subject_id",
            LABEL,
        ),
    }
    scoring_inputs = union_all(
        project(
            source,
            *FEATURES,
            row_kind=f"'{kind}'",
            row_id=f"string({key})",
            **{LABEL: label},
        )
        for kind, (source, key, label) in sources.items()
    )
    scores = model.score(
        project(scoring_inputs, "*", model_id=f"{model_id}L"),
        "row_kind",
        "row_id",
        LABEL,
        "model_id",
    )
    return workspace.write("served_scores", scores)


def challenge_live_model(
    workspace: Workspace,
    run_workspace: Workspace,
    saved_models: DataFrame,
    min_f1_gain: float,
) -> DataFrame:
    """Evaluate a run's ``model`` for promotion against the live model in ``registry``, on the run's test records.

    An empty registry is first initialized from the saved models using the ``evaluate_and_promote`` rule. The challenger
    gets an ID above all saved IDs and all IDs previously evaluated in the workspace, so IDs are never reused. A challenger
    that only ties the live model, such as after a rerun, is rejected and nothing is published.
    """
    registry = Registry(workspace)
    test = run_workspace.read("sets").filter(IS_TEST)
    if not registry.exists():
        run_promotion(workspace, saved_models, test)
    existing_ids = union_all(
        project(df, "model_id")
        for df in (saved_models, workspace.read_appended("evaluation"))
    )
    challenger = build_model_row(
        workspace.spark,
        get_latest_model_id(existing_ids) + 1,
        RiskModel.from_dict(run_workspace.read_json("model")),
    )
    champion = registry.models().filter(
        f"model_id = {get_latest_model_id(registry.models())}L"
    )
    return run_promotion(
        workspace,
        run_workspace.write("contestants", champion.union(challenger)),
        test,
        min_f1_gain,
    )
