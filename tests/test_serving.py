"""Tests for model promotion, scoring from the registry and score explanations."""

from math import comb

import numpy as np
import pytest

from riskprep.frames import with_columns, project
from riskprep.learners.ensembles import RandomForest
from riskprep.learners.model import RiskModel
from riskprep.plans import evaluation_sql, scoring, serving
from riskprep.schema import FEATURES
from riskprep.sources.registry import Registry, load_model
from riskprep.sources.tables import SCHEMAS, Tables
from riskprep.sources.workspace import Workspace
from riskprep.streaming import bedside, intake
from tests.support import add_rows, assert_same_rows, auc, run_sql, read_table_rows

SMALL_FOREST = RandomForest(n_trees=10, max_depth=4)


@pytest.fixture(scope="module")
def weak_models(small_data, awkward_data, tmp_path_factory) -> str:
    """Create standard tables with chance-level saved models. The latest, model 50, is a duplicate and so not the champion."""
    data_dir = tmp_path_factory.mktemp("weak")
    for table in SCHEMAS:
        add_rows(
            data_dir,
            table,
            read_table_rows(
                awkward_data if table == "saved_models" else small_data, table
            ),
        )
    add_rows(
        data_dir,
        "saved_models",
        [{**read_table_rows(awkward_data, "saved_models")[0], "model_id": 50}],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def served(spark, weak_models, tmp_path_factory) -> Workspace:
    """Create a workspace in which a boosted-tree model has been promoted to live."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("served")))
    serving.serve_best_model(spark, weak_models, workspace.root, "first")
    return workspace


def score_requests_directly(run_workspace: Workspace, data_dir: str):
    model = RiskModel.from_dict(run_workspace.read_json("model"))
    return (
        model.score(
            Tables(run_workspace.spark, data_dir)["score_requests"], "request_id"
        )
        .distinct()
        .toArrow()
    )


def test_forest_is_evaluated_against_champion_and_scores_match_after_promotion(
    spark, weak_models, awkward_data, workspace
):
    champion_id = run_sql(
        f"SELECT model_id FROM ({evaluation_sql.PROMOTIONS}) WHERE is_live", weak_models
    )[0][0].as_py()

    def contest(run_id: str, **options: float) -> dict[int, bool]:
        report = serving.retrain_and_promote(
            spark, weak_models, workspace.root, run_id, SMALL_FOREST, **options
        )
        return dict(report.select("model_id", "is_live").collect())

    assert champion_id != 50
    assert contest("first", min_f1_gain=1.0) == {champion_id: True, 51: False}
    assert contest("first") == {champion_id: False, 52: True}
    assert contest("first") == {52: True, 53: False}
    for data_dir in (weak_models, awkward_data):
        registry_scores = scoring.predict_batch(
            spark, data_dir, registry_dir=workspace.root
        ).drop("model_id")
        assert_same_rows(
            registry_scores.toArrow(),
            score_requests_directly(workspace.for_run("first"), data_dir),
        )


def test_boosted_trees_are_promoted_and_meet_min_auc_on_records_and_patients(
    spark, large_data
):
    scores = serving.serve_best_model(spark, large_data).toPandas()
    scores_by_kind = dict(iter(scores.groupby("row_kind")))
    assert set(scores["model_id"]) == {
        1 + max(row["model_id"] for row in read_table_rows(large_data, "saved_models"))
    }
    assert (
        scores_by_kind["request"]["heart_flag"].isna().all()
        and not scores.duplicated(["row_kind", "row_id"]).any()
    )
    for kind, min_auc in {"test": 0.9, "patient": 0.85}.items():
        assert (
            auc(scores_by_kind[kind]["heart_flag"], scores_by_kind[kind]["risk_score"])
            >= min_auc
        )


def test_serving_is_idempotent(spark, weak_models, served):
    published_ids = Registry(served).published_ids()
    initial_scores = served.read("served_scores").toArrow()
    assert_same_rows(
        serving.serve_best_model(spark, weak_models, served.root).toArrow(),
        initial_scores,
    )
    assert Registry(served).published_ids() == published_ids and published_ids[-1] == 51


@pytest.mark.parametrize("job", [scoring.predict_batch, intake.stream_score_requests])
def test_request_scores_from_registry_match_trained_model(
    spark, weak_models, served, job
):
    predictions = job(spark, weak_models, registry_dir=served.root).select(
        "request_id", "risk_score", "prediction"
    )
    assert_same_rows(
        predictions.toArrow(),
        score_requests_directly(served.for_run("first"), weak_models),
    )


def test_patient_scoring_uses_registry_model(spark, weak_models, served):
    patient_scores = dict(
        served.read("served_scores")
        .where("row_kind = 'patient'")
        .select("row_id", "risk_score")
        .collect()
    )
    top_patients, daily_scores, warnings = (
        job(spark, weak_models, registry_dir=served.root).collect()
        for job in (
            scoring.top_risk_patients,
            scoring.daily_patient_risk,
            bedside.stream_early_warning,
        )
    )
    assert top_patients and all(
        row.risk_score == patient_scores[str(row.subject_id)] for row in top_patients
    )
    assert any(
        row.risk_score == patient_scores[str(row.subject_id)] for row in daily_scores
    )
    assert {row.risk_score for row in warnings} & {
        row.risk_score for row in daily_scores
    }


def test_contributions_match_brute_force_shapley_values(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    n_features = len(FEATURES)
    requests = (
        tables["score_requests"].where("request_id IN (0, 1, 2, 90, 91)").distinct()
    )
    coalitions = project(
        requests, "*", present=f"explode(sequence(0, {2**n_features - 1}))"
    )
    masked = with_columns(
        coalitions,
        **{
            name: f"IF(getbit(present, {bit}) = 1, {name}, NULL)"
            for bit, name in enumerate(FEATURES)
        },
    )
    scores = (
        load_model(tables["saved_models"])
        .score(masked, "request_id", "present")
        .toPandas()
    )
    actual = {
        row[:2]: row[2:]
        for row in scoring.explain_risk_scores(spark, awkward_data).collect()
    }

    assert len(actual) == 92 * n_features
    weights = np.array(
        [1 / (n_features * comb(n_features - 1, size)) for size in range(n_features)]
    )
    for request_id, rows in scores.sort_values("present").groupby("request_id"):
        coalition_scores = rows["risk_score"].to_numpy()
        for bit, name in enumerate(FEATURES):
            base_masks = np.flatnonzero(
                np.arange(len(coalition_scores)) >> bit & 1 == 0
            )
            shapley_value = weights[np.bitwise_count(base_masks)] @ (
                coalition_scores[base_masks | 1 << bit] - coalition_scores[base_masks]
            )
            assert actual[request_id, name] == pytest.approx(
                (40, coalition_scores[0], coalition_scores[-1], shapley_value),
                abs=1e-12,
            )


def test_boosted_tree_contributions_sum_to_risk_score_minus_base_score(
    spark, weak_models, served
):
    explanations = (
        scoring.explain_risk_scores(spark, weak_models, served.root)
        .toPandas()
        .groupby("request_id")
    )
    score_deltas = (
        explanations["risk_score"].first() - explanations["base_score"].first()
    )
    assert explanations["contribution"].sum().to_numpy() == pytest.approx(
        score_deltas.to_numpy(), abs=1e-9
    )
