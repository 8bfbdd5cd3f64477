"""Jobs for model scoring, explanation, backtesting and input drift monitoring.

Jobs use the latest saved model by default. Pass a promotion's output directory as ``registry_dir`` to use its live model.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.frames import aggregate, project, create_small_dataframe, union_all
from riskprep.functions.literals import number
from riskprep.operators.cohort import with_features, with_label
from riskprep.operators.drift import compute_ks_distances
from riskprep.operators.explanations import feature_contributions
from riskprep.operators.joins import lookup_join
from riskprep.operators.quantiles import summarize_groups
from riskprep.operators.timelines import build_daily_features, find_stay_change_points
from riskprep.plans.cohort import candidates, load_readings
from riskprep.runtime import materialize
from riskprep.schema import (
    ADMISSION_CATEGORIES,
    DEMOGRAPHICS,
    FEATURES,
    LABEL,
    NUMERIC_COLUMNS,
)
from riskprep.sources.registry import load_live_model
from riskprep.sources.tables import Tables, require_columns
from riskprep.sources.workspace import Workspace

ALERT_PERCENTS = range(10, 100, 10)


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score raw requests with the latest saved model and its saved preprocessing.

    Returns one score per request, even if it is duplicated or has missing values. Raises if a
    feature column is missing. Writes ``predictions``.
    """
    tables = Tables(spark, data_dir)
    requests = tables.as_stored("score_requests")
    require_columns(requests, ["request_id", *FEATURES], "score_requests")
    model_id, model = load_live_model(tables, registry_dir)
    # Deduplicate retried requests after scoring, when each row is only a few bytes.
    scores = model.score(requests, "request_id").dropDuplicates(["request_id"])
    predictions = project(
        scores, "request_id", f"{model_id}L AS model_id", "risk_score", "prediction"
    )
    return Workspace.open(spark, output_dir).write("predictions", predictions)


def explain_risk_scores(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute the contribution of each of the 15 features to each request's risk score, for clinical review.

    Contributions are Shapley values relative to a baseline request with all features missing, whose score is
    ``base_score``. A missing feature therefore contributes 0. Each categorical column counts as one feature,
    and retried requests are deduplicated.
    """
    tables = Tables(spark, data_dir)
    model_id, model = load_live_model(tables, registry_dir)
    requests = project(tables["score_requests"], "request_id", *FEATURES).distinct()
    contributions = feature_contributions(model, requests, "request_id", FEATURES)
    return project(
        contributions,
        "request_id",
        "column_name",
        f"{model_id}L AS model_id",
        *contributions.columns[2:],
    )


def backtest_early_warning(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Backtest the model on every stay, reporting alert counts and time to alert for cases and controls.

    Each stay is scored on the running maxima of its own readings, and alerts when the score first exceeds the threshold.
    For each threshold and class, returns the counts of all stays, stays with a reading and alerted stays, and the exact
    median hours from admission to alert.
    """
    tables = Tables(spark, data_dir)
    group_keys = ["threshold_pct", LABEL]
    _, model = load_live_model(tables, registry_dir)
    admissions = project(
        tables["admissions"],
        "hadm_id",
        "subject_id",
        "admittime",
        "dischtime",
        *ADMISSION_CATEGORIES,
    )
    stays = lookup_join(
        admissions,
        project(tables["patients"], "subject_id", *DEMOGRAPHICS),
        ["subject_id"],
        "left",
    )
    change_points = find_stay_change_points(
        admissions, load_readings(tables), facts=stays
    )
    points_with_hours = project(
        change_points,
        "*",
        hours="double(CAST(charttime - admittime AS DECIMAL(24, 6))) / 3600",
    )
    # Materialize the scores so the aggregation does not run in the tasks that hold the sorted readings and stays.
    scores = materialize(
        model.score(points_with_hours, "hadm_id", "hours").drop("prediction")
    )
    first_alert_exprs = (
        f"min(IF(round(risk_score, 9) > {number(percent / 100)}, hours, NULL))"
        for percent in ALERT_PERCENTS
    )
    first_alerts = aggregate(
        scores, ["hadm_id"], hours=f"array({', '.join(first_alert_exprs)})"
    )

    labelled_stays = with_label(
        admissions, tables["diagnoses_icd"], ["hadm_id", "subject_id"]
    )
    stay_alerts = materialize(
        project(labelled_stays.join(first_alerts, "hadm_id", "left"), LABEL, "hours")
    )
    stack_args = ", ".join(
        f"{percent}, hours[{index}]" for index, percent in enumerate(ALERT_PERCENTS)
    )
    outcomes = stay_alerts.selectExpr(
        "*", f"stack({len(ALERT_PERCENTS)}, {stack_args}) AS (threshold_pct, value)"
    )
    count_exprs = {
        "n_stays": "count(*)",
        "n_scored": "count(hours)",
        "n_warned": "count(value)",
    }
    partial_results = [
        create_small_dataframe(
            spark, product(ALERT_PERCENTS, (0, 1)), f"threshold_pct int, {LABEL} int"
        ),
        aggregate(outcomes, group_keys, **count_exprs),
        project(
            summarize_groups(outcomes, group_keys, {"median_hours": 0.5}),
            *group_keys,
            "median_hours",
        ),
    ]
    total_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    return aggregate(
        union_all(partial_results),
        group_keys,
        **total_exprs,
        median_hours="max(median_hours)",
    )


def daily_patient_risk(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute each patient's daily risk score, using only data charted by the end of that day."""
    tables = Tables(spark, data_dir)
    _, model = load_live_model(tables, registry_dir)
    daily_features = build_daily_features(
        load_readings(tables), tables["patients"], tables["admissions"]
    )
    return project(
        model.score(daily_features, "subject_id", "chart_day"),
        "subject_id",
        "chart_day",
        "risk_score",
        previous_score="lag(risk_score) OVER (PARTITION BY subject_id ORDER BY chart_day)",
    )


def top_risk_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_patients: int = 100,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score all admitted patients without a heart attack diagnosis, and return those at highest risk.

    Writes all scores to ``patient_scores``.
    """
    tables = Tables(spark, data_dir)
    _, model = load_live_model(tables, registry_dir)
    features = with_features(
        candidates(tables).filter(f"{LABEL} = 0"),
        tables["admissions"],
        load_readings(tables),
    )
    scores = model.score(features, "subject_id")
    saved_scores = Workspace.open(spark, output_dir).write("patient_scores", scores)
    # Treat scores that differ only by floating-point error as ties.
    rounded_scores = project(saved_scores, "*", level="round(risk_score, 9)")
    return project(
        rounded_scores.orderBy(F.desc("level"), "subject_id").limit(n_patients),
        "subject_id",
        "row_number() OVER (ORDER BY level DESC, subject_id) AS risk_rank",
        "risk_score",
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each month's requests and the curated records, to indicate when retraining is needed.

    Returns both means and the Kolmogorov-Smirnov distance for each numeric feature.
    """
    tables = Tables(spark, data_dir)
    requests = project(
        tables["score_requests"],
        "request_id",
        *NUMERIC_COLUMNS,
        month_start="trunc(date(sent_at), 'month')",
    )
    return compute_ks_distances(
        requests.distinct(), tables["curated_records"], "month_start", NUMERIC_COLUMNS
    )
