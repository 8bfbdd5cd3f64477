"""Jobs that turn the hospital tables into cases, controls and feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import aggregate, project
from riskprep.operators.cohort import (
    filter_admitted_patients,
    filter_case_diagnoses,
    label_patients,
    match_case_controls,
    with_features,
    with_label,
)
from riskprep.operators.joins import lookup_join
from riskprep.operators.readings import (
    compute_first_day_maxima,
    aggregate_maxima,
    to_readings,
)
from riskprep.operators.sampling import (
    TEST_FRACTION,
    with_undersampling_flag,
    with_split,
)
from riskprep.runtime import run_concurrently, materialize
from riskprep.schema import (
    EXTRA_MEASURES,
    FEATURES,
    LAB_MEASURES,
    LABEL,
    MEASURE_COLUMNS,
    MEASURES,
    VITAL_MEASURES,
    max_column,
)
from riskprep.sources.tables import HOSPITAL_TABLES, Tables
from riskprep.sources.workspace import Workspace

# Keeps the train/test split independent of the undersampling that balanced the cohort.
SPLIT_SALT = "split:"


def load_readings(
    tables: Tables, measures: Sequence[str] | None = MEASURES
) -> DataFrame:
    """Load readings from both event tables. If ``measures`` is None, include every measure."""
    return to_readings(tables.events(), tables["d_items"], measures)


def candidates(tables: Tables) -> DataFrame:
    """Return the admitted patients with their demographics and label."""
    return filter_admitted_patients(
        label_patients(tables["patients"], tables["diagnoses_icd"]),
        tables["admissions"],
    )


def balanced_cohort(tables: Tables, extra_measures: Sequence[str] = ()) -> DataFrame:
    """Return an equal number of cases and controls with their label and features."""
    tables.verify(*HOSPITAL_TABLES, "d_items")
    measures = (*MEASURES, *extra_measures)
    flagged_patients, readings = run_concurrently(
        tables.spark,
        lambda: with_undersampling_flag(candidates(tables), "subject_id", LABEL),
        lambda: load_readings(tables, measures),
    )
    cohort = with_features(
        flagged_patients.filter("is_kept"), tables["admissions"], readings, measures
    )
    return project(
        cohort, "subject_id", LABEL, *FEATURES, *map(max_column, extra_measures)
    )


def build_all_patient_features(
    tables: Tables, extra_measures: Sequence[str] = EXTRA_MEASURES
) -> DataFrame:
    """Build the label and features for every patient."""
    patients = label_patients(tables["patients"], tables["diagnoses_icd"])
    measures = (*MEASURES, *extra_measures)
    features = with_features(
        patients, tables["admissions"], load_readings(tables, measures), measures
    )
    return project(
        features, "subject_id", LABEL, *FEATURES, *map(max_column, extra_measures)
    )


def split_cohort(cohort: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    """Add ``data_split``, assigning each patient to the train or test set."""
    return with_split(cohort, "subject_id", test_share, SPLIT_SALT)


def build_balanced_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table: one row per patient, with as many controls as heart attack cases.

    Only admitted patients are eligible. The majority class is deterministically undersampled to the size
    of the minority class, so a model cannot score well by always predicting the majority. Features are the
    patient's demographics, the categories of their first admission and their maximum readings.
    Fails if a source table is missing a column. Writes ``cohort`` as CSV.
    """
    cohort = materialize(balanced_cohort(Tables(spark, data_dir)))
    Workspace.open(spark, output_dir).write("cohort", cohort, "csv")
    return cohort


def case_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stays with a heart attack diagnosis, for known patients only.

    Each row includes the number of distinct heart attack codes and their lowest billing sequence number.
    """
    tables = Tables(spark, data_dir)
    stay_keys = ["hadm_id", "subject_id"]
    agg_exprs = {"n_codes": "count(DISTINCT icd_code)", "first_seq_num": "min(seq_num)"}
    diagnosis_stats = aggregate(
        filter_case_diagnoses(tables["diagnoses_icd"]), stay_keys, **agg_exprs
    )
    stays = project(
        tables["admissions"], *stay_keys, "admittime", "admission_type"
    ).join(diagnosis_stats, stay_keys)
    enriched = lookup_join(
        stays,
        project(tables["patients"], "subject_id", "gender", "anchor_age"),
        ["subject_id"],
    )
    return project(
        enriched,
        *stay_keys,
        "admittime",
        "admission_type",
        "gender",
        "anchor_age",
        *agg_exprs,
    )


def control_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the admitted patients who never had a heart attack diagnosis and can serve as controls."""
    tables = Tables(spark, data_dir)
    admission_stats = aggregate(
        tables["admissions"],
        ["subject_id"],
        n_admissions="count(*)",
        first_admittime="min(admittime)",
    )
    cases = project(
        filter_case_diagnoses(tables["diagnoses_icd"]), "subject_id"
    ).distinct()
    patients = project(tables["patients"], "subject_id", "gender", "anchor_age")
    return patients.join(admission_stats, "subject_id").join(
        cases, "subject_id", "anti"
    )


def match_controls(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Match each case to a random control of the same gender and age, without replacement.

    Matching prevents a model from simply learning that cases are older. A case whose stratum has run out
    of controls is kept with a null ``control_id``.
    """
    return match_case_controls(
        candidates(Tables(spark, data_dir)), ["gender", "anchor_age"], seed
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases and controls remaining after each stage of cohort selection.

    The stages are cumulative: all patients, admitted, kept by undersampling, with a lab value,
    with a vital sign as well, and with all eight measures.
    """
    tables = Tables(spark, data_dir)
    admitted = project(
        tables["admissions"], "subject_id", is_admitted="true"
    ).distinct()
    patients = with_label(
        project(tables["patients"], "subject_id"),
        tables["diagnoses_icd"],
        ["subject_id"],
    )
    flagged_patients, maxima = run_concurrently(
        spark,
        lambda: with_undersampling_flag(
            patients.join(admitted, "subject_id", "left"),
            "subject_id",
            LABEL,
            "is_admitted",
        ),
        lambda: aggregate_maxima(load_readings(tables), ["subject_id"]),
    )

    def not_null_expr(measures: Sequence[str], operator: str) -> str:
        return (
            "("
            + f" {operator} ".join(
                f"{max_column(name)} IS NOT NULL" for name in measures
            )
            + ")"
        )

    stage_conditions = {
        "patients": "true",
        "admitted": "is_admitted",
        "balanced": "is_kept",
        "with_lab": f"is_kept AND {not_null_expr(LAB_MEASURES, 'OR')}",
        "with_vital": f"is_kept AND {not_null_expr(LAB_MEASURES, 'OR')} AND {not_null_expr(VITAL_MEASURES, 'OR')}",
        "complete": f"is_kept AND {not_null_expr(MEASURES, 'AND')}",
    }
    stage_structs = ", ".join(
        f"struct({stage_no}, '{stage}', count_if({condition} AND {LABEL} = 1), count_if({condition} AND {LABEL} = 0))"
        for stage_no, (stage, condition) in enumerate(stage_conditions.items(), 1)
    )
    counts = aggregate(
        flagged_patients.join(maxima, "subject_id", "left"),
        [],
        entries=f"array({stage_structs})",
    )
    return counts.selectExpr(
        "inline(entries) AS (stage_no, stage, n_cases, n_controls)"
    )


def patient_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the label and features of every patient, with the maxima of all 17 measures.

    No filtering or class balancing is applied. Writes ``patient_features``.
    """
    return Workspace.open(spark, output_dir).write(
        "patient_features", build_all_patient_features(Tables(spark, data_dir))
    )


def first_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from each stay's first 24 hours, the only data available to an early-warning model.

    Labels are assigned per stay. A reading counts toward each of the patient's stays whose first 24 hours
    include it, regardless of which stay it was recorded under.
    """
    tables = Tables(spark, data_dir)
    first_day_maxima = compute_first_day_maxima(
        tables["admissions"], load_readings(tables)
    )
    labelled = with_label(
        first_day_maxima, tables["diagnoses_icd"], ["hadm_id", "subject_id"]
    )
    return project(
        labelled, "hadm_id", "subject_id", "admittime", LABEL, *MEASURE_COLUMNS
    )
