"""Case-control cohort construction. Inputs are reduced to one row per join key before they are joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, with_columns, project
from riskprep.operators.readings import aggregate_maxima
from riskprep.operators.running import with_running_totals
from riskprep.schema import ADMISSION_CATEGORIES, DEMOGRAPHICS, LABEL, MEASURES

# Diagnosis code prefixes for myocardial infarction (heart attack), by ICD version.
CASE_CODE_PREFIXES = {9: "410", 10: "I21"}


def filter_case_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Filter to heart attack diagnoses. Codes are matched as stored, without trimming or upper-casing."""
    return diagnoses.filter(
        " OR ".join(
            f"(icd_version = {version} AND startswith(icd_code, '{prefix}'))"
            for version, prefix in CASE_CODE_PREFIXES.items()
        )
    )


def with_label(
    df: DataFrame, diagnoses: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add the label column: 1 if the row matches a case diagnosis on ``join_keys``, otherwise 0."""
    cases = project(
        filter_case_diagnoses(diagnoses), *join_keys, **{LABEL: "1"}
    ).distinct()
    return with_columns(
        df.join(cases, list(join_keys), "left"), **{LABEL: f"coalesce({LABEL}, 0)"}
    )


def label_patients(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each patient's demographics, labelled using the diagnoses from all their admissions."""
    return with_label(
        project(patients, "subject_id", *DEMOGRAPHICS), diagnoses, ["subject_id"]
    )


def filter_admitted_patients(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Filter to patients with at least one admission."""
    return patients.join(project(admissions, "subject_id").distinct(), "subject_id")


def with_features(
    patients: DataFrame,
    admissions: DataFrame,
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add the categorical columns of each patient's earliest admission and their all-time maximum readings."""
    earliest_expr = (
        f"min(struct(admittime, hadm_id, {', '.join(ADMISSION_CATEGORIES)}))"
    )
    first_admissions = project(
        aggregate(admissions, ["subject_id"], stay=earliest_expr),
        "subject_id",
        *(f"stay.{column}" for column in ADMISSION_CATEGORIES),
    )
    max_readings = aggregate_maxima(readings, ["subject_id"], measures)
    return patients.join(first_admissions, "subject_id", "left").join(
        max_readings, "subject_id", "left"
    )


def match_case_controls(
    patients: DataFrame, strata: Sequence[str], seed: int
) -> DataFrame:
    """Randomly match each case to a control in the same stratum, without replacement, until controls run out.

    Cases and controls are ranked separately by hash within each stratum, then paired by rank. Neither the
    ranking nor the pairing puts a whole stratum into one task. Null stratum values match each other.
    """
    hashed = project(
        patients,
        "subject_id",
        stratum=f"struct({', '.join(strata)})",
        cases=LABEL,
        controls=f"1 - {LABEL}",
        draw=f"xxhash64({seed}, subject_id)",
    )
    ranked = with_running_totals(
        hashed, ["stratum"], ["draw", "subject_id"], ["cases", "controls"]
    )
    pairs = aggregate(
        project(ranked, "*", place="IF(cases = 1, cases_before, controls_before)"),
        ["stratum", "place"],
        case_id="max(IF(cases = 1, subject_id, NULL))",
        stratum_cases="max(cases_total)",
        stratum_controls="max(controls_total)",
        control_id="max(IF(controls = 1, subject_id, NULL))",
    )
    case_pairs = pairs.filter("case_id IS NOT NULL")
    return project(
        case_pairs,
        "case_id",
        "stratum.*",
        "stratum_cases",
        "stratum_controls",
        "control_id",
    )
