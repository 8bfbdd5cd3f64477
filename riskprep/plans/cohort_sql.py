"""DuckDB reference queries for the cohort jobs."""

from riskprep.plans.shared_sql import (
    LABELLED_PATIENTS,
    MAXIMA,
    PATIENT_FEATURES,
    READINGS,
    expand_template,
)
from riskprep.schema import (
    EXTRA_MEASURES,
    FEATURES,
    LAB_MEASURES,
    MEASURES,
    VITAL_MEASURES,
)

_BALANCED = f"""{PATIENT_FEATURES},
    balanced AS (
        FROM patient_features WHERE is_admitted
        QUALIFY row_number() OVER (PARTITION BY heart_flag ORDER BY md5(subject_id::VARCHAR))
            <= least(sum(heart_flag) OVER (), sum(1 - heart_flag) OVER ()))"""

BALANCED_COHORT = f"WITH {_BALANCED} SELECT subject_id, heart_flag, {expand_template('@', FEATURES)} FROM balanced"

CASE_ADMISSIONS = f"""
    WITH {LABELLED_PATIENTS}
    SELECT hadm_id, subject_id, admittime, admission_type, gender, anchor_age,
        count(DISTINCT icd_code) AS n_codes, min(seq_num) AS first_seq_num
    FROM admissions JOIN patients USING (subject_id) JOIN case_codes USING (hadm_id, subject_id)
    GROUP BY ALL"""

CONTROL_POOL = f"""
    WITH {LABELLED_PATIENTS}
    SELECT subject_id, gender, anchor_age, count(*) AS n_admissions, min(admittime) AS first_admittime
    FROM labelled_patients JOIN admissions USING (subject_id) WHERE heart_flag = 0 GROUP BY ALL"""

COHORT_ATTRITION = f"""
    WITH {_BALANCED},
    reached AS (
        SELECT heart_flag, CASE
            WHEN NOT is_admitted THEN 1
            WHEN subject_id NOT IN (SELECT subject_id FROM balanced) THEN 2
            WHEN coalesce({expand_template("@_max", LAB_MEASURES)}) IS NULL THEN 3
            WHEN coalesce({expand_template("@_max", VITAL_MEASURES)}) IS NULL THEN 4
            WHEN {expand_template("@_max IS NULL", MEASURES, " OR ")} THEN 5
            ELSE 6 END AS last_stage
        FROM patient_features),
    stages (stage_no, stage) AS (
        VALUES (1, 'patients'), (2, 'admitted'), (3, 'balanced'), (4, 'with_lab'), (5, 'with_vital'), (6, 'complete'))
    SELECT stage_no, stage, count(*) FILTER (heart_flag = 1) AS n_cases, count(*) FILTER (heart_flag = 0) AS n_controls
    FROM stages LEFT JOIN reached ON last_stage >= stage_no GROUP BY ALL"""

PATIENT_FEATURE_TABLE = f"""
    WITH {PATIENT_FEATURES}
    SELECT subject_id, heart_flag, {expand_template("@", FEATURES)}, {expand_template("@_max", EXTRA_MEASURES)} FROM patient_features"""

FIRST_DAY_FEATURES = f"""
    WITH {READINGS}, {LABELLED_PATIENTS},
    stays AS (
        SELECT *, EXISTS (FROM case_codes c WHERE c.hadm_id = a.hadm_id AND c.subject_id = a.subject_id) AS is_case
        FROM admissions a)
    SELECT hadm_id, a.subject_id, admittime, is_case::INT AS heart_flag, {MAXIMA}
    FROM stays a LEFT JOIN readings r
        ON r.subject_id = a.subject_id AND charttime >= admittime AND charttime < admittime + INTERVAL 24 HOURS
    GROUP BY ALL"""
