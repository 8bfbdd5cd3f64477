"""DuckDB reference queries for the jobs on the raw hospital tables."""

from riskprep.plans.shared_sql import (
    LABELLED_PATIENTS,
    READINGS,
    expand_template,
    fences_sql,
)
from riskprep.sources.tables import EVENT_TABLES

_EXTRACT_COUNTS = """
    SELECT '@' AS table_name, (SELECT count(*) FROM @) AS rows_read, count(*) AS rows_written,
        count(DISTINCT subject_id) AS n_patients"""

EXTRACT_SIZES = f"""
    WITH {READINGS}
    {expand_template(f"{_EXTRACT_COUNTS} FROM @", ["patients", "admissions", "diagnoses_icd"], " UNION ALL ")}
    UNION ALL {expand_template(f"{_EXTRACT_COUNTS} FROM readings WHERE readings.table_name = '@'", EVENT_TABLES, " UNION ALL ")}"""

_OUTSIDE_STAY = {
    "admissions": "t.dischtime < t.admittime",
    "diagnoses_icd": "false",
    **dict.fromkeys(EVENT_TABLES, "charttime < a.admittime OR charttime > a.dischtime"),
}

INTEGRITY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated,
        count(*) FILTER (p.subject_id IS NULL) AS n_unknown_patient,
        count(*) FILTER (a.hadm_id IS NULL) AS n_no_admission,
        count(*) FILTER (a.subject_id <> t.subject_id) AS n_wrong_patient,
        count(*) FILTER ({outside_stay_condition}) AS n_outside_stay
    FROM {table} t LEFT JOIN patients p ON p.subject_id = t.subject_id
    LEFT JOIN admissions a ON a.hadm_id = t.hadm_id"""
    for table, outside_stay_condition in _OUTSIDE_STAY.items()
)

EVENT_ITEM_SUMMARY = f"""
    WITH {READINGS},
    numbers AS (SELECT *, CASE WHEN isfinite(valuenum) THEN valuenum END AS x FROM all_events)
    SELECT table_name, itemid, item_label, count(*) AS n_rows, count(x) AS n_values, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM numbers LEFT JOIN d_items USING (itemid) GROUP BY ALL"""

ITEM_COVERAGE = f"""
    WITH {READINGS}, {LABELLED_PATIENTS},
    tops AS (
        SELECT subject_id, itemid, heart_flag, max(valuenum) AS top
        FROM all_events JOIN labelled_patients USING (subject_id) WHERE isfinite(valuenum) GROUP BY ALL)
    SELECT itemid, item_label,
        count(*) FILTER (heart_flag = 1) AS n_cases, count(*) FILTER (heart_flag = 0) AS n_controls,
        avg(top) FILTER (heart_flag = 1) AS case_mean, avg(top) FILTER (heart_flag = 0) AS control_mean,
        CASE WHEN count(DISTINCT top) > 1 AND count(DISTINCT heart_flag) > 1
            THEN corr(top, heart_flag) END AS correlation
    FROM d_items LEFT JOIN tops USING (itemid) GROUP BY itemid, item_label"""

TRIMMED_PATIENT_MAXIMA = f"""
    WITH {READINGS},
    fences AS (SELECT measure_name, {fences_sql("valuenum")} FROM readings GROUP BY measure_name),
    judged AS (
        SELECT *, valuenum BETWEEN lower_fence AND upper_fence AS is_kept
        FROM readings JOIN fences USING (measure_name))
    SELECT subject_id, measure_name, count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (NOT is_kept) AS n_dropped,
        max(valuenum) AS raw_max, max(valuenum) FILTER (is_kept) AS trimmed_max
    FROM judged GROUP BY ALL"""

MERGED_PATIENT_MAXIMA = f"""
    WITH {READINGS}
    SELECT subject_id, measure_name, max(valuenum) AS max_value,
        first(charttime ORDER BY valuenum DESC, charttime) AS max_time, max(charttime) AS last_time
    FROM readings GROUP BY ALL"""
