"""DuckDB SQL for the expected output of the lab and bedside streams once all input is processed."""

from riskprep.plans.scoring_sql import risk_over_time_sql
from riskprep.plans.shared_sql import MAXIMA, READINGS, RECORDS, fences_sql, unpivot_sql
from riskprep.schema import MEASURE_COLUMNS

PATIENT_MAXIMA = f"""
    WITH {READINGS} SELECT subject_id, {MAXIMA}, max(charttime) AS last_time FROM model_readings GROUP BY subject_id"""

HOURLY_VITALS = f"""
    WITH {READINGS}
    SELECT subject_id, measure_name, date_trunc('hour', charttime) AS hour_start, count(*) AS n_readings,
        min(valuenum) AS min_value, max(valuenum) AS max_value, avg(valuenum) AS mean_value
    FROM (SELECT DISTINCT * FROM readings WHERE table_name = 'chartevents') GROUP BY ALL"""

HIGH_READINGS = f"""
    WITH {READINGS}, {RECORDS},
    fences AS (
        SELECT column_name, {fences_sql("value")} FROM {unpivot_sql("records", MEASURE_COLUMNS)} GROUP BY column_name)
    SELECT DISTINCT subject_id, measure_name, charttime, valuenum, upper_fence
    FROM model_readings JOIN fences ON column_name = measure_name || '_max' WHERE valuenum > upper_fence"""

FIRST_WARNINGS = f"""
    WITH RECURSIVE {risk_over_time_sql("TIMESTAMP")}
    SELECT subject_id, min(moment) AS alert_time, arg_min(risk_score, moment) AS risk_score
    FROM scored WHERE prediction = 1 GROUP BY subject_id"""
