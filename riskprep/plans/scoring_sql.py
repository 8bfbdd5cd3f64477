"""DuckDB SQL reference queries for the scoring and drift jobs."""

from riskprep.plans.shared_sql import (
    LABELLED_PATIENTS,
    MAXIMA,
    PATIENT_FEATURES,
    READINGS,
    RECORDS,
    REQUESTS,
    expand_template,
    unpivot_sql,
    scoring,
)
from riskprep.schema import (
    ADMISSION_CATEGORIES,
    DEMOGRAPHICS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
)


def risk_over_time_sql(time_type: str) -> str:
    """Build CTEs ending in ``scored``: each known patient's risk at every ``moment`` (DATE or TIMESTAMP) with a reading."""
    return f"""{READINGS},
        moments AS (SELECT subject_id, charttime::{time_type} AS moment, {MAXIMA} FROM model_readings GROUP BY ALL),
        so_far AS (
            SELECT subject_id, moment, {expand_template("max(@) OVER history AS @", MEASURE_COLUMNS)}
            FROM moments WINDOW history AS (PARTITION BY subject_id ORDER BY moment)),
        states AS (
            SELECT s.*, {expand_template("@", DEMOGRAPHICS + ADMISSION_CATEGORIES)}
            FROM so_far s JOIN patients p ON p.subject_id = s.subject_id
            LEFT JOIN admissions a ON a.subject_id = s.subject_id AND admittime::{time_type} <= moment
            QUALIFY row_number() OVER (PARTITION BY s.subject_id, moment ORDER BY admittime DESC, hadm_id DESC) = 1),
        {scoring("states")}"""


PREDICTIONS = f"""
    WITH RECURSIVE {REQUESTS}, {scoring("requests")} SELECT request_id, model_id, risk_score, prediction FROM scored"""

DAILY_RISK = f"""
    WITH RECURSIVE {risk_over_time_sql("DATE")}
    SELECT subject_id, moment AS chart_day, risk_score,
        lag(risk_score) OVER (PARTITION BY subject_id ORDER BY moment) AS previous_score
    FROM scored"""

TOP_RISKS = f"""
    WITH RECURSIVE {PATIENT_FEATURES}, {scoring("patient_features WHERE is_admitted AND heart_flag = 0")}
    SELECT subject_id, row_number() OVER (ORDER BY round(risk_score, 9) DESC, subject_id)::INT AS risk_rank, risk_score
    FROM scored QUALIFY risk_rank <= 100"""

WARNING_BACKTEST = f"""
    WITH RECURSIVE {READINGS}, {LABELLED_PATIENTS},
    stays AS (
        SELECT a.*, {expand_template("@", DEMOGRAPHICS)},
            EXISTS (FROM case_codes c WHERE c.hadm_id = a.hadm_id AND c.subject_id = a.subject_id)::INT AS heart_flag
        FROM admissions a LEFT JOIN patients USING (subject_id)),
    moments AS (
        SELECT hadm_id, charttime, {MAXIMA} FROM stays JOIN model_readings USING (subject_id)
        WHERE charttime BETWEEN admittime AND coalesce(dischtime, charttime) GROUP BY ALL),
    states AS (
        SELECT stays.*, charttime, {expand_template("max(@) OVER history AS @", MEASURE_COLUMNS)}
        FROM stays JOIN moments USING (hadm_id) WINDOW history AS (PARTITION BY hadm_id ORDER BY charttime)),
    {scoring("states")},
    grid AS (FROM (SELECT 10 * range::INT AS threshold_pct FROM range(1, 10)), (VALUES (0), (1)) v (heart_flag)),
    outcomes AS (
        SELECT threshold_pct, heart_flag, hadm_id, count(charttime) > 0 AS is_scored,
            min(epoch_us(charttime) - epoch_us(stays.admittime))
                FILTER (round(risk_score, 9) > threshold_pct / 100) / 3.6e9 AS hours
        FROM grid LEFT JOIN stays USING (heart_flag) LEFT JOIN scored USING (hadm_id, heart_flag) GROUP BY ALL)
    SELECT threshold_pct, heart_flag, count(hadm_id) AS n_stays, count(*) FILTER (is_scored) AS n_scored,
        count(hours) AS n_warned, median(hours) AS median_hours
    FROM outcomes GROUP BY ALL"""

REQUEST_DRIFT = f"""
    WITH {RECORDS}, {REQUESTS},
    sent AS (
        SELECT date_trunc('month', sent_at)::DATE AS month_start, column_name, value
        FROM {unpivot_sql("requests", NUMERIC_COLUMNS)}),
    trained AS (SELECT column_name, value, count(value) AS n FROM {unpivot_sql("records", NUMERIC_COLUMNS)} GROUP BY ALL),
    pooled AS (
        SELECT *, (value IS NOT NULL)::INT AS n_sent, 0 AS n_trained FROM sent
        UNION ALL
        SELECT month_start, column_name, value, 0, n FROM trained, (SELECT DISTINCT month_start FROM sent)),
    shares AS (
        SELECT *, sum(n_sent) OVER up_to / nullif(sum(n_sent) OVER whole, 0)
            - sum(n_trained) OVER up_to / nullif(sum(n_trained) OVER whole, 0) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY month_start, column_name),
            up_to AS (PARTITION BY month_start, column_name ORDER BY value))
    SELECT month_start, column_name, sum(n_sent)::BIGINT AS n_values,
        sum(value * n_sent) / nullif(sum(n_sent), 0) AS mean_value,
        sum(value * n_trained) / nullif(sum(n_trained), 0) AS training_mean, max(abs(gap)) AS max_cdf_gap
    FROM shares GROUP BY month_start, column_name"""
