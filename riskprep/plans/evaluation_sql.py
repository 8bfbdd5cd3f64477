"""DuckDB reference queries for the evaluation jobs."""

from riskprep.plans.shared_sql import (
    CONFUSION_COUNTS,
    PRECISION_AND_RECALL,
    RATE_METRICS,
    SETS,
    expand_template,
    unpivot_sql,
    scoring,
)
from riskprep.schema import CATEGORICAL_COLUMNS, FEATURES

_EXAMPLES = "examples AS (SELECT DISTINCT * FROM run_predictions WHERE heart_flag IN (0, 1) AND isfinite(logged_score))"

RUN_METRICS = f"""
    WITH {_EXAMPLES}
    SELECT run_name, {CONFUSION_COUNTS}, {RATE_METRICS}
    FROM (SELECT *, (logged_score > 0.5)::INT AS prediction FROM examples) GROUP BY run_name"""

RUN_AUCS = f"""
    WITH {_EXAMPLES},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY run_name ORDER BY logged_score)
            + (count(*) OVER (PARTITION BY run_name, logged_score) - 1) / 2 AS mid_rank
        FROM examples),
    areas AS (
        SELECT run_name, count(*) FILTER (heart_flag = 1) AS n_positive, count(*) FILTER (heart_flag = 0) AS n_negative,
            (sum(mid_rank * heart_flag) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
        FROM ranked GROUP BY run_name)
    SELECT *, row_number() OVER (ORDER BY round(auc, 12) DESC NULLS LAST, run_name)::INT AS auc_rank FROM areas"""

THRESHOLD_SWEEP = f"""
    WITH {_EXAMPLES},
    alerts AS (
        SELECT *, step::INT AS threshold_pct, (logged_score > step::DOUBLE / 100)::INT AS prediction
        FROM examples, range(101) steps (step))
    SELECT run_name, threshold_pct, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL},
        coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate
    FROM alerts GROUP BY run_name, threshold_pct"""

CALIBRATION_BANDS = f"""
    WITH {_EXAMPLES}
    SELECT run_name, least(greatest(floor(logged_score * 10), 0), 9)::INT AS band_no, count(*) AS n_rows,
        avg(logged_score) AS mean_score, avg(heart_flag) AS case_share,
        avg((logged_score - heart_flag) ** 2) AS squared_error
    FROM examples GROUP BY ALL"""

MISSING_FEATURE_IMPACT = f"""
    WITH RECURSIVE blanked AS (
        SELECT *, 'none' AS missing_feature FROM curated_records UNION ALL
        {expand_template("SELECT * REPLACE (NULL AS @), '@' FROM curated_records", FEATURES, " UNION ALL ")}),
    {scoring("blanked WHERE heart_flag IN (0, 1)")}
    SELECT missing_feature, {CONFUSION_COUNTS}, {RATE_METRICS} FROM scored GROUP BY missing_feature"""

SUBGROUP_METRICS = f"""
    WITH RECURSIVE {scoring("curated_records WHERE heart_flag IN (0, 1)")}
    SELECT column_name, value AS category, {CONFUSION_COUNTS}, {RATE_METRICS}
    FROM {unpivot_sql("scored", CATEGORICAL_COLUMNS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY column_name, value"""

PROMOTIONS = f"""
    WITH RECURSIVE {SETS}, {scoring("sets WHERE data_split = 'test' AND heart_flag IN (0, 1)", "saved_models")},
    tested AS MATERIALIZED (
        SELECT model_id, row_number() OVER (ORDER BY model_id) AS turn, count(prediction) AS n_test,
            {CONFUSION_COUNTS}, {RATE_METRICS}
        FROM (SELECT model_id FROM saved_models) LEFT JOIN scored USING (model_id) GROUP BY model_id),
    contest AS (
        SELECT turn, model_id, n_test, f1_score, NULL::BIGINT AS champion_id, NULL::DOUBLE AS champion_f1,
            true AS accepted
        FROM tested WHERE turn = 1
        UNION ALL
        SELECT t.turn, t.model_id, t.n_test, t.f1_score, if(c.accepted, c.model_id, c.champion_id),
            if(c.accepted, c.f1_score, c.champion_f1) AS to_beat, round(t.f1_score - to_beat, 9) > 0.02
        FROM contest c JOIN tested t ON t.turn = c.turn + 1)
    SELECT * EXCLUDE (turn), model_id = max(model_id) FILTER (accepted) OVER () AS is_live FROM contest"""
