"""DuckDB SQL for the expected output of the document and request streams once all input is processed."""

from riskprep.plans.ingestion_sql import TYPED_DOCUMENTS
from riskprep.plans.shared_sql import (
    RECORDS,
    REQUESTS,
    fences_sql,
    unpivot_sql,
    scoring,
)
from riskprep.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

FEATURE_STORE = TYPED_DOCUMENTS

REQUEST_SCORES = f"""
    WITH RECURSIVE {REQUESTS}, {scoring("requests")}
    SELECT request_id, sent_at, model_id, risk_score, prediction FROM scored"""

REQUEST_QUALITY = f"""
    WITH {RECORDS}, {REQUESTS},
    fences AS (SELECT column_name, {fences_sql("value")} FROM {unpivot_sql("records", NUMERIC_COLUMNS)} GROUP BY column_name),
    known AS (SELECT DISTINCT column_name, value, true AS is_known FROM {unpivot_sql("records", CATEGORICAL_COLUMNS, "VARCHAR")}),
    checks AS (
        SELECT sent_at, column_name, value IS NULL AS is_missing,
            value < lower_fence OR value > upper_fence AS is_unusual
        FROM {unpivot_sql("requests", NUMERIC_COLUMNS)} LEFT JOIN fences USING (column_name)
        UNION ALL
        SELECT sent_at, column_name, value IS NULL, value IS NOT NULL AND is_known IS NULL
        FROM {unpivot_sql("requests", CATEGORICAL_COLUMNS, "VARCHAR")} LEFT JOIN known USING (column_name, value))
    SELECT sent_at::DATE AS sent_day, column_name, count(*) AS n_requests, count(*) FILTER (is_missing) AS n_missing,
        count(*) FILTER (is_unusual) AS n_unusual
    FROM checks GROUP BY ALL"""
