"""DuckDB reference query for naive Bayes, the only experiment with a closed-form solution."""

from riskprep.plans.shared_sql import SETS, unpivot_sql, standard_features_ctes
from riskprep.schema import NUMERIC_COLUMNS

NAIVE_BAYES_ODDS = f"""
    WITH {SETS}, {standard_features_ctes("record_id")},
    inputs AS MATERIALIZED (
        SELECT record_id, data_split, heart_flag, column_name, value FROM {unpivot_sql("features", NUMERIC_COLUMNS)}
        WHERE heart_flag IN (0, 1) AND value IS NOT NULL),
    classes AS (
        SELECT 2 * heart_flag - 1 AS side, column_name, count(*) AS n_rows, avg(value) AS centre,
            var_pop(value) + 1e-9 AS spread
        FROM inputs WHERE data_split = 'train' GROUP BY heart_flag, column_name)
    SELECT record_id, heart_flag,
        2 * avg(side * ln(n_rows)) - sum(side * (ln(spread) + pow(value - centre, 2) / spread)) / 2 AS log_odds,
        (log_odds > 0)::INT AS prediction
    FROM inputs JOIN classes USING (column_name) WHERE data_split = 'test' GROUP BY record_id, heart_flag"""
