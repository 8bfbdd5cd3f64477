"""DuckDB SQL reference queries for the preparation jobs."""

from collections.abc import Sequence

from riskprep.plans.ingestion_sql import DELIVERY_VALIDATION, LOADED_LINES
from riskprep.plans.shared_sql import (
    GENDER_CODE,
    RECORDS,
    REQUESTS,
    SETS,
    START_YEAR,
    expand_template,
    feature_columns_sql,
    impute_sql,
    fill_values_sql,
    preprocessor_fit_ctes,
    standard_features_ctes,
    outlier_removal_ctes,
)
from riskprep.schema import (
    ADMISSION_CATEGORIES,
    CATEGORICAL_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
)

TRAIN_TEST_SPLIT = f"WITH {SETS} SELECT record_id, heart_flag, data_split FROM sets"

SAMPLE = f"WITH {RECORDS} FROM records ORDER BY md5('42:' || record_id), record_id LIMIT 1000"

IMPUTED_RECORDS = f"WITH {RECORDS}, fills AS ({fill_values_sql('records')}) {impute_sql('records', 'fills')}"

TRIMMED_RECORDS = f"WITH {RECORDS}, {outlier_removal_ctes('trimmed', 'records', MEASURE_COLUMNS)} FROM trimmed"


def _removal_steps_sql(rule: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{rule}' AS trim_rule, {step} AS step_no, '{column}' AS column_name, lower_fence, upper_fence,
            (SELECT count(*) FROM {rule}_{step - 1}) AS rows_before, (SELECT count(*) FROM {rule}_{step}) AS rows_after
        FROM {rule}_fences_{step}"""
        for step, column in enumerate(columns, 1)
    )


REMOVAL_REPORT = f"""
    WITH {RECORDS},
    {outlier_removal_ctes("training", "records", MEASURE_COLUMNS)},
    {outlier_removal_ctes("exploration", "records", (LABEL, *NUMERIC_COLUMNS), keep_nulls=True)},
    steps AS (
        {_removal_steps_sql("training", MEASURE_COLUMNS)} UNION ALL {_removal_steps_sql("exploration", (LABEL, *NUMERIC_COLUMNS))})
    SELECT * EXCLUDE (rows_after, n_rows), rows_before - rows_after AS rows_removed,
        100 * rows_removed / nullif(if(trim_rule = 'training', n_rows, rows_before), 0) AS removed_pct
    FROM steps, (SELECT count(*) AS n_rows FROM records)"""

_LEVELS = (
    "coalesce(list_sort(list(DISTINCT @) FILTER (@ IS NOT NULL)), [])[2:] AS @_levels"
)
_ONE_HOT_VALUES = "list_transform(@_levels, lambda entry: if(entry = @, 1, 0))"
_ACTIVE_DUMMY_NAMES = "if(list_contains(@_levels, @), ['@_' || @], [])"

ENCODED_CATEGORIES = f"""
    WITH levels AS (SELECT {expand_template(_LEVELS, ADMISSION_CATEGORIES)} FROM curated_records)
    SELECT record_id, {GENDER_CODE} AS gender, {START_YEAR} AS anchor_year,
        {expand_template(_ONE_HOT_VALUES, ADMISSION_CATEGORIES, " || ")} AS dummies,
        {expand_template(_ACTIVE_DUMMY_NAMES, ADMISSION_CATEGORIES, " || ")} AS set_names
    FROM curated_records r, levels"""

_IS_SKEWED = "min(@) < max(@) AND avg(pow(@ - @_mean, 3)) / pow(avg(pow(@ - @_mean, 2)), 1.5) > 1 AS @_is_skewed"

UNSKEWED_RECORDS = f"""
    WITH {RECORDS},
    means AS (SELECT {expand_template("avg(@) AS @_mean", NUMERIC_COLUMNS)} FROM records),
    shapes AS (SELECT {expand_template(_IS_SKEWED, NUMERIC_COLUMNS)} FROM records, means)
    SELECT record_id, {expand_template("if(@_is_skewed, sign(@) * ln(1 + abs(@::DOUBLE)), @::DOUBLE) AS @", NUMERIC_COLUMNS)}
    FROM records, shapes"""

STANDARDIZED_RECORDS = f"""
    WITH {SETS},
    moments AS (
        SELECT {expand_template("avg(@) AS @_mean, if(min(@) = max(@), 1, stddev_pop(@)) AS @_unit", NUMERIC_COLUMNS)}
        FROM sets WHERE data_split = 'train')
    SELECT record_id, data_split, {expand_template("(@ - @_mean) / @_unit AS @", NUMERIC_COLUMNS)} FROM sets, moments"""

STANDARD_FEATURES = f"WITH {SETS}, {standard_features_ctes('record_id')} FROM features"

LEAK_FREE_FEATURES = f"""
    WITH {SETS}, {preprocessor_fit_ctes(trimmed=())}
    SELECT record_id, data_split, {feature_columns_sql()}, heart_flag
    FROM ({impute_sql("sets", "train_fills")} WHERE heart_flag IS NOT NULL) r, ranges, levels"""

DELIVERY_FEATURES = f"""
    WITH sets AS MATERIALIZED (
        SELECT * REPLACE (TRY_CAST(trunc(heart_flag) AS INT) AS heart_flag), file_name[:-5] AS data_split
        FROM ({LOADED_LINES})
        WHERE file_name IN ('train.csv', 'test.csv')
            AND delivery_id IN (SELECT delivery_id FROM ({DELIVERY_VALIDATION}) WHERE validation_status)),
    {standard_features_ctes("delivery_id, file_name, line_no")}
    FROM features"""

_STATISTICS = [
    *(
        f"SELECT '{name}', 'median', 0, {name}, NULL FROM train_fills"
        for name in NUMERIC_COLUMNS
    ),
    *(
        f"SELECT '{name}', 'mode', 0, NULL, {name} FROM train_fills"
        for name in CATEGORICAL_COLUMNS
    ),
    *(
        f"SELECT '{name}', 'min', 0, {name}_low, NULL FROM ranges"
        for name in NUMERIC_COLUMNS
    ),
    *(
        f"SELECT '{name}', 'max', 0, {name}_high, NULL FROM ranges"
        for name in NUMERIC_COLUMNS
    ),
    *(
        f"SELECT '{name}', '{fence}', 0, {fence}, NULL FROM kept_fences_{step}"
        for step, name in enumerate(MEASURE_COLUMNS, 1)
        for fence in ("lower_fence", "upper_fence")
    ),
    *(
        f"SELECT '{name}', 'level', dense_rank() OVER (ORDER BY {name})::INT - 1, NULL, {name} FROM kept"
        for name in ADMISSION_CATEGORIES
    ),
]

PREPROCESSOR_STATISTICS = f"""
    WITH {SETS}, {preprocessor_fit_ctes()},
    fitted (column_name, statistic, level_no, number_value, text_value) AS ({" UNION ALL ".join(_STATISTICS)})
    SELECT DISTINCT * FROM fitted"""

PREPARED_REQUESTS = f"""
    WITH {SETS}, {preprocessor_fit_ctes()}, {REQUESTS}
    SELECT request_id, {feature_columns_sql()} FROM ({impute_sql("requests", "train_fills")}) r, ranges, levels"""
