"""DuckDB SQL common table expressions (CTEs) shared by the jobs' reference queries.

They implement each rule directly with windows, recursion and nested joins, and are not optimized for scale.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from riskprep.schema import (
    ADMISSION_CATEGORIES,
    CATEGORICAL_COLUMNS,
    EXTRA_MEASURES,
    MEASURE_COLUMNS,
    MEASURES,
    NUMERIC_COLUMNS,
)


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Render the template once per name, replacing every ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def fences_sql(expr: str) -> str:
    """Build the IQR aggregate expressions ``q1``, ``q3``, ``lower_fence`` and ``upper_fence``."""
    return f"""quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 9) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 9) AS upper_fence"""


def parse_decimal_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def unpivot_sql(table: str, columns: Sequence[str], value_type: str = "DOUBLE") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value``, keeping the original columns."""
    return (
        "("
        + expand_template(
            f"SELECT *, '@' AS column_name, @::{value_type} AS value FROM {table}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def train_test_split_sql(table: str) -> str:
    is_test = "row_number() OVER (ORDER BY md5(record_id), record_id) <= ceil(count(*) OVER () / 4)"
    return f"SELECT *, CASE WHEN {is_test} THEN 'test' ELSE 'train' END AS data_split FROM {table}"


def outlier_removal_ctes(
    name: str, source: str, columns: Sequence[str], keep_nulls: bool = False
) -> str:
    """Build CTEs ``<name>_<n>`` (rows remaining after outlier removal step n) and ``<name>_fences_<n>`` (its fences)."""
    ctes = [f"{name}_0 AS MATERIALIZED (FROM {source})"]
    for step, column in enumerate(columns, 1):
        ctes.append(
            f"""
            {name}_fences_{step} AS MATERIALIZED (SELECT {fences_sql(column)} FROM {name}_{step - 1}),
            {name}_{step} AS MATERIALIZED (
                SELECT r.* FROM {name}_{step - 1} r, {name}_fences_{step}
                WHERE coalesce({column} BETWEEN lower_fence AND upper_fence, {keep_nulls}))"""
        )
    return ", ".join([*ctes, f"{name} AS (FROM {name}_{len(columns)})"])


def fill_values_sql(source: str) -> str:
    """Build a query that returns a single row with each column's fill value."""
    mode = f"(SELECT s.@ FROM {source} s WHERE s.@ IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    medians = expand_template(
        f"(SELECT quantile_cont(s.@::DOUBLE, 0.5) FROM {source} s) AS @",
        NUMERIC_COLUMNS,
    )
    modes = expand_template(f"coalesce({mode}, 'Unknown') AS @", CATEGORICAL_COLUMNS)
    return f"SELECT {medians}, {modes}"


def impute_sql(source: str, fill_table: str) -> str:
    return f"SELECT r.* REPLACE ({expand_template('coalesce(r.@, f.@) AS @', NUMERIC_COLUMNS + CATEGORICAL_COLUMNS)}) FROM {source} r, {fill_table} f"


def preprocessor_fit_ctes(trimmed: Sequence[str] = MEASURE_COLUMNS) -> str:
    """Build CTEs over ``sets``: ``train_fills``, ``kept`` (train rows after outlier removal), and their ``ranges`` and ``levels``."""
    return f"""
        train AS (FROM sets WHERE data_split = 'train'),
        train_fills AS MATERIALIZED ({fill_values_sql("train")}),
        labelled AS ({impute_sql("train", "train_fills")} WHERE heart_flag IS NOT NULL),
        {outlier_removal_ctes("kept", "labelled", trimmed)},
        ranges AS (SELECT {expand_template("min(@) AS @_low, max(@) AS @_high", NUMERIC_COLUMNS)} FROM kept),
        levels AS (
            SELECT {expand_template("coalesce(list_sort(list(DISTINCT @)), []) AS @_levels", ADMISSION_CATEGORIES)} FROM kept)"""


def feature_columns_sql(one_hot_condition: str = "entry = r.@") -> str:
    """Build the feature expressions for imputed rows ``r``. Requires ``ranges`` and ``levels`` in scope."""
    dummies = expand_template(
        f"list_transform(@_levels[2:], lambda entry: ({one_hot_condition})::INT)",
        ADMISSION_CATEGORIES,
        " || ",
    )
    return f"""{expand_template("(r.@ - @_low) / coalesce(nullif(@_high - @_low, 0), 1) AS @", NUMERIC_COLUMNS)},
        {GENDER_CODE} AS gender, {START_YEAR} AS anchor_year, {dummies} AS dummies"""


def standard_features_ctes(keys: str) -> str:
    """Build the ``features`` CTE from ``sets``, with train outliers removed and test imputed from its own statistics."""
    one_hot_condition = "entry = r.@ AND (data_split = 'train' OR entry <> smallest.@)"
    return f"""{preprocessor_fit_ctes()},
        test AS (FROM sets WHERE data_split = 'test'),
        test_fills AS MATERIALIZED ({fill_values_sql("test")}),
        test_rows AS MATERIALIZED ({impute_sql("test", "test_fills")} WHERE heart_flag IS NOT NULL),
        smallest AS (SELECT {expand_template("min(@) AS @", ADMISSION_CATEGORIES)} FROM test_rows),
        features AS MATERIALIZED (
            SELECT {keys}, data_split, {feature_columns_sql(one_hot_condition)}, heart_flag
            FROM (FROM kept UNION ALL FROM test_rows) r, ranges, levels, smallest)"""


def scoring(
    source: str, models: str = "(FROM saved_models ORDER BY model_id DESC LIMIT 1)"
) -> str:
    """Build CTEs ending in ``scored``: the source rows with ``model_id``, ``risk_score`` and ``prediction`` for each model."""
    return f"""
        numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source}),
        specs AS (SELECT model_id, unnest(model_inputs, recursive := true) FROM {models}),
        nodes AS MATERIALIZED (SELECT model_id, unnest(tree_nodes, recursive := true) FROM {models}),
        raw_inputs AS (
            SELECT row_no, specs.*,
                CASE column_name {expand_template("WHEN '@' THEN @::DOUBLE", NUMERIC_COLUMNS, " ")} END AS amount,
                coalesce(CASE column_name {expand_template("WHEN '@' THEN @", CATEGORICAL_COLUMNS, " ")} END, fill_text) AS word
            FROM numbered, specs),
        inputs AS MATERIALIZED (
            SELECT row_no, model_id, input_no, CASE input_kind
                WHEN 'scaled' THEN (if(isfinite(amount), amount, fill_number) - scale_min) / (scale_max - scale_min)
                WHEN 'gender' THEN CASE word WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE -1 END
                WHEN 'year' THEN coalesce(TRY_CAST(regexp_extract(word, '[0-9]{{4}}') AS DOUBLE), fill_number)
                ELSE if(word = category, 1, 0) END AS x
            FROM raw_inputs),
        walk AS (
            SELECT row_no, model_id, tree_no, node_no FROM numbered, nodes WHERE node_no = 0
            UNION ALL
            SELECT row_no, model_id, tree_no, if(x <= threshold, left_no, right_no)
            FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN inputs USING (row_no, model_id, input_no)),
        risks AS (
            SELECT row_no, model_id, avg(leaf_share) AS risk_score
            FROM walk JOIN nodes USING (model_id, tree_no, node_no) GROUP BY ALL),
        scored AS (SELECT *, (risk_score > 0.5)::INT AS prediction FROM numbered JOIN risks USING (row_no))"""


_FINITE_MEASURES = expand_template(
    "CASE WHEN isfinite(@) THEN @ END AS @", MEASURE_COLUMNS
)

RECORDS = f"records AS (SELECT * REPLACE ({_FINITE_MEASURES}) FROM curated_records)"
SETS = f"{RECORDS}, sets AS MATERIALIZED ({train_test_split_sql('records')})"
REQUESTS = (
    f"requests AS (SELECT DISTINCT * REPLACE ({_FINITE_MEASURES}) FROM score_requests)"
)

GENDER_CODE = "CASE r.gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE -1 END"
START_YEAR = "TRY_CAST(regexp_extract(r.anchor_year_group, '[0-9]{4}') AS DOUBLE)"

READINGS = f"""
    all_events AS (
        SELECT 'labevents' AS table_name, subject_id, itemid, charttime, valuenum FROM labevents
        UNION ALL SELECT 'chartevents', subject_id, itemid, charttime, valuenum FROM chartevents),
    readings AS (
        SELECT e.*, measure_name FROM all_events e JOIN d_items USING (itemid)
        WHERE isfinite(valuenum) AND measure_name IS NOT NULL),
    model_readings AS (FROM readings WHERE measure_name IN ({expand_template("'@'", MEASURES)}))"""
MAXIMA = expand_template("max(valuenum) FILTER (measure_name = '@') AS @_max", MEASURES)

LABELLED_PATIENTS = """
    case_codes AS (
        FROM diagnoses_icd
        WHERE (icd_version = 9 AND icd_code LIKE '410%') OR (icd_version = 10 AND icd_code LIKE 'I21%')),
    labelled_patients AS (
        SELECT *, (subject_id IN (SELECT subject_id FROM case_codes))::INT AS heart_flag,
            subject_id IN (SELECT subject_id FROM admissions) AS is_admitted
        FROM patients)"""

PATIENT_FEATURES = f"""{READINGS}, {LABELLED_PATIENTS},
    highest AS (
        SELECT subject_id, {expand_template("max(valuenum) FILTER (measure_name = '@') AS @_max", MEASURES + EXTRA_MEASURES)}
        FROM readings GROUP BY subject_id),
    first_stays AS (
        FROM admissions QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) = 1),
    patient_features AS (
        FROM labelled_patients LEFT JOIN first_stays USING (subject_id) LEFT JOIN highest USING (subject_id))"""

CONFUSION_COUNTS = """
    count(*) FILTER (prediction = 1 AND heart_flag = 1) AS tp,
    count(*) FILTER (prediction = 1 AND heart_flag = 0) AS fp,
    count(*) FILTER (prediction = 0 AND heart_flag = 1) AS fn,
    count(*) FILTER (prediction = 0 AND heart_flag = 0) AS tn"""
PRECISION_AND_RECALL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score"""
RATE_METRICS = f"""
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy, {PRECISION_AND_RECALL},
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""
