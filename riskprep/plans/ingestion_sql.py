"""DuckDB reference queries for the CSV and document ingestion jobs."""

from riskprep.functions.csv_text import NA_VALUES
from riskprep.plans.shared_sql import (
    parse_decimal_sql,
    expand_template,
    train_test_split_sql,
)
from riskprep.schema import (
    CATEGORICAL_COLUMNS,
    DECLARED_NAMES,
    FEATURES,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    ROLES,
)

_DECLARED = "[" + expand_template("'@'", DECLARED_NAMES.values()) + "]"
_DECLARED_FEATURES = (
    "[" + expand_template("'@'", (DECLARED_NAMES[column] for column in FEATURES)) + "]"
)
_CELL = '("(?:[^"]|"")*"|[^",]*)'
_UNQUOTED = """if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)"""

_CSV_FILES = f"""
    split_lines AS (
        SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text, '{_CELL}(,{_CELL})*')
            THEN list_transform(regexp_extract_all(line_text || ',', '{_CELL},', 1), lambda cell: {_UNQUOTED})
            END AS cells
        FROM csv_lines),
    files AS (
        SELECT delivery_id, file_name, coalesce(any_value(cells) FILTER (line_no = 1), []) AS header,
            count(*) FILTER (line_no <> 1 AND line_text <> '') AS n_lines
        FROM split_lines GROUP BY delivery_id, file_name),
    loadable AS (
        SELECT delivery_id, file_name, line_no, header,
            list_transform(cells, lambda cell: if(cell IN ({expand_template("'@'", NA_VALUES)}), NULL, cell)) AS cells
        FROM split_lines JOIN files USING (delivery_id, file_name)
        WHERE line_no <> 1 AND len(cells) <= len(header))"""


def _csv_column_sql(column: str) -> str:
    cell_expr = f"cells[list_position(header, '{DECLARED_NAMES[column]}')]"
    return f"{parse_decimal_sql(cell_expr) if column in (LABEL, *NUMERIC_COLUMNS) else cell_expr} AS {column}"


LOADED_LINES = f"""
    WITH {_CSV_FILES}
    SELECT delivery_id, file_name, line_no, {", ".join(map(_csv_column_sql, DECLARED_NAMES))} FROM loadable"""

DELIVERY_VALIDATION = f"""
    WITH {_CSV_FILES},
    pairs AS (
        SELECT delivery_id, coalesce(a.header, []) AS train, coalesce(b.header, []) AS test,
            coalesce(a.n_lines, 0) AS train_rows, coalesce(b.n_lines, 0) AS test_rows
        FROM (SELECT DISTINCT delivery_id FROM files)
        LEFT JOIN (FROM files WHERE file_name = 'train.csv') a USING (delivery_id)
        LEFT JOIN (FROM files WHERE file_name = 'test.csv') b USING (delivery_id)),
    judged AS (
        SELECT *, concat_ws(' ',
            if(len(train) = 17, NULL, 'Columns are missing in training dataframe.'),
            if(len(test) = 17, NULL, 'Columns are missing in test dataframe.'),
            if(list_has_all(train, {_DECLARED_FEATURES}), NULL, 'Columns are missing in training dataframe.'),
            if(list_has_all(test, {_DECLARED_FEATURES}), NULL, 'Columns are missing in test dataframe.')) AS message
        FROM pairs)
    SELECT delivery_id, len(train)::INT AS train_columns, len(test)::INT AS test_columns, train_rows, test_rows,
        message = '' AS validation_status, message
    FROM judged"""

HEADER_DIFFERENCES = f"""
    WITH {_CSV_FILES},
    declared AS (
        SELECT unnest({_DECLARED}) AS column_name,
            unnest([{expand_template("'@'", (ROLES[column] for column in DECLARED_NAMES))}]) AS column_role)
    SELECT delivery_id, file_name, column_name, 'missing' AS problem, column_role
    FROM files, declared WHERE NOT list_contains(header, column_name)
    UNION
    SELECT *, 'extra', NULL FROM (SELECT delivery_id, file_name, unnest(header) AS column_name FROM files)
    WHERE NOT list_contains({_DECLARED}, column_name)"""

CSV_COLUMN_TYPES = f"""
    WITH {_CSV_FILES},
    header_cells AS (
        SELECT delivery_id, file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
        FROM files),
    below AS (
        SELECT header_cells.*, line_no, cells[column_no] AS cell
        FROM header_cells LEFT JOIN loadable USING (delivery_id, file_name))
    SELECT delivery_id, file_name, column_no, column_name, count(cell) AS n_filled,
        count(line_no) - count(cell) AS n_missing,
        CASE WHEN count(line_no) = 0 OR count({parse_decimal_sql("cell")}) < count(cell) THEN 'object'
            WHEN count(*) FILTER (NOT regexp_matches(cell, '[.eE]')) = count(line_no) THEN 'int'
            ELSE 'float' END AS inferred_type
    FROM below GROUP BY 1, 2, 3, 4"""

_OBJECTS = """objects AS MATERIALIZED (
    FROM curated_documents WHERE CASE WHEN json_valid(doc_json) THEN json_type(doc_json) = 'OBJECT' END)"""


def _document_column_sql(column: str) -> str:
    json_args = f"doc_json, '$.{DECLARED_NAMES[column]}'"
    if column in CATEGORICAL_COLUMNS:
        return f"if(json_type({json_args}) = 'VARCHAR', nullif(json_extract_string({json_args}), 'na'), NULL) AS {column}"
    return f"{parse_decimal_sql(f'json_extract_string({json_args})')} AS {column}"


TYPED_DOCUMENTS = f"""
    WITH {_OBJECTS}
    SELECT {KEY}, loaded_at::DATE AS load_day, {", ".join(map(_document_column_sql, (LABEL, *FEATURES)))} FROM objects"""

SPLIT_DOCUMENTS = f"SELECT {KEY}, data_split, {LABEL}, {expand_template('@', FEATURES)} FROM ({train_test_split_sql(f'({TYPED_DOCUMENTS})')})"

KEY_PROFILE = f"""
    WITH {_OBJECTS}
    SELECT entry.key AS doc_key,
        CASE WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
        count(*) AS n_documents, list_contains({_DECLARED}, entry.key) AS is_declared
    FROM objects, json_each(doc_json) entry GROUP BY ALL"""

DOCUMENT_QUALITY = f"""
    WITH {_OBJECTS},
    declared AS (SELECT unnest({_DECLARED}[2:]) AS column_name),
    fields AS (
        SELECT column_name, json_type(doc_json, '$.' || column_name) AS kind,
            json_extract_string(doc_json, '$.' || column_name) AS raw,
            column_name IN ({expand_template("'@'", CATEGORICAL_COLUMNS)}) AS is_category, {parse_decimal_sql("raw")} AS amount
        FROM objects, declared),
    judged AS (
        SELECT *, CASE WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'NULL' OR raw = 'na' THEN 'missing'
            WHEN is_category THEN if(kind = 'VARCHAR', 'valid', 'bad_type')
            WHEN amount IS NULL THEN 'bad_type'
            WHEN column_name IN ('heart_flag', 'anchor_age') AND amount <> trunc(amount) THEN 'bad_type'
            ELSE 'valid' END AS verdict
        FROM fields)
    SELECT column_name, {expand_template("count(*) FILTER (verdict = '@') AS n_@", ["absent", "missing", "valid", "bad_type"])},
        count(DISTINCT raw) FILTER (verdict = 'valid' AND is_category)
            + count(DISTINCT amount) FILTER (verdict = 'valid' AND NOT is_category) AS n_distinct
    FROM declared LEFT JOIN judged USING (column_name) GROUP BY column_name"""

CLEAN_LABELS = f"""
    WITH {_OBJECTS},
    parsed AS (
        SELECT record_id, json_extract_string(doc_json, '$.heart_flag') AS raw,
            CASE raw WHEN 'yes' THEN 0 WHEN 'no' THEN 1
                ELSE TRY_CAST(trunc({parse_decimal_sql("raw")}) AS INT) END AS heart_flag
        FROM objects)
    SELECT record_id, heart_flag, raw IN ('yes', 'no') AS from_word,
        CASE heart_flag WHEN 0 THEN 'yes' WHEN 1 THEN 'no' END AS label_word
    FROM parsed WHERE heart_flag IS NOT NULL"""
