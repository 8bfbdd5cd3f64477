"""Parse and profile patient documents: JSON strings in ``doc_json`` whose keys and types vary by document."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskprep.frames import (
    aggregate,
    with_columns,
    project,
    create_small_dataframe,
    union_all,
)
from riskprep.functions.categories import encode_category, decode_category
from riskprep.functions.json_text import (
    json_type,
    parse_with_checksum,
    string_value,
    unwrap_if_valid,
)
from riskprep.functions.literals import text, string_array
from riskprep.functions.numbers import (
    finite_or_default,
    is_finite,
    parse_decimal,
    truncate_to_int,
)
from riskprep.schema import (
    CATEGORICAL_COLUMNS,
    DECLARED_NAMES,
    FEATURES,
    KEY,
    LABEL,
    LABEL_CODES,
    NUMERIC_COLUMNS,
)

# Sentinel string that documents use for a missing value.
MISSING_VALUE_MARKER = "na"

_BODY_COLUMNS = (LABEL, *FEATURES)
_INTEGER_COLUMNS = (LABEL, "anchor_age")


def parse_documents(documents_df: DataFrame, schema: str) -> DataFrame:
    """Add ``document``: ``doc_json`` parsed as a struct or map, or null if it is not a valid JSON object.

    String fields hold the text of any JSON value; variant fields also preserve its type.
    """
    checksummed_df = project(
        documents_df, "*", sealed=parse_with_checksum("doc_json", schema)
    )
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the JSON.
    return project(
        checksummed_df,
        *documents_df.columns,
        document=f"explode(array({unwrap_if_valid('sealed', 'doc_json')}))",
    )


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the label and numeric columns from string to double; invalid and non-finite values become null."""
    columns = (LABEL, *NUMERIC_COLUMNS)
    parsed_df = with_columns(
        df, **{column: parse_decimal(column) for column in columns}
    )
    return with_columns(
        parsed_df, **{column: finite_or_default(column) for column in columns}
    )


def parse_typed_records(documents_df: DataFrame) -> DataFrame:
    """Add ``is_readable`` and one typed column for the label and for each feature.

    Numeric values may be JSON numbers or decimal strings; categorical values must be JSON strings. Keys must
    match the declared names exactly, and all other keys are dropped.
    """
    field_types = {
        column: "variant" if column in CATEGORICAL_COLUMNS else "string"
        for column in _BODY_COLUMNS
    }
    field_exprs = {
        column: f"document.{DECLARED_NAMES[column]}" for column in field_types
    }
    parsed_df = parse_documents(documents_df, _build_struct_schema(field_types))
    fields_df = project(
        parsed_df,
        *documents_df.columns,
        is_readable="document IS NOT NULL",
        **field_exprs,
    )
    strings_df = with_columns(
        fields_df,
        **{
            column: (
                string_value(column)
                if column in CATEGORICAL_COLUMNS
                else f"string({column})"
            )
            for column in field_exprs
        },
    )
    return cast_numeric_columns(
        with_columns(
            strings_df,
            **{
                column: f"nullif({column}, '{MISSING_VALUE_MARKER}')"
                for column in CATEGORICAL_COLUMNS
            },
        )
    )


def read_labels(documents_df: DataFrame) -> DataFrame:
    """Extract each document's integer label, with a ``label_state`` that gives the reason for a null label.

    The states are 'usable', 'missing', 'unreadable' and 'no_document'.
    """
    raw_df = project(
        parse_documents(documents_df, _build_struct_schema({LABEL: "string"})),
        KEY,
        is_readable="document IS NOT NULL",
        raw_label=f"document.{DECLARED_NAMES[LABEL]}",
    )
    parsed_df = project(
        raw_df,
        "*",
        as_number=parse_decimal("raw_label"),
        as_word=encode_category("raw_label", LABEL_CODES),
    )
    labelled_df = project(
        parsed_df, "*", **{LABEL: f"coalesce(as_word, {truncate_to_int('as_number')})"}
    )
    return project(
        labelled_df,
        KEY,
        LABEL,
        from_word="as_word IS NOT NULL",
        label_word=decode_category(LABEL, LABEL_CODES),
        label_state=f"""CASE
            WHEN {LABEL} IS NOT NULL THEN 'usable'
            WHEN NOT is_readable THEN 'no_document'
            WHEN raw_label IS NULL OR raw_label = '{MISSING_VALUE_MARKER}' THEN 'missing'
            ELSE 'unreadable'
        END""",
    )


def count_key_types(documents_df: DataFrame) -> DataFrame:
    """Count parseable documents by top-level key and JSON type."""
    entries_df = parse_documents(documents_df, "map<string, variant>").selectExpr(
        "explode(document) AS (doc_key, value)"
    )
    typed_df = project(entries_df, "doc_key", json_type=json_type("value"))
    counts_df = aggregate(typed_df, ["doc_key", "json_type"], n_documents="count(*)")
    return project(
        counts_df,
        "*",
        is_declared=f"array_contains({string_array(DECLARED_NAMES.values())}, doc_key)",
    )


def profile_value_quality(documents_df: DataFrame) -> DataFrame:
    """For each declared key, count the parseable documents that omit it or have a missing, valid or invalid value."""
    field_names = [DECLARED_NAMES[column] for column in _BODY_COLUMNS]
    documents_df = parse_documents(
        documents_df, _build_struct_schema(dict.fromkeys(_BODY_COLUMNS, "variant"))
    )
    field_structs = ", ".join(
        f"struct({text(name)} AS column_name, document.{name} AS value)"
        for name in field_names
    )
    values_df = documents_df.filter("document IS NOT NULL").selectExpr(
        f"inline(array({field_structs}))"
    )

    is_categorical = f"array_contains({string_array(CATEGORICAL_COLUMNS)}, column_name)"
    allows_fraction = (
        f"NOT array_contains({string_array(_INTEGER_COLUMNS)}, column_name)"
    )
    strings_df = project(values_df, "*", raw="string(value)")
    parsed_df = project(
        strings_df, "*", parsed=f"IF({is_categorical}, NULL, {parse_decimal('raw')})"
    )
    validated_df = project(
        parsed_df,
        "column_name",
        is_absent="value IS NULL",
        is_missing=f"value IS NOT NULL AND (raw IS NULL OR raw = '{MISSING_VALUE_MARKER}')",
        category=f"IF({is_categorical} AND raw != '{MISSING_VALUE_MARKER}', {string_value('value')}, NULL)",
        amount=f"IF({is_finite('parsed')} AND ({allows_fraction} OR parsed = rint(parsed)), parsed, NULL)",
    )
    value_counts_df = aggregate(
        validated_df, validated_df.columns, n_documents="count(*)"
    )

    all_fields_df = create_small_dataframe(
        documents_df.sparkSession,
        ([name] for name in field_names),
        "column_name string",
    )
    is_valid = "(category IS NOT NULL OR amount IS NOT NULL)"
    return aggregate(
        union_all([value_counts_df, all_fields_df]),
        ["column_name"],
        n_absent="sum(IF(is_absent, n_documents, 0))",
        n_missing="sum(IF(is_missing, n_documents, 0))",
        n_valid=f"sum(IF({is_valid}, n_documents, 0))",
        n_bad_type=f"sum(IF(NOT (is_absent OR is_missing OR {is_valid}), n_documents, 0))",
        n_distinct=f"count_if({is_valid})",
    )


def _build_struct_schema(field_types: Mapping[str, str]) -> str:
    """Build a DDL struct schema for the given columns, using their declared names."""
    return f"struct<{', '.join(f'{DECLARED_NAMES[column]}: {dtype}' for column, dtype in field_types.items())}>"
