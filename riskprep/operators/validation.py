"""Schema validation for train and test splits.

A split passes if it has the declared number of columns and includes every feature. Validation only
produces a report; the next stage enforces it by calling :func:`raise_if_invalid`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from riskprep.errors import ValidationError
from riskprep.frames import aggregate, collect_aggregates, project
from riskprep.functions.literals import text, string_array
from riskprep.operators.deliveries import FILE, summarize_files
from riskprep.operators.profiling import numeric_columns
from riskprep.schema import (
    DECLARED_NAMES,
    FEATURES,
    IS_TRAIN,
    RECORD_TABLE,
    ROLES,
    SPLIT,
    TableSpec,
)

# Error text appended to the report's message for each failed check, by split.
MESSAGES = {
    "train": "Columns are missing in training dataframe.",
    "test": "Columns are missing in test dataframe.",
}


def validate_columns(
    train_columns: Sequence[str],
    test_columns: Sequence[str],
    spec: TableSpec = RECORD_TABLE,
) -> dict[str, Any]:
    """Validate the train and test column names and return a report. The key and label are also required."""
    splits = {"train": train_columns, "test": test_columns}
    required = (spec.key, spec.label, *spec.features)
    missing = {
        split: [column for column in required if column not in columns]
        for split, columns in splits.items()
    }
    failed_splits = [
        split for split, columns in splits.items() if len(columns) != len(spec.columns)
    ]
    failed_splits += [split for split in splits if missing[split]]
    message = " ".join(MESSAGES[split] for split in failed_splits)
    return {
        "validation_status": not failed_splits,
        "message": message,
        "missing_features": missing,
    }


def validate_splits(
    df: DataFrame,
    spec: TableSpec,
    required: Sequence[str],
    measures: Sequence[str] = (),
) -> dict[str, Any]:
    """Validate stored rows with a ``data_split`` and return a report that includes the train set's non-null counts.

    Typed rows have a column even for a field that is absent from every document, so a ``required`` column also counts
    as missing if it is all null in the train set. Validation also fails if a numeric feature has a non-numeric type,
    or if ``measures`` are given and none of them has a value in the train set.
    """
    columns = df.drop(SPLIT).columns
    present = [
        column for column in (spec.key, spec.label, *spec.features) if column in columns
    ]
    non_null_counts = collect_aggregates(
        df.filter(IS_TRAIN), **{column: f"count({column})" for column in present}
    ).asDict()
    all_null = [column for column in present if not non_null_counts[column]]
    report = validate_columns(
        [name for name in columns if name not in required or name not in all_null],
        columns,
        spec,
    )

    errors = [report["message"]] if report["message"] else []
    if non_numeric := [
        name
        for name in spec.numeric
        if name in present and name not in numeric_columns(df)
    ]:
        errors.append(f"Columns are not numeric: {', '.join(non_numeric)}.")
    if measures and set(measures) <= set(all_null):
        errors.append("No measure has a value in the train set.")
    result = {"validation_status": not errors, "message": " ".join(errors)}
    return (
        report
        | result
        | {"n_filled_in_train": non_null_counts, "empty_in_train": all_null}
    )


def raise_if_invalid(report: Mapping[str, Any]) -> None:
    if not report["validation_status"]:
        raise ValidationError(report["message"])


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Validate the ``train.csv`` and ``test.csv`` of every delivery, and report their row and column counts."""
    features = string_array(DECLARED_NAMES[column] for column in FEATURES)
    agg_exprs = {}
    for split in MESSAGES:
        is_split_file = f"file_name = '{split}.csv'"
        agg_exprs[f"{split}_columns"] = (
            f"max(IF({is_split_file}, array_size(names), 0))"
        )
        agg_exprs[f"{split}_rows"] = f"sum(IF({is_split_file}, n_lines, 0))"
        agg_exprs[f"{split}_is_named"] = (
            f"bool_or({is_split_file} AND array_size(array_except({features}, names)) = 0)"
        )
    checks = [(split, f"{split}_columns = {len(DECLARED_NAMES)}") for split in MESSAGES]
    checks += [(split, f"{split}_is_named") for split in MESSAGES]
    error_exprs = ", ".join(
        f"IF({condition}, NULL, {text(MESSAGES[split])})" for split, condition in checks
    )
    return project(
        aggregate(summarize_files(lines), ["delivery_id"], **agg_exprs),
        "delivery_id",
        "train_columns",
        "test_columns",
        "train_rows",
        "test_rows",
        validation_status=" AND ".join(condition for _, condition in checks),
        message=f"concat_ws(' ', {error_exprs})",
    )


def find_header_differences(lines: DataFrame) -> DataFrame:
    """List each file's missing columns, with their roles, and any extra columns that are not declared."""
    declared = string_array(DECLARED_NAMES.values())
    roles = f"map_from_arrays({declared}, {string_array(ROLES[column] for column in DECLARED_NAMES)})"
    symmetric_diff = (
        f"concat(array_except({declared}, names), array_except(names, {declared}))"
    )
    return project(
        project(
            summarize_files(lines), *FILE, column_name=f"explode({symmetric_diff})"
        ),
        "*",
        problem=f"IF(array_contains({declared}, column_name), 'missing', 'extra')",
        column_role=f"try_element_at({roles}, column_name)",
    )
