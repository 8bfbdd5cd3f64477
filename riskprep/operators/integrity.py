"""Referential integrity and duplicate checks for the hospital tables."""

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
from riskprep.functions.literals import text
from riskprep.operators.crowding import hot_key_condition
from riskprep.operators.joins import lookup_join

_COUNT_COLUMNS = (
    "n_rows",
    "n_repeated",
    "n_unknown_patient",
    "n_no_admission",
    "n_wrong_patient",
    "n_outside_stay",
)
_REFERENCE_KEY = ("subject_id", "hadm_id", "moment")


def count_integrity_violations(
    tables: Mapping[str, DataFrame], patients_df: DataFrame, admissions_df: DataFrame
) -> DataFrame:
    """For each table, count duplicate rows and rows with an invalid patient, admission or timestamp.

    Full rows are shuffled once. Only counts per patient, admission and timestamp are joined to admissions, with
    skewed admissions handled by :func:`lookup_join`. Patients are joined only to per-patient totals.
    """
    references_df = union_all(
        _summarize_references(name, df) for name, df in tables.items()
    )
    stays_df = project(
        admissions_df, "hadm_id", "admittime", "dischtime", stay_subject_id="subject_id"
    )
    per_patient_df = aggregate(
        lookup_join(references_df, stays_df, ["hadm_id"], "left"),
        ["table_name", "subject_id"],
        n_rows="sum(n_rows)",
        n_repeated="sum(n_rows - n_distinct)",
        n_no_admission="sum(IF(stay_subject_id IS NULL, n_rows, 0))",
        n_wrong_patient="sum(IF(stay_subject_id != subject_id, n_rows, 0))",
        n_outside_stay="sum(IF(moment < admittime OR moment > dischtime, n_rows, 0))",
    )
    joined_df = per_patient_df.join(
        project(patients_df, "subject_id", is_known="true"), "subject_id", "left"
    )
    counts_df = project(joined_df, "*", n_unknown_patient="IF(is_known, 0, n_rows)")
    all_tables_df = create_small_dataframe(
        patients_df.sparkSession, ([name] for name in tables), "table_name string"
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
    return aggregate(union_all([counts_df, all_tables_df]), ["table_name"], **sum_exprs)


def _summarize_references(table_name: str, df: DataFrame) -> DataFrame:
    """Count a table's total and distinct rows per patient, admission and timestamp.

    Admissions use ``admittime`` as their timestamp, so it must also fall within the stay. Long strings such as
    notes are compared by SHA-256 digest to avoid shuffling the full text.
    """
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    df = with_columns(
        df,
        **{
            column: f"IF(octet_length({column}) < 64, {column}, sha2({column}, 256))"
            for column in string_columns
        },
    )
    time_columns = [
        column for column in ("charttime", "admittime") if column in df.columns
    ]
    keyed_df = project(
        df,
        "*",
        moment=time_columns[0] if time_columns else "CAST(NULL AS TIMESTAMP_NTZ)",
    ).drop(*time_columns[:1])
    return project(_count_per_reference(keyed_df), "*", table_name=text(table_name))


def _count_per_reference(df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_distinct`` for each reference key (patient, admission and timestamp).

    Duplicates share a reference key, so rows are partitioned by that key alone. This keeps rows charted together
    adjacent, which improves shuffle compression; the other timestamp columns directly follow the key for the same
    reason. Hot keys (e.g. from a stuck monitor) are grouped by all columns instead, which deduplicates map-side and
    spreads the remaining rows across partitions.
    """
    column_types = {
        column: dtype for column, dtype in df.dtypes if column not in _REFERENCE_KEY
    }
    sort_columns = sorted(
        column_types, key=lambda column: column_types[column] != "timestamp_ntz"
    )
    is_hot_key = hot_key_condition(df, _REFERENCE_KEY)

    window = f"OVER (PARTITION BY {', '.join(_REFERENCE_KEY)} ORDER BY {', '.join(sort_columns or _REFERENCE_KEY)})"
    running_count_exprs = {
        "n_rows": f"row_number() {window}",
        "n_distinct": f"dense_rank() {window}",
    }
    ranked_df = project(
        df.filter(f"NOT {is_hot_key}"),
        *_REFERENCE_KEY,
        **running_count_exprs,
        is_last=f"lead(false, 1, true) {window}",
    )
    hot_key_counts_df = aggregate(
        df.filter(is_hot_key), df.columns, n_copies="count(*)"
    )
    return union_all(
        [
            project(ranked_df.filter("is_last"), *_REFERENCE_KEY, *running_count_exprs),
            aggregate(
                hot_key_counts_df,
                _REFERENCE_KEY,
                n_rows="sum(n_copies)",
                n_distinct="count(*)",
            ),
        ]
    )
