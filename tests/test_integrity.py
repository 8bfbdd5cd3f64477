"""Tests for integrity counts on edge-case rows and for the shuffle keys that co-locate events charted together."""

import math
from datetime import timedelta

import pytest

from riskprep.operators.integrity import count_integrity_violations
from riskprep.sources.tables import Tables
from tests.awkward_tables import START
from tests.support import add_rows, get_shuffle_keys

# The patient, admission, events and notes in these tests are all synthetic.
PATIENT = {"subject_id": 1}
ADMISSION = {
    **PATIENT,
    "hadm_id": 10,
    "admittime": START,
    "dischtime": START + timedelta(days=1),
}
EVENT = {**PATIENT, "hadm_id": 10, "charttime": START, "itemid": 1}
VALID_EVENTS = [
    {**EVENT, "charttime": START + timedelta(seconds=1 + n // 2), "itemid": n % 2}
    for n in range(4000)
]
JOIN_KEYS = ("subject_id", "hadm_id", "moment")


def build_integrity_report(
    spark, data_dir, events, admissions=(ADMISSION,), patients=(PATIENT,)
):
    for table, rows in {
        "chartevents": events[::2],
        "admissions": admissions,
        "patients": patients,
    }.items():
        add_rows(data_dir, table, list(rows))
    add_rows(data_dir, "chartevents", events[1::2])
    tables = Tables(spark, data_dir)
    return count_integrity_violations(
        {"chartevents": tables["chartevents"]}, tables["patients"], tables["admissions"]
    )


def test_unskewed_rows_are_shuffled_by_join_keys_only(spark, data_dir):
    keys = get_shuffle_keys(build_integrity_report(spark, data_dir, VALID_EVENTS))
    assert [key for key in keys if "hadm_id" in key] == [JOIN_KEYS]


def test_rows_with_skewed_join_key_are_shuffled_by_all_columns(spark, data_dir):
    hot_key_events = [EVENT] * 500 + [
        {**EVENT, "valuenum": float(n)} for n in range(500)
    ]
    report_df = build_integrity_report(spark, data_dir, VALID_EVENTS + hot_key_events)
    assert any("valuenum" in key for key in get_shuffle_keys(report_df))
    assert report_df.first()[1:] == (5000, 499, 0, 0, 0, 0)


@pytest.mark.usefixtures("both_plans")
@pytest.mark.parametrize("others", [[], VALID_EVENTS], ids=["crowded", "ordinary"])
def test_duplicate_counts_are_exact_for_nulls_zeros_and_long_notes(
    spark, data_dir, others
):
    overrides = [
        *({"valuenum": value} for value in (None, math.nan, math.inf, 0.0)),
        *(
            {"value_text": note}
            for note in ("", " ", "a", "A", "x" * 99 + "1", "x" * 99 + "2")
        ),
        *({column: None} for column in ("subject_id", "hadm_id", "charttime")),
        {"storetime": START},
        {"subject_id": 2},
        {"hadm_id": 11},
        {"charttime": START - timedelta(microseconds=1)},
    ]
    distinct = [{}, *({**EVENT, **override} for override in overrides)]
    events = (
        distinct
        + distinct[::-1]
        + [{**EVENT, "valuenum": value} for value in (-0.0, -math.nan)]
    )
    assert build_integrity_report(spark, data_dir, events + others).first()[1:] == (
        38 + len(others),
        20,
        6,
        6,
        2,
        2,
    )


def test_duplicate_admissions_and_patients_fan_out_row_counts(spark, data_dir):
    admissions = [ADMISSION, {**ADMISSION, "subject_id": 2}]
    patients = [PATIENT] * 3
    report_df = build_integrity_report(
        spark, data_dir, VALID_EVENTS + VALID_EVENTS[:1], admissions, patients
    )
    assert report_df.first()[1:] == (6 * 4001, 6, 0, 0, 3 * 4001, 0)
