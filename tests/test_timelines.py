"""Timeline replay uses few shuffles and handles edge cases identically for hot-key and regular patients."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from riskprep.learners.model import RiskModel
from riskprep.plans.scoring import backtest_early_warning
from riskprep.runtime import materialize
from riskprep.streaming.bedside import stream_early_warning
from tests.awkward_tables import START
from tests.support import add_rows, get_query_plan, settings, get_shuffle_keys

# All patients, admissions and readings are synthetic. With many background patients, no test patient is a hot key.
BACKGROUND_PATIENT_IDS = range(1000, 2000)
parametrize_background_patients = pytest.mark.parametrize(
    "quiet", [(), BACKGROUND_PATIENT_IDS], ids=["crowded", "ordinary"]
)


def at(hour):
    return None if hour is None else START + timedelta(hours=hour)


def patient(subject_id, age=None):
    return {"subject_id": subject_id, "anchor_age": age}


def make_admission(subject_id, hadm_id, admit_hour, discharge_hour=None, race=None):
    return {
        "subject_id": subject_id,
        "hadm_id": hadm_id,
        "admittime": at(admit_hour),
        "dischtime": at(discharge_hour),
        "race": race,
    }


def make_heart_rate_event(subject_id, hour, value):
    return {
        "subject_id": subject_id,
        "itemid": 1,
        "charttime": at(hour),
        "valuenum": float(value),
    }


def add_hospital_data(
    data_dir, background_ids, patients=(), admissions=(), hr_events=()
):
    """Write test tables and a model that adds 0.3 for heart rate above 100, 0.23 for age above 60 and 0.25 for race A."""
    unscaled = {
        "input_kind": "scaled",
        "fill_number": 0.0,
        "scale_min": 0.0,
        "scale_max": 1.0,
    }
    rules = [
        ({"column_name": "hr_max", **unscaled}, 100.0, 0.9),
        ({"column_name": "anchor_age", **unscaled}, 60.0, 0.69),
        (
            {
                "column_name": "race",
                "input_kind": "dummy",
                "fill_text": "B",
                "category": "A",
            },
            0.5,
            0.75,
        ),
    ]
    inputs, nodes = [], []
    for n, (feature, threshold, leaf_value) in enumerate(rules):
        split = {"input_no": n, "threshold": threshold, "left_no": 1, "right_no": 2}
        tree = [split, {"leaf_share": 0.0}, {"leaf_share": leaf_value}]
        inputs.append({"input_no": n, **feature})
        nodes += [
            {"tree_no": n, "node_no": node_no, **node}
            for node_no, node in enumerate(tree)
        ]
    tables = {
        "saved_models": [{"model_id": 1, "model_inputs": inputs, "tree_nodes": nodes}],
        "d_items": [{"itemid": 1, "measure_name": "hr"}],
        "patients": [*patients, *map(patient, background_ids)],
        "admissions": [*admissions, *(make_admission(n, n, 0) for n in background_ids)],
        "chartevents": [
            *hr_events,
            *(make_heart_rate_event(n, 1, 60) for n in background_ids),
        ],
        "labevents": [],
        "diagnoses_icd": [],
    }
    for table, rows in tables.items():
        add_rows(data_dir, table, rows)


def get_shuffle_keys_before_scoring(job, spark, data_dir):
    """Run the job and return the shuffle keys of its scoring input since the last materialization."""
    with patch.object(
        RiskModel, "score", autospec=True, side_effect=RiskModel.score
    ) as score_spy:
        job(spark, data_dir)
    return get_shuffle_keys(score_spy.call_args.args[1])


def test_timeline_features_need_one_shuffle_without_skew(spark, data_dir):
    add_hospital_data(data_dir, BACKGROUND_PATIENT_IDS)
    assert get_shuffle_keys_before_scoring(stream_early_warning, spark, data_dir) == [
        ("subject_id",)
    ]


@parametrize_background_patients
def test_warnings_handle_null_keys_null_timestamps_and_duplicate_ids(
    spark, data_dir, quiet
):
    # Patient 1 has a reading and an admission with null timestamps, 2 is duplicated,
    # 3 has two simultaneous admissions, and 4 is missing from the patients table.
    patients = [
        patient(None, 70),
        patient(1, 70),
        patient(2, 50),
        patient(2, 70),
        patient(3),
    ]
    admissions = [
        make_admission(1, 1, None, race="A"),
        make_admission(3, 3, 30, race="A"),
        make_admission(3, 2, 30, race="B"),
        make_admission(4, 4, 0, race="A"),
    ]
    hr_events = [
        make_heart_rate_event(1, None, 150),
        make_heart_rate_event(1, 1, 60),
        make_heart_rate_event(1, 50, 150),
        make_heart_rate_event(3, 60, 60),
    ]
    hr_events += [
        make_heart_rate_event(subject_id, 2, 150) for subject_id in (None, 2, 3, 4)
    ]
    add_hospital_data(data_dir, quiet, patients, admissions * 2, hr_events * 2)
    assert sorted(stream_early_warning(spark, data_dir).collect()) == [
        (1, at(50), pytest.approx(0.53)),
        (2, at(2), pytest.approx(0.53)),
        (3, at(60), pytest.approx(0.55)),
    ]


def test_backtest_shuffles_by_patient_then_by_admission_without_skew(spark, data_dir):
    upstream_shuffle_keys = []

    def record_shuffles_and_materialize(df):
        upstream_shuffle_keys.extend(get_shuffle_keys(df))
        return materialize(df)

    add_hospital_data(data_dir, BACKGROUND_PATIENT_IDS)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        patch(
            "riskprep.operators.timelines.materialize", record_shuffles_and_materialize
        ),
    ):
        assert (
            get_shuffle_keys_before_scoring(backtest_early_warning, spark, data_dir)
            == [("hadm_id",)] * 2
        )
    assert upstream_shuffle_keys == [
        ("subject_id", "charttime"),
        ("subject_id",),
        ("subject_id",),
    ]


def get_control_outcomes(spark, data_dir, background_ids):
    """Return total, scored and warned control admissions and median hours by threshold, excluding background patients."""
    controls = (
        backtest_early_warning(spark, data_dir).filter("heart_flag = 0").collect()
    )
    return {
        row[0]: (
            row.n_stays - len(background_ids),
            row.n_scored - len(background_ids),
            *row[4:],
        )
        for row in controls
    }


@parametrize_background_patients
def test_backtest_handles_null_keys_null_timestamps_and_overlapping_admissions(
    spark, data_dir, quiet
):
    patients = [patient(None, 70), patient(1), patient(2, 50), patient(2, 70)]
    admissions = [
        make_admission(1, 1, 0, 30, race="A"),
        make_admission(1, 2, 10),
        make_admission(2, 3, 0, 30),
        make_admission(3, 4, 0, 30),
    ]
    unscored_admissions = [
        make_admission(1, 5, None, 30),
        make_admission(1, None, 0, 30),
        make_admission(None, 6, 0, 30),
        make_admission(1, 7, 30, 0),
    ]
    hr_events = [
        make_heart_rate_event(1, None, 150),
        make_heart_rate_event(1, 2, 60),
        make_heart_rate_event(1, 30, 150),
        make_heart_rate_event(None, 2, 150),
        make_heart_rate_event(2, 4, 150),
    ]
    add_hospital_data(
        data_dir,
        quiet,
        patients,
        admissions + unscored_admissions,
        [*hr_events, make_heart_rate_event(3, 0, 60), make_heart_rate_event(3, 31, 150)]
        * 2,
    )
    outcomes = get_control_outcomes(spark, data_dir, quiet)
    assert (outcomes[20], outcomes[50], outcomes[60]) == (
        (8, 4, 3, 4),
        (8, 4, 2, 17),
        (8, 4, 0, None),
    )


def test_duplicate_admission_ids_give_same_outcomes_with_and_without_skew(
    spark, tmp_path
):
    admissions = [
        make_admission(1, 1, 0, 25),
        make_admission(1, 1, 48),
        make_admission(2, 2, 0),
        make_admission(2, 2, 0),
    ]
    hr_events = [
        make_heart_rate_event(1, 1, 60),
        make_heart_rate_event(1, 26, 200),
        make_heart_rate_event(1, 50, 150),
        make_heart_rate_event(2, 3, 150),
    ]
    outcomes = []
    for background_ids in ((), BACKGROUND_PATIENT_IDS):
        data_dir = str(tmp_path / f"among_{len(background_ids)}")
        add_hospital_data(data_dir, background_ids, [], admissions, hr_events)
        outcomes.append(get_control_outcomes(spark, data_dir, background_ids))
    assert outcomes[0] == outcomes[1] and outcomes[0][20][:2] == (4, 4)


def test_hot_key_patient_days_are_joined_across_all_partitions(spark, data_dir):
    add_hospital_data(
        data_dir,
        (),
        [],
        [make_admission(1, 1, 0), make_admission(1, 2, 0)],
        [make_heart_rate_event(1, 24 * day, day) for day in range(50)],
    )
    with patch(
        "riskprep.operators.timelines.materialize", side_effect=materialize
    ) as materialize_spy:
        backtest_early_warning(spark, data_dir)
    partition_ids = (
        materialize_spy.call_args.args[0].selectExpr("spark_partition_id()").collect()
    )
    assert len(set(partition_ids)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_scored_admissions_are_materialized_before_aggregation(spark, data_dir):
    add_hospital_data(data_dir, BACKGROUND_PATIENT_IDS)
    with patch(
        "riskprep.plans.scoring.materialize", side_effect=materialize
    ) as materialize_spy:
        backtest_early_warning(spark, data_dir)
    plan = get_query_plan(materialize_spy.call_args_list[0].args[0])
    assert "Window" in plan and "Aggregate" not in plan
