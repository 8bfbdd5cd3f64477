"""Streams end with the same table whatever the arrival order, batch sizes and stops."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from riskprep.sources.tables import SCHEMAS
from riskprep.streaming import bedside, bedside_sql, intake, intake_sql
from riskprep.streaming.runner import Pace
from tests.awkward_tables import START, make_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    settings,
    stopping_at,
    read_table_rows,
)

STREAMING_TABLES = ("labevents", "chartevents", "score_requests", "curated_documents")

# Each stream with its SQL and, if it merges instead of appending, the table that it merges into.
STREAMS = {
    intake.stream_ingest_documents: (intake_sql.FEATURE_STORE, None),
    intake.stream_score_requests: (intake_sql.REQUEST_SCORES, None),
    intake.stream_request_quality: (intake_sql.REQUEST_QUALITY, "request_quality"),
    bedside.stream_patient_maxima: (bedside_sql.PATIENT_MAXIMA, "live_maxima"),
    bedside.stream_hourly_vitals: (bedside_sql.HOURLY_VITALS, "hourly_vitals"),
    bedside.stream_high_readings: (bedside_sql.HIGH_READINGS, None),
    bedside.stream_early_warning: (bedside_sql.FIRST_WARNINGS, "timelines"),
}


@pytest.fixture
def inbox(awkward_data, data_dir) -> str:
    """The static tables are complete, and nothing has arrived yet."""
    for table in SCHEMAS:
        if table in STREAMING_TABLES:
            Path(data_dir, f"{table}.parquet").mkdir(parents=True)
        else:
            add_rows(data_dir, table, read_table_rows(awkward_data, table))
    return data_dir


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_shuffled_arrivals_with_restarts(spark, awkward_data, inbox, workspace, stream):
    sql, merged_table = STREAMS[stream]

    def deliver(part: int) -> None:
        for table in STREAMING_TABLES:
            rows = read_table_rows(awkward_data, table)
            Random(0).shuffle(rows)
            add_rows(inbox, table, rows[part::3])

    assert stream(spark, inbox, workspace.root).count() == 0
    deliver(0)
    assert_matches_sql(stream(spark, inbox, workspace.root), sql, inbox)
    deliver(1)
    deliver(2)
    if merged_table:
        # The stop comes after the table has the batch but before Spark knows, so the batch is replayed.
        with stopping_at(merged_table, once_published=True), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            stream(spark, inbox, workspace.root, Pace(files_per_batch=1))
    assert_matches_sql(
        stream(spark, inbox, workspace.root, Pace(files_per_batch=1)), sql, awkward_data
    )


def test_late_readings_withdraw_and_move_a_warning(spark, data_dir, workspace):
    # The model is alarmed by a highest heart rate above 100, but no longer above 200.
    rate = {
        "column_name": "hr_max",
        "input_kind": "scaled",
        "fill_number": 0.0,
        "scale_min": 0.0,
        "scale_max": 1.0,
    }
    nodes = [
        {"input_no": 0, "threshold": 100.0, "left_no": 2, "right_no": 1},
        {"input_no": 0, "threshold": 200.0, "left_no": 3, "right_no": 4},
        *({"leaf_share": share} for share in (0.1, 0.9, 0.2)),
    ]
    tree = [
        {"tree_no": 0, "node_no": number, **node} for number, node in enumerate(nodes)
    ]
    add_rows(
        data_dir,
        "saved_models",
        [
            {
                "model_id": 1,
                "model_inputs": [{"input_no": 0, **rate}],
                "tree_nodes": tree,
            }
        ],
    )
    add_rows(data_dir, "d_items", [{"itemid": 1, "measure_name": "hr"}])
    add_rows(data_dir, "patients", [{"subject_id": number} for number in (1, 2, 3)])
    add_rows(data_dir, "admissions", [])
    add_rows(data_dir, "labevents", [])

    def warning_days(*readings: tuple[int, int, float]) -> dict[int, int]:
        events = [
            {
                "subject_id": subject_id,
                "itemid": 1,
                "charttime": START + timedelta(day),
                "valuenum": value,
            }
            for subject_id, day, value in readings
        ]
        add_rows(data_dir, "chartevents", events)
        warnings = bedside.stream_early_warning(
            spark, data_dir, workspace.root
        ).collect()
        return {row.subject_id: (row.alert_time - START).days for row in warnings}

    assert warning_days((1, 5, 150.0), (2, 5, 150.0), (3, 5, 150.0)) == {
        1: 5,
        2: 5,
        3: 5,
    }
    assert warning_days((1, 2, 250.0), (2, 2, 120.0)) == {2: 2, 3: 5}


def test_stays_and_patients_recorded_after_their_readings_count_as_in_a_fresh_run(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    outcomes = set()
    rows = make_edge_case_tables()
    late = {"admissions": rows["admissions"][3:], "patients": rows["patients"][25:]}
    arrivals = [
        {
            table: [row for row in rows[table] if row not in late.get(table, ())]
            for table in rows
        }
    ]
    for arrival in arrivals + [{table: late[table]} for table in late]:
        for table, new_rows in arrival.items():
            add_rows(data_dir, table, new_rows)
        warnings = bedside.stream_early_warning(spark, data_dir, output_dir)
        assert_matches_sql(warnings, bedside_sql.FIRST_WARNINGS, data_dir)
        outcomes.add(frozenset(warnings.collect()))
    assert len(outcomes) == 3


def test_requests_keep_their_first_model_until_it_is_upgraded(
    spark, awkward_data, inbox, workspace
):
    def models_used(request_id: int, **options: bool) -> list[int]:
        add_rows(
            inbox, "score_requests", [{"request_id": request_id, "sent_at": START}]
        )
        answers = intake.stream_score_requests(spark, inbox, workspace.root, **options)
        return [row.model_id for row in sorted(answers.collect())]

    assert models_used(1) == [40]
    add_rows(
        inbox,
        "saved_models",
        [{**read_table_rows(awkward_data, "saved_models")[0], "model_id": 41}],
    )
    assert models_used(2) == [40, 40]
    assert models_used(3, upgrade_model=True) == [40, 40, 41]


def test_a_stream_with_an_interval_keeps_running_until_it_is_stopped(
    spark, awkward_data, inbox, workspace
):
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            bedside.stream_patient_maxima,
            spark,
            inbox,
            workspace.root,
            Pace(interval="1 second"),
        )
        while not spark.streams.active and not job.done():
            wait([job], timeout=0.1)
        (query,) = spark.streams.active
        try:
            for table in ("labevents", "chartevents"):
                add_rows(inbox, table, read_table_rows(awkward_data, table))
                query.processAllAvailable()
            # A trigger that listed the folder just before the last file came can end the first wait early.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(job.result(), bedside_sql.PATIENT_MAXIMA, awkward_data)


def test_clock_hours_do_not_depend_on_the_session_time_zone(spark, awkward_data):
    # The events cover the hour that this zone skipped in March 2021.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(
            bedside.stream_hourly_vitals(spark, awkward_data),
            bedside_sql.HOURLY_VITALS,
            awkward_data,
        )


def test_state_is_kept_on_disk_and_the_session_is_left_as_it_was(
    spark, awkward_data, workspace
):
    before = spark.conf.getAll
    intake.stream_score_requests(spark, awkward_data, workspace.root)
    assert (
        "RocksDB"
        in Path(workspace.path("progress/request_scores/offsets/0")).read_text()
    )
    assert spark.conf.getAll == before
