"""Streaming jobs for lab results and bedside observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import aggregate, project, union_all
from riskprep.functions.literals import number
from riskprep.operators.joins import lookup_join
from riskprep.operators.readings import aggregate_maxima, to_readings
from riskprep.operators.timelines import (
    STAY_STRUCT,
    build_change_point_features,
    find_change_points,
)
from riskprep.runtime import materialize
from riskprep.schema import DEMOGRAPHICS, MEASURE_COLUMNS, MEASURES, max_column
from riskprep.sources.merge_table import MergeTable
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace
from riskprep.streaming.baselines import load_or_fit_fences, load_pinned_model
from riskprep.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to_table,
    deduplicate_stream,
    merge_into_table,
)

_MAXIMA_MERGE_RULES = {column: f"max({column})" for column in MEASURE_COLUMNS}
_HOURLY_MERGE_RULES = {
    "n_readings": "sum(n_readings)",
    "min_value": "min(min_value)",
    "max_value": "max(max_value)",
    "total": "sum(total)",
}


def stream_patient_maxima(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each patient's latest reading time and maxima of the eight model measures into ``live_maxima``."""
    merge_rules = _MAXIMA_MERGE_RULES | {"last_time": "max(last_time)"}
    table = MergeTable(
        Workspace.open(spark, output_dir), "live_maxima", ["subject_id"], merge_rules
    )

    def aggregate_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        return aggregate_maxima(batch_df, ["subject_id"], last_time="max(charttime)")

    return merge_into_table(
        _read_readings_stream(Tables(spark, data_dir), pace),
        table,
        aggregate_batch,
        pace,
    )


def stream_hourly_vitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate bedside readings by patient, measure and clock hour into ``hourly_vitals``.

    Readings are deduplicated, and a late-arriving reading updates the hour of its event time.
    """
    tables = Tables(spark, data_dir)
    group_keys = ["subject_id", "measure_name", "hour_start"]
    readings_df = _normalize_negative_zero(
        to_readings(
            tables.stream("chartevents", pace.files_per_batch), tables["d_items"]
        )
    )

    def aggregate_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        # date_trunc would convert through the session time zone and shift hours that fall in a DST gap.
        hour_start_expr = "CAST(CAST(charttime AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(charttime))"
        return aggregate(
            project(batch_df, "*", hour_start=hour_start_expr),
            group_keys,
            n_readings="count(*)",
            min_value="min(valuenum)",
            max_value="max(valuenum)",
            total="sum(valuenum)",
        )

    table = MergeTable(
        Workspace.open(spark, output_dir),
        "hourly_vitals",
        group_keys,
        _HOURLY_MERGE_RULES,
    )
    deduplicated_df = deduplicate_stream(
        readings_df, ["subject_id", "itemid", "charttime", "valuenum"]
    )
    hourly_df = merge_into_table(deduplicated_df, table, aggregate_batch, pace)
    return project(
        hourly_df,
        *group_keys,
        "n_readings",
        "min_value",
        "max_value",
        mean_value="total / n_readings",
    )


def stream_high_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated readings that exceed the upper outlier fence to ``high_readings``.

    The fences are fitted on the curated records and pinned on the first run.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    fences = load_or_fit_fences(workspace, "reading_fences", tables, MEASURE_COLUMNS)
    fence_entries = ", ".join(
        f"'{name}', {number(fences[max_column(name)].upper)}" for name in MEASURES
    )
    dedup_keys = ["subject_id", "measure_name", "charttime", "valuenum"]
    readings_df = project(
        _read_readings_stream(tables, pace),
        *dedup_keys,
        upper_fence=f"map({fence_entries})[measure_name]",
    )
    outliers_df = deduplicate_stream(
        readings_df.filter("valuenum > upper_fence"), dedup_keys
    )
    return append_to_table(outliers_df, workspace, "high_readings", pace)


def stream_early_warning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    registry_dir: str | None = None,
) -> DataFrame:
    """Record a warning when a patient's risk score, recomputed at each reading, first exceeds 0.5.

    A late-arriving reading, admission or patient record changes the patient's subsequent history, so it can move
    or retract a warning. All four tables are therefore streamed into the persisted ``timelines`` table, and each
    micro-batch rescores the timelines of the affected patients. The model is selected as in ``predict_batch`` and
    pinned on the first run. Upserts into ``warnings``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    _, model = load_pinned_model(workspace, "warning_model", tables, registry_dir)
    attribute_aggs = {"stay": "max(stay)", "patient": "max(patient)"}
    timelines = MergeTable(
        workspace,
        "timelines",
        ["subject_id", "charttime"],
        _MAXIMA_MERGE_RULES | attribute_aggs,
    )

    def rescore_patients(batch_df: DataFrame, batch_id: int) -> DataFrame:
        updates_df = materialize(
            aggregate_maxima(batch_df, timelines.keys, **attribute_aggs)
        )
        timelines.merge(batch_id, updates_df)
        affected_ids_df = project(updates_df, "subject_id").distinct()
        history_df = materialize(
            lookup_join(
                timelines.read(near=updates_df), affected_ids_df, ["subject_id"], "semi"
            )
        )
        scored_df = model.score(
            build_change_point_features(find_change_points(history_df)), *timelines.keys
        )
        return aggregate(
            project(scored_df, "*", alert_time="IF(prediction = 1, charttime, NULL)"),
            ["subject_id"],
            alert_time="min(alert_time)",
            risk_score="min_by(risk_score, alert_time)",
            batch_no=f"{batch_id}L",
        )

    merge_rules = {
        name: f"max_by({name}, batch_no)"
        for name in ("alert_time", "risk_score", "batch_no")
    }
    table = MergeTable(workspace, "warnings", ["subject_id"], merge_rules)
    warnings_df = merge_into_table(
        _read_timeline_stream(tables, pace), table, rescore_patients, pace
    )
    return warnings_df.filter("alert_time IS NOT NULL").drop("batch_no")


def _read_timeline_stream(tables: Tables, pace: Pace) -> DataFrame:
    """Stream the union of readings, ``stay`` rows at their admission time, and ``patient`` rows with no timestamp."""
    admissions_df, patients_df = (
        tables.stream(name, pace.files_per_batch) for name in ("admissions", "patients")
    )
    return union_all(
        [
            _read_readings_stream(tables, pace),
            project(
                admissions_df, "subject_id", charttime="admittime", stay=STAY_STRUCT
            ),
            project(
                patients_df, "subject_id", patient=f"struct({', '.join(DEMOGRAPHICS)})"
            ),
        ]
    )


def _read_readings_stream(tables: Tables, pace: Pace) -> DataFrame:
    return _normalize_negative_zero(
        to_readings(
            tables.event_stream(pace.files_per_batch), tables["d_items"], MEASURES
        )
    )


def _normalize_negative_zero(readings_df: DataFrame) -> DataFrame:
    """Convert -0.0 to 0.0 by adding 0, because the state store compares keys byte by byte."""
    return project(
        readings_df,
        "subject_id",
        "itemid",
        "measure_name",
        "charttime",
        valuenum="valuenum + 0D",
    )
