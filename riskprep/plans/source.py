"""Jobs that extract, validate and profile the raw hospital tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import (
    aggregate,
    with_columns,
    collect_aggregates,
    project,
    union_all,
)
from riskprep.functions.literals import text
from riskprep.functions.numbers import finite_or_default, is_finite, pearson
from riskprep.operators.cohort import label_patients
from riskprep.operators.integrity import count_integrity_violations
from riskprep.operators.profiling import sketch_columns
from riskprep.operators.quantiles import summarize_groups, approx_quantiles_expr
from riskprep.operators.readings import compute_trimmed_maxima, to_readings
from riskprep.plans.cohort import load_readings
from riskprep.runtime import run_concurrently
from riskprep.schema import LABEL
from riskprep.sources.merge_table import MergeTable
from riskprep.sources.tables import EVENT_COLUMNS, EVENT_TABLES, HOSPITAL_TABLES, Tables
from riskprep.sources.workspace import Workspace

_UNUSED_COLUMNS = ("dod", "admission_location")
_TAILS_AND_QUARTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# These aggregates are idempotent and order-independent, and work on both raw readings and earlier aggregates.
_MAXIMA_MERGE_RULES = {
    "max_value": "max(max_value)",
    "max_time": "min(struct(0 - max_value, max_time)).max_time",
    "last_time": "max(last_time)",
}


def extract_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the rows and columns needed for risk features from the five hospital tables.

    Event tables are filtered to readings. Writes each extract under its source table's name, and returns
    the input row count, output row count and distinct output patient count per table.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    tables.verify(*HOSPITAL_TABLES, "d_items")

    def extract_table(name: str) -> DataFrame:
        source_df = tables[name]
        if name in EVENT_TABLES:
            extract_df = project(
                to_readings(source_df, tables["d_items"]), *EVENT_COLUMNS
            )
        else:
            extract_df = source_df.drop(*_UNUSED_COLUMNS)
        return aggregate(
            workspace.write(name, extract_df),
            [],
            table_name=text(name),
            rows_read=f"{source_df.count()}L",
            rows_written="count(*)",
            n_patients="count(DISTINCT subject_id)",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(extract_table, name) for name in HOSPITAL_TABLES)
        )
    )


def source_integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate rows, orphaned patient and admission references, and events outside their hospital stay.

    Run this before building a cohort to assess source data quality. Writes ``integrity_report``.
    """
    tables = Tables(spark, data_dir)
    tables_to_check = {
        name: tables[name] for name in ("admissions", "diagnoses_icd", *EVENT_TABLES)
    }
    report_df = count_integrity_violations(
        tables_to_check, tables["patients"], tables["admissions"]
    )
    return Workspace.open(spark, output_dir).write("integrity_report", report_df)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, missing-value and approximate distinct counts for every column of the hospital tables.

    Each table is scanned once, and only fixed-size sketches are shuffled.
    """
    tables = Tables(spark, data_dir)
    return union_all(
        sketch_columns(tables[name]).selectExpr(f"{text(name)} AS table_name", "*")
        for name in HOSPITAL_TABLES
    )


def describe_event_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw values of every lab and bedside item, with exact quartiles."""
    tables = Tables(spark, data_dir)
    values_df = union_all(
        project(
            tables[name],
            "itemid",
            table_name=text(name),
            value=finite_or_default("valuenum"),
        )
        for name in EVENT_TABLES
    )
    summary_df = summarize_groups(values_df, ["table_name", "itemid"])
    labelled_df = summary_df.join(
        project(tables["d_items"], "itemid", "item_label"), "itemid", "left"
    )
    return project(
        labelled_df, "table_name", "itemid", "item_label", *summary_df.columns[2:]
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles and 1st and 99th percentiles in a single pass over all readings."""
    summary_df = aggregate(
        load_readings(Tables(spark, data_dir), None),
        ["measure_name"],
        n_values="count(*)",
        min_value="min(valuenum)",
        found=approx_quantiles_expr("valuenum", list(_TAILS_AND_QUARTILES.values())),
        max_value="max(valuenum)",
    )
    quantile_exprs = {
        name: f"found[{index}]" for index, name in enumerate(_TAILS_AND_QUARTILES)
    }
    return project(
        summary_df,
        "measure_name",
        "n_values",
        "min_value",
        **quantile_exprs,
        max_value="max_value",
    )


def item_coverage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen items as features by patient coverage per class and correlation of patient maxima with the label."""
    tables = Tables(spark, data_dir)
    maxima_df = aggregate(
        tables.events().filter(is_finite("valuenum")),
        ["subject_id", "itemid"],
        top="max(valuenum)",
    )
    item_stats_df = aggregate(
        maxima_df.join(
            label_patients(tables["patients"], tables["diagnoses_icd"]), "subject_id"
        ),
        ["itemid"],
        n_cases=f"count_if({LABEL} = 1)",
        n_controls=f"count_if({LABEL} = 0)",
        case_mean=f"avg(IF({LABEL} = 1, top, NULL))",
        control_mean=f"avg(IF({LABEL} = 0, top, NULL))",
        correlation=pearson("top", LABEL),
    )
    all_items_df = project(tables["d_items"], "itemid", "item_label").join(
        item_stats_df, "itemid", "left"
    )
    return with_columns(
        all_items_df,
        n_cases="coalesce(n_cases, 0)",
        n_controls="coalesce(n_controls, 0)",
    )


def trimmed_patient_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's maxima after removing outliers, to keep data entry errors out of the features."""
    return compute_trimmed_maxima(load_readings(Tables(spark, data_dir), None))


def merge_patient_maxima(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_increments: int = 3,
) -> DataFrame:
    """Incrementally upsert events into the stored ``patient_maxima`` table.

    For each patient and measure, the table holds the maximum reading, the time it first occurred, and the latest
    reading time. A run reads only new or modified event files, regardless of the age of their rows, and
    splits those rows into increments by ``storetime``; ``increments`` records the files and the splits. A rerun
    on the same output directory first resumes any unmerged increments.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    maxima_table = MergeTable(
        workspace, "patient_maxima", ["subject_id", "measure_name"], _MAXIMA_MERGE_RULES
    )
    table_names = (*EVENT_TABLES, "d_items")
    files_by_table = dict(
        zip(
            table_names,
            run_concurrently(
                spark, *(partial(tables.files, name) for name in table_names)
            ),
            strict=True,
        )
    )

    def load_file_readings(files: Mapping[str, str]) -> DataFrame:
        event_dfs = (
            tables.from_files(name, sorted(files.keys() & files_by_table[name].keys()))
            for name in EVENT_TABLES
        )
        readings_df = to_readings(
            union_all(project(df, *EVENT_COLUMNS) for df in event_dfs),
            tables["d_items"],
        )
        return project(
            readings_df,
            "*",
            max_value="valuenum",
            max_time="charttime",
            last_time="charttime",
        )

    def merge_increments(plan: Mapping[str, Any], events_df: DataFrame) -> None:
        for increment_no, condition in enumerate(plan["conditions"], plan["first_no"]):
            maxima_table.merge(
                increment_no,
                aggregate(
                    events_df.filter(condition),
                    maxima_table.keys,
                    **_MAXIMA_MERGE_RULES,
                ),
            )

    plans = [
        workspace.read_json("increments", version)
        for version in workspace.versions("increments")
    ]
    if plans:
        merge_increments(plans[-1], load_file_readings(plans[-1]["files"]))
    # If the item dictionary changes, processed files may yield new readings. Reprocessing is safe: merges are idempotent.
    processed_files = {
        file
        for plan in plans
        if plan["items"] == files_by_table["d_items"]
        for file in plan["files"].items()
    }
    pending_files = dict(
        file
        for name in EVENT_TABLES
        for file in files_by_table[name].items()
        if file not in processed_files
    )
    if pending_files or not plans:
        events_df = load_file_readings(pending_files)
        plan = {
            "files": pending_files,
            "items": files_by_table["d_items"],
            "first_no": sum(
                len(previous_plan["conditions"]) for previous_plan in plans
            ),
            "conditions": _increment_conditions(events_df, n_increments),
        }
        workspace.write_json("increments", plan)
        merge_increments(plan, events_df)
    return maxima_table.read()


def _increment_conditions(events_df: DataFrame, n_increments: int) -> list[str]:
    """Build SQL predicates that split events into equal ``storetime`` intervals. The last also matches nulls."""
    start, end = collect_aggregates(
        events_df, earliest="min(storetime)", latest="max(storetime)"
    )
    if start is None:
        return ["true"]
    boundaries = [
        f"TIMESTAMP_NTZ '{start + (end - start) * index // n_increments}'"
        for index in range(n_increments)
    ]
    conditions = [
        f"storetime >= {lower} AND storetime < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    return [*conditions, f"storetime >= {boundaries[-1]} OR storetime IS NULL"]
