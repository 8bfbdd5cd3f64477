"""Tests for job outputs, failure recovery, idempotent reruns and invalid input handling."""

import csv
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest

from riskprep import cli
from riskprep.errors import ValidationError
from riskprep.frames import create_small_dataframe
from riskprep.operators.preprocessing import PreprocessingConfig
from riskprep.plans import (
    cohort,
    evaluation,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preparation,
    scoring,
    source,
)
from riskprep.plans.source_sql import MERGED_PATIENT_MAXIMA
from riskprep.runtime import get_shared_dir
from riskprep.sources.files import read_collection_export, read_record_csv
from riskprep.sources.merge_table import MergeTable
from riskprep.sources.registry import Registry
from riskprep.sources.tables import SCHEMAS, Tables
from riskprep.sources.workspace import Workspace
from tests.awkward_tables import CSV_HEADER
from tests.support import (
    Stopped,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    stopping_at,
    read_table_rows,
)


def test_failed_write_leaves_previous_version_readable(spark, workspace):
    workspace.write("numbers", spark.range(3))
    with stopping_at("numbers"), pytest.raises(Stopped):
        workspace.write("numbers", spark.range(5))
    assert workspace.read("numbers").count() == 3

    workspace.write("numbers", spark.range(7))
    assert workspace.read("numbers").count() == 7
    assert workspace.versions("numbers") == [1, 3]


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (cohort.build_balanced_cohort, "cohort"),
        (source.extract_source_tables, "labevents"),
    ],
)
def test_rerun_writes_new_version_with_identical_rows(
    spark, small_data, workspace, job, output
):
    job(spark, small_data, workspace.root)
    first_output = workspace.read(output).toArrow()
    job(spark, small_data, workspace.root)
    assert workspace.versions(output) == [1, 2]
    assert_same_rows(workspace.read(output).toArrow(), first_output)


def test_default_workspaces_get_unique_paths_under_shared_dir(spark):
    roots = {Workspace.open(spark, None).root for _ in range(2)}
    assert len(roots) == 2
    assert all(root.startswith(get_shared_dir(spark)) for root in roots)


def test_shared_dir_on_cluster_requires_configured_checkpoint_dir():
    def mock_cluster_session(conf: dict[str, str]) -> Mock:
        return Mock(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )

    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_shared_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_merges_are_idempotent_across_compactions(spark, workspace):
    table = MergeTable(workspace, "totals", ["k"], {"n": "sum(n)"})
    for increment_no in (0, 1, 1, 2, 0, 3):
        table.merge(
            increment_no,
            create_small_dataframe(
                spark, [(-1, 1), (increment_no, 10)], "k int, n bigint"
            ),
        )
    assert dict(table.read().collect()) == {-1: 4, 0: 10, 1: 10, 2: 10, 3: 10}
    assert workspace.versions("totals") == [1, 2, 3, 4]


def test_single_key_merge_reads_only_its_bucket_and_skips_large_base_version(
    spark, workspace
):
    table = MergeTable(workspace, "totals", ["k"], {"n": "sum(n)"})
    table.merge(0, spark.range(1000).selectExpr("id AS k", "1L AS n"))
    single_key_df = create_small_dataframe(spark, [(7, 1)], "k bigint, n bigint")
    with patch.object(
        Workspace,
        "read_partitions",
        autospec=True,
        side_effect=Workspace.read_partitions,
    ) as read_spy:
        for increment_no in range(1, 7):
            table.merge(increment_no, single_key_df)
            assert workspace.read("totals").count() == 1

    bucket = workspace.read("totals").first().bucket
    compacted = [
        partition for call in read_spy.call_args_list for partition in call.args[-1]
    ]
    assert compacted and all(
        version > 1 and partition_bucket == bucket
        for version, partition_bucket in compacted
    )
    files = table.read(near=single_key_df).inputFiles()
    assert len(files) <= 3 and all(f"/bucket={bucket}/" in path for path in files)
    assert dict(table.read().collect()) == dict.fromkeys(range(1000), 1) | {7: 7}


@pytest.mark.parametrize(
    ("job", "table", "column", "message"),
    [
        (cohort.build_balanced_cohort, "labevents", "valuenum", "labevents: valuenum"),
        (scoring.predict_batch, "score_requests", "race", "score_requests: race"),
        (
            preparation.transform_features,
            "curated_records",
            "hr_max",
            "Columns are missing in training dataframe.",
        ),
    ],
)
def test_missing_column_fails_job_before_writing(
    spark, small_data, tmp_path, job, table, column, message
):
    for name in SCHEMAS:
        arrow_table = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            arrow_table.drop_columns(column) if name == table else arrow_table,
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(ValidationError, match=message):
        job(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_preprocessing_config_requires_scaled_columns():
    with pytest.raises(ValidationError, match="No columns are configured for scaling"):
        PreprocessingConfig(scaled=())


def test_transformation_report_matches_written_features(spark, awkward_data, workspace):
    features = preparation.transform_features(
        spark, awkward_data, workspace.root
    ).toPandas()
    report = workspace.read_json("transformation_report")
    train = features.query("data_split == 'train'")
    assert report["sets"]["train"]["n_rows"] == len(train)
    assert report["sets"]["train"]["n_cases"] == (train["heart_flag"] == 1).sum()
    assert report["rows_trimmed"] > 0
    assert len(workspace.read_json("preprocessor")["feature_order"]) == 11 + len(
        features["dummies"][0]
    )
    assert (
        pq.read_table(f"{workspace.path('features', 1)}/data_split=test").column_names[
            -1
        ]
        == "heart_flag"
    )


def test_invalid_delivery_raises_with_validation_message(
    spark, awkward_data, workspace
):
    with pytest.raises(
        ValidationError,
        match="^Columns are missing in test dataframe. Columns are missing in test",
    ):
        preparation.transform_deliveries(
            spark, awkward_data, workspace.root, delivery_id=5
        )
    assert workspace.read("delivery_validation").count() == 6
    assert not workspace.has("features")


def test_csv_export_preserves_text(spark, awkward_data, workspace):
    cleaned = exploration.profile_and_clean(
        spark, awkward_data, workspace.root
    ).collect()
    exported = {}
    for part_file in Path(workspace.path("cleaned_records", 1)).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            exported |= {
                row["record_id"]: row["race"] for row in csv.DictReader(csv_file)
            }
    assert exported == {row.record_id: row.race or "" for row in cleaned}
    assert max(workspace.read("profile/rows_removed").collect()).rows_after == len(
        cleaned
    )


@pytest.mark.parametrize("data", ["awkward_data", "degenerate_data"])
def test_profile_reports_match_reference_sql(spark, workspace, request, data):
    data = request.getfixturevalue(data)
    cleaned = exploration.profile_and_clean(spark, data, workspace.root).toPandas()
    reports = {
        "columns": exploration_sql.COLUMN_PROFILE,
        "classes": exploration_sql.CLASS_DISTRIBUTION,
        "numeric_summary_before": exploration_sql.NUMERIC_SUMMARY,
        "boxes": exploration_sql.BOX_PLOTS,
        "boxes_by_class": exploration_sql.BOX_PLOTS_BY_CLASS,
        "histograms": exploration_sql.HISTOGRAMS,
        "correlations": exploration_sql.CORRELATION_MATRIX,
        "categories": exploration_sql.CATEGORY_COUNTS,
    }
    for name, sql in reports.items():
        assert_matches_sql(workspace.read(f"profile/{name}"), sql, data)
    shape = workspace.read("profile/shape").first()
    assert (shape.n_rows, shape.n_columns, shape.column_types["anchor_age"]) == (
        240,
        17,
        "int",
    )
    summary = (
        workspace.read("profile/numeric_summary_after")
        .where("column_name = 'hr_max'")
        .first()
    )
    assert (summary.n_values, summary.median_value) == pytest.approx(
        cleaned["hr_max"].agg(["count", "median"]).tolist()
    )


def test_incremental_load_appends_only_new_lines(
    spark, awkward_data, data_dir, workspace
):
    lines = read_table_rows(awkward_data, "csv_lines")
    add_rows(data_dir, "csv_lines", [line for line in lines if line["line_no"] < 8])
    ingestion.load_csv_to_collection(spark, data_dir, workspace.root)
    add_rows(data_dir, "csv_lines", [line for line in lines if line["line_no"] >= 8])
    with stopping_at("collection"), pytest.raises(Stopped):
        ingestion.load_csv_to_collection(spark, data_dir, workspace.root)
    ingestion.load_csv_to_collection(spark, data_dir, workspace.root)

    loaded_df = ingestion.load_csv_to_collection(spark, data_dir, workspace.root)

    assert_matches_sql(loaded_df, ingestion_sql.LOADED_LINES, data_dir)
    quarantined = (
        workspace.read_appended("collection").where("section = 'quarantine'").collect()
    )
    assert 'a,"open' in {row.line_text for row in quarantined}
    assert loaded_df.count() + len(quarantined) == sum(
        line["line_no"] != 1 and line["line_text"] != "" for line in lines
    )


def test_every_document_is_either_ingested_or_quarantined(
    spark, awkward_data, workspace
):
    json_by_id = {
        row["record_id"]: row["doc_json"]
        for row in read_table_rows(awkward_data, "curated_documents")
    }
    for row in ingestion.ingest_collection(
        spark, awkward_data, workspace.root, "first"
    ).collect():
        del json_by_id[row.record_id]
    quarantine_df = (
        workspace.for_run("first").read("snapshot").where("section = 'quarantine'")
    )
    assert dict(quarantine_df.select("record_id", "doc_json").collect()) == json_by_id


def test_dropped_labels_are_counted_by_reason(spark, data_dir, workspace):
    labels = ["1", '"no"', "null", '"na"', '"pending"', "true", "1e10"]
    documents = [*(f'{{"heart_flag":{label}}}' for label in labels), "{}", "[]"]
    add_rows(
        data_dir,
        "curated_documents",
        [{"record_id": doc, "doc_json": doc} for doc in documents],
    )
    ingestion.clean_target_labels(spark, data_dir, workspace.root)
    assert workspace.read_json("label_report") == {
        "n_usable": 2,
        "n_missing": 3,
        "n_unreadable": 3,
        "n_no_document": 1,
    }


def test_merge_resumes_after_interruption_and_includes_late_events(
    spark, awkward_data, data_dir, workspace
):
    for table in ("d_items", "labevents"):
        add_rows(data_dir, table, read_table_rows(awkward_data, table))
    add_rows(data_dir, "chartevents", [])
    with stopping_at("patient_maxima", after=1), pytest.raises(Stopped):
        source.merge_patient_maxima(spark, data_dir, workspace.root)
    assert workspace.notes("patient_maxima")["increment_no"] == 0
    assert workspace.read("patient_maxima").count() > 0

    # Late-arriving file: these events were stored on the same days as the lab results.
    add_rows(data_dir, "chartevents", read_table_rows(awkward_data, "chartevents"))
    assert_matches_sql(
        source.merge_patient_maxima(spark, data_dir, workspace.root),
        MERGED_PATIENT_MAXIMA,
        data_dir,
    )
    version_metadata = [
        workspace.notes("patient_maxima", version)
        for version in workspace.versions("patient_maxima")
    ]
    assert [metadata["increment_no"] for metadata in version_metadata] == list(range(6))
    assert [
        len(workspace.read_json("increments", version)["files"]) for version in (1, 2)
    ] == [2, 1]
    source.merge_patient_maxima(spark, data_dir, workspace.root)
    assert len(workspace.versions("patient_maxima")) == 6


def test_top_risk_patients_stores_all_control_scores_and_returns_highest(
    spark, small_data, workspace
):
    top_patients = scoring.top_risk_patients(
        spark, small_data, workspace.root, n_patients=3
    ).collect()
    stored_scores = dict(
        workspace.read("patient_scores").select("subject_id", "risk_score").collect()
    )
    assert stored_scores.keys() == {
        row.subject_id for row in cohort.control_pool(spark, small_data).collect()
    }
    assert (
        sorted(stored_scores[row.subject_id] for row in top_patients)
        == sorted(stored_scores.values())[-3:]
    )


def test_promotion_publishes_only_accepted_models_and_is_idempotent(
    spark, small_data, workspace
):
    for _ in range(2):
        report = evaluation.evaluate_and_promote(
            spark, small_data, workspace.root
        ).collect()
    assert Registry(workspace).published_ids() == sorted(
        row.model_id for row in report if row.accepted
    )
    assert workspace.versions("registry") == [1]


def test_challenger_must_beat_champion_by_more_than_margin():
    decisions = evaluation.evaluate_challengers({1: 0.70, 2: 0.72, 3: 0.73, 4: 0.74})
    assert list(decisions.values()) == [
        (None, None, True),
        (1, 0.70, False),
        (1, 0.70, True),
        (3, 0.73, False),
    ]


def test_raw_exports_are_read_with_input_table_schemas(spark, small_data, tmp_path):
    # Both exports contain synthetic data.
    (tmp_path / "export.csv").write_text(
        f'{CSV_HEADER}\na1,1.0,NA,junk,3,4,5,6,7,8,F,61,N/A,"A, ""B""",na,,x\n'
    )
    (tmp_path / "export.json").write_text(
        '{"_id":{"$oid":"a1"},"gender":"F"}\n{"_id":"a2"}\n'
    )
    records = read_record_csv(spark, str(tmp_path / "export.csv"))
    documents = read_collection_export(spark, str(tmp_path / "export.json"))

    tables = Tables(spark, small_data)
    assert (records.dtypes, documents.dtypes) == (
        tables["curated_records"].dtypes,
        tables["curated_documents"].dtypes,
    )
    assert records.collect() == [
        (
            "a1",
            1,
            None,
            None,
            3,
            4,
            5,
            6,
            7,
            8,
            "F",
            61,
            None,
            'A, "B"',
            "na",
            None,
            "x",
        )
    ]
    assert sorted(row.record_id for row in documents.collect()) == ["a1", "a2"]


def test_cli_writes_job_result(small_data, workspace, capsys):
    cli.main(
        ["class_distribution", "--data-dir", small_data, "--output-dir", workspace.root]
    )
    assert "share_pct" in capsys.readouterr().out
    assert sum(
        row.share_pct for row in workspace.read("class_distribution").collect()
    ) == pytest.approx(100)


def test_cli_rejects_unsupported_job_option(small_data, capsys):
    with pytest.raises(SystemExit):
        cli.main(["histograms", "--data-dir", small_data, "--run-id", "x"])
    assert "histograms takes no run_id" in capsys.readouterr().err
