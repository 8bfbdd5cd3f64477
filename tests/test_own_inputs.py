"""Tests for training from raw files and from tables with user-defined column roles."""

import json
from pathlib import Path

import numpy as np
import pytest

from riskprep import cli
from riskprep.errors import ModelRejected, ValidationError
from riskprep.learners.ensembles import RandomForest
from riskprep.learners.model import RiskModel
from riskprep.plans import cohort_sql, ingestion_sql, training
from riskprep.plans.training import RunSettings
from riskprep.schema import ADMISSION_CATEGORIES, ALL_MEASURE_COLUMNS, TableSpec
from riskprep.sources.files import read_deliveries
from tests.support import auc, run_sql, settings, read_table_rows

SMALL_FOREST = RandomForest(n_trees=10, max_depth=4)
COLUMN_ROLES = {
    "key": "id",
    "label": "ill",
    "numeric": ["dose", "age"],
    "categorical": ["ward"],
    "scaled": ["dose"],
}


def write_deliveries(source_dir: str, output_dir: str) -> None:
    lines_by_path: dict[Path, dict[int, str]] = {}
    for line in read_table_rows(source_dir, "csv_lines"):
        path = Path(output_dir, str(line["delivery_id"]), line["file_name"])
        lines_by_path.setdefault(path, {})[line["line_no"]] = line["line_text"]
    for path, lines in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{lines.get(number + 1, '')}\n" for number in range(max(lines))),
            encoding="utf-8",
        )


def visits(spark):
    columns = (
        "int(id % 100 >= 50) AS ill",
        "id % 100 + 100 AS dose",
        "nullif(id % 7, 0) AS age",
        "id % 3 AS ward",
    )
    return spark.range(400).selectExpr("id", *columns, "'free text' AS note")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["é" * (number % 40) for number in range(3000)]
    (tmp_path / "week 1+2").mkdir()
    for name, line_ending in {"train.csv": "\n", "test.csv": "\r\n"}.items():
        (tmp_path / "week 1+2" / name).write_bytes(line_ending.join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 10_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_deliveries(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 20
    expected = [
        ("week 1+2", name, *line)
        for name in ("test.csv", "train.csv")
        for line in enumerate(lines, 1)
    ]
    assert sorted(lines_df.collect()) == expected


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    for delivery_id in range(600):
        (tmp_path / str(delivery_id)).mkdir()
        (tmp_path / str(delivery_id) / "train.csv").write_text(f"id\n{delivery_id}\n")
    original_conf = spark.conf.getAll
    lines_df = read_deliveries(spark, str(tmp_path))

    assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    expected = [
        (str(n), "train.csv", *line)
        for n in range(600)
        for line in enumerate(["id", str(n)], 1)
    ]
    assert sorted(lines_df.collect()) == sorted(expected)
    assert spark.conf.getAll == original_conf
    with settings(spark, {"spark.sql.files.openCostInBytes": 8 << 20}):
        assert read_deliveries(spark, str(tmp_path)).rdd.getNumPartitions() > 30


@pytest.mark.parametrize(("min_accuracy", "accepted"), [("0.6", True), ("1.01", False)])
def test_cli_trains_from_csv_files(
    awkward_data, data_dir, workspace, min_accuracy, accepted
):
    write_deliveries(awkward_data, data_dir)
    dir_args = ["--data-dir", data_dir, "--output-dir", workspace.root]
    cli.main(["train_from_csv_folder", *dir_args, "--min-accuracy", min_accuracy])

    statuses = dict(
        workspace.read("delivery_validation")
        .select("delivery_id", "validation_status")
        .collect()
    )
    assert statuses == {
        str(delivery_id): delivery_id <= 2 for delivery_id in range(1, 7)
    }
    valid_sql = f"FROM ({ingestion_sql.LOADED_LINES}) WHERE delivery_id <= 2 AND file_name != 'notes.csv'"
    assert (
        workspace.read("snapshot").count()
        == workspace.read("sets").count()
        == len(run_sql(valid_sql, awkward_data))
    )
    expected_test_rows = run_sql(
        f"{valid_sql} AND file_name = 'test.csv' AND trunc(heart_flag) IN (0, 1)",
        awkward_data,
    )
    scored = workspace.read("scores").where("data_split = 'test'").collect()
    assert sorted(row.line_no for row in scored) == sorted(
        expected_test_rows["line_no"].to_pylist()
    )
    assert ("1", "test.csv", 36, 'a,"open') in workspace.read("quarantine").collect()
    assert (
        workspace.has("model") == workspace.read_json("metrics")["accepted"] == accepted
    )


def test_cli_trains_from_json_export(small_data, tmp_path, workspace):
    documents = read_table_rows(small_data, "curated_documents")
    lines = (
        row["doc_json"].replace("{", f'{{"_id":"{row["record_id"]}",', 1)
        for row in documents
    )
    export = "\n".join(line.replace("\n", " ").replace('",}', '"}') for line in lines)
    (tmp_path / "export.json").write_text(export, encoding="utf-8")
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", workspace.root]
    cli.main(
        ["training_run", *dir_args, "--export", "export.json", "--run-id", "first"]
    )

    stored_splits = dict(
        workspace.for_run("first")
        .read("sets")
        .select("record_id", "data_split")
        .collect()
    )
    expected = run_sql(ingestion_sql.SPLIT_DOCUMENTS, small_data).to_pylist()
    assert stored_splits == {row["record_id"]: row["data_split"] for row in expected}
    assert workspace.for_run("first").has("model")


def test_all_measures_are_imputed_skew_corrected_and_standardized_with_train_stats(
    spark, medium_data, workspace
):
    result_df = training.train_by_schema(
        spark, medium_data, workspace.root, forest=SMALL_FOREST
    )
    actual = result_df.toPandas().set_index("subject_id").sort_index()
    raw = (
        run_sql(cohort_sql.PATIENT_FEATURE_TABLE, medium_data)
        .to_pandas()
        .set_index("subject_id")
        .sort_index()
    )
    is_train = actual["data_split"] == "train"

    assert is_train.mean() == 0.75
    for column in ALL_MEASURE_COLUMNS:
        values = raw[column].fillna(raw[column][is_train].median())
        if (
            (
                (values[is_train] - values[is_train].mean())
                / values[is_train].std(ddof=0)
            )
            ** 3
        ).mean() > 1:
            values = np.sign(values) * np.log1p(values.abs())
        expected = (values - values[is_train].mean()) / values[is_train].std(ddof=0)
        assert actual[column].to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-9)
    assert (
        actual["anchor_age"].tolist()
        == raw["anchor_age"].fillna(raw["anchor_age"][is_train].median()).tolist()
    )
    assert len(actual["dummies"].iloc[0]) == sum(
        raw[column][is_train].nunique() - 1 for column in ADMISSION_CATEGORIES
    )
    reported_auc = workspace.read_json("metrics")["test"]["auc"]
    assert (
        0.8
        <= reported_auc
        == pytest.approx(
            auc(actual["heart_flag"][~is_train], actual["risk_score"][~is_train])
        )
    )


def test_cli_trains_on_custom_table(spark, tmp_path, workspace):
    visits(spark).write.parquet(str(tmp_path / "visits.parquet"))
    (tmp_path / "spec").write_text(json.dumps(COLUMN_ROLES | {"dropped": ["note"]}))
    (tmp_path / "settings").write_text(
        json.dumps({"test_share": 0.1, "scaling": "min_max", "trimmed": ["dose"]})
    )
    options = [f"--{name}={tmp_path / name}" for name in ("spec", "settings")] + [
        "--table=visits"
    ]
    cli.main(
        [
            "train_by_schema",
            f"--data-dir={tmp_path}",
            f"--output-dir={workspace.root}",
            *options,
        ]
    )

    features = {
        row.id: (row.dose, row.age, row.dummies)
        for row in workspace.read("features").collect()
    }
    assert (features[99], features[200]) == ((1, 1, [0, 0]), (0, 4, [0, 1]))
    assert workspace.read("sets").where("data_split = 'test'").count() == 40
    assert workspace.read_json("run_settings")["scaling"] == "min_max"
    scores = (
        RiskModel.from_dict(workspace.read_json("model"))
        .score(visits(spark), "ill")
        .toPandas()
    )
    assert (scores["ill"] == scores["prediction"]).mean() > 0.95


@pytest.mark.parametrize(
    ("roles", "gate", "error", "message"),
    [
        ({}, 0.6, ValidationError, "Columns are missing"),
        (
            {"label": "sick", "dropped": ["note"]},
            0.6,
            ValidationError,
            "Columns are missing",
        ),
        (
            {"numeric": ["dose", "age", "note"]},
            0.6,
            ValidationError,
            "not numeric: note",
        ),
        ({"scaled": ["ward"]}, 0.6, ValidationError, "Only numeric columns"),
        ({"dropped": ["age"]}, 0.6, ValidationError, "only one role"),
        ({"dropped": ["note"]}, 1.01, ModelRejected, "below the required 1.01"),
    ],
)
def test_no_model_is_saved_when_spec_or_accuracy_check_fails(
    spark, workspace, roles, gate, error, message
):
    with pytest.raises(error, match=message):
        spec = TableSpec(**COLUMN_ROLES | roles)
        training.train_on_table(
            visits(spark), spec, RunSettings(min_accuracy=gate), workspace, SMALL_FOREST
        )
    assert not workspace.has("model")
