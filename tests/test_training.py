"""Tests for training jobs: test-set metrics, model persistence, the accuracy threshold and resumed runs."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier

from riskprep.errors import ModelRejected, ValidationError
from riskprep.learners.ensembles import RandomForest
from riskprep.learners.model import RiskModel
from riskprep.operators.preprocessing import PreprocessingConfig
from riskprep.plans import (
    cohort_sql,
    experiments,
    ingestion_sql,
    preparation,
    preparation_sql,
    training,
)
from riskprep.schema import NUMERIC_COLUMNS
from riskprep.sources.tables import EVENT_TABLES, HOSPITAL_TABLES, Tables
from tests.support import (
    Stopped,
    add_rows,
    assert_same_rows,
    auc,
    run_sql,
    stopping_at,
    read_table_rows,
)

SMALL_FOREST = RandomForest(n_trees=10, max_depth=4)
IS_TEST_PATIENT = "row_number() OVER (ORDER BY md5('split:' || subject_id)) <= ceil(count(*) OVER () / 4)"


def load_labelled_records(sql: str, data_dir: str, split: str = "test") -> pd.DataFrame:
    rows = run_sql(
        f"FROM ({sql}) WHERE data_split = '{split}' AND trunc(heart_flag) IN (0, 1)",
        data_dir,
    )
    return rows.to_pandas().set_index("record_id").sort_index()


def assert_scored_records_match(scores: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert sorted(zip(scores["record_id"], scores["heart_flag"])) == list(
        expected["heart_flag"].astype(int).items()
    )


@pytest.mark.parametrize(
    ("job", "score", "min_auc", "min_accuracy"),
    [
        (experiments.train_logistic_regression, "risk_score", 0.83, 0.75),
        (experiments.train_linear_svm, "margin", 0.83, 0.75),
        (experiments.train_kernel_svm, "margin", 0.86, 0.77),
        (experiments.train_boosted_trees, "risk_score", 0.86, 0.77),
        (experiments.train_categorical_boosting, "risk_score", 0.86, 0.77),
        (experiments.train_extra_trees, "risk_score", 0.86, 0.77),
    ],
)
def test_learners_meet_metric_thresholds_on_test_set(
    spark, medium_data, workspace, job, score, min_auc, min_accuracy
):
    scores = job(spark, medium_data, workspace.root).toPandas()

    assert_scored_records_match(
        scores, load_labelled_records(preparation_sql.TRAIN_TEST_SPLIT, medium_data)
    )
    test_metrics = workspace.read_json("metrics")["test"]
    assert (
        min_auc
        <= test_metrics["auc"]
        == pytest.approx(auc(scores["heart_flag"], scores[score]))
    )
    assert (
        min_accuracy
        <= test_metrics["accuracy"]
        == pytest.approx((scores["heart_flag"] == scores["prediction"]).mean())
    )
    requests_df = Tables(spark, medium_data)["score_requests"]
    request_scores = (
        RiskModel.from_dict(workspace.read_json("model"))
        .score(requests_df, "request_id")
        .toPandas()
    )
    assert len(request_scores) == requests_df.count()
    assert np.isfinite(request_scores["risk_score"]).all()


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    records = read_table_rows(small_data, "curated_records")
    test = load_labelled_records(preparation_sql.TRAIN_TEST_SPLIT, small_data)
    for row in records:
        if row["record_id"] in test.index:
            row["heart_flag"] = 1 - row["heart_flag"]
    add_rows(tmp_path, "curated_records", records)
    scores = [
        experiments.train_extra_trees(spark, str(path)).drop("heart_flag")
        for path in (small_data, tmp_path)
    ]
    assert_same_rows(scores[0].toArrow(), scores[1].toArrow())


def test_adaboost_weighted_errors_match_recomputed_training_errors(spark, small_data):
    unscaled_sql = preparation_sql.STANDARD_FEATURES.removesuffix("features") + "kept"
    train = load_labelled_records(unscaled_sql, small_data, "train")
    rules = sorted(experiments.train_adaboost(spark, small_data).collect())

    assert [rule.round_no for rule in rules] == list(range(1, 51))
    weights = np.ones(len(train))
    for rule in rules:
        is_misclassified = (train[rule.column_name] > rule.threshold) != (
            train["heart_flag"] == rule.class_above
        )
        assert rule.weighted_error == pytest.approx(
            np.average(is_misclassified, weights=weights), abs=1e-9
        )
        weights[is_misclassified] *= np.exp(rule.vote_weight)


def test_knn_predicts_from_nearest_training_records(spark, medium_data):
    train, test = (
        load_labelled_records(preparation_sql.STANDARD_FEATURES, medium_data, split)
        for split in ("train", "test")
    )
    predictions = experiments.classify_nearest_neighbors(spark, medium_data).toPandas()

    assert_scored_records_match(predictions, test)
    train_features = train[list(NUMERIC_COLUMNS)].to_numpy()
    test_features = test[list(NUMERIC_COLUMNS)]
    for row in predictions.itertuples():
        distances = np.linalg.norm(
            train_features - test_features.loc[row.record_id].to_numpy(), axis=1
        )
        neighbor_indices = train.index.get_indexer(row.neighbor_ids)
        assert distances[neighbor_indices] == pytest.approx(
            np.sort(distances)[:5], abs=1e-9
        )
        assert row.risk_score == train["heart_flag"].iloc[neighbor_indices].mean()
        assert row.prediction == (row.risk_score > 0.5)


def test_learner_comparison_matches_saved_scores_and_saves_best_model(
    spark, medium_data, workspace
):
    rows = experiments.compare_learners(spark, medium_data, workspace.root).collect()

    saved_scores_df = workspace.read("test_scores")
    assert sorted(row.learner for row in rows) == [
        "bayes",
        "boosted",
        "forest",
        "logistic",
        "svm",
    ]
    for row in rows:
        scores = saved_scores_df.where(f"learner = '{row.learner}'").toPandas()
        assert row.n_test == len(scores) == row.tp + row.fp + row.fn + row.tn
        assert (
            0.8 <= row.auc == pytest.approx(auc(scores["heart_flag"], scores["score"]))
        )
    best = min(rows, key=lambda row: (-row.f1_score, row.learner))
    assert [row for row in rows if row.is_best] == [best]
    best_scores_df = saved_scores_df.where(f"learner = '{best.learner}'").select(
        "record_id", "score", "prediction"
    )
    raw_df = Tables(spark, medium_data)["curated_records"].join(
        best_scores_df, "record_id", "semi"
    )
    rescored_df = RiskModel.from_dict(workspace.read_json("model")).score(
        raw_df, "record_id", name="score"
    )
    assert_same_rows(rescored_df.toArrow(), best_scores_df.toArrow())


def test_tuning_evaluates_only_best_candidate_on_test_set(
    spark, medium_data, workspace
):
    rows = sorted(
        experiments.tune_boosted_trees(spark, medium_data, workspace.root).collect()
    )

    assert [row[:2] for row in rows] == [
        (depth, size) for depth in (2, 4, 6) for size in (10, 20)
    ]
    best = max(rows, key=lambda row: row.validation_auc)
    scores = workspace.read("test_scores").toPandas()
    assert (
        [row for row in rows if row.is_best]
        == [row for row in rows if row.test_auc is not None]
        == [best]
    )
    assert (
        0.86
        <= best.test_auc
        == pytest.approx(auc(scores["heart_flag"], scores["risk_score"]))
    )
    assert {row.n_test for row in rows} == {len(scores)}


def test_feature_sets_are_compared_on_the_same_patients(spark, medium_data, workspace):
    rows = experiments.compare_feature_sets(
        spark, medium_data, workspace.root
    ).collect()
    scores = dict(iter(workspace.read("test_scores").toPandas().groupby("feature_set")))
    assert sorted(scores["core"]["subject_id"]) == sorted(
        scores["extended"]["subject_id"]
    )
    for row in rows:
        assert (
            0.75
            <= row.auc
            == pytest.approx(
                auc(*scores[row.feature_set][["heart_flag", "score"]].T.to_numpy())
            )
        )


def test_only_extended_feature_set_includes_troponin(spark, medium_data, data_dir):
    for table in ("patients", "admissions", "diagnoses_icd", "d_items", "chartevents"):
        add_rows(data_dir, table, read_table_rows(medium_data, table))
    # Generate synthetic lab results in which troponin deliberately leaks the label.
    label_leak_sql = f"""SELECT subject_id, itemid, heart_flag::DOUBLE AS valuenum
        FROM ({cohort_sql.PATIENT_FEATURE_TABLE}), d_items WHERE measure_name = 'troponin_t'"""
    add_rows(data_dir, "labevents", run_sql(label_leak_sql, medium_data).to_pylist())
    aucs = dict(
        experiments.compare_feature_sets(spark, data_dir)
        .select("feature_set", "auc")
        .collect()
    )
    assert aucs["core"] < 0.95 and aucs["extended"] == 1


def test_first_day_model_is_evaluated_on_all_stays_of_test_patients(spark, medium_data):
    scores = experiments.train_first_day_model(spark, medium_data).toArrow()
    test_stays_sql = f"""SELECT hadm_id, heart_flag FROM ({cohort_sql.FIRST_DAY_FEATURES})
        WHERE subject_id IN (SELECT subject_id FROM patients QUALIFY {IS_TEST_PATIENT})"""
    assert_same_rows(
        scores.select(["hadm_id", "heart_flag"]), run_sql(test_stays_sql, medium_data)
    )
    assert auc(scores["heart_flag"], scores["risk_score"]) >= 0.7
    false_positive_rate, recall = (
        scores.to_pandas().groupby("heart_flag")["prediction"].mean()
    )
    assert recall >= 0.6 and recall - false_positive_rate >= 0.25


def test_forest_meets_metric_thresholds_and_reproduces_scores_after_reload(
    spark, medium_data, workspace
):
    scores = training.train_forest(spark, medium_data, workspace.root)

    for split, rows in scores.toPandas().groupby("data_split"):
        assert_scored_records_match(
            rows,
            load_labelled_records(
                preparation_sql.STANDARD_FEATURES, medium_data, split
            ),
        )
    test_metrics = workspace.read_json("metrics")["test"]
    assert test_metrics["auc"] >= 0.85
    assert test_metrics["accuracy"] >= 0.76
    model = RiskModel.from_dict(workspace.read_json("model"))
    features_df = preparation.load_features(workspace)[1].where("heart_flag IN (0, 1)")
    assert len(model.classifier.roots) == 200
    assert_same_rows(
        model.score_prepared(features_df, *scores.columns[:3]).toArrow(),
        scores.toArrow(),
    )


def test_large_table_bypasses_spark_ml_forest_and_scores_all_rows(
    spark, data_dir, workspace
):
    feature_values = (
        np.random.default_rng(0)
        .integers(0, 100, (140_000, len(NUMERIC_COLUMNS)))
        .tolist()
    )
    records = [
        {
            "record_id": str(n),
            "heart_flag": int(row[0] + row[1] > 99),
            "race": str(n % 3),
            **dict(zip(NUMERIC_COLUMNS, row)),
        }
        for n, row in enumerate(feature_values)
    ]
    add_rows(data_dir, "curated_records", records)
    with patch.object(
        RandomForestClassifier,
        "fit",
        side_effect=AssertionError("too many rows for Spark ML"),
    ):
        scores = training.train_forest(spark, data_dir, workspace.root, SMALL_FOREST)

    assert scores.select("record_id").distinct().count() == len(records)
    assert workspace.read_json("metrics")["test"]["auc"] >= 0.95
    model = RiskModel.from_dict(workspace.read_json("model"))
    features_df = preparation.load_features(workspace)[1]
    rescored_df = model.score_prepared(features_df, *scores.columns[:3])
    assert scores.exceptAll(rescored_df).isEmpty()


def test_forest_training_includes_unscaled_features_and_new_records(
    spark, small_data, data_dir, workspace
):
    records = read_table_rows(small_data, "curated_records")
    add_rows(data_dir, "curated_records", records[::2])
    preparation.transform_features(
        spark, data_dir, workspace.root, PreprocessingConfig(scaled=("anchor_age",))
    )
    training.train_forest(spark, data_dir, workspace.root, SMALL_FOREST)
    assert workspace.versions("features") == [1]

    add_rows(data_dir, "curated_records", records[1::2])
    scores = training.train_forest(spark, data_dir, workspace.root, SMALL_FOREST).where(
        "data_split = 'test'"
    )
    assert_scored_records_match(
        scores.toPandas(),
        load_labelled_records(preparation_sql.STANDARD_FEATURES, small_data),
    )
    assert list(workspace.read_json("preprocessor")["ranges"]) == ["anchor_age"]
    assert all(
        column in workspace.read_json("model")["inputs"] for column in NUMERIC_COLUMNS
    )


def test_forest_below_accuracy_threshold_is_not_saved(spark, data_dir, workspace):
    constant_features = dict.fromkeys(NUMERIC_COLUMNS, 1)
    add_rows(
        data_dir,
        "curated_records",
        [
            {"record_id": str(n), "heart_flag": n % 2, **constant_features}
            for n in range(400)
        ],
    )
    with pytest.raises(ModelRejected):
        training.train_forest(spark, data_dir, workspace.root, SMALL_FOREST)
    assert not workspace.has("model")


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, medium_data, workspace
):
    for stage in ("sets", "features", "model"):
        with stopping_at(stage), pytest.raises(Stopped):
            training.training_run(
                spark, medium_data, workspace.root, "nightly", SMALL_FOREST
            )

    scores = training.training_run(
        spark, medium_data, workspace.root, "nightly"
    ).toPandas()

    assert_scored_records_match(
        scores, load_labelled_records(ingestion_sql.SPLIT_DOCUMENTS, medium_data)
    )
    assert auc(scores["heart_flag"], scores["risk_score"]) >= 0.82
    for stage in (
        "snapshot",
        "sets",
        "validation_report",
        "features",
        "preprocessor",
        "model",
    ):
        assert len(workspace.for_run("nightly").versions(stage)) == 1


def test_renamed_json_key_fails_validation_before_transformation(
    spark, small_data, data_dir, workspace
):
    documents = read_table_rows(small_data, "curated_documents")
    renamed = [
        {**row, "doc_json": row["doc_json"].replace("HR_max", "pulse_max")}
        for row in documents
    ]
    add_rows(data_dir, "curated_documents", renamed)
    with pytest.raises(
        ValidationError, match="Columns are missing in training dataframe."
    ):
        training.training_run(spark, data_dir, workspace.root, "broken")
    assert workspace.for_run("broken").read_json("validation_report")[
        "missing_features"
    ]["train"] == ["hr_max"]
    assert not workspace.for_run("broken").has("features")


def test_source_to_model_run_resumes_without_source_tables(
    spark, small_data, data_dir, workspace
):
    with stopping_at("sets"), pytest.raises(Stopped):
        training.source_to_model_run(
            spark, small_data, workspace.root, "first", SMALL_FOREST
        )

    scores = training.source_to_model_run(
        spark, data_dir, workspace.root, "first", SMALL_FOREST
    )

    test_patients_sql = f"SELECT subject_id, heart_flag FROM ({cohort_sql.BALANCED_COHORT}) QUALIFY {IS_TEST_PATIENT}"
    assert_same_rows(
        scores.select("subject_id", "heart_flag").toArrow(),
        run_sql(test_patients_sql, small_data),
    )


def test_source_to_model_run_meets_auc_threshold_on_test_set(spark, large_data):
    scores = training.source_to_model_run(spark, large_data).toPandas()
    assert len(scores) >= 500 and auc(scores["heart_flag"], scores["risk_score"]) >= 0.8


def test_cohort_without_readings_fails_validation(
    spark, small_data, data_dir, workspace
):
    for table in (*HOSPITAL_TABLES, "d_items"):
        add_rows(
            data_dir,
            table,
            [] if table in EVENT_TABLES else read_table_rows(small_data, table),
        )
    with pytest.raises(ValidationError, match="No measure has a value"):
        training.source_to_model_run(
            spark, data_dir, workspace.root, "bare", SMALL_FOREST
        )
    assert workspace.for_run("bare").read_json("validation_report")[
        "empty_in_train"
    ] == list(NUMERIC_COLUMNS[:8])
    assert not workspace.for_run("bare").has("model")


def test_source_to_model_run_validates_saved_splits_and_enforces_min_accuracy(
    spark, small_data, workspace
):
    with pytest.raises(ModelRejected):
        training.source_to_model_run(
            spark,
            small_data,
            workspace.root,
            "strict",
            SMALL_FOREST,
            0.5,
            min_accuracy=1.01,
        )
    splits_df = workspace.for_run("strict").read("sets")
    assert 2 * splits_df.where("data_split = 'test'").count() == splits_df.count()

    workspace.for_run("narrow").write(
        "sets", splits_df.drop("race"), partition_by="data_split"
    )
    with pytest.raises(ValidationError, match="Columns are missing"):
        training.source_to_model_run(
            spark, small_data, workspace.root, "narrow", SMALL_FOREST
        )
