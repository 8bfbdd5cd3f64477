"""Small test cases with hand-calculated expected values."""

from datetime import timedelta
from math import log

import pytest

from riskprep.frames import create_small_dataframe
from riskprep.operators.drift import compute_ks_distances
from riskprep.plans import preparation, scoring
from riskprep.schema import MEASURE_COLUMNS
from tests.awkward_tables import START
from tests.support import add_rows


def add_records(data_dir: str, **columns: list) -> None:
    """Add curated records with IDs a, b, c, etc. MD5-based sampling selects them in the order a, c, d, f, b, g, e."""
    rows = (
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    )
    defaults = dict.fromkeys(MEASURE_COLUMNS, 1.0)
    add_rows(
        data_dir,
        "curated_records",
        [defaults | row | {"record_id": key} for row, key in zip(rows, "abcdefg")],
    )


def column(df, name: str) -> list:
    return [row[name] for row in sorted(df.collect())]


def test_outlier_trimming_filters_columns_sequentially(spark, data_dir):
    # Creatinine has quartiles 2.25 and 4.75, so 100 is dropped along with the null. In the remaining five rows, glucose
    # has quartiles 11 and 13 and IQR bounds 8 and 16: 8 is kept and 17 is dropped. Bounds from all seven would keep 17.
    add_records(
        data_dir,
        creatinine_max=[1, 2, 3, 4, 5, 100, None],
        glucose_max=[8, 11, 12, 13, 17, 18, 19],
    )
    assert column(preparation.trim_outliers(spark, data_dir), "record_id") == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_imputation_uses_interpolated_median_and_smallest_tied_mode(
    spark, data_dir, workspace
):
    add_records(
        data_dir,
        hr_max=[60, 70, 90, 500, None, float("inf")],
        race=["b", "b", "a", "a", "B", None],
    )
    imputed_df = preparation.impute_missing(spark, data_dir, workspace.root)
    assert (column(imputed_df, "hr_max"), column(imputed_df, "race")) == (
        [60, 70, 90, 500, 80, 80],
        list("bbaaBa"),
    )
    fill_values = workspace.read_json("fill_values")
    assert (fill_values["medians"]["hr_max"], fill_values["medians"]["anchor_age"]) == (
        80,
        None,
    )
    assert (fill_values["modes"]["race"], fill_values["modes"]["gender"]) == (
        "a",
        "Unknown",
    )


@pytest.mark.usefixtures("both_plans")
def test_dummy_encoding_drops_first_sorted_category_per_column(
    spark, data_dir, workspace
):
    add_records(
        data_dir,
        race=["b", "a", "B", None],
        insurance=["y", "x", "y", "y"],
        admission_type=["only"] * 4,
    )
    encoded_df = preparation.encode_categories(spark, data_dir, workspace.root)
    assert column(encoded_df, "dummies") == [[0, 1, 1], [1, 0, 0], [0, 0, 1], [0, 0, 1]]
    assert sorted(workspace.read("dummy_names").collect()) == [
        (0, "race_a"),
        (1, "race_b"),
        (2, "insurance_y"),
    ]


def test_log_transform_applies_only_to_right_skewed_columns(spark, data_dir, workspace):
    # One high value in five gives a skewness of 1.5; one low value gives -1.5.
    add_records(data_dir, ast_max=[0, 0, 0, 0, 9], alt_max=[9, 9, 9, 9, 0])
    corrected_df = preparation.correct_skew(spark, data_dir, workspace.root)
    assert column(corrected_df, "ast_max") == pytest.approx([0, 0, 0, 0, log(10)])
    assert column(corrected_df, "alt_max") == [9, 9, 9, 9, 0]
    assert workspace.read_json("skewed_columns") == pytest.approx({"ast_max": 1.5})


def test_standardization_applies_training_statistics_to_test_set(
    spark, data_dir, workspace
):
    # Records a and c are the test set. The training records have mean 5 and standard deviation 2.
    add_records(data_dir, hr_max=[25, 3, 5, 3, 7, 7], heart_flag=[1, 0, None, 1, 1, 9])
    assert column(
        preparation.standardize(spark, data_dir, workspace.root), "hr_max"
    ) == [10, -1, 0, -1, 1, 1]
    assert workspace.read_json("standardization")["hr_max"] == {
        "mean": 5,
        "deviation": 2,
    }

    preparation.split_train_test(spark, data_dir, workspace.root)
    counts = {
        split: list(sizes.values())
        for split, sizes in workspace.read_json("split_report").items()
    }
    assert counts == {"train": [4, 1, 2, 1, 0], "test": [2, 0, 1, 0, 1]}


@pytest.mark.usefixtures("both_plans")
def test_ks_distance_finds_max_cdf_gap_within_a_bucket(spark):
    # Both March values are below the training values; the April value is midway between them.
    recent_df = create_small_dataframe(
        spark, [(3, 100.0001), (3, 100.0002), (4, 100.0004)], "month int, x double"
    )
    train_df = create_small_dataframe(spark, [(100.0003,), (100.0005,)], "x double")
    ks_distances_df = compute_ks_distances(recent_df, train_df, "month", ["x"]).select(
        "month", "max_cdf_gap"
    )
    assert dict(ks_distances_df.collect()) == {3: 1.0, 4: 0.5}


def test_backtest_counts_only_readings_within_each_stay(spark, data_dir):
    # The model scores 0.2 until the heart rate exceeds 100, and 0.7 from then on.
    hr_input = {
        "column_name": "hr_max",
        "input_kind": "scaled",
        "fill_number": 0.0,
        "scale_min": 0.0,
        "scale_max": 1.0,
    }
    nodes = [
        {"input_no": 0, "threshold": 100.0, "left_no": 1, "right_no": 2},
        {"leaf_share": 0.2},
        {"leaf_share": 0.7},
    ]
    tree = [
        {"tree_no": 0, "node_no": node_no, **node} for node_no, node in enumerate(nodes)
    ]
    timestamps = [START + timedelta(hours=hour) for hour in range(99)]
    stays = {1: (2, timestamps[50]), 2: (40, None), 3: (60, timestamps[70])}
    heart_rates = {1: 180.0, 3: 80.0, 50: 120.0}
    tables = {
        "saved_models": [
            {
                "model_id": 1,
                "model_inputs": [{"input_no": 0, **hr_input}],
                "tree_nodes": tree,
            }
        ],
        "d_items": [{"itemid": 1, "measure_name": "hr"}],
        "admissions": [
            {"hadm_id": hadm_id, "admittime": timestamps[hour], "dischtime": end}
            for hadm_id, (hour, end) in stays.items()
        ],
        "chartevents": [
            {"itemid": 1, "charttime": timestamps[hour], "valuenum": value}
            for hour, value in heart_rates.items()
        ],
        **dict.fromkeys(["patients", "diagnoses_icd", "labevents"], ()),
    }
    for table, rows in tables.items():
        add_rows(data_dir, table, [{"subject_id": 1, **row} for row in rows])

    results = {
        row[:2]: row[2:]
        for row in scoring.backtest_early_warning(spark, data_dir).collect()
    }
    assert (results[10, 0], results[20, 0], results[70, 0]) == (
        (3, 2, 2, 5.5),
        (3, 2, 2, 29),
        (3, 2, 0, None),
    )
    assert len(results) == 18 and results[10, 1] == (0, 0, 0, None)
