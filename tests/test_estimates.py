"""Test that approximate and randomised jobs stay within their documented bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskprep.plans import (
    cohort,
    evaluation,
    evaluation_sql,
    exploration,
    preparation,
    source,
)
from riskprep.plans.shared_sql import LABELLED_PATIENTS, READINGS, RECORDS
from riskprep.schema import MEASURE_COLUMNS, NUMERIC_COLUMNS
from riskprep.sources.tables import HOSPITAL_TABLES
from tests.support import add_rows, run_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def load_finite_records(data_dir: str) -> pd.DataFrame:
    return run_sql(f"WITH {RECORDS} FROM records", data_dir).to_pandas()


def assert_within_rank_tolerance(
    estimate: float, quantile: float, values: pd.Series
) -> None:
    tolerance = 0.001 * len(values) + 1
    assert (
        (values < estimate).sum() - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def assert_densities_are_close(curves: pd.DataFrame, records: pd.DataFrame) -> None:
    assert set(curves["column_name"]) == {
        column for column in NUMERIC_COLUMNS if records[column].nunique() > 1
    }
    for column, curve in curves.sort_values("point_no").groupby("column_name"):
        values = records[column].dropna().to_numpy()
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        exact_density = kernels.mean(axis=1)
        assert curve["point_no"].tolist() == list(range(200))
        assert curve["grid_value"].to_numpy() == pytest.approx(grid)
        assert curve["bandwidth"].to_numpy() == pytest.approx(bandwidth)
        assert (
            np.abs(curve["density"] - exact_density).max()
            <= 0.003 * exact_density.max()
        )


def test_approx_measure_quantiles_are_within_rank_tolerance(spark, data):
    readings_by_measure = (
        run_sql(f"WITH {READINGS} FROM readings", data)
        .to_pandas()
        .groupby("measure_name")["valuenum"]
    )
    quantile_rows = source.approx_measure_quantiles(spark, data).collect()
    assert {row.measure_name for row in quantile_rows} == set(
        readings_by_measure.groups
    )
    for row in quantile_rows:
        values = readings_by_measure.get_group(row.measure_name)
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for percentile in (1, 25, 50, 75, 99):
            assert_within_rank_tolerance(
                row[f"p{percentile:02d}"], percentile / 100, values
            )


def test_approx_source_profile_is_within_tolerance(spark, data):
    profiles = {
        (row.table_name, row.column_name): row
        for row in source.approx_source_profile(spark, data).collect()
    }
    for table_name in HOSPITAL_TABLES:
        for column, values in run_sql(f"FROM {table_name}", data).to_pandas().items():
            valid_values = (
                values[np.isfinite(values)]
                if values.dtype == float
                else values.dropna()
            )
            row = profiles.pop((table_name, column))
            assert (row.n_rows, row.n_missing) == (
                len(values),
                len(values) - len(valid_values),
            )
            assert row.approx_distinct == pytest.approx(
                valid_values.nunique(), rel=0.05
            )
    assert not profiles


def test_approx_trim_outliers_applies_iqr_fences(spark, data, workspace):
    records = load_finite_records(data)
    steps = sorted(
        preparation.approx_trim_outliers(spark, data, workspace.root).collect()
    )
    assert tuple(step.column_name for step in steps) == MEASURE_COLUMNS
    for step in steps:
        values = records[step.column_name]
        fence_offset = 1.5 * (step.q3 - step.q1)
        assert_within_rank_tolerance(step.q1, 0.25, values.dropna())
        assert_within_rank_tolerance(step.q3, 0.75, values.dropna())
        assert (step.lower_fence, step.upper_fence) == (
            round(step.q1 - fence_offset, 9),
            round(step.q3 + fence_offset, 9),
        )
        records = records[values.between(step.lower_fence, step.upper_fence)]
        assert (step.rows_before, step.rows_after) == (len(values), len(records))
    assert {
        row.record_id for row in workspace.read("trimmed_records").collect()
    } == set(records["record_id"])


def test_approx_auc_is_within_tolerance(spark, data):
    expected_by_run = {
        row["run_name"]: row
        for row in run_sql(evaluation_sql.RUN_AUCS, data).to_pylist()
    }
    for row in evaluation.approx_roc_auc(spark, data).collect():
        expected = expected_by_run.pop(row.run_name)
        assert (row.n_positive, row.n_negative) == (
            expected["n_positive"],
            expected["n_negative"],
        )
        assert row.approx_auc == pytest.approx(expected["auc"], abs=0.002)
    assert not expected_by_run


def test_approx_auc_handles_clustered_scores_and_class_imbalance(spark, data_dir):
    rng = np.random.default_rng(0)
    labels = (rng.random(120_000) < 0.02).astype(int)
    scores = np.where(
        rng.random(len(labels)) < 0.4, 0.5, 0.5 + 1e-10 * rng.normal(labels, 1)
    )
    predictions = pd.DataFrame(
        {"run_name": "run", "heart_flag": labels, "logged_score": scores}
    )
    add_rows(
        data_dir,
        "run_predictions",
        predictions.reset_index(names="example_id").to_dict("records"),
    )
    exact_auc = run_sql(evaluation_sql.RUN_AUCS, data_dir)["auc"][0].as_py()
    assert evaluation.approx_roc_auc(
        spark, data_dir
    ).first().approx_auc == pytest.approx(exact_auc, abs=0.002)


def test_density_curves_approximate_exact_kde(spark, data):
    assert_densities_are_close(
        exploration.density_curves(spark, data).toPandas(), load_finite_records(data)
    )


def test_density_curves_handle_grid_spacing_much_larger_than_bandwidth(spark, data_dir):
    values = [-1e6, 1e6, *np.random.default_rng(0).normal(0, 300, 30_000)]
    add_rows(
        data_dir,
        "curated_records",
        [{"ast_max": value, "anchor_age": 50} for value in values],
    )
    assert_densities_are_close(
        exploration.density_curves(spark, data_dir).toPandas(),
        load_finite_records(data_dir),
    )


def test_match_controls_maximises_pairs_per_stratum(spark, data, request):
    admitted_patients = run_sql(
        f"WITH {LABELLED_PATIENTS} FROM labelled_patients WHERE is_admitted", data
    ).to_pylist()
    group_by_subject = {
        row["subject_id"]: (row["gender"], row["anchor_age"], row["heart_flag"])
        for row in admitted_patients
    }
    group_sizes = Counter(group_by_subject.values())

    pairs = cohort.match_controls(spark, data).collect()

    assert sorted(pair.case_id for pair in pairs) == sorted(
        row["subject_id"] for row in admitted_patients if row["heart_flag"]
    )
    control_ids = [pair.control_id for pair in pairs if pair.control_id is not None]
    matched_control_counts = Counter(
        group_by_subject[control_id] for control_id in control_ids
    )
    assert len(set(control_ids)) == len(control_ids)
    for pair in pairs:
        case_group = (pair.gender, pair.anchor_age, 1)
        control_group = (pair.gender, pair.anchor_age, 0)
        assert group_by_subject[pair.case_id] == case_group
        assert (
            pair.control_id is None
            or group_by_subject[pair.control_id] == control_group
        )
        assert (pair.stratum_cases, pair.stratum_controls) == (
            group_sizes[case_group],
            group_sizes[control_group],
        )
        assert matched_control_counts[control_group] == min(
            group_sizes[case_group], group_sizes[control_group]
        )

    assert set(cohort.match_controls(spark, data, seed=1).collect()) != set(pairs)
    request.getfixturevalue("large_table_plans")
    assert set(cohort.match_controls(spark, data).collect()) == set(pairs)
