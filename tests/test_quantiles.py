"""Check quantiles and outlier removal against NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskprep.frames import create_small_dataframe
from riskprep.operators.outliers import fit_sequential_fences, remove_outliers
from riskprep.operators.quantiles import exact_quantiles, summarize_groups

QUANTILE_PROBABILITIES = {
    "lowest": 0.0,
    "q1": 0.25,
    "middle": 0.5,
    "tail": 0.99,
    "highest": 1.0,
}


@pytest.fixture(scope="module")
def groups() -> dict[str, list]:
    rng = np.random.default_rng(0)
    return {
        "tied": rng.integers(0, 4, 3000).astype(float).tolist(),
        "spread": rng.normal(0, 1, 3001).tolist(),
        "crowded": (5 + rng.integers(0, 1 << 30, 20_000) * 2.0**-50).tolist(),
        "nested": (2.0 ** -np.arange(20, 80)).tolist(),
        "vast": [-1e150, -3.0, -0.0, 0.0, 5e-324, 1e150],
        "single": [7.0, None],
        "none": [None, None],
    }


@pytest.fixture
def values(spark, groups):
    rows = (
        (name, value) for name, group_values in groups.items() for value in group_values
    )
    return create_small_dataframe(spark, rows, "name string, value double").repartition(
        5
    )


def expected_quantiles(group_values: list):
    if not (non_null := [value for value in group_values if value is not None]):
        return [None] * len(QUANTILE_PROBABILITIES)
    return pytest.approx(
        np.quantile(non_null, list(QUANTILE_PROBABILITIES.values())).tolist(),
        rel=1e-14,
        abs=1e-320,
    )


def test_exact_quantiles_match_numpy(values, groups):
    actual = exact_quantiles(values, "name", list(QUANTILE_PROBABILITIES.values()))
    for name, group_values in groups.items():
        assert actual[name].n_rows == len(group_values)
        assert actual[name].quantiles == expected_quantiles(group_values)


@pytest.mark.usefixtures("both_plans")
def test_group_summaries_match_numpy(values, groups):
    actual = {
        row.name: row
        for row in summarize_groups(values, ["name"], QUANTILE_PROBABILITIES).collect()
    }
    for name, group_values in groups.items():
        quantiles = [
            actual[name][quantile_name] for quantile_name in QUANTILE_PROBABILITIES
        ]
        assert quantiles == expected_quantiles(group_values)
    for name in ("tied", "spread", "crowded"):
        assert actual[name].std_value == pytest.approx(np.std(groups[name], ddof=1))
    assert (
        actual["single"].n_rows,
        actual["single"].n_values,
        actual["single"].std_value,
    ) == (2, 1, None)


@pytest.mark.parametrize("keep_nulls", [False, True])
@pytest.mark.parametrize("decimals", [0, 9])
def test_speculative_fences_match_column_by_column_fit(spark, keep_nulls, decimals):
    rng = np.random.default_rng(1)
    correlated = rng.lognormal(3, 0.6, (1500, 1)) * rng.lognormal(0, 0.3, (1500, 6))
    pandas_df = pd.DataFrame(correlated.round(decimals), columns=list("abcdef")).mask(
        rng.random((1500, 6)) < 0.03
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pandas_df))

    fences = fit_sequential_fences(df, list(pandas_df), keep_nulls)

    for fence in fences:
        column = pandas_df[fence.column]
        q1, q3 = column.quantile([0.25, 0.75])
        assert fence.n_rows == len(pandas_df)
        assert (fence.lower, fence.upper) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)), abs=1e-9
        )
        pandas_df = pandas_df[
            column.between(fence.lower, fence.upper) | (column.isna() & keep_nulls)
        ]
    assert remove_outliers(df, fences, keep_nulls).count() == len(pandas_df)


def test_independent_fences_are_fitted_in_two_passes(spark):
    calls = []

    def quantiles_spy(*args):
        calls.append(args)
        return exact_quantiles(*args)

    df = spark.range(100).selectExpr(*(f"id AS {name}" for name in "abcdefgh"))
    assert len(fit_sequential_fences(df, df.columns, quantiles=quantiles_spy)) == 8
    assert len(calls) == 2


def test_zero_iqr_keeps_only_quartile_value(spark):
    df = create_small_dataframe(spark, [[0]] * 16 + [[1]] * 4, "label int")
    assert remove_outliers(
        df, fit_sequential_fences(df, ["label"])
    ).distinct().collect() == [(0,)]
