"""Sampling, running aggregates and joins return the same results regardless of partitioning."""

import hashlib
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest

from riskprep.frames import create_small_dataframe
from riskprep.operators.crowding import hot_key_condition, hot_join_key_condition
from riskprep.operators.joins import lookup_join
from riskprep.operators.running import with_running_maxima, with_running_totals
from riskprep.operators.sampling import sample, with_undersampling_flag, with_split
from tests.support import assert_same_rows, get_shuffle_keys

pytestmark = pytest.mark.usefixtures("both_plans")


def sort_by_salted_hash(keys, salt: str = "") -> list:
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{salt}{key}".encode()).hexdigest()
    )


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [(0, 0.25, 0), (1, 0.25, 1), (100, 0.07, 7), (40_001, 0.25, 10_001)],
)
def test_split_has_exact_size(spark, n_rows, share, n_test):
    test_df = with_split(spark.range(n_rows), "id", share).filter("data_split = 'test'")
    assert {row.id for row in test_df.collect()} == set(
        sort_by_salted_hash(range(n_rows))[:n_test]
    )


def test_sample_is_determined_by_seed(spark):
    sampled_df = sample(spark.range(500), "id", 20, seed=3)
    assert {row.id for row in sampled_df.collect()} == set(
        sort_by_salted_hash(range(500), "3:")[:20]
    )


def test_split_rejects_null_keys(spark):
    with pytest.raises(ValueError, match="not null"):
        with_split(spark.range(9).selectExpr("nullif(id, 4) AS id"), "id")


@pytest.mark.parametrize(("n_cases", "n_kept"), [(10, 10), (90, 10), (50, 50), (0, 0)])
def test_undersampling_reduces_majority_class(spark, n_cases, n_kept):
    df = spark.range(100).selectExpr("id", f"int(id < {n_cases}) AS label")
    balanced_rows = (
        with_undersampling_flag(df, "id", "label").filter("is_kept").collect()
    )
    assert Counter(row.label for row in balanced_rows) == Counter(
        {0: n_kept, 1: n_kept}
    )


def test_running_totals_match_window_function(spark):
    df = spark.range(600).selectExpr(
        "IF(id % 2 = 0, NULL, id % 7) AS k",
        "nullif(id * 37 % 601, 0) AS place",
        "id % 5 AS n",
    )
    expected_df = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY k ORDER BY place) - n AS n_before",
        "sum(n) OVER (PARTITION BY k) AS n_total",
    )
    assert_same_rows(
        with_running_totals(df, ["k"], ["place"], ["n"]).toArrow(),
        expected_df.toArrow(),
    )


def test_running_maxima_carry_across_day_boundaries(spark):
    rng = Random(0)
    rows = (
        (
            step % 3,
            datetime(2021, 1, 1) + timedelta(hours=3 * step),
            rng.choice([None, step + 40 * rng.random()]),
        )
        for step in range(120)
    )
    df = create_small_dataframe(spark, rows, "k int, moment timestamp_ntz, x double")
    window_spec = "PARTITION BY k ORDER BY moment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = df.selectExpr("*", f"max(x) OVER ({window_spec}) AS x_before")
    assert_same_rows(
        with_running_maxima(df, "k", "moment", ["x"]).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize(
    ("key", "is_sliced"), [("id % 1000", False), ("IF(id % 5 = 0, 0, id % 1000)", True)]
)
def test_running_maxima_partition_only_hot_keys_by_day_and_drop_null_keys_and_timestamps(
    spark, key, is_sliced
):
    df = spark.range(5000).selectExpr(
        f"nullif({key}, 7) AS k",
        "IF(id < 3, NULL, TIMESTAMP_NTZ '2021-01-01' + make_dt_interval(0, int(id))) AS moment",
        "nullif((id + 1) * 7919 % 101, 3) AS x",
    )
    window_spec = "PARTITION BY k ORDER BY moment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = df.selectExpr("*", f"max(x) OVER ({window_spec}) AS x_before").dropna(
        subset=["k", "moment"]
    )
    actual_df = with_running_maxima(df, "k", "moment", ["x"])
    assert (
        ("k", "slice_day") in get_shuffle_keys(actual_df)
        if is_sliced
        else get_shuffle_keys(actual_df) == [("k",)]
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_equals_plain_join_with_matched_unmatched_and_null_hot_keys(
    spark, how
):
    df = spark.range(400).selectExpr(
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN -1 WHEN 2 THEN id DIV 4 END AS k", "id"
    )
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS k", "-id AS payload")
    assert_same_rows(
        lookup_join(df, lookup_df, ["k"], how).toArrow(),
        df.join(lookup_df, "k", how).toArrow(),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_detected_with_few_false_positives(spark, hot_key):
    df = spark.range(10_000).selectExpr("id", f"IF(id % 5 = 0, {hot_key}, id) AS k")
    is_hot_key = hot_key_condition(df, ["k"])
    assert df.filter(f"id % 5 = 0 AND {is_hot_key}").count() == 2000
    assert df.filter(f"NOT {is_hot_key}").count() > 7500
    assert (
        hot_key_condition(df, ["id"])
        == hot_key_condition(df.limit(0), ["k"])
        == "false"
    )


def test_key_with_few_rows_but_high_fanout_is_hot_join_key(spark):
    df = spark.range(10_000).selectExpr("IF(id < 100, 0, id) AS k")
    assert (
        hot_key_condition(df, ["k"])
        == hot_join_key_condition(df, df.distinct(), ["k"])
        == "false"
    )
    assert (
        df.filter(f"k = 0 AND {hot_join_key_condition(df, df, ['k'])}").count() == 100
    )
