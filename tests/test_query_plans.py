"""Query plan properties that keep jobs efficient on large tables."""

import re

import pytest

from riskprep.operators.joins import lookup_join
from riskprep.plans import cohort, evaluation, exploration, preparation, scoring, source
from riskprep.schema import IS_TRAIN
from riskprep.sources.registry import load_model
from riskprep.sources.tables import Tables
from riskprep.streaming.runner import deduplicate_stream
from tests.support import counting_rows_read, get_query_plan, settings


def test_load_readings_pushes_down_filters_and_prunes_text_columns_without_join(
    spark, small_data
):
    plan = get_query_plan(cohort.load_readings(Tables(spark, small_data)))
    assert len(re.findall(r"PushedFilters: .*In\(itemid", plan)) == 2
    assert not re.search("Join|lab_note|value_text", plan)


def test_case_icd_code_filter_is_pushed_down(spark, small_data):
    assert "StringStartsWith(icd_code,I21)" in get_query_plan(
        cohort.control_pool(spark, small_data)
    )


def test_fitted_outlier_bounds_are_applied_in_one_scan(spark, small_data):
    plan = get_query_plan(preparation.trim_outliers(spark, small_data))
    assert plan.count("PushedFilters") == 1
    assert plan.count("GreaterThanOrEqual(") == 8


@pytest.mark.parametrize(
    "job", [preparation.transform_without_leakage, preparation.standardize]
)
def test_fitted_statistics_are_applied_without_shuffle_or_python_udf(
    spark, small_data, job
):
    assert not re.search("Exchange|Python", get_query_plan(job(spark, small_data)))


@pytest.mark.parametrize(
    "job",
    [
        cohort.first_day_features,
        source.trimmed_patient_maxima,
        scoring.request_drift,
        evaluation.threshold_sweep,
    ],
)
def test_plan_avoids_single_partition_cartesian_product_and_nested_loop_join(
    spark, small_data, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", get_query_plan(job(spark, small_data))
    )


@pytest.mark.usefixtures("large_table_plans")
def test_large_stratum_ranking_is_partitioned_by_slice(spark, awkward_data):
    assert "hashpartitioning(slice_no" in get_query_plan(
        cohort.match_controls(spark, awkward_data)
    )


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_stays_distributed_when_auto_broadcast_is_disabled(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 7, id % 3000) AS k", "md5(string(id)) AS x"
    )
    # Scale the AQE size thresholds down to match the test table.
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, spark_conf):
        joined_df = lookup_join(
            df, spark.range(3000).selectExpr("id AS k").distinct(), ["k"]
        )
        rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in rows if row.k == 7}) == 6


@pytest.mark.parametrize(
    ("job", "max_scans"),
    [
        (preparation.transform_features, 3),
        (preparation.approx_trim_outliers, 4),
        (exploration.profile_and_clean, 10),
        (scoring.request_drift, 2),
    ],
)
def test_curated_records_scan_count_is_within_limit(spark, large_data, job, max_scans):
    with counting_rows_read(spark, "curated_records") as n_read:
        job(spark, large_data).count()
    assert (
        1
        <= n_read.value / Tables(spark, large_data)["curated_records"].count()
        <= max_scans
    )


def test_filtering_by_split_prunes_partitions(spark, small_data):
    plan = get_query_plan(
        preparation.materialize_splits(Tables(spark, small_data)).filter(IS_TRAIN)
    )
    assert (
        re.search(r"PartitionFilters: .*data_split#\d+ = train", plan)
        and "md5" not in plan
    )


def test_dummy_encoding_avoids_interpreted_lambdas(spark, small_data):
    assert "lambda" not in get_query_plan(
        preparation.prepare_requests(spark, small_data)
    )


def test_scoring_and_deduplication_share_one_python_operator(spark, small_data):
    tables = Tables(spark, small_data)
    scored_df = load_model(tables["saved_models"]).score(
        tables["score_requests"], "request_id"
    )
    assert (
        len(
            re.findall(
                r"\(\d+\) \w*(?:Python|Arrow)",
                get_query_plan(deduplicate_stream(scored_df, ["request_id"])),
            )
        )
        == 1
    )
