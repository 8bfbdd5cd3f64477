"""Every job that can be expressed in SQL must exactly match its DuckDB reference query."""

import pytest

from riskprep.plans import (
    cohort,
    cohort_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    source,
    source_sql,
)
from riskprep.streaming import bedside, bedside_sql, intake, intake_sql
from tests.support import assert_matches_sql

JOBS = {
    cohort.build_balanced_cohort: cohort_sql.BALANCED_COHORT,
    cohort.case_admissions: cohort_sql.CASE_ADMISSIONS,
    cohort.control_pool: cohort_sql.CONTROL_POOL,
    cohort.cohort_attrition: cohort_sql.COHORT_ATTRITION,
    cohort.patient_feature_table: cohort_sql.PATIENT_FEATURE_TABLE,
    cohort.first_day_features: cohort_sql.FIRST_DAY_FEATURES,
    source.extract_source_tables: source_sql.EXTRACT_SIZES,
    source.source_integrity_report: source_sql.INTEGRITY_COUNTS,
    source.describe_event_items: source_sql.EVENT_ITEM_SUMMARY,
    source.item_coverage_by_class: source_sql.ITEM_COVERAGE,
    source.trimmed_patient_maxima: source_sql.TRIMMED_PATIENT_MAXIMA,
    source.merge_patient_maxima: source_sql.MERGED_PATIENT_MAXIMA,
    ingestion.load_csv_to_collection: ingestion_sql.LOADED_LINES,
    ingestion.ingest_collection: ingestion_sql.SPLIT_DOCUMENTS,
    ingestion.validate_train_test_files: ingestion_sql.DELIVERY_VALIDATION,
    ingestion.missing_columns_report: ingestion_sql.HEADER_DIFFERENCES,
    ingestion.infer_csv_column_types: ingestion_sql.CSV_COLUMN_TYPES,
    ingestion.document_key_census: ingestion_sql.KEY_PROFILE,
    ingestion.document_quality_report: ingestion_sql.DOCUMENT_QUALITY,
    ingestion.clean_target_labels: ingestion_sql.CLEAN_LABELS,
    exploration.preview_records: exploration_sql.PREVIEW,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.target_correlation: exploration_sql.TARGET_CORRELATION,
    exploration.box_stats: exploration_sql.BOX_PLOTS,
    exploration.box_stats_by_class: exploration_sql.BOX_PLOTS_BY_CLASS,
    exploration.histograms: exploration_sql.HISTOGRAMS,
    exploration.category_counts_by_class: exploration_sql.CATEGORY_COUNTS,
    exploration.profile_and_clean: exploration_sql.CLEANED_RECORDS,
    preparation.split_train_test: preparation_sql.TRAIN_TEST_SPLIT,
    preparation.sample_records: preparation_sql.SAMPLE,
    preparation.impute_missing: preparation_sql.IMPUTED_RECORDS,
    preparation.trim_outliers: preparation_sql.TRIMMED_RECORDS,
    preparation.outlier_removal_report: preparation_sql.REMOVAL_REPORT,
    preparation.encode_categories: preparation_sql.ENCODED_CATEGORIES,
    preparation.correct_skew: preparation_sql.UNSKEWED_RECORDS,
    preparation.standardize: preparation_sql.STANDARDIZED_RECORDS,
    preparation.transform_features: preparation_sql.STANDARD_FEATURES,
    preparation.transform_without_leakage: preparation_sql.LEAK_FREE_FEATURES,
    preparation.transform_deliveries: preparation_sql.DELIVERY_FEATURES,
    preparation.fit_preprocessor: preparation_sql.PREPROCESSOR_STATISTICS,
    preparation.prepare_requests: preparation_sql.PREPARED_REQUESTS,
    experiments.train_naive_bayes: experiments_sql.NAIVE_BAYES_ODDS,
    evaluation.classification_metrics: evaluation_sql.RUN_METRICS,
    evaluation.roc_auc: evaluation_sql.RUN_AUCS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.missing_feature_impact: evaluation_sql.MISSING_FEATURE_IMPACT,
    evaluation.subgroup_metrics: evaluation_sql.SUBGROUP_METRICS,
    evaluation.evaluate_and_promote: evaluation_sql.PROMOTIONS,
    scoring.predict_batch: scoring_sql.PREDICTIONS,
    scoring.backtest_early_warning: scoring_sql.WARNING_BACKTEST,
    scoring.daily_patient_risk: scoring_sql.DAILY_RISK,
    scoring.top_risk_patients: scoring_sql.TOP_RISKS,
    scoring.request_drift: scoring_sql.REQUEST_DRIFT,
    intake.stream_ingest_documents: intake_sql.FEATURE_STORE,
    intake.stream_score_requests: intake_sql.REQUEST_SCORES,
    intake.stream_request_quality: intake_sql.REQUEST_QUALITY,
    bedside.stream_patient_maxima: bedside_sql.PATIENT_MAXIMA,
    bedside.stream_hourly_vitals: bedside_sql.HOURLY_VITALS,
    bedside.stream_high_readings: bedside_sql.HIGH_READINGS,
    bedside.stream_early_warning: bedside_sql.FIRST_WARNINGS,
}

# Jobs that compute statistics from the curated records.
RECORD_JOBS = [job for job, sql in JOBS.items() if "curated_records" in sql]


def job_name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_matches_sql_on_typical_tables(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), JOBS[job], small_data)


@pytest.mark.parametrize("job", JOBS, ids=job_name)
@pytest.mark.usefixtures("large_table_plans")
def test_matches_sql_on_edge_cases_with_large_table_plans(spark, awkward_data, job):
    assert_matches_sql(job(spark, awkward_data), JOBS[job], awkward_data)


@pytest.mark.parametrize(
    "job",
    [job for job in JOBS if job is not experiments.train_naive_bayes],
    ids=job_name,
)
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), JOBS[job], empty_data)


@pytest.mark.parametrize("job", RECORD_JOBS, ids=job_name)
def test_matches_sql_on_constant_and_empty_columns(spark, degenerate_data, job):
    assert_matches_sql(job(spark, degenerate_data), JOBS[job], degenerate_data)
