"""Streaming jobs for incoming documents and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import melt, project
from riskprep.operators.drift import count_missing_and_outliers
from riskprep.plans.ingestion import parse_and_route_documents
from riskprep.runtime import run_concurrently
from riskprep.schema import CATEGORICAL_COLUMNS, FEATURES, KEY, LABEL, NUMERIC_COLUMNS
from riskprep.sources.merge_table import MergeTable
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace
from riskprep.streaming.baselines import load_or_fit_fences, load_pinned_model
from riskprep.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to_table,
    deduplicate_stream,
    merge_into_table,
)


def stream_ingest_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest incoming documents into the feature store, quarantining malformed ones.

    Appends to ``documents``: parsed rows go to the ``feature_store`` partition, which is returned, and
    malformed documents go to the ``quarantine`` partition.
    """
    documents_df = Tables(spark, data_dir).stream(
        "curated_documents", pace.files_per_batch
    )
    routed_df = project(
        parse_and_route_documents(documents_df), "*", load_day="CAST(loaded_at AS DATE)"
    )
    output_df = append_to_table(
        routed_df,
        Workspace.open(spark, output_dir),
        "documents",
        pace,
        partition_by="section",
    )
    return project(
        output_df.filter("section = 'feature_store'"), KEY, "load_day", LABEL, *FEATURES
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    registry_dir: str | None = None,
    upgrade_model: bool = False,
) -> DataFrame:
    """Score incoming requests, deduplicating retries by ``request_id`` no matter how late they arrive.

    The model is selected as in ``predict_batch`` on the first run and stays pinned across restarts. Restart with
    ``upgrade_model`` to switch models for subsequent requests only. Appends to ``request_scores``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    model_id, model = load_pinned_model(
        workspace, "request_model", tables, registry_dir, upgrade_model
    )
    scored_df = model.score(
        tables.stream("score_requests", pace.files_per_batch), "request_id", "sent_at"
    )
    predictions_df = project(
        scored_df,
        "request_id",
        "sent_at",
        f"{model_id}L AS model_id",
        "risk_score",
        "prediction",
    )
    return append_to_table(
        deduplicate_stream(predictions_df, ["request_id"]),
        workspace,
        "request_scores",
        pace,
    )


def stream_request_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts of missing values and outliers for each feature of the incoming requests.

    Outliers are numeric values outside the curated records' fences and categories not seen in those records.
    Both baselines are pinned on the first run. Retries are deduplicated, and a late-arriving request updates
    the day on which it was sent. Upserts into ``request_quality``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    fences, known_categories_df = run_concurrently(
        spark,
        lambda: load_or_fit_fences(
            workspace, "request_fences", tables, NUMERIC_COLUMNS
        ),
        lambda: workspace.table_once(
            "known_categories",
            melt(tables["curated_records"], CATEGORICAL_COLUMNS).distinct,
        ),
    )

    def aggregate_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        dated_df = project(batch_df, "*", sent_day="CAST(sent_at AS DATE)")
        return count_missing_and_outliers(
            dated_df,
            "sent_day",
            fences.values(),
            CATEGORICAL_COLUMNS,
            known_categories_df,
        )

    merge_rules = {
        name: f"sum({name})" for name in ("n_requests", "n_missing", "n_unusual")
    }
    table = MergeTable(
        workspace, "request_quality", ["sent_day", "column_name"], merge_rules
    )
    deduplicated_df = deduplicate_stream(
        tables.stream("score_requests", pace.files_per_batch), ["request_id"]
    )
    return merge_into_table(deduplicated_df, table, aggregate_batch, pace)
