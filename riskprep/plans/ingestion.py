"""Jobs that ingest and validate delivered CSV files and the document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import with_columns, collect_aggregates, project
from riskprep.operators.deliveries import (
    LINE_KEY,
    infer_column_types,
    parse_typed_lines,
)
from riskprep.operators.documents import (
    count_key_types,
    read_labels,
    parse_typed_records,
    profile_value_quality,
)
from riskprep.operators.sampling import TEST_FRACTION, with_split
from riskprep.operators.validation import find_header_differences, validate_deliveries
from riskprep.schema import DECLARED_NAMES, FEATURES, KEY, LABEL, RECORD_COLUMNS, SPLIT
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace

_LABEL_STATES = ("usable", "missing", "unreadable", "no_document")


def load_csv_to_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load delivered CSV files into a JSON collection, one document per data line.

    Each run appends only the lines not already in ``collection``. Documents go to the ``documents``
    partition; lines with malformed quoting or too many fields go to ``quarantine``, with their file, line
    number and text. Both partitions are committed together. Returns all documents in the collection.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = Tables(spark, data_dir)["csv_lines"]
    new_lines = lines
    if workspace.has("collection"):
        new_lines = lines.join(
            workspace.read_appended("collection"), list(LINE_KEY), "anti"
        )
    document_fields = ", ".join(
        f"{column} AS {name}" for column, name in DECLARED_NAMES.items()
    )
    batch = project(
        parse_typed_lines(lines, new_lines),
        *LINE_KEY,
        document=f"IF(is_loadable, struct({document_fields}), NULL)",
        line_text="IF(is_loadable, NULL, line_text)",
        section="IF(is_loadable, 'documents', 'quarantine')",
    )
    workspace.write("collection", batch, "json", partition_by="section")
    documents = workspace.read_appended("collection").filter("section = 'documents'")
    return project(
        documents,
        *LINE_KEY,
        **{column: f"document.{name}" for column, name in DECLARED_NAMES.items()},
    )


def parse_and_route_documents(documents: DataFrame) -> DataFrame:
    """Parse documents, routing typed records to ``feature_store`` and unparseable text to ``quarantine``.

    Writing both as partitions of one table parses each document once and commits them together.
    """
    routed_records = with_columns(
        parse_typed_records(documents),
        doc_json="IF(is_readable, NULL, doc_json)",
        section="IF(is_readable, 'feature_store', 'quarantine')",
    )
    return routed_records.drop("is_readable")


def ingest(
    run_workspace: Workspace, documents: DataFrame, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Write a run's ``snapshot`` and its train and test ``sets``, skipping tables that are already complete."""
    snapshot = run_workspace.table_once(
        "snapshot", lambda: parse_and_route_documents(documents), partition_by="section"
    )
    records = project(snapshot.filter("section = 'feature_store'"), *RECORD_COLUMNS)
    return run_workspace.table_once(
        "sets", lambda: with_split(records, KEY, test_share), partition_by=SPLIT
    )


def ingest_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export the document collection to a typed snapshot and split it 75/25 into train and test.

    Documents that are not JSON objects are quarantined. Writes ``snapshot`` and ``sets`` to the run
    directory and returns the stored rows of both splits.
    """
    run_workspace = Workspace.open(spark, output_dir).for_run(run_id)
    return project(
        ingest(run_workspace, Tables(spark, data_dir).documents()),
        KEY,
        SPLIT,
        LABEL,
        *FEATURES,
    )


def validate_train_test_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivered pair of train and test files against the declared columns.

    Validation failures are reported, not raised. Writes ``delivery_validation`` as JSON, which
    ``transform_deliveries`` uses to decide which deliveries to accept.
    """
    report = validate_deliveries(Tables(spark, data_dir)["csv_lines"])
    return Workspace.open(spark, output_dir).write(
        "delivery_validation", report, "json"
    )


def missing_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and extra columns in each delivered file, which also reveals a renamed label column."""
    return find_header_differences(Tables(spark, data_dir)["csv_lines"])


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values, to detect numeric columns that would be read as strings."""
    return infer_column_types(Tables(spark, data_dir)["csv_lines"])


def document_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the collection's observed schema by counting documents per top-level key and JSON type."""
    return count_key_types(Tables(spark, data_dir).documents())


def document_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count absent, missing, valid and mistyped values of every declared key in the collection.

    Writes ``document_quality``.
    """
    report = profile_value_quality(Tables(spark, data_dir).documents())
    return Workspace.open(spark, output_dir).write("document_quality", report)


def clean_target_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert raw document labels to integers and drop documents without a usable label.

    Numbers and decimal strings are truncated toward zero; 'yes' maps to 0 and 'no' to 1. Writes each document's
    parse result to ``labels``, and counts per label state, such as missing or unreadable, to ``label_report``.
    """
    workspace = Workspace.open(spark, output_dir)
    labels = workspace.write("labels", read_labels(Tables(spark, data_dir).documents()))
    state_counts = collect_aggregates(
        labels,
        **{
            f"n_{state}": f"count_if(label_state = '{state}')"
            for state in _LABEL_STATES
        },
    )
    workspace.write_json("label_report", state_counts.asDict())
    return labels.filter("label_state = 'usable'").drop("label_state")
