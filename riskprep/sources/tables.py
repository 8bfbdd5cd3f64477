"""Schemas and readers for the input tables. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskprep.errors import ValidationError
from riskprep.functions.numbers import finite_or_default
from riskprep.runtime import run_concurrently, ensure_parallelism
from riskprep.schema import MEASURE_COLUMNS, RECORD_COLUMNS

_FEATURES = f"""{", ".join(f"{column} double" for column in MEASURE_COLUMNS)},
    gender string, anchor_age int, anchor_year_group string,
    race string, marital_status string, admission_type string, insurance string"""

SCHEMAS = {
    "patients": "subject_id bigint, gender string, anchor_age int, anchor_year_group string, dod date",
    "admissions": """hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz,
        race string, marital_status string, admission_type string, insurance string,
        admission_location string""",
    "diagnoses_icd": "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int",
    "labevents": """labevent_id bigint, subject_id bigint, hadm_id bigint, specimen_id bigint, itemid bigint,
        charttime timestamp_ntz, storetime timestamp_ntz, value_text string, valuenum double,
        valueuom string, ref_range_lower double, ref_range_upper double, lab_note string""",
    "chartevents": """subject_id bigint, hadm_id bigint, stay_id bigint, caregiver_id bigint, itemid bigint,
        charttime timestamp_ntz, storetime timestamp_ntz, value_text string, valuenum double,
        valueuom string""",
    "d_items": "itemid bigint, item_label string, linksto string, unitname string, measure_name string",
    "curated_records": f"record_id string, heart_flag int, {_FEATURES}",
    "curated_documents": "record_id string, loaded_at timestamp_ntz, doc_json string",
    "csv_lines": "delivery_id bigint, file_name string, line_no bigint, line_text string",
    "score_requests": f"request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, {_FEATURES}",
    "run_predictions": "example_id bigint, run_name string, heart_flag int, logged_score double",
    "saved_models": """model_id bigint, saved_at timestamp_ntz,
        model_inputs array<struct<input_no int, column_name string, input_kind string, fill_number double,
            fill_text string, scale_min double, scale_max double, category string>>,
        tree_nodes array<struct<tree_no int, node_no int, input_no int, threshold double,
            left_no int, right_no int, leaf_share double>>""",
}

EVENT_TABLES = ("labevents", "chartevents")
HOSPITAL_TABLES = ("patients", "admissions", "diagnoses_icd", *EVENT_TABLES)
EVENT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "itemid",
    "charttime",
    "storetime",
    "valuenum",
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValidationError`` if the DataFrame is missing any of the given columns."""
    actual_columns = set(df.columns)
    if missing := [column for column in columns if column not in actual_columns]:
        raise ValidationError(
            f"Required columns are missing in {dataset_name}: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data directory using their declared schemas."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Columns missing from the files read as null; see :meth:`verify`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def files(self, name: str) -> dict[str, str]:
        """Map a table's file paths to fingerprints (size and modification time) without opening the files."""
        files_df = self.spark.read.format("binaryFile").load(
            f"{self.data_dir}/{name}.parquet"
        )
        return dict(
            files_df.selectExpr(
                "path", "concat(length, '@', unix_millis(modificationTime))"
            ).collect()
        )

    def from_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read only the given files of a table."""
        reader = self.spark.read.schema(SCHEMAS[name]).option("basePath", self.data_dir)
        return reader.parquet(*paths) if paths else self[name].limit(0)

    def verify(self, *names: str) -> None:
        """Raise if any of these tables is missing a declared column. Reads only Parquet footers."""

        def validate_columns(name: str) -> None:
            require_columns(self.as_stored(name), self[name].columns, name)

        run_concurrently(
            self.spark, *(partial(validate_columns, name) for name in names)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Include files regardless of their age. The braces make the path a glob pattern, which lets
        # the file source accept a single file as well as a directory.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.data_dir}/{{{name}.parquet}}"
        )

    def events(self) -> DataFrame:
        """Return the union of lab and bedside events, projected to the shared ``EVENT_COLUMNS``."""
        lab_df, bedside_df = (
            self[name].selectExpr(*EVENT_COLUMNS) for name in EVENT_TABLES
        )
        return lab_df.union(bedside_df)

    def event_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the streaming equivalent of :meth:`events`."""
        lab_df, bedside_df = (
            self.stream(name, files_per_batch) for name in EVENT_TABLES
        )
        return lab_df.selectExpr(*EVENT_COLUMNS).union(
            bedside_df.selectExpr(*EVENT_COLUMNS)
        )

    def documents(self) -> DataFrame:
        """Read the curated documents with enough partitions to parse them in parallel."""
        return ensure_parallelism(self["curated_documents"])

    def records(self) -> DataFrame:
        """Read the curated records, replacing NaN and infinite values with null."""
        return self["curated_records"].selectExpr(
            *(
                (
                    f"{finite_or_default(name)} AS {name}"
                    if name in MEASURE_COLUMNS
                    else name
                )
                for name in RECORD_COLUMNS
            )
        )
