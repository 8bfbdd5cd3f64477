"""Readers that load raw files into the input table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import aggregate, with_columns, project
from riskprep.functions.csv_text import nullify_na_values
from riskprep.functions.numbers import truncate_to_int
from riskprep.operators.deliveries import FILE
from riskprep.operators.documents import cast_numeric_columns
from riskprep.operators.joins import lookup_join
from riskprep.runtime import default_settings, materialize
from riskprep.schema import DECLARED_NAMES, KEY, LABEL
from riskprep.sources.tables import require_columns


def read_record_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header of declared column names into the ``curated_records`` schema.

    Missing-value markers and unparseable values in numeric columns become null.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    require_columns(raw_df, DECLARED_NAMES.values(), path)
    typed_df = cast_numeric_columns(
        project(
            raw_df,
            **{
                column: nullify_na_values(name)
                for column, name in DECLARED_NAMES.items()
            },
        )
    )
    return with_columns(
        typed_df,
        **{column: truncate_to_int(column) for column in (LABEL, "anchor_age")},
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/<delivery>/<file>`` into the ``csv_lines`` schema, using directory names as delivery IDs.

    Large files are read as parallel input splits. Lines are numbered within each split, then offset by the
    cumulative line count of earlier splits, so no task has to hold a whole file. Lines may end in LF or CRLF.
    Small files are packed into shared tasks, so the partition count depends more on total size than on file count.
    """
    with default_settings(spark, _small_file_settings(spark)):
        lines_df = materialize(
            project(
                spark.read.text(f"{data_dir}/*/*", lineSep="\n"),
                delivery_id=_path_part(-2),
                file_name=_path_part(-1),
                split_start="_metadata.file_block_start",
                place="monotonically_increasing_id()",
                line_text=r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)",
            )
        )
    split_keys = [*FILE, "split_start"]
    split_sizes_df = aggregate(
        lines_df, split_keys, last_place="max(place)", n_lines="count(*)"
    )
    last_line_no_expr = (
        f"sum(n_lines) OVER (PARTITION BY {', '.join(FILE)} ORDER BY split_start)"
    )
    offsets_df = project(
        split_sizes_df, *split_keys, shift=f"{last_line_no_expr} - last_place"
    )
    return project(
        lookup_join(lines_df, offsets_df, split_keys),
        *FILE,
        line_no="place + shift",
        line_text="line_text",
    )


def read_collection_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export of a document collection into the ``curated_documents`` schema.

    ``_id`` may be a string or an ``{"$oid": ...}`` object. If it is missing, the line's MD5 hash is used as the key.
    """
    id_exprs = "get_json_object(value, '$._id.$oid'), get_json_object(value, '$._id'), md5(value)"
    return project(
        spark.read.text(path),
        **{KEY: f"coalesce({id_exprs})"},
        loaded_at="CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
        doc_json="value",
    )


def _small_file_settings(spark: SparkSession) -> dict[str, int]:
    """Return Spark settings tuned for reading many small files.

    By default, Spark uses one listing task per file and reads at most 32 files per task, however small they are.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 128 << 10,
    }


def _path_part(index: int) -> str:
    """Build a SQL expression for one segment of a row's file path. Paths are URL-encoded, but ``+`` is literal."""
    return f"url_decode(replace(split_part(_metadata.file_path, '/', {index}), '+', '%2B'))"
