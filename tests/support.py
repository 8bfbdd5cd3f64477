"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from contextlib import contextmanager, redirect_stdout
from itertools import count
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskprep.sources.folder import Folder
from riskprep.sources.tables import SCHEMAS, Tables


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(output: str, after: int = 0, once_published: bool = False):
    """Simulate a job failure while publishing ``output``, after ``after`` versions have been committed.

    The data files are already written at that point. The version is committed only if ``once_published`` is set.
    """
    original_add_text = Folder.add_text
    publish_counter = count()

    def add_text_or_fail(folder: Folder, name: str, content: str) -> None:
        should_fail = (
            folder.path.endswith(f"/{output}") and next(publish_counter) >= after
        )
        if once_published or not should_fail:
            original_add_text(folder, name, content)
        if should_fail:
            raise Stopped

    with patch.object(Folder, "add_text", add_text_or_fail):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counting_rows_read(spark: SparkSession, table: str):
    """Yield an accumulator that counts the rows read from an input table within the block."""
    rows_read = spark.sparkContext.accumulator(0)
    original_getitem = Tables.__getitem__

    def count_batch(batch: pa.Array) -> pa.Array:
        rows_read.add(len(batch))
        return pa.repeat(True, len(batch))

    def read_and_count(tables: Tables, name: str) -> DataFrame:
        counting_filter = F.arrow_udf(count_batch, "boolean").asNondeterministic()(
            F.lit(1)
        )
        return (
            original_getitem(tables, name).where(counting_filter)
            if name == table
            else original_getitem(tables, name)
        )

    with patch.object(Tables, "__getitem__", read_and_count):
        yield rows_read


def add_rows(data_dir: str | Path, table: str, rows: list[dict]) -> None:
    """Atomically append one Parquet file to a table directory. Columns missing from a row are set to null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{uuid.uuid4().hex}.parquet")


def read_table_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in (*SCHEMAS, "documents"):
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {expected_row}"


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _sort_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]

    def sort_key(row: dict) -> tuple:
        return repr([row[name] for name in exact_columns]), [
            (row[name] is None, row[name] or 0) for name in float_columns
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """Return the key columns of each hash-partitioned shuffle in the query plan."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", get_query_plan(df)
    )
    return [tuple(re.findall(r"(\w+)#\d+", keys)) for keys in shuffles]
