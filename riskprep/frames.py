"""Helpers for applying named SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskprep.functions.numbers import finite_or_default


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` columns followed by the derived columns."""
    return rows.selectExpr(*kept, *_alias_expressions(derived))


def with_columns(rows: DataFrame, /, **derived: str) -> DataFrame:
    """Replace existing columns in position and append new ones. All expressions are evaluated against the input row."""
    return project(rows, **({name: f"`{name}`" for name in rows.columns} | derived))


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and aggregate. With no keys, return one row even for empty input."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def collect_aggregates(rows: DataFrame, /, **aggregates: str) -> Row:
    """Compute global aggregates and collect them to the driver."""
    return aggregate(rows, [], **aggregates).collect()[0]


def melt(
    rows: DataFrame, columns: Sequence[str], kept: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, retaining rows with null values."""
    return rows.unpivot(list(kept), list(columns), "column_name", "value")


def melt_numeric(
    rows: DataFrame, columns: Sequence[str], kept: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`melt`, casting values to double and replacing NaN and infinite values with null."""
    return project(
        melt(rows, columns, kept),
        *kept,
        "column_name",
        value=finite_or_default("double(value)"),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted statistics. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
