"""Lookup tables of fitted values per level, for categorical columns with too many levels to inline in a query plan."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskprep.frames import project
from riskprep.functions.literals import text
from riskprep.operators.joins import lookup_join
from riskprep.sources.workspace import Workspace


class LevelJoin(NamedTuple):
    """A lookup of the expression ``value`` against the levels of ``column`` in the stored ``table``."""

    table: str
    column: str
    value: str


def store_levels(levels_df: DataFrame, workspace: Workspace | None) -> str:
    """Write a table of ``column_name``, ``value`` and ``number`` to the model's workspace and return its path."""
    workspace = workspace or Workspace.open(levels_df.sparkSession, None)
    table_name = f"levels/{uuid.uuid4().hex}"
    workspace.write(table_name, levels_df)
    return workspace.path(table_name, version=1)


def lookup_column_name(column: str) -> str:
    """Return the name of the column added by a :class:`LevelJoin`. The column is null for unseen levels."""
    return f"{column}_level_number"


def apply_level_joins(df: DataFrame, joins: Iterable[LevelJoin]) -> DataFrame:
    """Add the :func:`lookup_column_name` column for each join. Keys are wrapped in structs for a null-safe join."""
    for table_path, column, value_expr in joins:
        levels_df = df.sparkSession.read.parquet(table_path).filter(
            f"column_name = {text(column)}"
        )
        lookup_df = project(
            levels_df,
            level_key="struct(value)",
            **{lookup_column_name(column): "number"},
        )
        keyed_df = project(df, "*", level_key=f"struct({value_expr} AS value)")
        df = lookup_join(keyed_df, lookup_df, ["level_key"], "left").drop("level_key")
    return df
