"""Parse delivered CSV files stored as one row per line. Each file uses its own header (line 1).

Headers are joined to the lines instead of grouping lines by file, so parsing parallelism scales with
the data size even for a single large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, with_columns, project
from riskprep.functions.csv_text import split_cells, nullify_na_values
from riskprep.functions.literals import string_array
from riskprep.functions.numbers import parse_decimal
from riskprep.operators.documents import cast_numeric_columns
from riskprep.operators.joins import lookup_join
from riskprep.schema import CATEGORICAL_COLUMNS, DECLARED_NAMES, KEY, RECORD_COLUMNS

FILE = ("delivery_id", "file_name")
LINE_KEY = (*FILE, "line_no")

IS_HEADER = "line_no = 1"
IS_DATA_LINE = "line_no != 1 AND line_text != ''"


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file with a header line; null if the header is empty or badly quoted."""
    return project(lines_df.filter(IS_HEADER), *FILE, names=split_cells("line_text"))


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's data line count and its column ``names``, which may be empty."""
    line_counts_df = aggregate(lines_df, FILE, n_lines=f"count_if({IS_DATA_LINE})")
    return with_columns(
        line_counts_df.join(parse_headers(lines_df), list(FILE), "left"),
        names=f"coalesce(names, {string_array([])})",
    )


def parse_typed_lines(
    lines_df: DataFrame, data_lines_df: DataFrame | None = None
) -> DataFrame:
    """Parse data lines into the typed declared columns, matched by header name, and add ``is_loadable``.

    A line is loadable if its quoting is valid and it has no more cells than its header. ``data_lines_df``
    optionally restricts which lines are parsed; headers are always read from ``lines_df``.
    """
    indices_expr = f"transform({string_array(DECLARED_NAMES.values())}, name -> array_position(names, name) - 1)"
    layouts_df = project(
        parse_headers(lines_df),
        *FILE,
        n_columns="array_size(names)",
        places=f"CAST({indices_expr} AS ARRAY<INT>)",
    )
    split_df = _with_cells(
        lines_df if data_lines_df is None else data_lines_df, layouts_df
    )
    cells_df = project(
        with_columns(split_df, cells="transform(places, place -> get(cells, place))"),
        *LINE_KEY,
        "line_text",
        "is_loadable",
        **{
            column: f"get(cells, {index})"
            for index, column in enumerate(RECORD_COLUMNS)
        },
    )
    return cast_numeric_columns(
        with_columns(
            cells_df,
            **{
                column: nullify_na_values(column)
                for column in (KEY, *CATEGORICAL_COLUMNS)
            },
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all of its loadable lines."""
    column_counts_df = project(
        parse_headers(lines_df), *FILE, n_columns="array_size(names)"
    )
    cells_df = _with_cells(lines_df, column_counts_df).selectExpr(
        *FILE, "posexplode(IF(is_loadable, cells, NULL)) AS (place, raw)"
    )
    column_stats_df = aggregate(
        project(cells_df, *FILE, "place", cell=nullify_na_values("raw")),
        [*FILE, "place"],
        n_cells="count(*)",
        n_filled="count(cell)",
        n_numbers=f"count_if(abs({parse_decimal('cell')}) < double('inf'))",
        has_fraction="bool_or(contains(cell, '.') OR contains(cell, 'e') OR contains(cell, 'E'))",
    )
    column_names_df = parse_headers(lines_df).selectExpr(
        *FILE, "posexplode(names) AS (place, column_name)"
    )
    profile_df = with_columns(
        column_names_df.join(column_stats_df, [*FILE, "place"], "left"),
        n_filled="coalesce(n_filled, 0)",
        n_lines=f"coalesce(max(n_cells) OVER (PARTITION BY {', '.join(FILE)}), 0)",
    )
    return project(
        profile_df,
        *FILE,
        column_no="place + 1",
        column_name="column_name",
        n_filled="n_filled",
        n_missing="n_lines - n_filled",
        inferred_type="""CASE
            WHEN n_lines = 0 OR n_numbers < n_filled THEN 'object'
            WHEN n_filled = n_lines AND NOT has_fraction THEN 'int'
            ELSE 'float'
        END""",
    )


def _with_cells(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(lines_df.filter(IS_DATA_LINE), layouts_df, FILE, "left")
    split_df = project(joined_df, "*", cells=split_cells("line_text"))
    return project(
        split_df, "*", is_loadable="coalesce(array_size(cells) <= n_columns, false)"
    )
