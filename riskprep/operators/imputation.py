"""Impute missing numeric values with the median and missing categorical values with the mode."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, with_columns, melt, melt_numeric
from riskprep.functions.literals import number, text
from riskprep.functions.numbers import finite_or_default
from riskprep.operators.quantiles import exact_quantiles
from riskprep.runtime import run_concurrently

# Fill value for a categorical column with no non-null values.
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class FillValues:
    """The fill value for each column. A numeric column with no observed values maps to None and stays null."""

    medians: dict[str, float | None]
    modes: dict[str, str]

    def expressions(self) -> dict[str, str]:
        """Return the imputation expression for each column. NaN and infinite values are treated as missing."""
        numeric_exprs = {
            column: finite_or_default(column, number(median))
            for column, median in self.medians.items()
        }
        return numeric_exprs | {
            column: f"coalesce(string({column}), {text(mode)})"
            for column, mode in self.modes.items()
        }

    def apply(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, **self.expressions())


def fit_fill_values(
    rows: DataFrame, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> FillValues:
    """Compute the fill values in one scan of the numeric columns and one of the categorical columns."""
    jobs = (
        lambda: _compute_medians(rows, numeric_columns),
        lambda: _compute_modes(rows, categorical_columns),
    )
    return FillValues(*run_concurrently(rows.sparkSession, *jobs))


def _compute_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    column_stats = exact_quantiles(melt_numeric(rows, columns), "column_name", [0.5])
    return {
        column: column_stats[column].quantiles[0] if column_stats else None
        for column in columns
    }


def _compute_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column, breaking ties by the smallest value in code point order."""
    if not columns:
        return {}
    counts_df = aggregate(
        melt(rows, columns), ["column_name", "value"], n_rows="count(*)"
    )
    non_null_df = counts_df.filter("value IS NOT NULL")
    modes = dict(
        aggregate(
            non_null_df, ["column_name"], mode="min(struct(-n_rows, value)).value"
        ).collect()
    )
    return {column: modes.get(column, UNKNOWN) for column in columns}
