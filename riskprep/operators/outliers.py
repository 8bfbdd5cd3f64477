"""Outlier removal using the IQR rule: values more than 1.5 IQR below Q1 or above Q3 are outliers.

NaN and infinite values are treated as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import melt_numeric, project, create_small_dataframe
from riskprep.functions.literals import number
from riskprep.functions.numbers import finite_or_default, is_finite
from riskprep.operators.quantiles import (
    QuantileMethod,
    QuantileSummary,
    exact_quantiles,
)

IQR_MULTIPLIER = 1.5
# Round fences so that floating-point error does not decide whether a boundary value is an outlier.
DECIMALS = 9

# Equivalent SQL expressions for DataFrames with q1 and q3 columns.
FENCE_COLUMNS = {
    "lower_fence": f"round(q1 - {number(IQR_MULTIPLIER)} * (q3 - q1), {DECIMALS})",
    "upper_fence": f"round(q3 + {number(IQR_MULTIPLIER)} * (q3 - q1), {DECIMALS})",
}

_OUTER_QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fence:
    """Outlier bounds for a column, fitted on ``n_rows`` rows. Quartiles and bounds are None if it has no values."""

    column: str
    n_rows: int
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, column: str, summary: QuantileSummary | None) -> Fence:
        n_rows, (q1, q3, *_) = summary or QuantileSummary(0, (None, None))
        if q1 is None:
            return cls(column, n_rows)
        margin = IQR_MULTIPLIER * (q3 - q1)
        return cls(
            column,
            n_rows,
            q1,
            q3,
            round(q1 - margin, DECIMALS),
            round(q3 + margin, DECIMALS),
        )

    def keeps(self, keep_nulls: bool = False) -> str:
        """Return a SQL predicate for the rows to keep, simple enough for Parquet predicate pushdown."""
        in_bounds = f"{self.column} >= {number(self.lower)} AND {self.column} <= {number(self.upper)}"
        return (
            f"({is_finite(self.column)} IS NOT TRUE OR {in_bounds})"
            if keep_nulls
            else f"({in_bounds})"
        )


def fit_independent_fences(df: DataFrame, columns: Sequence[str]) -> list[Fence]:
    """Fit each column's fence on all rows in a single pass."""
    summaries = exact_quantiles(
        melt_numeric(df, columns), "column_name", _OUTER_QUARTILES
    )
    return [Fence.around(column, summaries.get(column)) for column in columns]


def fit_sequential_fences(
    df: DataFrame,
    columns: Sequence[str],
    keep_nulls: bool = False,
    quantiles: QuantileMethod = exact_quantiles,
    rank_tolerance: float = 0.0,
    independent: Sequence[Fence] = (),
) -> list[Fence]:
    """Fit each column's fence on the rows that remain after applying the preceding columns' fences.

    A naive implementation needs one pass per column. Instead, each pass fits all remaining columns at once,
    using the previous pass's fences as guesses for the preceding columns. A fence is final once all earlier
    guesses are confirmed, so each pass finalizes at least one and the result matches the naive approach.
    Removing a few rows barely changes the fences, so this usually converges in about three passes.

    With ``rank_tolerance``, a guess is also accepted if its quartiles' rank error is at most that fraction of rows.
    Pass precomputed :func:`fit_independent_fences` results as ``independent`` to skip the first pass.
    """
    tolerance_probs = [
        prob + sign * rank_tolerance
        for prob in _OUTER_QUARTILES
        for sign in (-1, 1)
        if rank_tolerance
    ]
    finalized = list(independent[:1])
    guesses = list(independent[1:])
    while remaining := columns[len(finalized) :]:
        values = _step_input_values(
            remove_outliers(df, finalized, keep_nulls), remaining, guesses, keep_nulls
        )
        summaries = quantiles(values, "step", [*_OUTER_QUARTILES, *tolerance_probs])
        fences = [
            Fence.around(column, summaries.get(step))
            for step, column in enumerate(remaining)
        ]
        for step, guess in enumerate(guesses if rank_tolerance else []):
            if None not in (guess.q1, fences[step].q1) and _quartiles_within_bounds(
                guess, *summaries[step].quantiles[2:]
            ):
                fences[step] = replace(guess, n_rows=fences[step].n_rows)
        n_final = 1 + _count_confirmed_guesses(guesses, fences)
        finalized = finalized + fences[:n_final]
        guesses = fences[n_final:]
    return finalized


def remove_outliers(
    df: DataFrame, fences: Sequence[Fence], keep_nulls: bool = False
) -> DataFrame:
    """Return the rows within all fences, bounds inclusive."""
    return (
        df.filter(" AND ".join(fence.keeps(keep_nulls) for fence in fences))
        if fences
        else df
    )


def build_removal_report(
    spark: SparkSession, fences: Sequence[Fence], n_retained: int
) -> DataFrame:
    """Return one row per step of :func:`fit_sequential_fences`, with row counts before and after the step."""
    row_counts = [*(fence.n_rows for fence in fences), n_retained]
    return create_small_dataframe(
        spark,
        (
            (
                step_no,
                fence.column,
                fence.q1,
                fence.q3,
                fence.lower,
                fence.upper,
                fence.n_rows,
                row_counts[step_no],
            )
            for step_no, fence in enumerate(fences, 1)
        ),
        """step_no int, column_name string, q1 double, q3 double, lower_fence double, upper_fence double,
        rows_before bigint, rows_after bigint""",
    )


def _step_input_values(
    df: DataFrame, columns: Sequence[str], guesses: Sequence[Fence], keep_nulls: bool
) -> DataFrame:
    """Explode each row into ``(step, value)`` for every step it reaches under the guessed fences."""
    exit_cases = " ".join(
        f"WHEN {guess.keeps(keep_nulls)} IS NOT TRUE THEN {step}"
        for step, guess in enumerate(guesses, 1)
    )
    n_steps = f"CASE {exit_cases} ELSE {len(columns)} END" if guesses else len(columns)
    values = df.selectExpr(
        f"posexplode(slice(array({', '.join(columns)}), 1, {n_steps})) AS (step, value)"
    )
    return project(values, "step", value=finite_or_default("double(value)"))


def _quartiles_within_bounds(
    fence: Fence, q1_low: float, q1_high: float, q3_low: float, q3_high: float
) -> bool:
    return q1_low <= fence.q1 <= q1_high and q3_low <= fence.q3 <= q3_high


def _count_confirmed_guesses(guesses: Sequence[Fence], fences: Sequence[Fence]) -> int:
    """Count the leading guesses whose bounds match the fitted fences."""
    for step, guess in enumerate(guesses):
        if (guess.lower, guess.upper) != (fences[step].lower, fences[step].upper):
            return step
    return len(guesses)
