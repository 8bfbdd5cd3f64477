"""Feature preprocessing that keeps every row and produces exactly one finite numeric value per feature.

Numeric features are median-imputed, clipped to their 1st and 99th percentiles, log-transformed, and scaled
by their median and interquartile range. Categorical features are target-encoded by their case rate in the
training rows, so the number of inputs does not grow with cardinality as it does with one-hot encoding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, collect_aggregates, melt, melt_numeric, project
from riskprep.functions.literals import number, double_array, string_array
from riskprep.functions.numbers import finite_or_default, rescale, signed_log
from riskprep.operators.level_tables import LevelJoin, lookup_column_name, store_levels
from riskprep.operators.quantiles import exact_quantiles
from riskprep.operators.running import with_running_totals
from riskprep.runtime import MAX_INLINED_ITEMS, run_concurrently
from riskprep.schema import CATEGORICAL_COLUMNS, LABEL, NUMERIC_COLUMNS
from riskprep.sources.workspace import Workspace

# Smoothing pseudo-count: a category's case rate is shrunk toward the overall rate as if by this many extra rows.
PRIOR_WEIGHT = 20

_PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


@dataclass(frozen=True)
class CompactPreparation:
    """The SQL expression for each feature, the training case rate, and any lookup joins to apply first.

    Every level keeps its own statistic, however rare. Small mappings are inlined; larger ones are stored and joined.
    """

    numbers: dict[str, str]
    categories: dict[str, str]
    prior: float
    joins: list[LevelJoin]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
        workspace: Workspace | None = None,
    ) -> CompactPreparation:
        """Fit on rows labelled 0 or 1. A level lookup table, if needed, is written to the workspace."""
        stats, (categorical_exprs, prior, joins) = run_concurrently(
            train.sparkSession,
            lambda: exact_quantiles(
                melt_numeric(train, numeric_columns), "column_name", _PERCENTILES
            ),
            lambda: _fit_target_encoding(train, workspace),
        )
        numeric_exprs = {
            name: _robust_log_scale(name, *stats[name].quantiles) if stats else "0D"
            for name in numeric_columns
        }
        return cls(numeric_exprs, categorical_exprs, prior, joins)

    def expressions(self) -> dict[str, str]:
        return self.numbers | self.categories

    def inputs(self) -> str:
        return f"array({', '.join(self.expressions())})"

    def ordered_rows(self, train: DataFrame, key: str, seed: int) -> DataFrame:
        """Transform the training rows using ordered target statistics (Prokhorenkova et al., 2018).

        Rows are randomly ordered, and each is encoded with its category's case rate among the preceding
        rows only. This prevents target leakage from a row's own label, which would make a model overfit
        to rare categories.
        """
        hashed = project(
            train, "*", draw=f"xxhash64({seed}, {key})", seen="1", cases=LABEL
        )
        melted = melt(hashed, CATEGORICAL_COLUMNS, [key, "draw", "seen", "cases"])
        running_totals = with_running_totals(
            melted, ["column_name", "value"], ["draw", key], ["seen", "cases"]
        )
        lift_expr = f"(cases_before - seen_before * {number(self.prior)}) / (seen_before + {PRIOR_WEIGHT})"
        pivot_exprs = {
            name: f"max(IF(column_name = '{name}', {lift_expr}, NULL))"
            for name in CATEGORICAL_COLUMNS
        }
        return project(train, key, LABEL, **self.numbers).join(
            aggregate(running_totals, [key], **pivot_exprs), key
        )


def _robust_log_scale(
    column: str, low: float | None, q1: float, median: float, q3: float, high: float
) -> str:
    if low is None:
        return "0D"
    clipped = f"least(greatest({finite_or_default(column, number(median))}, {number(low)}), {number(high)})"
    log_q1, log_median, log_q3 = (
        math.copysign(math.log1p(abs(value)), value) for value in (q1, median, q3)
    )
    return rescale(signed_log(clipped), log_median, log_q3 - log_q1)


def _fit_target_encoding(
    train: DataFrame, workspace: Workspace | None
) -> tuple[dict[str, str], float, list[LevelJoin]]:
    """Encode each categorical level as its smoothed case rate minus the overall rate. Null is its own level."""
    prior = collect_aggregates(train, prior=f"coalesce(avg({LABEL}), 0D)").prior
    lift_expr = (
        f"(sum({LABEL}) - count(*) * {number(prior)}) / (count(*) + {PRIOR_WEIGHT})"
    )
    levels = aggregate(
        melt(train, CATEGORICAL_COLUMNS, [LABEL]),
        ["column_name", "value"],
        number=lift_expr,
    )
    limit = MAX_INLINED_ITEMS.of(train.sparkSession)
    if len(rows := levels.limit(limit + 1).collect()) <= limit:
        lifts = {
            name: {row.value: row.number for row in rows if row.column_name == name}
            for name in CATEGORICAL_COLUMNS
        }
        return (
            {
                name: _inline_target_encoding(name, lifts[name])
                for name in CATEGORICAL_COLUMNS
            },
            prior,
            [],
        )
    lookup_table = store_levels(levels, workspace)
    lookup_exprs = {
        name: f"coalesce({lookup_column_name(name)}, 0D)"
        for name in CATEGORICAL_COLUMNS
    }
    return (
        lookup_exprs,
        prior,
        [LevelJoin(lookup_table, name, name) for name in CATEGORICAL_COLUMNS],
    )


def _inline_target_encoding(column: str, lifts: dict[str | None, float]) -> str:
    null_lift = lifts.pop(None, 0.0)
    map_expr = f"map_from_arrays({string_array(lifts)}, {double_array(lifts.values())})"
    return f"IF({column} IS NULL, {number(null_lift)}, coalesce(try_element_at({map_expr}, {column}), 0D))"
