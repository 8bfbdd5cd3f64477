"""Single-pass statistics for numeric columns, and the scaling transforms based on them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskprep.frames import aggregate, melt_numeric
from riskprep.functions.numbers import rescale, signed_log

# Columns with skewness above this threshold are treated as right-skewed.
SKEWNESS_THRESHOLD = 1.0


@dataclass(frozen=True)
class Moments:
    """Minimum, maximum and population moments of a column's finite values; None where undefined."""

    n_values: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    deviation: float | None = None
    skewness: float | None = None

    @property
    def width(self) -> float:
        return self.high - self.low if self.n_values else 0.0

    @property
    def sample_deviation(self) -> float:
        return self.deviation * math.sqrt(self.n_values / (self.n_values - 1))

    @property
    def is_skewed(self) -> bool:
        return self.skewness is not None and self.skewness > SKEWNESS_THRESHOLD

    def min_max_scaled(self, expr: str) -> str:
        """Scale the fitted range to [0, 1], without clipping. A constant column is only shifted."""
        return rescale(expr, self.low, self.width)

    def standardized(self, expr: str) -> str:
        """Scale the fitted values to zero mean and unit variance. A constant column is only shifted."""
        return rescale(expr, self.mean, self.deviation)

    def unskewed(self, expr: str) -> str:
        """Apply a signed log transform if the column is skewed; otherwise only cast it to double."""
        return signed_log(expr) if self.is_skewed else f"CAST({expr} AS DOUBLE)"


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single pass."""
    has_variance = "min(value) < max(value)"
    summary = aggregate(
        melt_numeric(df, columns),
        ["column_name"],
        n_values="count(value)",
        low="min(value)",
        high="max(value)",
        mean=f"IF({has_variance}, avg(value), min(value))",
        deviation=f"IF(NOT {has_variance}, 0D, stddev_pop(value))",
        skewness=f"IF({has_variance}, skewness(value), NULL)",
    )
    moments_by_column = {
        column: Moments(*statistics) for column, *statistics in summary.collect()
    }
    return {column: moments_by_column.get(column, Moments()) for column in columns}


def compute_bounding_box(
    df: DataFrame, vector_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise minimum and maximum of a column of equal-length arrays."""
    exploded = df.selectExpr(f"posexplode({vector_col}) AS (place, value)")
    bounds = sorted(
        aggregate(exploded, ["place"], low="min(value)", high="max(value)").collect()
    )
    return np.array([row.low for row in bounds]), np.array([row.high for row in bounds])
