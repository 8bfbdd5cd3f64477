"""Expressions for numeric values and numeric strings."""

from __future__ import annotations

from collections.abc import Sequence

from riskprep.functions.literals import number

# ASCII decimal notation with optional sign, exponent and surrounding spaces.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(value: str) -> str:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """The value, unless it is null, NaN or infinite."""
    return f"IF({is_finite(value)}, {value}, {default})"


def parse_decimal(value: str) -> str:
    """Parse a decimal string as a double. Return null for invalid input and infinity on overflow.

    A plain cast would also accept ``1d``, ``0x1p3``, ``NaN`` and tab-padded strings.
    """
    return f"IF({value} RLIKE r'{_DECIMAL_PATTERN}', CAST({value} AS DOUBLE), NULL)"


def truncate_to_int(value: str) -> str:
    """Truncate a double toward zero. Return null if the result overflows a 32-bit integer."""
    return f"IF({value} > -2147483649D AND {value} < 2147483648D, CAST({value} AS INT), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def signed_log(value: str) -> str:
    """Compute ``sign(x) * ln(1 + |x|)``, which preserves order and compresses both tails."""
    return f"(signum({value}) * log1p(abs(CAST({value} AS DOUBLE))))"


def rescale(value: str, offset: float | None, scale: float | None) -> str:
    """Compute ``(x - offset) / scale``. A scale of 0 is treated as 1, and a missing offset gives null."""
    return f"(({value} - {number(offset)}) / {number(scale or 1.0)})"


def pearson(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation, which is null if either column is constant.

    ``x`` and ``y`` must be null on the same rows. Constant columns are detected by comparing min and max,
    because rounding error can leave a merged variance slightly different from 0.
    """
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {correlation}, NULL)"
