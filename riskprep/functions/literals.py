"""Render Python values as SQL literals. Every data-derived value embedded in a query plan goes through this module."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

# Quotes, backslashes, control characters, and the dollar sign that starts a variable substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def text(value: str | None) -> str:
    """Return an escaped SQL string literal that preserves the value exactly."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match.group()):04x}", value)
        + "'"
    )


def number(value: float | None) -> str:
    """Return a SQL double literal that preserves the value exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def double_array(values: Iterable[float | None]) -> str:
    return f"CAST(array({', '.join(map(number, values))}) AS ARRAY<DOUBLE>)"
