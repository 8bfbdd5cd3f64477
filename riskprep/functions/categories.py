"""Expressions for encoding categorical values."""

from __future__ import annotations

from collections.abc import Mapping

from riskprep.functions.literals import text
from riskprep.schema import GENDER_CODES, OTHER_GENDER_CODE


def encode_category(category_expr: str, codes: Mapping[str, int]) -> str:
    """Map a category to its integer code, or to null if the category is unknown."""
    cases = " ".join(
        f"WHEN {text(category)} THEN {code}" for category, code in codes.items()
    )
    return f"CASE {category_expr} {cases} END"


def decode_category(code_expr: str, codes: Mapping[str, int]) -> str:
    """Map an integer code back to its category. Inverse of :func:`encode_category`."""
    cases = " ".join(
        f"WHEN {code} THEN {text(category)}" for category, code in codes.items()
    )
    return f"CASE {code_expr} {cases} END"


def encode_gender(gender: str) -> str:
    return f"coalesce({encode_category(gender, GENDER_CODES)}, {OTHER_GENDER_CODE})"


def extract_start_year(period: str) -> str:
    """Extract the first four consecutive ASCII digits from a string like ``2008 - 2010``, as a double."""
    return f"CAST(regexp_substr({period}, '[0-9]{{4}}') AS DOUBLE)"


def one_hot(index: str, width: int) -> str:
    """One-hot encode a 1-based index as an int array of length ``width`` (at least 1). Index 0 gives all zeros."""
    return f"array_insert(array_repeat(0, {width - 1}), greatest({index}, 1), least({index}, 1))"
