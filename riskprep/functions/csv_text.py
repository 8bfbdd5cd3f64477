"""Expressions for parsing single CSV lines with RFC 4180 quoting.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Each delivered file
has its own header and malformed lines must be quarantined, so lines are split with a regex instead.
"""

from __future__ import annotations

from riskprep.functions.literals import text

# Cell values that are treated as missing.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def split_cells(line: str) -> str:
    """Split a line into an array of unquoted cells. Return null if the line is empty or has malformed quoting."""
    raw_cells = f"regexp_extract_all(concat({line}, ','), r'({_CELL_PATTERN}),', 1)"
    unquote = """IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE
        WHEN {line} = '' THEN NULL
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_VALID_LINE_PATTERN}' THEN transform({raw_cells}, raw -> {unquote})
    END"""


def nullify_na_values(cell: str) -> str:
    """Replace any value in ``NA_VALUES`` with null."""
    return f"IF({cell} IN ({', '.join(map(text, NA_VALUES))}), NULL, {cell})"
