"""Test corpora and reference implementations of shared steps. All text, including 'toxic' words, is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import regex
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskprep.frames import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé", "bu", "da", "fe")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """bucket content count group id_block id_mask kept label language margin n_bytes n_tokens piece rating
    row score shard size start tokens""".split()


def generate_text(
    rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = tokenize_words(text)
    ngrams = (
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )
    return frozenset(ngrams if words else [text or ""])


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        | {"odd.name": F.lit(None).cast("int")}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


LONG_TEXT = generate_text(Random(1), 150_000)
REPEATED_TEXT = generate_text(Random(2), 60)

# Covers null, empty, punctuation-only and very long texts, a duplicate row, an ID with conflicting texts,
# a null ID, and the minimum and maximum 64-bit IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " *** \n"),
    (4, LONG_TEXT),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (6, "a lesser text"),
    (6, "the greater text"),
    (None, "a text without an id"),
    (-(2**63), "İ ß 日本語 \0 😀"),
    (2**63 - 1, "x" * 3000),
]
# The same rows as seen by document-level operators: one text per non-null ID, with null text treated as empty.
EDGE_CASE_DOCUMENTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def assert_preserves_input_rows(
    result_df: DataFrame, added_columns: Sequence[str]
) -> list[Row]:
    """Assert that the result preserves all rows and columns of :func:`make_edge_case_df`, and return its rows.

    Columns in ``added_columns`` must overwrite any input columns of the same name.
    """
    rows = result_df.collect()
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", "odd.name", *CONFLICTING_COLUMN_NAMES, *added_columns}
    )
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    assert all(
        (row[name] == "extra") != (name in added_columns)
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    return rows
