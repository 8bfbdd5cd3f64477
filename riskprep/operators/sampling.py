"""Deterministic sampling with exact sample sizes.

Rows are selected in order of the MD5 digest of their key, which is effectively random but does not
depend on row order, partitioning or task retries. Keys must be unique and non-null.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, collect_aggregates, project
from riskprep.functions.literals import text
from riskprep.runtime import MAX_COLLECTED_ROWS, materialize
from riskprep.schema import SPLIT

TEST_FRACTION = 0.25

_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3


def sampling_key_expr(key: str, salt: str = "") -> str:
    """Return the SQL sort key for sampling: the digest of the salted key, followed by the key as a tiebreaker."""
    return f"concat(md5(concat({text(salt)}, CAST({key} AS STRING))), CAST({key} AS STRING))"


def build_sample_predicate(
    df: DataFrame, order_expr: str, size_fn: Callable[[int], int]
) -> str:
    """Build a SQL predicate matching the first ``size_fn(n)`` of n rows, ordered by a :func:`sampling_key_expr`.

    Only counts are sorted or shuffled. Rows are counted in 4096 buckets by hash prefix to find the bucket
    containing the cutoff row; that bucket is subdivided the same way until it is small enough to collect.
    Two passes handle 400 million rows, and three handle more than a trillion.
    """
    sampling_keys = project(df, ticket=order_expr)
    buckets = _count_prefix_buckets(sampling_keys, "")
    n_rows = sum(bucket_size for _, bucket_size in buckets)
    cutoff_rank = size_fn(n_rows)
    if not 0 < cutoff_rank < n_rows:
        return "true" if cutoff_rank > 0 else "false"

    prefix, bucket_size, cutoff_rank = _find_bucket_for_rank(buckets, cutoff_rank)
    while bucket_size > MAX_COLLECTED_ROWS.of(df.sparkSession):
        if len(prefix) >= _DIGEST_DIGITS:
            raise ValueError(
                f"A key occurs {bucket_size} times; draws need unique keys."
            )
        prefix, bucket_size, cutoff_rank = _find_bucket_for_rank(
            _count_prefix_buckets(sampling_keys, prefix), cutoff_rank
        )
    bucket_keys = (
        sampling_keys.filter(f"startswith(ticket, {text(prefix)})")
        .toArrow()["ticket"]
        .to_pylist()
    )
    return f"{order_expr} <= {text(sorted(bucket_keys)[cutoff_rank - 1])}"


def with_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, salt: str = ""
) -> DataFrame:
    """Add ``data_split``: 'test' for exactly ``ceil(n * test_fraction)`` rows, 'train' for the rest."""
    exact_fraction = Fraction(str(test_fraction))
    is_test = build_sample_predicate(
        df,
        sampling_key_expr(key, salt),
        lambda n_rows: math.ceil(n_rows * exact_fraction),
    )
    return project(df, "*", **{SPLIT: f"IF({is_test}, 'test', 'train')"})


def sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or return all rows if there are fewer."""
    order_expr = sampling_key_expr(key, f"{seed}:")
    if size <= MAX_COLLECTED_ROWS.of(df.sparkSession):
        sampled = project(df, "*", ticket=order_expr).orderBy("ticket").limit(size)
        return sampled.drop("ticket")
    return df.filter(build_sample_predicate(df, order_expr, lambda _: size))


def with_undersampling_flag(
    df: DataFrame, key: str, label_col: str, is_eligible: str = "true"
) -> DataFrame:
    """Add ``is_kept``: true for all eligible minority-class rows and an equal-sized sample of the majority class."""
    class_predicates = [
        f"({is_eligible} AND {label_col} = {value})" for value in (0, 1)
    ]
    df = materialize(df)
    counts = collect_aggregates(
        df, n_0=f"count_if{class_predicates[0]}", n_1=f"count_if{class_predicates[1]}"
    )
    is_minority, is_majority = (
        class_predicates if counts.n_0 <= counts.n_1 else reversed(class_predicates)
    )
    is_sampled = build_sample_predicate(
        df.filter(is_majority), sampling_key_expr(key), lambda _: min(counts)
    )
    return project(
        df, "*", is_kept=f"{is_minority} OR ({is_majority} AND {is_sampled})"
    )


def _count_prefix_buckets(
    sampling_keys: DataFrame, prefix: str
) -> list[tuple[str, int]]:
    """Bucket the keys starting with ``prefix`` by their next digits and return sorted (prefix, count) pairs."""
    matching_keys = (
        sampling_keys.filter(f"startswith(ticket, {text(prefix)})")
        if prefix
        else sampling_keys
    )
    prefixes = project(
        matching_keys, part=f"left(ticket, {len(prefix) + _DIGITS_PER_PASS})"
    )
    counts = aggregate(prefixes, ["part"], n_rows="count(*)").toArrow().to_pydict()
    if None in counts["part"]:
        raise ValueError("Draws need keys that are not null.")
    return sorted(zip(counts["part"], counts["n_rows"], strict=True))


def _find_bucket_for_rank(
    buckets: list[tuple[str, int]], rank: int
) -> tuple[str, int, int]:
    """Find the bucket containing a 1-based rank and return its prefix, its size and the rank within it."""
    for prefix, bucket_size in buckets:
        if rank <= bucket_size:
            return prefix, bucket_size, rank
        rank -= bucket_size
    raise RuntimeError("The rows changed while they were being drawn.")
