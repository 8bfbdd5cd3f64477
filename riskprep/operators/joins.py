"""Join a large, possibly skewed DataFrame to a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.frames import collect_aggregates
from riskprep.runtime import MAX_BROADCAST_BYTES, materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with unique join keys; ``how`` is 'inner', 'left', 'semi' or 'anti'.

    The lookup table is materialized once and its size estimated. A small table is broadcast to avoid shuffling
    ``df``. A large one is shuffled directly from its checkpoint, a plan shape that lets adaptive query execution
    split a hot key across tasks. ``df`` is scanned once and never replicated.
    """
    lookup_df = materialize(lookup_df)
    row_bytes_expr = (
        f"octet_length(CAST(struct(*) AS STRING)) + {8 * len(lookup_df.columns)}"
    )
    n_bytes = collect_aggregates(
        lookup_df, n_bytes=f"coalesce(sum({row_bytes_expr}), 0)"
    ).n_bytes
    should_broadcast = n_bytes <= MAX_BROADCAST_BYTES.of(lookup_df.sparkSession)
    return df.join(
        F.broadcast(lookup_df) if should_broadcast else lookup_df, list(on), how
    )
