"""Data skew detection: separate the few hot keys that need their own plan from the keys that fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, project, union_all

# Enough hash slots that, without skew, each stays well below the hot threshold of a quarter of a task's rows.
_SLOTS_PER_TASK = 16


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL predicate that matches every key with more than a quarter of the average rows per task.

    Rows are counted by hash slot, so the amount shuffled and collected scales with the number of shuffle partitions,
    not with the data. The predicate is never null, and also matches any other keys that hash to a hot slot.
    """
    return _hot_slot_condition(project(df, *keys), keys, n_rows="count(*)", n_pairs="0")


def hot_join_key_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> str:
    """Like :func:`hot_key_condition` over both sides, also matching keys whose join output exceeds a task's rows."""
    both_sides = union_all(
        [project(left, *keys, is_left="true"), project(right, *keys, is_left="false")]
    )
    key_counts = aggregate(
        both_sides, keys, n_left="count_if(is_left)", n_right="count_if(NOT is_left)"
    )
    return _hot_slot_condition(
        key_counts,
        keys,
        n_rows="sum(n_left + n_right)",
        n_pairs="sum(double(n_left) * n_right)",
    )


def _hot_slot_condition(
    df: DataFrame, keys: Sequence[str], n_rows: str, n_pairs: str
) -> str:
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot_expr = f"pmod(xxhash64({', '.join(keys)}), {_SLOTS_PER_TASK * n_tasks})"
    slot_counts = aggregate(
        project(df, "*", slot=slot_expr), ["slot"], n_rows=n_rows, n_pairs=n_pairs
    ).collect()
    rows_per_task = sum(row.n_rows for row in slot_counts) / n_tasks
    hot_slots = sorted(
        row.slot
        for row in slot_counts
        if row.n_rows > rows_per_task / 4 or row.n_pairs > rows_per_task
    )
    return (
        f"({slot_expr} IN ({', '.join(map(str, hot_slots))}))" if hot_slots else "false"
    )
