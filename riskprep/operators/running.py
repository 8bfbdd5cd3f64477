"""Running aggregates over groups too large for one task.

A window function sorts each partition in a single task. Here each group is split into ordered slices instead:
slices are scanned independently, and a small table with one row per slice holds the aggregate of all earlier slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskprep.frames import aggregate, with_columns, collect_aggregates, project
from riskprep.functions.literals import double_array
from riskprep.operators.crowding import hot_key_condition
from riskprep.runtime import ROWS_PER_TASK, materialize

# Slices are hash-partitioned, so the load is only balanced if each task gets several.
_SLICES_PER_TASK = 16

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over a group's preceding rows, and ``<column>_total``, the group total.

    ``order_by`` must uniquely order the rows of a group, and its first column must be numeric with few
    duplicates per group, as after counting by value. Null keys are grouped like any other key.
    """
    df = materialize(df)
    n_tasks = math.ceil(df.count() / ROWS_PER_TASK.of(df.sparkSession))
    if n_tasks <= 1:
        return project(
            df,
            "*",
            **_preceding_sum_exprs(keys, order_by, columns),
            **_group_total_exprs(keys, columns),
        )

    n_slices = _SLICES_PER_TASK * min(
        n_tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sliced = with_columns(
        _with_slice_no(df, order_by[0], n_slices),
        slice_no="CAST(coalesce(slice_no, -1) AS INT)",
        group_key=f"struct({', '.join(keys)})",
    )
    slice_keys = ["slice_no", "group_key"]
    slice_offsets = project(
        aggregate(
            sliced, slice_keys, **{column: f"sum({column})" for column in columns}
        ),
        *slice_keys,
        **_preceding_sum_exprs(["group_key"], ["slice_no"], columns, suffix="carried"),
        **_group_total_exprs(["group_key"], columns),
    )
    within_slice_sums = project(
        sliced,
        "*",
        **_preceding_sum_exprs(slice_keys, order_by, columns, suffix="within"),
    )
    return project(
        within_slice_sums.join(slice_offsets, slice_keys),
        *df.columns,
        **{
            f"{column}_before": f"{column}_carried + {column}_within"
            for column in columns
        },
        **{f"{column}_total": f"{column}_total" for column in columns},
    )


def with_running_maxima(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_before``, the maximum over earlier timestamps of the same key, or null if there is none.

    ``df`` is scanned several times and must be unique by key and timestamp. Rows where either is null are dropped,
    but a row with a null timestamp still contributes as its key's earliest row. Only hot keys are sliced; all others
    are shuffled once. If given, ``facts`` is joined on the key, reusing that shuffle.
    """
    df = df.filter(f"{key} IS NOT NULL")
    is_hot_key = hot_key_condition(df, [key])
    unsliced = project(
        df.filter(f"NOT {is_hot_key}"),
        "*",
        **_preceding_max_exprs(key, time_col, columns),
    )
    sliced = _running_maxima_by_day(df.filter(is_hot_key), key, time_col, columns)
    if facts is not None:
        unsliced = unsliced.join(facts, key)
        sliced = sliced.join(facts.filter(is_hot_key), key)
    return unsliced.unionByName(sliced).filter(f"{time_col} IS NOT NULL")


def _running_maxima_by_day(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute running maxima in daily slices, so even one row per second gives only 86,400 rows per window."""
    sliced = project(df, "*", slice_day=f"CAST({time_col} AS DATE)")
    daily_max = aggregate(
        sliced, [key, "slice_day"], **{column: f"max({column})" for column in columns}
    )
    prior_days_max = project(
        daily_max,
        key,
        "slice_day",
        **_preceding_max_exprs(key, "slice_day", columns, suffix="carried"),
    )
    within_day_max = project(
        sliced,
        "*",
        **_preceding_max_exprs(f"{key}, slice_day", time_col, columns, suffix="within"),
    )
    return project(
        within_day_max.join(prior_days_max, [key, "slice_day"]),
        *df.columns,
        **{
            f"{column}_before": f"greatest({column}_carried, {column}_within)"
            for column in columns
        },
    )


def _preceding_max_exprs(
    partition_by: str, order_by: str, columns: Sequence[str], suffix: str = "before"
) -> dict[str, str]:
    window = f"PARTITION BY {partition_by} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}"
    return {
        f"{column}_{suffix}": f"max({column}) OVER ({window})" for column in columns
    }


def _with_slice_no(df: DataFrame, column: str, n_slices: int) -> DataFrame:
    """Add ``slice_no`` by bucketing a column on its approximate quantiles.

    The boundaries are embedded in the plan as constants, so bucketing is deterministic across task retries.
    """
    probabilities = double_array(i / n_slices for i in range(1, n_slices))
    quantiles_expr = f"percentile_approx(CAST({column} AS DOUBLE), {probabilities}, {max(1000, 4 * n_slices)})"
    boundaries = collect_aggregates(df, cuts=quantiles_expr).cuts or [0.0]
    splits = sorted({-math.inf, *boundaries, math.inf})
    return Bucketizer(splits=splits, inputCol=column, outputCol="slice_no").transform(
        df
    )


def _preceding_sum_exprs(
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    suffix: str = "before",
) -> dict[str, str]:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME}"
    return {
        f"{column}_{suffix}": f"coalesce(sum({column}) OVER ({window}), 0)"
        for column in columns
    }


def _group_total_exprs(keys: Sequence[str], columns: Sequence[str]) -> dict[str, str]:
    return {
        f"{column}_total": f"sum({column}) OVER (PARTITION BY {', '.join(keys)})"
        for column in columns
    }
