"""Distributed exact quantiles, computed without collecting a column's values on a single node.

Spark's ``percentile`` merges every distinct value of a group into one task's memory. Here, the first pass
assigns values to narrow buckets and computes each bucket's count, min and max, so only aggregates are
shuffled. For limited-precision readings, the bucket containing a target rank has a single distinct value,
so one pass is enough. Any other target bucket is refined in further passes.

All functions expect a ``value`` column of finite or null doubles. Quantile p is at position
``(n - 1) * p`` of the n sorted non-null values, with linear interpolation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.frames import aggregate, project, create_small_dataframe, union_all
from riskprep.functions.literals import number, double_array
from riskprep.operators.joins import lookup_join
from riskprep.operators.running import with_running_totals
from riskprep.runtime import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Initial buckets are 0.001 wide at 0, 0.15 wide at 100, and keep widening so that all doubles fit in
# fewer than 74,000 buckets. This bounds the rows per group collected to the driver or held in a window.
INITIAL_BUCKET_EXPR = "floor(signum(value) * log1p(log1p(abs(value)) / 8) * 8192)"
_SPLITS_PER_BUCKET = 4096
_BUCKET_AGGREGATES = {
    "n_rows": "count(*)",
    "n_values": "count(value)",
    "low": "min(value)",
    "high": "max(value)",
}


class QuantileSummary(NamedTuple):
    """A group's row count (including nulls) and quantiles, which are None if it has no non-null values."""

    n_rows: int
    quantiles: Sequence[float | None]


QuantileMethod = Callable[[DataFrame, str, Sequence[float]], dict[Any, QuantileSummary]]


class _RankTarget(NamedTuple):
    """A zero-based rank to find among a group's values in ``[low, high]``. Resolved when ``low == high``."""

    low: float
    high: float
    rank: int


def exact_quantiles(
    values: DataFrame, key: str, shares: Sequence[float]
) -> dict[Any, QuantileSummary]:
    """Compute and collect exact quantiles for a small, fixed set of groups, such as a table's columns.

    Each additional pass splits every unresolved bucket into 4096 sub-buckets.
    """
    buckets_by_group = _count_buckets(values, key, INITIAL_BUCKET_EXPR)
    positions = {
        group: _quantile_positions(buckets, shares)
        for group, buckets in buckets_by_group.items()
    }
    targets = {
        (group, rank): _locate_rank(buckets_by_group[group], rank)
        for group in buckets_by_group
        for position in positions[group]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        target_key: target
        for target_key, target in targets.items()
        if target.low < target.high
    }:
        refined_buckets = _refine_buckets(
            values,
            key,
            {(group, low, high) for (group, _), (low, high, _) in unresolved.items()},
        )
        for (group, rank), target in unresolved.items():
            targets[group, rank] = _locate_rank(
                refined_buckets[group, target.low, target.high], target.rank
            )

    def interpolate_quantile(group: Any, position: float) -> float:
        lower, upper = (
            targets[group, rank].low
            for rank in (math.floor(position), math.ceil(position))
        )
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    return {
        group: _build_quantile_summary(
            buckets,
            [interpolate_quantile(group, position) for position in positions[group]],
            shares,
        )
        for group, buckets in buckets_by_group.items()
    }


def coarse_quantiles(
    values: DataFrame, key: str, shares: Sequence[float]
) -> dict[Any, QuantileSummary]:
    """Compute deterministic approximate quantiles using only the first pass of :func:`exact_quantiles`."""
    return {
        group: _build_quantile_summary(
            buckets,
            [
                _locate_rank(buckets, round(position)).high
                for position in _quantile_positions(buckets, shares)
            ],
            shares,
        )
        for group, buckets in _count_buckets(values, key, INITIAL_BUCKET_EXPR).items()
    }


def approx_quantiles_expr(value: str, shares: Sequence[float]) -> str:
    """Build an aggregate expression for an array of approximate quantiles from a bounded-size, mergeable sketch."""
    return f"percentile_approx({value}, {double_array(shares)}, {SKETCH_ACCURACY})"


def sketched_quantiles(
    values: DataFrame, key: str, shares: Sequence[float]
) -> dict[Any, QuantileSummary]:
    """Approximate :func:`exact_quantiles` in a single pass, with bounded rank error."""
    summary_df = aggregate(
        values, [key], n_rows="count(*)", found=approx_quantiles_expr("value", shares)
    )
    return {
        group: QuantileSummary(n_rows, quantiles or [None] * len(shares))
        for group, n_rows, quantiles in summary_df.collect()
    }


def summarize_groups(
    values: DataFrame, keys: Sequence[str], shares: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and the named exact quantiles per group.

    Supports any number of groups: nothing is collected to the driver, and only values in unresolved
    buckets are ranked, in a distributed way. Keys must not be null.
    """
    bucket_keys = [*keys, "bucket"]
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    bucketed_df = project(values, *keys, "value", bucket=INITIAL_BUCKET_EXPR)
    buckets = project(
        aggregate(
            bucketed_df,
            bucket_keys,
            **_BUCKET_AGGREGATES,
            centre="avg(value)",
            variance="var_pop(value)",
        ),
        "*",
        n_before=f"sum(n_values) OVER ({partition_clause} ORDER BY bucket) - n_values",
        n_total=f"sum(n_values) OVER ({partition_clause})",
        mean=f"try_divide(sum(n_values * centre) OVER ({partition_clause}), sum(n_values) OVER ({partition_clause}))",
    )
    has_target_rank = " OR ".join(
        f"({_quantile_position_expr(prob)} > n_before - 1 AND {_quantile_position_expr(prob)} < n_before + n_values)"
        for prob in shares.values()
    )
    buckets = materialize(
        project(buckets, "*", in_question=f"low < high AND ({has_target_rank})")
    )
    unresolved_buckets = project(
        buckets.where("in_question"), *bucket_keys, "n_before", "n_total"
    )

    # A resolved bucket is represented by a single value; an unresolved one is expanded into its distinct values.
    cumulative_dfs = [
        project(
            buckets,
            "*",
            value="IF(in_question, NULL, low)",
            n_through="n_before + n_values",
        )
    ]
    if not unresolved_buckets.isEmpty():
        unresolved_values = lookup_join(bucketed_df, unresolved_buckets, bucket_keys)
        value_counts = aggregate(
            unresolved_values, unresolved_values.columns, copies="count(*)"
        )
        ranked_df = with_running_totals(
            value_counts, bucket_keys, ["value"], ["copies"]
        )
        cumulative_dfs.append(
            project(
                ranked_df,
                *keys,
                "value",
                "n_total",
                n_through="n_before + copies_before + copies",
            )
        )

    sum_of_squares = "IF(min(low) = max(high), 0D, sum(n_values * (variance + pow(centre - mean, 2))))"
    return aggregate(
        union_all(cumulative_dfs),
        keys,
        n_rows="sum(n_rows)",
        n_values="sum(n_values)",
        mean_value="max(mean)",
        std_value=f"sqrt(try_divide({sum_of_squares}, sum(n_values) - 1))",
        min_value="min(low)",
        **{
            name: _quantile_from_cumulative_counts(prob)
            for name, prob in shares.items()
        },
        max_value="max(high)",
    )


def _quantile_position_expr(prob: float) -> str:
    return f"(n_total - 1) * {number(prob)}"


def _quantile_from_cumulative_counts(prob: float) -> str:
    """Build an aggregate expression that interpolates a quantile from values and their inclusive cumulative counts."""
    position = _quantile_position_expr(prob)
    lower, upper = (
        f"min(IF(n_through > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"max({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def _refine_buckets(
    values: DataFrame, key: str, spans: set[tuple[Any, float, float]]
) -> dict[Any, pd.DataFrame]:
    """Split each ``(group, low, high)`` range into equal-width sub-buckets and count their values."""
    indexed_spans = dict(enumerate(spans))
    schema = f"span_no int, {key} {dict(values.dtypes)[key]}, span_low double, span_high double"
    spans_df = create_small_dataframe(
        values.sparkSession,
        ((span_no, *span) for span_no, span in indexed_spans.items()),
        schema,
    )
    in_range_df = values.join(F.broadcast(spans_df), key).where(
        "value >= span_low AND value <= span_high"
    )
    bucket_expr = (
        f"floor((value - span_low) / (span_high - span_low) * {_SPLITS_PER_BUCKET})"
    )
    sub_buckets = _count_buckets(in_range_df, "span_no", bucket_expr)
    return {span: sub_buckets[span_no] for span_no, span in indexed_spans.items()}


def _count_buckets(
    values: DataFrame, key: str, bucket_expr: str
) -> dict[Any, pd.DataFrame]:
    """Collect each group's bucket counts, min and max, sorted by bucket. ``bucket_expr`` must be non-decreasing."""
    buckets = aggregate(
        project(values, key, "value", bucket=bucket_expr),
        [key, "bucket"],
        **_BUCKET_AGGREGATES,
    )
    return dict(iter(buckets.toArrow().to_pandas().sort_values("bucket").groupby(key)))


def _quantile_positions(buckets: pd.DataFrame, shares: Sequence[float]) -> list[float]:
    n_values = int(buckets["n_values"].sum())
    return [(n_values - 1) * float(prob) for prob in shares] if n_values else []


def _locate_rank(buckets: pd.DataFrame, rank: int) -> _RankTarget:
    """Find the bucket containing a rank. A bucket's first and last ranks resolve directly to its min and max."""
    counts = buckets["n_values"].to_numpy()
    index = int(np.searchsorted(counts.cumsum(), rank, side="right"))
    low = float(buckets["low"].iat[index])
    high = float(buckets["high"].iat[index])
    rank = rank - counts[:index].sum()
    return _RankTarget(
        high if rank == counts[index] - 1 else low, low if rank == 0 else high, rank
    )


def _build_quantile_summary(
    buckets: pd.DataFrame, quantiles: list[float], shares: Sequence[float]
) -> QuantileSummary:
    return QuantileSummary(
        int(buckets["n_rows"].sum()), quantiles or [None] * len(shares)
    )
