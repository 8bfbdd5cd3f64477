"""Measure data drift between each period and a model's training data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, melt_numeric, project, union_all
from riskprep.functions.numbers import is_finite
from riskprep.operators.joins import lookup_join
from riskprep.operators.outliers import Fence
from riskprep.operators.quantiles import INITIAL_BUCKET_EXPR
from riskprep.operators.running import with_running_totals
from riskprep.runtime import materialize

_BUCKET_KEY = ["column_name", "bucket"]


def compute_ks_distances(
    recent_df: DataFrame,
    training_df: DataFrame,
    period_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute counts, means and the exact Kolmogorov-Smirnov distance to the training data.

    Returns one row per period and column. Both datasets are binned into narrow buckets, which gives the exact CDF
    difference at each bucket boundary and an upper bound within the bucket. Only values in the few buckets whose
    bound exceeds the largest boundary difference are rescanned and ranked.
    """
    group_keys = [period_column, "column_name"]
    melted_dfs = [
        project(
            melt_numeric(recent_df, columns, [period_column]), "*", is_recent="true"
        ),
        project(melt_numeric(training_df, columns), "*", is_recent="false"),
    ]
    values_df = project(
        union_all(melted_dfs), "*", bucket=f"coalesce({INITIAL_BUCKET_EXPR}, 0)"
    )
    buckets_df = project(
        _count_by_bucket(values_df, period_column),
        "*",
        gap=f"greatest(abs({_cdf_difference('0', '0')}), abs({_cdf_difference('n_recent', 'n_training')}))",
        bound=f"IF(varies AND n_training > 0, greatest({_cdf_difference('n_recent', '0')}, -{_cdf_difference('0', 'n_training')}), 0D)",
    )
    buckets_df = materialize(
        project(
            buckets_df,
            "*",
            in_question=f"bound > max(gap) OVER (PARTITION BY {', '.join(group_keys)})",
        )
    )
    candidate_buckets_df = buckets_df.filter("in_question")
    return aggregate(
        (
            buckets_df
            if candidate_buckets_df.isEmpty()
            else union_all(
                [
                    buckets_df,
                    _cdf_differences_in_buckets(
                        values_df, candidate_buckets_df, period_column
                    ),
                ]
            )
        ),
        group_keys,
        n_values="sum(n_recent)",
        mean_value="try_divide(sum(mass), sum(n_recent))",
        training_mean="max(training_mean)",
        max_cdf_gap="max(gap)",
    )


def _cdf_difference(n_recent: str, n_training: str) -> str:
    """Build SQL for the recent CDF minus the training CDF at the given cumulative counts within a bucket."""
    recent_cdf = f"try_divide(recent_below + {n_recent}, recent_size)"
    return f"({recent_cdf} - try_divide(training_below + {n_training}, training_size))"


def _count_by_bucket(values_df: DataFrame, period_column: str) -> DataFrame:
    """For each period and bucket, count the recent and training values in the bucket, below it and in total."""

    def cumulative_count_exprs(dataset: str, partition_by: str) -> dict[str, str]:
        return {
            f"{dataset}_below": f"sum(n_{dataset}) OVER (PARTITION BY {partition_by} ORDER BY bucket) - n_{dataset}",
            f"{dataset}_size": f"sum(n_{dataset}) OVER (PARTITION BY {partition_by})",
        }

    agg_exprs = {
        "n": "count(value)",
        "low": "min(value)",
        "high": "max(value)",
        "mass": "sum(value)",
    }
    counts_df = materialize(
        aggregate(values_df, ["is_recent", period_column, *_BUCKET_KEY], **agg_exprs)
    )
    baseline_df = aggregate(
        counts_df,
        _BUCKET_KEY,
        n_training="sum(IF(is_recent, 0, n))",
        mass="sum(IF(is_recent, 0D, mass))",
        varies="min(low) < max(high)",
    )
    mean_expr = "try_divide(sum(mass) OVER (PARTITION BY column_name), sum(n_training) OVER (PARTITION BY column_name))"
    baseline_df = project(
        baseline_df,
        *_BUCKET_KEY,
        "n_training",
        "varies",
        training_mean=mean_expr,
        **cumulative_count_exprs("training", "column_name"),
    )
    recent_df = project(
        counts_df.filter("is_recent"), period_column, *_BUCKET_KEY, "mass", n_recent="n"
    )
    return project(
        recent_df,
        "*",
        **cumulative_count_exprs("recent", f"{period_column}, column_name"),
    ).join(baseline_df, _BUCKET_KEY)


def _cdf_differences_in_buckets(
    values_df: DataFrame, buckets_df: DataFrame, period_column: str
) -> DataFrame:
    """Compute the absolute CDF difference at every value in the given (period, bucket) pairs."""
    period_stats_expr = f"struct({period_column}, recent_below, recent_size, training_below, training_size)"
    bucket_periods_df = aggregate(
        buckets_df, _BUCKET_KEY, questions=f"collect_list({period_stats_expr})"
    )
    bucket_values_df = project(
        lookup_join(values_df, bucket_periods_df, _BUCKET_KEY),
        "*",
        question="explode(questions)",
    )
    value_counts_df = aggregate(
        bucket_values_df.filter(
            f"value IS NOT NULL AND (NOT is_recent OR {period_column} <=> question.{period_column})"
        ),
        ["question", *_BUCKET_KEY, "value"],
        n_recent="count_if(is_recent)",
        n_training="count_if(NOT is_recent)",
    )
    cumulative_df = with_running_totals(
        value_counts_df,
        ["question", *_BUCKET_KEY],
        ["value"],
        ["n_recent", "n_training"],
    )
    cdf_diff_expr = _cdf_difference(
        "n_recent_before + n_recent", "n_training_before + n_training"
    )
    return project(
        project(cumulative_df, "*", "question.*"),
        period_column,
        "column_name",
        gap=f"abs({cdf_diff_expr})",
    )


def count_missing_and_outliers(
    requests_df: DataFrame,
    period_column: str,
    fences: Iterable[Fence],
    categorical_columns: Sequence[str],
    known_levels_df: DataFrame,
) -> DataFrame:
    """Count requests, missing values and outliers per period and column.

    A numeric value is an outlier if it is outside its fence; a categorical value is one if its ``column_name`` and
    ``value`` are not in ``known_levels_df``. Aggregating first reduces a frequent category to one row per period
    in the join.
    """

    def build_check_expr(
        column: str, value_expr: str, is_missing: str, is_outlier: str
    ) -> str:
        return f"""struct('{column}' AS column_name, {value_expr} AS value,
            {is_missing} AS is_missing, {is_outlier} AS is_outlying)"""

    check_exprs = [
        build_check_expr(column, column, f"{column} IS NULL", "false")
        for column in categorical_columns
    ]
    for fence in fences:
        is_present = is_finite(fence.column)
        check_exprs.append(
            build_check_expr(
                fence.column,
                "NULL",
                f"{is_present} IS NOT TRUE",
                f"{is_present} AND NOT {fence.keeps()}",
            )
        )
    values_df = requests_df.selectExpr(
        period_column, f"inline(array({', '.join(check_exprs)}))"
    )
    value_counts_df = aggregate(values_df, values_df.columns, n_rows="count(*)")
    return aggregate(
        value_counts_df.join(
            project(known_levels_df, "*", is_known="true"),
            ["column_name", "value"],
            "left",
        ),
        [period_column, "column_name"],
        n_requests="sum(n_rows)",
        n_missing="sum(IF(is_missing, n_rows, 0))",
        n_unusual="sum(IF(is_outlying OR (value IS NOT NULL AND is_known IS NULL), n_rows, 0))",
    )
