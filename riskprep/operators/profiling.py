"""Column profiling: summary statistics for exploratory tables and plots.

Numeric columns must not contain NaN or infinite values; convert those to null first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, NumericType

from riskprep.frames import aggregate, melt, project
from riskprep.functions.literals import double_array, text, string_array
from riskprep.functions.numbers import finite_or_default, pearson
from riskprep.operators.joins import lookup_join
from riskprep.operators.outliers import FENCE_COLUMNS
from riskprep.operators.quantiles import QUARTILES
from riskprep.operators.scaling import Moments, fit_moments

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
_SKETCH_PRECISION = 14

# Kernel density estimation bins values into cells of 1/64 bandwidth and truncates kernels at 9 bandwidths.
# The combined error is at most 0.3% of the peak density.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def compute_completeness(df: DataFrame) -> DataFrame:
    """Compute each column's kind, non-null count and null percentage, ranked by most nulls."""
    kinds = dict.fromkeys(df.columns, "text") | dict.fromkeys(
        numeric_columns(df), "numeric"
    )
    entries = ", ".join(
        f"struct({text(name)}, '{kind}', count({name}))" for name, kind in kinds.items()
    )
    counts = aggregate(df, [], n_rows="count(*)", entries=f"array({entries})")
    return rank_completeness(
        counts.selectExpr(
            "n_rows", "inline(entries) AS (column_name, column_kind, n_filled)"
        )
    )


def rank_completeness(counts: DataFrame) -> DataFrame:
    """Build the :func:`compute_completeness` result from one row of counts per column."""
    return project(
        counts,
        "column_name",
        "column_kind",
        "n_rows",
        "n_filled",
        null_pct="try_divide(100 * (n_rows - n_filled), n_rows)",
        null_rank="row_number() OVER (ORDER BY n_filled, column_name)",
    )


def sketch_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, missing count and approximate distinct count."""
    hash_exprs = {}
    for field in df.schema:
        value = (
            finite_or_default(field.name)
            if isinstance(field.dataType, FractionalType)
            else field.name
        )
        hash_exprs[field.name] = f"IF({value} IS NULL, NULL, xxhash64({field.name}))"
    entries = ", ".join(
        f"""struct({text(name)}, count(*), count(*) - count({name}),
            hll_sketch_estimate(hll_sketch_agg({name}, {_SKETCH_PRECISION})))"""
        for name in hash_exprs
    )
    summary = aggregate(project(df, **hash_exprs), [], entries=f"array({entries})")
    return summary.selectExpr(
        "inline(entries) AS (column_name, n_rows, n_missing, approx_distinct)"
    )


def compute_class_distribution(
    df: DataFrame, label: str, weight: str = "1"
) -> DataFrame:
    """Compute each class's count, percentage and rank. Only per-class counts move to a single partition."""
    return project(
        aggregate(df.filter(f"{label} IS NOT NULL"), [label], n_rows=f"sum({weight})"),
        "*",
        share_pct="100 * n_rows / sum(n_rows) OVER ()",
        class_rank=f"row_number() OVER (ORDER BY n_rows DESC, {label})",
    )


def count_categories(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count rows by column, category and class, using one shuffle for all columns."""
    values = melt(df.filter(f"{label} IS NOT NULL"), columns, [label]).filter(
        "value IS NOT NULL"
    )
    categories = values.withColumnRenamed("value", "category")
    return aggregate(categories, ["column_name", "category", label], n_rows="count(*)")


def compute_box_plots(
    values: DataFrame, keys: Sequence[str], summaries: DataFrame, weight: str = "1"
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of ``value`` per group, given ``summarize_groups`` output."""
    return aggregate(
        lookup_join(
            values, project(summaries, *keys, *QUARTILES, **FENCE_COLUMNS), keys
        ),
        keys,
        n_values=f"sum(IF(value IS NULL, 0, {weight}))",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_low="least(max(q1), min(IF(value >= lower_fence, value, NULL)))",
        whisker_high="greatest(max(q3), max(IF(value <= upper_fence, value, NULL)))",
        n_below=f"sum(IF(value < lower_fence, {weight}, 0))",
        n_above=f"sum(IF(value > upper_fence, {weight}, 0))",
    )


def compress_to_weighted_values(
    values: DataFrame,
    keys: Sequence[str],
    summaries: DataFrame,
    bin_counts: Iterable[int],
) -> DataFrame:
    """Reduce each group to a few values with a ``weight`` column, preserving its box plot and histograms.

    Values that are not separated by a fence or bin edge are represented by their minimum and maximum.
    """
    joined_df = lookup_join(
        values,
        project(summaries, *keys, "min_value", "max_value", **FENCE_COLUMNS),
        keys,
    )
    cell_exprs = {
        f"bin_of_{n}": _bin_index_expr(
            str(n), "min_value", "nullif(max_value - min_value, 0)"
        )
        for n in bin_counts
    }
    cell_exprs["side"] = "int(value > upper_fence) - int(value < lower_fence)"
    agg_exprs = {"n": "count(value)", "low": "min(value)", "high": "max(value)"}
    cells = aggregate(
        project(joined_df, *keys, "value", **cell_exprs),
        [*keys, *cell_exprs],
        **agg_exprs,
    )
    return cells.selectExpr(*keys, "stack(2, low, n, high, 0L) AS (value, weight)")


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute each column pair's Pearson correlation in one pass, using rows where both are non-null."""
    x_columns, y_columns = zip(*pairs, strict=True)
    columns = list(dict.fromkeys(x_columns + y_columns))
    x_indices, y_indices = (
        ", ".join(str(columns.index(name)) for name in names)
        for names in (x_columns, y_columns)
    )
    exploded_df = project(df, numbers=f"array({', '.join(columns)})").selectExpr(
        "numbers", f"posexplode(array({x_indices})) AS (pair_no, x_place)"
    )
    pairs_df = project(
        exploded_df,
        "pair_no",
        x="numbers[x_place]",
        y=f"numbers[array({y_indices})[pair_no]]",
    )
    masked_df = project(
        pairs_df, "pair_no", x="IF(y IS NULL, NULL, x)", y="IF(x IS NULL, NULL, y)"
    )
    return project(
        aggregate(
            masked_df, ["pair_no"], n_pairs="count(x)", estimate=pearson("x", "y")
        ),
        column_a=f"{string_array(x_columns)}[pair_no]",
        column_b=f"{string_array(y_columns)}[pair_no]",
        n_pairs="n_pairs",
        correlation="IF(column_a = column_b OR abs(estimate) > 1, signum(estimate), estimate)",
    )


def compute_histograms(
    values: DataFrame,
    histograms: Sequence[tuple[str, int]],
    moments_by_column: Mapping[str, Moments],
    weight: str = "1",
) -> DataFrame:
    """Compute an equal-width histogram of ``value`` for each ``(column_name, n_bins)``, including empty bins.

    Bins span the column's minimum to maximum, and the last bin includes its upper edge.
    A constant column uses a range of width 1 centred on its value.
    """
    columns = [column for column, _ in histograms]
    moments = [moments_by_column[column] for column in columns]
    n_bins = (
        f"array({', '.join(str(bin_count) for _, bin_count in histograms)})[plot_no]"
    )
    low = _plot_constant_expr(
        m.low - (0 if m.width else 0.5) if m.n_values else None for m in moments
    )
    width = _plot_constant_expr(m.width or 1.0 for m in moments)

    plot_indices = {
        name: [str(index) for index, column in enumerate(columns) if column == name]
        for name in columns
    }
    cases = " ".join(
        f"WHEN {text(name)} THEN array({', '.join(indices)})"
        for name, indices in plot_indices.items()
    )
    exploded_df = project(
        values.filter("value IS NOT NULL"),
        "*",
        plot_no=f"explode(CASE column_name {cases} END)",
    )
    binned_df = project(exploded_df, "*", bin_no=_bin_index_expr(n_bins, low, width))
    counts = aggregate(binned_df, ["plot_no", "bin_no"], n_values=f"sum({weight})")
    plots = aggregate(
        counts,
        ["plot_no"],
        counts="map_from_entries(collect_list(struct(bin_no, n_values)))",
    )
    return project(
        project(plots, "*", bin_no=f"explode(sequence(0, {n_bins} - 1))"),
        column_name=f"{string_array(columns)}[plot_no]",
        n_bins=n_bins,
        bin_no="bin_no",
        bin_low=f"{low} + bin_no * {width} / {n_bins}",
        bin_high=f"{low} + (bin_no + 1) * {width} / {n_bins}",
        n_values="coalesce(try_element_at(counts, bin_no), 0)",
    )


def estimate_kernel_densities(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Estimate each non-constant column's Gaussian kernel density on a uniform grid, using Scott's bandwidth.

    Values are binned into narrow cells first, so kernels are evaluated per cell rather than per row.
    """
    moments = list(fit_moments(df, columns).values())
    low = _plot_constant_expr(m.low for m in moments)
    step = _plot_constant_expr(m.width / (n_points - 1) or None for m in moments)
    bandwidth = _plot_constant_expr(
        m.sample_deviation * m.n_values**-0.2 if m.width else None for m in moments
    )
    normalizer = _plot_constant_expr(
        m.n_values * math.sqrt(2 * math.pi) for m in moments
    )

    values = _melt_non_null_values(df, columns).filter(f"{bandwidth} > 0")
    shifted_df = project(values, "plot_no", shift=f"value - {low}")
    binned_df = project(
        shifted_df, "*", cell=f"floor(shift * {_CELLS_PER_BANDWIDTH} / {bandwidth})"
    )
    cells = aggregate(
        binned_df, ["plot_no", "cell"], n_values="count(*)", centre="avg(shift)"
    )

    first_point = (
        f"greatest(0, floor((centre - {_KERNEL_RADIUS} * {bandwidth}) / {step}))"
    )
    # The cell containing the minimum covers the whole grid, so points far from all values still get a row.
    last_point = f"IF(cell = 0, {n_points}, ceil((centre + {_KERNEL_RADIUS} * {bandwidth}) / {step}))"
    points = f"sequence(CAST({first_point} AS INT), CAST(least({last_point}, {n_points - 1}) AS INT))"
    kernel_sums = aggregate(
        project(cells, "*", point_no=f"explode({points})"),
        ["plot_no", "point_no"],
        height=f"sum(n_values * exp(-pow((point_no * {step} - centre) / {bandwidth}, 2) / 2))",
    )
    return project(
        kernel_sums,
        column_name=f"{string_array(columns)}[plot_no]",
        point_no="point_no",
        grid_value=f"{low} + point_no * {step}",
        bandwidth=bandwidth,
        density=f"height / ({normalizer} * {bandwidth})",
    )


def _bin_index_expr(n_bins: str, low: str, width: str) -> str:
    """Build the bin index expression. Adding 5e-10 rounds to 9 decimals, so edge values fall in the upper bin."""
    return f"least(CAST({n_bins} * (value - {low}) / {width} + 5e-10 AS INT), {n_bins} - 1)"


def _melt_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (plot_no, value)"
    )
    return values.filter("value IS NOT NULL")


def _plot_constant_expr(values: Iterable[float | None]) -> str:
    """Build an expression that looks up a constant by the row's ``plot_no``."""
    return f"{double_array(values)}[plot_no]"
