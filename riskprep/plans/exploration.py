"""Jobs that profile the curated records. NaN and infinite values are treated as missing throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row, SparkSession

from riskprep.frames import (
    aggregate,
    with_columns,
    melt,
    melt_numeric,
    project,
    create_small_dataframe,
    union_all,
)
from riskprep.operators import profiling
from riskprep.operators.outliers import (
    Fence,
    build_removal_report,
    fit_sequential_fences,
    remove_outliers,
)
from riskprep.operators.quantiles import QuantileSummary, summarize_groups
from riskprep.operators.scaling import Moments, fit_moments
from riskprep.runtime import run_concurrently, materialize
from riskprep.schema import CATEGORICAL_COLUMNS, KEY, LABEL, NUMERIC_COLUMNS
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace

HISTOGRAMS = (*((column, 40) for column in NUMERIC_COLUMNS), ("anchor_age", 30))

# Statistics are grouped by column and scope: a class label, or an all-classes sentinel outside the label's range.
_GROUP_KEYS = ["column_name", "scope"]
_ALL_CLASSES = 1 << 32
_IS_OVERALL = f"scope = {_ALL_CLASSES}"
_N_PADDING_ROWS = 1


def preview_records(
    spark: SparkSession, data_dir: str, n_records: int = 5
) -> DataFrame:
    """Return the records with the smallest ids, along with the table's row and column counts."""
    records = Tables(spark, data_dir).records()
    return project(
        records.orderBy(KEY).limit(n_records),
        f"row_number() OVER (ORDER BY {KEY}) AS row_no",
        "*",
        n_rows=f"{records.count()}L",
        n_columns=str(len(records.columns)),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's kind, non-null count and null percentage, ranked from least to most complete."""
    return profiling.compute_completeness(Tables(spark, data_dir).records())


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and percentage for each class, to check class balance."""
    return profiling.compute_class_distribution(
        Tables(spark, data_dir)["curated_records"], LABEL
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column: count, mean, standard deviation, min, max and exact quartiles."""
    return _numeric_summary(Tables(spark, data_dir)["curated_records"]).drop("n_rows")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of numeric columns over the records where both are non-null."""
    return _correlation_matrix(Tables(spark, data_dir).records())


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with the label."""
    records = _pad_with_null_row(Tables(spark, data_dir).records())
    return project(
        profiling.compute_correlations(
            records, [(column, LABEL) for column in profiling.numeric_columns(records)]
        ),
        "column_a AS column_name",
        "n_pairs",
        "correlation",
        correlation_rank="row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_a)",
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature: quartiles, whiskers and outlier counts."""
    return _compute_box_stats(
        melt_numeric(
            _pad_with_null_row(Tables(spark, data_dir)["curated_records"]),
            NUMERIC_COLUMNS,
        ),
        ["column_name"],
    )


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per numeric feature and class, to compare cases with controls."""
    labelled = Tables(spark, data_dir)["curated_records"].filter(f"{LABEL} IS NOT NULL")
    return _compute_box_stats(
        melt_numeric(labelled, NUMERIC_COLUMNS, [LABEL]), ["column_name", LABEL]
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each numeric feature, plus a 30-bin one for age."""
    records = Tables(spark, data_dir)["curated_records"]
    return profiling.compute_histograms(
        melt_numeric(records, NUMERIC_COLUMNS),
        HISTOGRAMS,
        fit_moments(records, NUMERIC_COLUMNS),
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric feature at 200 points across its range."""
    return profiling.estimate_kernel_densities(
        Tables(spark, data_dir).records(), NUMERIC_COLUMNS
    )


def category_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records by category and class, for every categorical feature."""
    return profiling.count_categories(
        Tables(spark, data_dir)["curated_records"], CATEGORICAL_COLUMNS, LABEL
    )


def profile_and_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the records, remove outliers column by column, then profile and export the cleaned records.

    Numeric columns are filtered in schema order and missing values are retained. The label is filtered like any
    other column, which removes outlying labels and would also remove a class with under a quarter of the rows.
    Writes the tables under ``profile/`` and ``cleaned_records`` as CSV, and returns the cleaned records.
    """
    workspace = Workspace.open(spark, output_dir)
    records = Tables(spark, data_dir).records()
    scope_expr = f"explode(IF({LABEL} IS NULL, array({_ALL_CLASSES}), array({_ALL_CLASSES}, {LABEL})))"
    values = melt_numeric(
        project(_pad_with_null_row(records), "*", scope=scope_expr),
        (LABEL, *NUMERIC_COLUMNS),
        ["scope"],
    )

    # Materialize these two small aggregates: most profile tables and the first outlier removal step reuse them.
    summaries, text_counts, _ = run_concurrently(
        spark,
        lambda: materialize(summarize_groups(values, _GROUP_KEYS)),
        lambda: materialize(_count_text_values(records)),
        lambda: workspace.write("profile/correlations", _correlation_matrix(records)),
    )
    overall_stats = {
        row.column_name: row for row in summaries.filter(_IS_OVERALL).collect()
    }
    n_records = overall_stats[LABEL].n_rows - _N_PADDING_ROWS
    return run_concurrently(
        spark,
        lambda: _clean_records(workspace, records, overall_stats, n_records),
        lambda: _write_tables(
            workspace, **_build_plot_tables(values, summaries, overall_stats)
        ),
        lambda: _write_tables(
            workspace,
            shape=_build_shape_table(records, n_records),
            **_build_summary_tables(summaries, text_counts, n_records),
        ),
    )[0]


def _write_tables(workspace: Workspace, **tables: DataFrame) -> None:
    write_tasks = (
        partial(workspace.write, f"profile/{name}", df) for name, df in tables.items()
    )
    run_concurrently(workspace.spark, *write_tasks)


def _clean_records(
    workspace: Workspace,
    records: DataFrame,
    overall_stats: Mapping[str, Row],
    n_records: int,
) -> DataFrame:
    columns = profiling.numeric_columns(records)
    independent_fences = [
        Fence.around(
            name,
            QuantileSummary(
                n_records, (overall_stats[name].q1, overall_stats[name].q3)
            ),
        )
        for name in columns
    ]
    fences = fit_sequential_fences(
        records, columns, keep_nulls=True, independent=independent_fences
    )
    cleaned = remove_outliers(records, fences, keep_nulls=True)

    def write_cleaned_profile() -> None:
        summary = materialize(_numeric_summary(cleaned))
        removal_report = build_removal_report(
            workspace.spark, fences, summary.first().n_rows - _N_PADDING_ROWS
        )
        _write_tables(
            workspace,
            numeric_summary_after=summary.drop("n_rows"),
            rows_removed=removal_report,
        )

    run_concurrently(
        workspace.spark,
        write_cleaned_profile,
        lambda: workspace.write("cleaned_records", cleaned, "csv"),
    )
    return cleaned


def _build_plot_tables(
    values: DataFrame, summaries: DataFrame, overall_stats: Mapping[str, Row]
) -> dict[str, DataFrame]:
    """Build the overall and per-class box plots and the histograms in one additional pass over the values."""
    feature_summaries = summaries.filter(f"column_name != '{LABEL}'")
    weighted_values = materialize(
        profiling.compress_to_weighted_values(
            values, _GROUP_KEYS, feature_summaries, {n_bins for _, n_bins in HISTOGRAMS}
        )
    )
    box_plots = profiling.compute_box_plots(
        weighted_values, _GROUP_KEYS, feature_summaries, "weight"
    )
    class_box_plots = with_columns(
        box_plots.filter(f"NOT {_IS_OVERALL}"), scope="int(scope)"
    )
    value_ranges = {
        name: Moments(row.n_values, row.min_value, row.max_value)
        for name, row in overall_stats.items()
    }
    return {
        "boxes": box_plots.filter(_IS_OVERALL).drop("scope"),
        "boxes_by_class": class_box_plots.withColumnRenamed("scope", LABEL),
        "histograms": profiling.compute_histograms(
            weighted_values.filter(_IS_OVERALL), HISTOGRAMS, value_ranges, "weight"
        ),
    }


def _count_text_values(records: DataFrame) -> DataFrame:
    """Count records by text column, value and class. The key column is counted only as null or non-null."""
    text_values = melt(
        with_columns(_pad_with_null_row(records), **{KEY: f"left({KEY}, 0)"}),
        (KEY, *CATEGORICAL_COLUMNS),
        [LABEL],
    )
    return aggregate(
        text_values, ["column_name", "value", LABEL], n_rows="count(*)"
    ).withColumnRenamed("value", "category")


def _build_summary_tables(
    summaries: DataFrame, text_counts: DataFrame, n_records: int
) -> dict[str, DataFrame]:
    """Build the profile tables that can be derived from existing aggregates without rescanning the records."""
    overall_stats = summaries.filter(_IS_OVERALL)
    non_null_count_expr = "sum(IF(category IS NULL, 0, n_rows))"
    non_null_counts = [
        project(
            overall_stats, "column_name", column_kind="'numeric'", n_filled="n_values"
        ),
        aggregate(
            text_counts,
            ["column_name"],
            column_kind="'text'",
            n_filled=non_null_count_expr,
        ),
    ]
    return {
        "columns": profiling.rank_completeness(
            project(union_all(non_null_counts), "*", n_rows=f"{n_records}L")
        ),
        "classes": profiling.compute_class_distribution(
            text_counts.filter(f"column_name = '{KEY}'"), LABEL, "n_rows"
        ),
        "numeric_summary_before": overall_stats.drop("scope", "n_rows"),
        "categories": text_counts.filter(f"column_name != '{KEY}'").dropna(),
    }


def _pad_with_null_row(records: DataFrame) -> DataFrame:
    """Append an all-null row so that an empty table still yields a summary per column. Statistics ignore the nulls."""
    return union_all(
        [
            records,
            records.sparkSession.range(_N_PADDING_ROWS, numPartitions=1).drop("id"),
        ]
    )


def _build_shape_table(records: DataFrame, n_records: int) -> DataFrame:
    schema = "n_rows bigint, n_columns int, column_types map<string, string>"
    return create_small_dataframe(
        records.sparkSession,
        [(n_records, len(records.columns), records.dtypes)],
        schema,
    )


def _numeric_summary(records: DataFrame) -> DataFrame:
    return summarize_groups(
        melt_numeric(_pad_with_null_row(records), profiling.numeric_columns(records)),
        ["column_name"],
    )


def _compute_box_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return profiling.compute_box_plots(values, keys, summarize_groups(values, keys))


def _correlation_matrix(records: DataFrame) -> DataFrame:
    """Compute the upper triangle and mirror it, which halves the work and guarantees exact symmetry."""
    pairs = list(combinations_with_replacement(profiling.numeric_columns(records), 2))
    symmetric_pairs_expr = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    upper_triangle = profiling.compute_correlations(_pad_with_null_row(records), pairs)
    mirrored = project(
        upper_triangle,
        "n_pairs",
        "correlation",
        pair=f"explode({symmetric_pairs_expr})",
    )
    return mirrored.selectExpr(
        "pair[0] AS column_a", "pair[1] AS column_b", "n_pairs", "correlation"
    )
