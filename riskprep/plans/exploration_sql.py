"""DuckDB reference queries for the profiling jobs."""

from riskprep.plans.shared_sql import (
    RECORDS,
    expand_template,
    fences_sql,
    unpivot_sql,
    outlier_removal_ctes,
)
from riskprep.schema import CATEGORICAL_COLUMNS, KEY, LABEL, NUMERIC_COLUMNS

_NUMERIC_COLUMNS = (LABEL, *NUMERIC_COLUMNS)
_PADDED_RECORDS = "(FROM records UNION ALL BY NAME SELECT '' AS record_id)"

PREVIEW = f"""
    WITH {RECORDS}
    SELECT row_number() OVER (ORDER BY record_id)::INT AS row_no, *, count(*) OVER () AS n_rows, 17 AS n_columns
    FROM records QUALIFY row_no <= 5"""

COLUMN_PROFILE = f"""
    WITH {RECORDS},
    counts (column_name, column_kind, n_rows, n_filled) AS (
        {expand_template("SELECT '@', 'numeric', count(*), count(@) FROM records", _NUMERIC_COLUMNS, " UNION ALL ")} UNION ALL
        {expand_template("SELECT '@', 'text', count(*), count(@) FROM records", (KEY, *CATEGORICAL_COLUMNS), " UNION ALL ")})
    SELECT *, 100 * (n_rows - n_filled) / nullif(n_rows, 0) AS null_pct,
        row_number() OVER (ORDER BY n_filled, column_name)::INT AS null_rank
    FROM counts"""

CLASS_DISTRIBUTION = """
    SELECT heart_flag, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
        row_number() OVER (ORDER BY count(*) DESC, heart_flag)::INT AS class_rank
    FROM curated_records WHERE heart_flag IS NOT NULL GROUP BY heart_flag"""

NUMERIC_SUMMARY = f"""
    WITH {RECORDS}
    SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
        min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {unpivot_sql(_PADDED_RECORDS, _NUMERIC_COLUMNS)} GROUP BY column_name"""

CORRELATION_MATRIX = f"""
    WITH {RECORDS},
    numbers AS MATERIALIZED (SELECT record_id, column_name, value FROM {unpivot_sql(_PADDED_RECORDS, _NUMERIC_COLUMNS)}),
    pairs AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b,
            a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
        FROM numbers a JOIN numbers b USING (record_id))
    SELECT column_a, column_b, count(x) AS n_pairs,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY column_a, column_b"""

TARGET_CORRELATION = f"""
    SELECT column_a AS column_name, n_pairs, correlation,
        row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_a)::INT AS correlation_rank
    FROM ({CORRELATION_MATRIX}) WHERE column_b = 'heart_flag'"""


def _box_plot_sql(keys: str, condition: str) -> str:
    return f"""
        WITH {RECORDS},
        numbers AS (FROM {unpivot_sql(_PADDED_RECORDS, NUMERIC_COLUMNS)} WHERE {condition}),
        boxes AS (
            SELECT {keys}, quantile_cont(value, 0.5) AS median_value, {fences_sql("value")} FROM numbers GROUP BY {keys})
        SELECT {keys}, count(value) AS n_values, q1, median_value, q3,
            least(q1, min(value) FILTER (value >= lower_fence)) AS whisker_low,
            greatest(q3, max(value) FILTER (value <= upper_fence)) AS whisker_high,
            count(*) FILTER (value < lower_fence) AS n_below, count(*) FILTER (value > upper_fence) AS n_above
        FROM numbers JOIN boxes USING ({keys}) GROUP BY {keys}, q1, median_value, q3"""


BOX_PLOTS = _box_plot_sql("column_name", "true")
BOX_PLOTS_BY_CLASS = _box_plot_sql("column_name, heart_flag", "heart_flag IS NOT NULL")

HISTOGRAMS = f"""
    WITH {RECORDS},
    numbers AS (SELECT column_name, value FROM {unpivot_sql("records", NUMERIC_COLUMNS)} WHERE value IS NOT NULL),
    plots AS (
        SELECT column_name, unnest(if(column_name = 'anchor_age', [40, 30], [40])) AS n_bins,
            min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
            max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM numbers GROUP BY column_name),
    bins AS (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM plots),
    placed AS (
        SELECT column_name, n_bins, value,
            least(floor(round(n_bins * (value - lo) / (hi - lo), 9)), n_bins - 1)::INT AS bin_no
        FROM numbers JOIN plots USING (column_name))
    SELECT column_name, n_bins, bin_no, lo + bin_no * (hi - lo) / n_bins AS bin_low,
        lo + (bin_no + 1) * (hi - lo) / n_bins AS bin_high, count(value) AS n_values
    FROM bins LEFT JOIN placed USING (column_name, n_bins, bin_no) GROUP BY ALL"""

CATEGORY_COUNTS = f"""
    SELECT column_name, value AS category, heart_flag, count(*) AS n_rows
    FROM {unpivot_sql("curated_records", CATEGORICAL_COLUMNS, "VARCHAR")}
    WHERE value IS NOT NULL AND heart_flag IS NOT NULL GROUP BY ALL"""

CLEANED_RECORDS = f"WITH {RECORDS}, {outlier_removal_ctes('cleaned', 'records', _NUMERIC_COLUMNS, keep_nulls=True)} FROM cleaned"
