"""Extract lab and bedside readings and aggregate them to maxima.

A reading is an event with a finite numeric value whose item maps to a measure. The data is skewed: one
monitored patient can account for a large share of all events, so readings are always aggregated before a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, project, union_all
from riskprep.functions.literals import text
from riskprep.functions.numbers import is_finite
from riskprep.operators.joins import lookup_join
from riskprep.operators.outliers import FENCE_COLUMNS
from riskprep.operators.quantiles import summarize_groups
from riskprep.runtime import MAX_INLINED_ITEMS
from riskprep.schema import MEASURE_COLUMNS, MEASURES, max_column


def to_readings(
    events: DataFrame, items: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Filter events to readings of the given measures (all by default) and add ``measure_name``.

    A short item list is inlined into the query plan, which enables predicate pushdown and avoids a join.
    """
    measure_filter = (
        f"IN ({', '.join(map(text, measures))})" if measures else "IS NOT NULL"
    )
    items = project(
        items.filter(f"measure_name {measure_filter}"), "itemid", "measure_name"
    )
    numeric_events = events.filter(is_finite("valuenum"))
    limit = MAX_INLINED_ITEMS.of(events.sparkSession)
    item_rows = items.limit(limit + 1).collect()
    if not 0 < len(item_rows) <= limit:
        return lookup_join(numeric_events, items, ["itemid"])
    item_ids = ", ".join(f"{itemid}L" for itemid, _ in item_rows)
    map_entries = ", ".join(
        f"{itemid}L, {text(measure)}" for itemid, measure in item_rows
    )
    return project(
        numeric_events.filter(f"itemid IN ({item_ids})"),
        "*",
        measure_name=f"map({map_entries})[itemid]",
    )


def measure_pivot_exprs(measures: Sequence[str] = MEASURES) -> dict[str, str]:
    """Build one pivot expression per measure: the reading's value if its measure matches, otherwise null."""
    return {
        max_column(name): f"IF(measure_name = {text(name)}, valuenum, NULL)"
        for name in measures
    }


def aggregate_maxima(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per group with the maximum reading of each measure and any extra aggregates."""
    max_exprs = {
        column: f"max({expr})" for column, expr in measure_pivot_exprs(measures).items()
    }
    return aggregate(readings, keys, **max_exprs, **extra_aggs)


def compute_first_day_maxima(admissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per admission with the patient's maximum readings in the 24 hours from ``admittime``.

    Joining on patient would be a many-to-many join of admissions and readings. Instead, split each
    24-hour interval at midnight: union a start and an end marker per admission with the readings,
    then evaluate all markers with two running maxima per calendar day, one backward and one forward.
    Readings are pre-aggregated by timestamp, so a window partition holds one patient's timestamps for one day.
    """
    admission_keys = ("subject_id", "hadm_id", "admittime")
    markers = project(
        admissions,
        *admission_keys,
        charttime="explode(array(admittime, admittime + INTERVAL 24 HOURS))",
    )
    timeline = project(
        union_all([markers, aggregate_maxima(readings, ["subject_id", "charttime"])]),
        "*",
        chart_day="CAST(charttime AS DATE)",
        is_marker="hadm_id IS NOT NULL",
    )
    # Markers count as earlier than readings with the same timestamp, so the start is inclusive and the end exclusive.
    partition_clause = "PARTITION BY subject_id, chart_day"
    until_midnight = f"{partition_clause} ORDER BY charttime DESC, is_marker ROWS UNBOUNDED PRECEDING"
    since_midnight = f"{partition_clause} ORDER BY charttime, is_marker DESC ROWS UNBOUNDED PRECEDING"
    partial_max_exprs = {
        name: f"IF(charttime = admittime, max({name}) OVER ({until_midnight}), "
        f"max({name}) OVER ({since_midnight}))"
        for name in MEASURE_COLUMNS
    }
    marker_maxima = project(
        timeline, *admission_keys, "is_marker", **partial_max_exprs
    ).filter("is_marker")
    return aggregate(
        marker_maxima,
        admission_keys,
        **{name: f"max({name})" for name in MEASURE_COLUMNS},
    )


def compute_trimmed_maxima(readings: DataFrame) -> DataFrame:
    """Compute each patient's maximum reading per measure, with and without that measure's outliers."""
    values = project(readings, "subject_id", "measure_name", value="valuenum")
    measure_keys = ["measure_name"]
    quartiles = summarize_groups(values, measure_keys, {"q1": 0.25, "q3": 0.75})
    in_bounds = "(value >= lower_fence AND value <= upper_fence)"
    return aggregate(
        lookup_join(
            values, project(quartiles, *measure_keys, **FENCE_COLUMNS), measure_keys
        ),
        ["subject_id", *measure_keys],
        n_kept=f"count_if({in_bounds})",
        n_dropped=f"count_if(NOT {in_bounds})",
        raw_max="max(value)",
        trimmed_max=f"max(IF({in_bounds}, value, NULL))",
    )
