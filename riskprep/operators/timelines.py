"""Point-in-time patient features, computed without leaking data that was charted later."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, with_columns, project, union_all
from riskprep.operators.crowding import hot_join_key_condition
from riskprep.operators.readings import aggregate_maxima
from riskprep.operators.running import with_running_maxima
from riskprep.runtime import materialize
from riskprep.schema import ADMISSION_CATEGORIES, DEMOGRAPHICS, MEASURE_COLUMNS

# The field order makes stays sort by admission time, then by admission id.
STAY_STRUCT = f"struct(admittime, hadm_id, {', '.join(ADMISSION_CATEGORIES)})"

_LATEST_STAY = f"max({STAY_STRUCT})"
_STAY_CATEGORIES = tuple(f"stay.{column}" for column in ADMISSION_CATEGORIES)
_RUNNING_MAX_EXPRS = {
    name: f"greatest({name}, {name}_before)" for name in MEASURE_COLUMNS
}
_ANY_MAX_CHANGED = " OR ".join(
    f"{max_expr} IS DISTINCT FROM {name}_before"
    for name, max_expr in _RUNNING_MAX_EXPRS.items()
)


def build_daily_features(
    readings: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Build each known patient's features as of the end of every ``chart_day`` with a reading.

    Readings and admissions are aggregated by day first, so a patient's window size is bounded by the number of days.
    """
    day_keys = ["subject_id", "chart_day"]
    daily_max = aggregate_maxima(
        project(readings, "*", chart_day="CAST(charttime AS DATE)"), day_keys
    )
    stays = aggregate(
        project(admissions, "*", chart_day="CAST(admittime AS DATE)"),
        day_keys,
        stay=_LATEST_STAY,
    )
    running_window = "OVER (PARTITION BY subject_id ORDER BY chart_day)"
    running_max = project(
        union_all([project(daily_max, "*", is_charted="true"), stays]),
        *day_keys,
        "is_charted",
        **{
            name: f"max({name}) {running_window}" for name in (*MEASURE_COLUMNS, "stay")
        },
    )
    features = project(
        running_max.filter("is_charted"), *day_keys, *MEASURE_COLUMNS, *_STAY_CATEGORIES
    )
    return features.join(project(patients, "subject_id", *DEMOGRAPHICS), "subject_id")


def find_stay_change_points(
    admissions: DataFrame, readings: DataFrame, facts: DataFrame | None = None
) -> DataFrame:
    """Return each stay's running maxima whenever they change, keyed by ``hadm_id`` and ``charttime``.

    A stay covers its patient's readings from admission until discharge, if any. Most patients use a plain join;
    hot keys are joined by day. If given, ``facts`` is joined on ``hadm_id``, as in :func:`with_running_maxima`.
    """
    stays = project(admissions, "subject_id", "hadm_id", "admittime", "dischtime")
    observations = materialize(aggregate_maxima(readings, ["subject_id", "charttime"]))
    # Admissions with duplicate ids prune each other's days, so the two join strategies agree only if ids are unique.
    has_unique_ids = (
        aggregate(stays, ["hadm_id"], n_entries="count(*)")
        .filter("n_entries > 1")
        .isEmpty()
    )
    use_daily_join = (
        hot_join_key_condition(observations, stays, ["subject_id"])
        if has_unique_ids
        else "true"
    )
    joined_dfs = [
        observations.filter(f"NOT {use_daily_join}").join(stays, "subject_id"),
        _join_stays_by_day(
            observations.filter(use_daily_join), stays.filter(use_daily_join)
        ),
    ]
    stay_readings = union_all(joined_dfs).filter(
        "charttime BETWEEN admittime AND coalesce(dischtime, charttime)"
    )
    stay_readings = materialize(
        project(stay_readings, "hadm_id", "charttime", *MEASURE_COLUMNS)
    )
    change_points = with_running_maxima(
        stay_readings, "hadm_id", "charttime", MEASURE_COLUMNS, facts
    ).filter(_ANY_MAX_CHANGED)
    return with_columns(change_points, **_RUNNING_MAX_EXPRS).drop(
        *(f"{name}_before" for name in MEASURE_COLUMNS)
    )


def _join_stays_by_day(observations: DataFrame, stays: DataFrame) -> DataFrame:
    """Join each stay to its patient's observations on the days that could raise one of its maxima.

    Joining every stay to every observation is too expensive for a patient with many of both. Stays are joined to
    daily maxima first to find candidate days, and only those days are joined back to the observations.
    """
    day_keys = ["subject_id", "chart_day"]
    observations = project(observations, "*", chart_day="date(charttime)")
    daily_max = materialize(
        aggregate(
            observations,
            day_keys,
            **{name: f"max({name})" for name in _RUNNING_MAX_EXPRS},
        )
    ).join(stays, "subject_id")
    stay_days = daily_max.filter(
        "chart_day BETWEEN date(admittime) AND coalesce(date(dischtime), chart_day)"
    )

    # The first day's maxima may predate the admission, so they must not be used to prune later days.
    preceding_window = "OVER (PARTITION BY hadm_id ORDER BY chart_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_max_exprs = {
        f"{name}_before": f"max(IF(chart_day > date(admittime), {name}, NULL)) {preceding_window}"
        for name in _RUNNING_MAX_EXPRS
    }
    candidate_days = project(
        project(stay_days, "*", **prior_max_exprs).filter(_ANY_MAX_CHANGED),
        *stays.columns,
        "chart_day",
    )

    # Overlapping stays make this join fan out, so repartition both sides to keep full parallelism even on small inputs.
    n_partitions = int(
        observations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return observations.repartition(n_partitions, *day_keys).join(
        candidate_days.repartition(n_partitions, *day_keys), day_keys
    )


def find_change_points(timelines: DataFrame) -> DataFrame:
    """Return the running maxima, ``stay`` and ``patient`` at each reading time where a patient's features change.

    ``timelines`` has one row per ``subject_id`` and ``charttime``, with the measures recorded and any ``stay`` that
    began at that time. A row with a null timestamp contributes only ``patient``. Features change when a reading sets
    a new maximum or is the first since an admission, so no other reading needs to be scored. ``stay`` and ``patient``
    are forward-filled along with the maxima, which avoids joining them to the change points.
    """
    masked_exprs = {
        name: f"IF(charttime IS NULL, NULL, {name})"
        for name in (*MEASURE_COLUMNS, "stay")
    }
    tracked_columns = (*masked_exprs, "patient")
    has_reading = f"coalesce({', '.join(MEASURE_COLUMNS)}) IS NOT NULL"
    events = with_columns(
        timelines, **masked_exprs, reading_time=f"IF({has_reading}, charttime, NULL)"
    )
    history = with_running_maxima(
        events, "subject_id", "charttime", (*tracked_columns, "reading_time")
    )
    snapshots = with_columns(
        history,
        **{name: f"greatest({name}, {name}_before)" for name in tracked_columns},
    )
    has_new_max = " OR ".join(
        f"{name} IS DISTINCT FROM {name}_before" for name in MEASURE_COLUMNS
    )
    is_change_point = f"reading_time IS NOT NULL AND ({has_new_max} OR stay.admittime > reading_time_before)"
    return project(
        snapshots.filter(is_change_point), "subject_id", "charttime", *tracked_columns
    )


def build_change_point_features(change_points: DataFrame) -> DataFrame:
    """Flatten the output of :func:`find_change_points` into feature columns, keeping only known patients."""
    matched = change_points.filter("patient IS NOT NULL")
    return project(
        matched,
        "subject_id",
        "charttime",
        *MEASURE_COLUMNS,
        "patient.*",
        *_STAY_CATEGORIES,
    )
