"""Jobs that split, clean, encode and scale records. NaN and infinite values are treated as missing throughout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskprep.errors import ValidationError
from riskprep.frames import aggregate, project, create_small_dataframe, union_all
from riskprep.functions.categories import encode_gender, extract_start_year
from riskprep.functions.numbers import finite_or_default, truncate_to_int
from riskprep.operators.deliveries import LINE_KEY, parse_typed_lines
from riskprep.operators.encoding import CategoryLevels
from riskprep.operators.imputation import fit_fill_values
from riskprep.operators.joins import lookup_join
from riskprep.operators.level_tables import apply_level_joins
from riskprep.operators.outliers import (
    build_removal_report,
    fit_sequential_fences,
    remove_outliers,
)
from riskprep.operators.preprocessing import (
    LEAK_FREE_CONFIG,
    STANDARD_CONFIG,
    Preprocessor,
    PreprocessingConfig,
    fit_transform_splits,
)
from riskprep.operators.quantiles import sketched_quantiles
from riskprep.operators.sampling import TEST_FRACTION, sample, with_split
from riskprep.operators.scaling import fit_moments
from riskprep.operators.validation import raise_if_invalid, validate_columns
from riskprep.plans.ingestion import validate_train_test_files
from riskprep.runtime import run_concurrently, materialize
from riskprep.schema import (
    ADMISSION_CATEGORIES,
    CATEGORICAL_COLUMNS,
    FEATURES,
    IS_TEST,
    IS_TRAIN,
    KEY,
    LABEL,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    SPLIT,
)
from riskprep.sources.tables import Tables
from riskprep.sources.workspace import Workspace

# Combined with the sketch error, this keeps the rank error of an approximate quartile within 0.1% of the rows.
_GUESS_TOLERANCE = 0.0008


def split_records(tables: Tables, test_share: float = TEST_FRACTION) -> DataFrame:
    """Return the curated records as stored, with a ``data_split`` column that is consistent across jobs."""
    return with_split(tables["curated_records"], KEY, test_share)


def materialize_splits(
    tables: Tables,
    workspace: Workspace | None = None,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Write :func:`split_records` to ``sets``, partitioned by split so repeated scans read only the split they need."""
    workspace = workspace or Workspace.open(tables.spark, None)
    return workspace.write(
        "sets", split_records(tables, test_share), partition_by=SPLIT
    )


def write_features(
    workspace: Workspace,
    sets: DataFrame,
    keys: Sequence[str] = (KEY,),
    recipe: PreprocessingConfig = STANDARD_CONFIG,
    **origin: Any,
) -> DataFrame:
    """Run the transformation stage, writing ``preprocessor``, ``features`` and ``transformation_report``.

    The report is written last as the completion marker. It also records the config and the input lineage (``origin``).
    """
    preprocessor, features = fit_transform_splits(
        sets.filter(IS_TRAIN), sets.filter(IS_TEST), [*keys, SPLIT], recipe, workspace
    )
    stored_features = workspace.write("features", features, partition_by=SPLIT)
    workspace.write_json("preprocessor", preprocessor.to_dict())
    split_counts = _count_split_rows(stored_features)
    report = {
        "sets": split_counts,
        "n_features": preprocessor.n_features(),
        "rows_trimmed": (
            preprocessor.fences[0].n_rows - split_counts["train"]["n_rows"]
            if preprocessor.fences
            else 0
        ),
        "versions": {
            name: workspace.versions(name)[-1] for name in ("preprocessor", "features")
        },
        "recipe": asdict(recipe),
        "origin": origin,
    }
    workspace.write_json("transformation_report", report)
    return stored_features


def refresh_features(tables: Tables, workspace: Workspace) -> None:
    """Run ``transform_features`` unless the workspace already has features built from the current input files.

    Stale features are rebuilt with their previous settings.
    """
    report = (
        workspace.read_json("transformation_report")
        if workspace.has("transformation_report")
        else {}
    )
    if not (origin := report.get("origin")):
        transform_features(tables.spark, tables.data_dir, workspace.root)
    elif origin["files"] != tables.files("curated_records"):
        recipe = PreprocessingConfig(**report["recipe"])
        transform_features(
            tables.spark, tables.data_dir, workspace.root, recipe, origin["test_share"]
        )


def filter_accepted_lines(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Return the typed train and test lines, with ``data_split``, from deliveries that passed validation."""
    valid_deliveries = project(report.filter("validation_status"), "delivery_id")
    accepted_lines = lookup_join(
        lines.filter("file_name IN ('train.csv', 'test.csv')"),
        valid_deliveries,
        ["delivery_id"],
        "semi",
    )
    return project(
        parse_typed_lines(accepted_lines),
        "*",
        **{SPLIT: "substring_index(file_name, '.', 1)"},
    )


def load_features(workspace: Workspace) -> tuple[Preprocessor, DataFrame]:
    """Load the preprocessor and feature table from the last completed :func:`write_features` run."""
    versions = workspace.read_json("transformation_report")["versions"]
    preprocessor = Preprocessor.from_dict(
        workspace.read_json("preprocessor", versions["preprocessor"])
    )
    return preprocessor, workspace.read("features", [versions["features"]])


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Deterministically split the records into train and test, with exactly 25% in test by default.

    Writes ``sets``, partitioned by split, and the class counts of each split to ``split_report``.
    """
    workspace = Workspace.open(spark, output_dir)
    sets = materialize_splits(Tables(spark, data_dir), workspace, test_share)
    workspace.write_json("split_report", _count_split_rows(sets))
    return project(sets, KEY, LABEL, SPLIT)


def sample_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible sample of records for quick trial runs. Writes ``feature_store/sample``."""
    sampled_records = sample(Tables(spark, data_dir).records(), KEY, size, seed)
    return Workspace.open(spark, output_dir).write(
        "feature_store/sample", sampled_records
    )


def impute_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with the median for numeric columns and the mode for categorical columns.

    Writes the values used to ``fill_values``.
    """
    records = Tables(spark, data_dir)["curated_records"]
    fill_values = fit_fill_values(records, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
    Workspace.open(spark, output_dir).write_json("fill_values", asdict(fill_values))
    return fill_values.apply(records)


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from the eight measure columns sequentially, fitting each column's fences on the remaining rows.

    Records with a missing measure are also dropped.
    """
    records = Tables(spark, data_dir)["curated_records"]
    return remove_outliers(records, fit_sequential_fences(records, MEASURE_COLUMNS))


def approx_trim_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers like ``trim_outliers``, but using approximate quartiles, for high-cardinality columns.

    Writes ``trimmed_records``, and returns each step's quartiles, fences and exact row counts.
    """
    records = Tables(spark, data_dir)["curated_records"]
    fences = fit_sequential_fences(
        records,
        MEASURE_COLUMNS,
        quantiles=sketched_quantiles,
        rank_tolerance=_GUESS_TOLERANCE,
    )
    trimmed_records = Workspace.open(spark, output_dir).write(
        "trimmed_records", remove_outliers(records, fences)
    )
    return build_removal_report(spark, fences, trimmed_records.count())


def outlier_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fences and the number of rows removed at each step, under both trimming rules.

    'training' is the ``trim_outliers`` rule, with removals as a percentage of the whole table.
    'exploration' is the ``profile_and_clean`` rule, with removals as a percentage of the step's input rows.
    """
    records = Tables(spark, data_dir)["curated_records"]

    def build_rule_report(
        rule: str, columns: Sequence[str], keep_nulls: bool
    ) -> DataFrame:
        fences = fit_sequential_fences(records, columns, keep_nulls)
        denominator = fences[0].n_rows if rule == "training" else "rows_before"
        return project(
            build_removal_report(
                spark, fences, remove_outliers(records, fences, keep_nulls).count()
            ),
            f"'{rule}' AS trim_rule",
            "step_no",
            "column_name",
            "lower_fence",
            "upper_fence",
            "rows_before",
            rows_removed="rows_before - rows_after",
            removed_pct=f"try_divide(100 * (rows_before - rows_after), {denominator})",
        )

    reports = run_concurrently(
        spark,
        lambda: build_rule_report("training", MEASURE_COLUMNS, keep_nulls=False),
        lambda: build_rule_report(
            "exploration", (LABEL, *NUMERIC_COLUMNS), keep_nulls=True
        ),
    )
    return union_all(reports)


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the categorical columns as a gender code, a start year and one-hot ``dummies``.

    Missing values are not imputed. Writes the index and name of each dummy variable to ``dummy_names``.
    """
    records = Tables(spark, data_dir)["curated_records"]
    workspace = Workspace.open(spark, output_dir)
    levels = CategoryLevels.fit(records, ADMISSION_CATEGORIES, workspace)
    value_exprs = {name: name for name in ADMISSION_CATEGORIES}
    workspace.write("dummy_names", levels.entries(spark))
    return project(
        apply_level_joins(records, levels.joins(value_exprs)),
        KEY,
        gender=encode_gender("gender"),
        anchor_year=extract_start_year("anchor_year_group"),
        dummies=levels.dummies(value_exprs),
        set_names=levels.set_names(value_exprs),
    )


def correct_skew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a signed log transform to right-skewed numeric features.

    Writes the transformed columns and their skewness to ``skewed_columns``.
    """
    records = Tables(spark, data_dir).records()
    column_moments = fit_moments(records, NUMERIC_COLUMNS)
    skewed_columns = {
        column: moments.skewness
        for column, moments in column_moments.items()
        if moments.is_skewed
    }
    Workspace.open(spark, output_dir).write_json("skewed_columns", skewed_columns)
    return project(
        records,
        KEY,
        **{
            column: moments.unskewed(column)
            for column, moments in column_moments.items()
        },
    )


def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the numeric features of both splits using the training set's mean and standard deviation.

    Writes the means and standard deviations to ``standardization``.
    """
    sets = split_records(Tables(spark, data_dir))
    column_moments = fit_moments(sets.filter(IS_TRAIN), NUMERIC_COLUMNS)
    scaling_params = {
        column: {"mean": moments.mean, "deviation": moments.deviation}
        for column, moments in column_moments.items()
    }
    Workspace.open(spark, output_dir).write_json("standardization", scaling_params)
    scaled_exprs = {
        column: moments.standardized(finite_or_default(column))
        for column, moments in column_moments.items()
    }
    return project(sets, KEY, SPLIT, **scaled_exprs)


def transform_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: PreprocessingConfig = STANDARD_CONFIG,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Build train and test features: impute, drop unlabelled rows, remove outliers, encode and scale.

    Outliers are removed from the training set only, and encoding and scaling are fitted on it alone. The standard
    config imputes the test set from its own statistics; see ``transform_without_leakage`` for the leak-free alternative.
    Raises if column validation fails. Writes ``sets``, ``features``, ``preprocessor`` and
    ``transformation_report``.
    """
    tables = Tables(spark, data_dir)
    columns = tables.as_stored("curated_records").columns
    raise_if_invalid(validate_columns(columns, columns))
    workspace = Workspace.open(spark, output_dir)
    files = tables.files("curated_records")
    sets = materialize_splits(tables, workspace, test_share)
    return write_features(
        workspace, sets, recipe=recipe, files=files, test_share=test_share
    )


def transform_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train and test features without outlier removal, fitting all statistics on the training set only."""
    sets = materialize_splits(Tables(spark, data_dir))
    return fit_transform_splits(
        sets.filter(IS_TRAIN), sets.filter(IS_TEST), [KEY, SPLIT], LEAK_FREE_CONFIG
    )[1]


def transform_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: int | None = None,
) -> DataFrame:
    """Transform the train and test files of deliveries that passed validation.

    By default, all valid deliveries are combined. Given a ``delivery_id``, transforms only that delivery, or raises
    with the report's message if it failed validation. Steps and outputs match ``transform_features``;
    labels are truncated to integers first.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = Tables(spark, data_dir)["csv_lines"]
    report = validate_train_test_files(spark, data_dir, workspace.root)
    if delivery_id is not None:
        report = report.filter(f"delivery_id = {delivery_id:d}L")
        if not (validation_result := report.first()):
            raise ValidationError(f"There is no delivery {delivery_id}.")
        raise_if_invalid(validation_result.asDict())

    loadable_lines = filter_accepted_lines(lines, report).filter("is_loadable")
    sets = project(
        loadable_lines, *LINE_KEY, *FEATURES, SPLIT, **{LABEL: truncate_to_int(LABEL)}
    )
    return write_features(workspace, materialize(sets), LINE_KEY)


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor for new rows: fill values, outlier fences, scaling ranges and category levels.

    Writes ``preprocessor``, then reloads it and returns its statistics, one per row.
    """
    workspace = Workspace.open(spark, output_dir)
    train = materialize_splits(Tables(spark, data_dir), workspace).filter(IS_TRAIN)
    workspace.write_json(
        "preprocessor", Preprocessor.fit(train, workspace=workspace).to_dict()
    )
    preprocessor = Preprocessor.from_dict(workspace.read_json("preprocessor"))
    numeric_statistics = [
        *(
            (column, "median", median)
            for column, median in preprocessor.fills.medians.items()
        ),
        *((fence.column, "lower_fence", fence.lower) for fence in preprocessor.fences),
        *((fence.column, "upper_fence", fence.upper) for fence in preprocessor.fences),
        *(
            (column, "min", moments.low)
            for column, moments in preprocessor.ranges.items()
        ),
        *(
            (column, "max", moments.high)
            for column, moments in preprocessor.ranges.items()
        ),
    ]
    statistics = [
        (column, statistic, 0, value, None)
        for column, statistic, value in numeric_statistics
    ]
    statistics += [
        (column, "mode", 0, None, mode)
        for column, mode in preprocessor.fills.modes.items()
    ]
    levels = preprocessor.levels.rows(spark).withColumnsRenamed(
        {"number": "level_no", "value": "text_value"}
    )
    schema = "column_name string, statistic string, level_no int, number_value double, text_value string"
    return union_all(
        [
            create_small_dataframe(spark, statistics, schema),
            project(levels, "*", statistic="'level'"),
        ]
    )


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform scoring requests into the training feature layout, using statistics fitted on the training set."""
    tables = Tables(spark, data_dir)
    preprocessor = Preprocessor.fit(materialize_splits(tables).filter(IS_TRAIN))
    requests = project(tables["score_requests"], "request_id", *FEATURES).distinct()
    return preprocessor.apply(requests, "request_id")


def _count_split_rows(sets: DataFrame) -> dict[str, dict[str, int]]:
    """Return row and class counts for train and test. Labels other than 0 and 1 are counted together."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_controls": f"count_if({LABEL} = 0)",
        "n_cases": f"count_if({LABEL} = 1)",
        "n_other_labels": f"count_if({LABEL} NOT IN (0, 1))",
        "n_unlabelled": f"count_if({LABEL} IS NULL)",
    }
    split_counts = {
        row[SPLIT]: row.asDict()
        for row in aggregate(sets, [SPLIT], **count_exprs).collect()
    }
    return {
        split: {
            metric: split_counts.get(split, {}).get(metric, 0) for metric in count_exprs
        }
        for split in ("train", "test")
    }
