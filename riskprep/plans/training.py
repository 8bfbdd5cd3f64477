"""Jobs that train the production random forest from records, documents, files or any wide table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskprep.errors import ModelRejected
from riskprep.frames import with_columns, collect_aggregates, project
from riskprep.learners.base import TrainingSet
from riskprep.learners.ensembles import RandomForest
from riskprep.learners.model import RiskModel
from riskprep.operators.deliveries import LINE_KEY
from riskprep.operators.metrics import collect_metrics
from riskprep.operators.preprocessing import (
    LEAK_FREE_CONFIG,
    STANDARD_CONFIG,
    PreprocessingConfig,
)
from riskprep.operators.sampling import TEST_FRACTION, with_split
from riskprep.operators.validation import (
    raise_if_invalid,
    validate_deliveries,
    validate_splits,
)
from riskprep.plans.cohort import (
    SPLIT_SALT,
    build_all_patient_features,
    balanced_cohort,
    split_cohort,
)
from riskprep.plans.ingestion import ingest
from riskprep.plans.preparation import (
    filter_accepted_lines,
    load_features,
    refresh_features,
    write_features,
)
from riskprep.runtime import run_concurrently, materialize, ensure_parallelism
from riskprep.schema import (
    COHORT_TABLE,
    FEATURES,
    HAS_BINARY_LABEL,
    IS_TEST,
    IS_TRAIN,
    KEY,
    LABEL,
    MEASURE_COLUMNS,
    PATIENT_TABLE,
    RECORD_TABLE,
    SPLIT,
    TableSpec,
)
from riskprep.sources.files import read_collection_export, read_deliveries
from riskprep.sources.tables import Tables, require_columns
from riskprep.sources.workspace import Workspace

# Hyperparameters of the production model.
PRODUCTION_FOREST = RandomForest(
    n_trees=200, max_depth=10, min_leaf_rows=6, impurity="entropy", seed=101
)

# Training accuracy below this threshold indicates a data quality problem.
MIN_TRAIN_ACCURACY = 0.6


@dataclass(frozen=True)
class RunSettings:
    """Split, preprocessing and acceptance settings for :func:`train_on_table`. ``scaling`` is 'standard' or 'min_max'."""

    test_share: float = TEST_FRACTION
    trimmed: Sequence[str] = ()
    correct_skew: bool = True
    scaling: str = "standard"
    min_accuracy: float = MIN_TRAIN_ACCURACY


def train_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: RandomForest = PRODUCTION_FOREST,
    min_accuracy: float = MIN_TRAIN_ACCURACY,
) -> DataFrame:
    """Train the random forest on the transformed records, check its training accuracy and save it.

    Loads the features that ``transform_features`` wrote to the output directory, running that job first if they
    are missing or the record files have changed. Fails without saving a model if accuracy is below
    ``min_accuracy``. Writes ``scores``, ``metrics`` and ``model``, and returns the train and test scores.
    """
    workspace = Workspace.open(spark, output_dir)
    refresh_features(Tables(spark, data_dir), workspace)
    scores_df = _train(workspace, [KEY], forest, min_accuracy)
    _raise_if_rejected(workspace)
    return scores_df


def training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    forest: RandomForest = PRODUCTION_FOREST,
    test_share: float = TEST_FRACTION,
    min_accuracy: float = MIN_TRAIN_ACCURACY,
    export: str | None = None,
) -> DataFrame:
    """Run the training pipeline on the document collection: ingest, validate, transform, train, check accuracy and save.

    Reads ``curated_documents``, or ``export`` if given, a JSON Lines file or directory in ``data_dir``.
    Every stage writes to the run's own directory. Rerunning with the same ``run_id`` resumes after the
    last completed stage. Returns the scores of the labelled test documents.
    """
    workspace = Workspace.open(spark, output_dir).for_run(run_id)
    documents_df = (
        read_collection_export(spark, f"{data_dir}/{export}")
        if export
        else Tables(spark, data_dir).documents()
    )
    splits_df = with_columns(
        ingest(workspace, documents_df, test_share),
        **{LABEL: _binary_label_expr(LABEL)},
    )
    return _run_remaining_stages(
        workspace, splits_df, RECORD_TABLE, STANDARD_CONFIG, forest, min_accuracy
    )


def source_to_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    forest: RandomForest = PRODUCTION_FOREST,
    test_share: float = TEST_FRACTION,
    min_accuracy: float = 0.0,
) -> DataFrame:
    """Build, split and preprocess a cohort from the raw hospital tables, then train and evaluate a forest.

    No patients are dropped as outliers, and all statistics are fitted on the training set. ``validation_report``
    lists the measures missing for every training patient. The run fails if all measures are missing or the stored
    splits lack a column. It resumes like ``training_run``, so a completed cohort is never rebuilt.
    Returns the scores of the test patients.
    """
    workspace = Workspace.open(spark, output_dir).for_run(run_id)
    cohort_df = workspace.table_once(
        "cohort", lambda: balanced_cohort(Tables(spark, data_dir))
    )
    splits_df = workspace.table_once(
        "sets", lambda: split_cohort(cohort_df, test_share), partition_by=SPLIT
    )
    return _run_remaining_stages(
        workspace, splits_df, COHORT_TABLE, LEAK_FREE_CONFIG, forest, min_accuracy
    )


def train_from_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: RandomForest = PRODUCTION_FOREST,
    min_accuracy: float = MIN_TRAIN_ACCURACY,
) -> DataFrame:
    """Train on CSV deliveries, each a subdirectory of ``data_dir`` containing train.csv and test.csv.

    Deliveries that pass validation are combined, transformed as in ``transform_features`` and used for training.
    Writes ``delivery_validation``, malformed lines to ``quarantine``, the combined ``snapshot`` and its
    ``sets`` as CSV, ``metrics``, and the ``model`` if it meets ``min_accuracy``. Returns the score of each line
    used, with an ``accepted`` flag for the model.
    """
    workspace = Workspace.open(spark, output_dir)
    lines_df = read_deliveries(spark, data_dir)
    report_df = workspace.write(
        "delivery_validation", validate_deliveries(lines_df), "json"
    )
    typed_df = materialize(
        with_columns(
            filter_accepted_lines(lines_df, report_df),
            line_text="IF(is_loadable, NULL, line_text)",
        )
    )
    valid_df = project(
        typed_df.filter("is_loadable"), *LINE_KEY, KEY, LABEL, *FEATURES, SPLIT
    )
    run_concurrently(
        spark,
        lambda: workspace.write(
            "quarantine",
            project(typed_df.filter("NOT is_loadable"), *LINE_KEY, "line_text"),
        ),
        lambda: workspace.write("snapshot", valid_df, "csv"),
        lambda: workspace.write("sets", valid_df, "csv", partition_by=SPLIT),
        lambda: write_features(
            workspace,
            with_columns(valid_df, **{LABEL: _binary_label_expr(LABEL)}),
            [*LINE_KEY, KEY],
        ),
    )
    scores_df = _train(workspace, [*LINE_KEY, KEY], forest, min_accuracy)
    return project(
        scores_df.drop(SPLIT),
        "*",
        accepted=str(workspace.read_json("metrics")["accepted"]),
    )


def train_by_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    spec: TableSpec = PATIENT_TABLE,
    settings: RunSettings = RunSettings(),
    forest: RandomForest = PRODUCTION_FOREST,
) -> DataFrame:
    """Validate, transform and train on any wide table, using the given column roles and run settings.

    ``table`` names a table in ``data_dir``; by default the 17-measure table of ``patient_feature_table`` is built.
    See :func:`train_on_table` for the steps and outputs.
    """
    tables = Tables(spark, data_dir)
    input_df = (
        tables.as_stored(table)
        if table
        else materialize(build_all_patient_features(tables))
    )
    return train_on_table(
        input_df, spec, settings, Workspace.open(spark, output_dir), forest
    )


def train_on_table(
    rows: DataFrame,
    spec: TableSpec,
    settings: RunSettings,
    workspace: Workspace,
    forest: RandomForest,
) -> DataFrame:
    """Split, validate, preprocess and train. All statistics are fitted on the training set.

    Writes ``run_settings``, ``sets``, ``validation_report``, the features, ``metrics`` and ``model``. Fails without
    saving a model if the stored splits do not match the spec or training accuracy is below the threshold.
    Returns each input row's features and score, computed with the reloaded model.
    """
    config = replace(
        LEAK_FREE_CONFIG,
        numeric=spec.numeric,
        categorical=spec.categorical,
        scaled=spec.scaled,
        trimmed=settings.trimmed,
        correct_skew=settings.correct_skew,
        scaling=settings.scaling,
    )
    require_columns(rows, [spec.key], "the table")
    workspace.write_json(
        "run_settings",
        {"schema": asdict(spec), **asdict(settings), "forest": asdict(forest)},
    )
    stored_df = workspace.write(
        "sets",
        with_split(rows, spec.key, settings.test_share, SPLIT_SALT),
        partition_by=SPLIT,
    )
    report = validate_splits(workspace.as_stored("sets"), spec, settings.trimmed)
    workspace.write_json("validation_report", report)
    raise_if_invalid(report)

    string_casts = {column: f"string({column})" for column in spec.categorical}
    splits_df = project(
        stored_df,
        spec.key,
        SPLIT,
        *spec.numeric,
        **string_casts,
        **{LABEL: _binary_label_expr(spec.label)},
    )
    write_features(workspace, splits_df, [spec.key], config)
    _train(workspace, [spec.key], forest, settings.min_accuracy)
    _raise_if_rejected(workspace)

    model = RiskModel.from_dict(workspace.read_json("model"))
    prepared_df = project(
        model.prepare(ensure_parallelism(splits_df)),
        spec.key,
        SPLIT,
        *model.preparation,
        **{spec.label: LABEL},
    )
    scored_df = model.score_prepared(
        project(prepared_df, "*", prepared_row="struct(*)"), "prepared_row"
    )
    return project(scored_df, "prepared_row.*", "risk_score", "prediction")


def _binary_label_expr(column: str) -> str:
    """Build a SQL expression that truncates a label toward zero, or yields null if the result is not 0 or 1."""
    value_expr = f"try_cast({column} AS DOUBLE)"
    return f"IF({value_expr} > -1 AND {value_expr} < 2, int({value_expr}), NULL)"


def _run_remaining_stages(
    workspace: Workspace,
    sets: DataFrame,
    spec: TableSpec,
    recipe: PreprocessingConfig,
    forest: RandomForest,
    min_accuracy: float,
) -> DataFrame:
    """Validate, transform and train, skipping completed stages."""
    report = workspace.json_once(
        "validation_report",
        lambda: validate_splits(
            workspace.as_stored("sets"), spec, recipe.trimmed, MEASURE_COLUMNS
        ),
    )
    raise_if_invalid(report)
    if not workspace.has("transformation_report"):
        write_features(workspace, sets, [spec.key], recipe)
    scores_df = (
        workspace.read("scores")
        if workspace.has("model")
        else _train(workspace, [spec.key], forest, min_accuracy)
    )
    _raise_if_rejected(workspace)
    return scores_df.filter(IS_TEST).drop(SPLIT)


def _train(
    workspace: Workspace, keys: Sequence[str], forest: RandomForest, min_accuracy: float
) -> DataFrame:
    """Run the training stage. The model is written last as the completion marker, and only if it meets ``min_accuracy``."""
    preprocessor, features_df = load_features(workspace)
    features_df, (inputs_expr, input_widths) = (
        features_df.filter(HAS_BINARY_LABEL),
        preprocessor.all_inputs(),
    )
    classifier = forest.fit(
        TrainingSet.of(
            features_df.filter(IS_TRAIN), f"struct({', '.join(keys)})", inputs_expr
        )
    )
    model = RiskModel(
        preprocessor.expressions(),
        inputs_expr,
        classifier,
        vars(forest),
        preprocessor.joins(),
        input_widths,
    )

    scores_df = workspace.write(
        "scores",
        model.score_prepared(ensure_parallelism(features_df), *keys, SPLIT, LABEL),
    )
    accuracy, test_metrics = run_concurrently(
        workspace.spark,
        lambda: collect_aggregates(
            scores_df.filter(IS_TRAIN), accuracy=f"avg(int(prediction = {LABEL}))"
        ).accuracy,
        lambda: collect_metrics(
            project(scores_df.filter(IS_TEST), LABEL, "prediction", score="risk_score")
        ),
    )
    accuracy_check = {
        "train_accuracy": accuracy,
        "min_accuracy": min_accuracy,
        "accepted": accuracy >= min_accuracy,
    }
    workspace.write_json("metrics", accuracy_check | {"test": test_metrics})
    if accuracy_check["accepted"]:
        workspace.write_json("model", model.to_dict())
    return scores_df


def _raise_if_rejected(workspace: Workspace) -> None:
    metrics = workspace.read_json("metrics")
    if not metrics["accepted"]:
        raise ModelRejected(
            "Train accuracy {train_accuracy:.4f} is below the required {min_accuracy}.".format(
                **metrics
            )
        )
