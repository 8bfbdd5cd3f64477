"""Steps shared by all model experiments: preprocess once, fit, score the held-out set and publish."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from riskprep.frames import with_columns, project, union_all
from riskprep.functions.literals import text
from riskprep.learners.base import SEED, TrainingSet, Learner
from riskprep.learners.model import RiskModel
from riskprep.operators.compact import CompactPreparation
from riskprep.operators.level_tables import LevelJoin, apply_level_joins
from riskprep.operators.metrics import collect_metrics
from riskprep.operators.preprocessing import (
    NUMERICS_ONLY_CONFIG,
    STANDARD_CONFIG,
    Preprocessor,
    PreprocessingConfig,
    fit_transform_splits,
)
from riskprep.schema import (
    HAS_BINARY_LABEL,
    IS_TEST,
    IS_TRAIN,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    SPLIT,
)
from riskprep.sources.workspace import Workspace


def prepare_labelled_features(
    splits_df: DataFrame, config: PreprocessingConfig, workspace: Workspace
) -> tuple[Preprocessor, DataFrame]:
    """Fit a preprocessor and return it with the transformed rows labelled 0 or 1."""
    preprocessor, features_df = fit_transform_splits(
        splits_df.filter(IS_TRAIN),
        splits_df.filter(IS_TEST),
        [KEY, SPLIT],
        config,
        workspace,
    )
    return preprocessor, features_df.filter(HAS_BINARY_LABEL)


@dataclass(frozen=True)
class Trial:
    """Training and held-out sets, both preprocessed for the trial's models.

    The workspace passed to a factory method must be the one in which the models will be saved.
    """

    preparation: Mapping[str, str]
    inputs: str
    examples: TrainingSet
    held_out: DataFrame
    key: str = KEY
    joins: Sequence[LevelJoin] = ()
    input_widths: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def standard(
        cls, splits_df: DataFrame, workspace: Workspace, with_categories: bool
    ) -> Trial:
        """Build a trial with the scaled numeric features of ``transform_features``, and optionally its gender code and dummies."""
        preprocessor, features_df = prepare_labelled_features(
            splits_df,
            STANDARD_CONFIG if with_categories else NUMERICS_ONLY_CONFIG,
            workspace,
        )
        inputs_expr = f"array({', '.join(preprocessor.usable_numerics())})"
        inputs_expr = (
            f"concat({inputs_expr}, array(gender), dummies)"
            if with_categories
            else inputs_expr
        )
        training_set = TrainingSet.of(features_df.filter(IS_TRAIN), KEY, inputs_expr)
        return cls(
            preprocessor.expressions(),
            inputs_expr,
            training_set,
            features_df.filter(IS_TEST),
            KEY,
            preprocessor.joins(),
        )

    @classmethod
    def compact(
        cls,
        splits_df: DataFrame,
        workspace: Workspace,
        key: str = KEY,
        numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
        ordered: bool = False,
    ) -> Trial:
        """Build a trial with one input per feature and no outlier removal. ``ordered`` enables ordered target encoding."""
        splits_df = splits_df.filter(HAS_BINARY_LABEL)
        preprocessor = CompactPreparation.fit(
            splits_df.filter(IS_TRAIN), numeric_columns, workspace
        )
        prepared_df = with_columns(
            apply_level_joins(splits_df, preprocessor.joins),
            **preprocessor.expressions(),
        )
        train_df = (
            preprocessor.ordered_rows(splits_df.filter(IS_TRAIN), key, SEED)
            if ordered
            else prepared_df.filter(IS_TRAIN)
        )
        training_set = TrainingSet.of(train_df, key, preprocessor.inputs())
        input_widths = dict.fromkeys(preprocessor.expressions(), 1)
        return cls(
            preprocessor.expressions(),
            preprocessor.inputs(),
            training_set,
            prepared_df.filter(IS_TEST),
            key,
            preprocessor.joins,
            input_widths,
        )

    def fit(self, learner: Learner) -> RiskModel:
        classifier = learner.fit(self.examples)
        return RiskModel(
            self.preparation,
            self.inputs,
            classifier,
            vars(learner),
            self.joins,
            self.input_widths,
        )

    def score(self, model: RiskModel, name: str = "score") -> DataFrame:
        """Return the key, label, score and prediction for each held-out row."""
        return model.score_prepared(self.held_out, self.key, LABEL, name=name)

    def score_each(
        self, models: Mapping[str, RiskModel], name_column: str
    ) -> DataFrame:
        """Score the held-out set with each model and union the results, with the model name in ``name_column``."""
        return union_all(
            project(self.score(model), "*", **{name_column: text(name)})
            for name, model in models.items()
        )

    def publish(
        self, model: RiskModel, workspace: Workspace, score_column: str = "risk_score"
    ) -> DataFrame:
        """Write the held-out scores, their metrics and the model, and return the scores."""
        scores_df = workspace.write("test_scores", self.score(model, score_column))
        workspace.write_json(
            "metrics",
            {
                "test": collect_metrics(
                    scores_df.withColumnRenamed(score_column, "score")
                )
            },
        )
        workspace.write_json("model", model.to_dict())
        return scores_df
