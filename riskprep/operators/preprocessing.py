"""Transform raw records into model features: impute, drop unlabelled rows, remove outliers, encode and scale.

Fitting runs a few aggregations and stores only their small results. The transform is a single projection
with those results inlined as literals, so it needs no shuffle and supports both batch and streaming input.
A join is only needed for categorical columns with too many levels to collect to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from riskprep.errors import ValidationError
from riskprep.frames import collect_aggregates, project
from riskprep.functions.categories import encode_gender, extract_start_year
from riskprep.functions.literals import number, text
from riskprep.functions.numbers import signed_log
from riskprep.operators.encoding import CategoryLevels
from riskprep.operators.imputation import FillValues, fit_fill_values
from riskprep.operators.level_tables import LevelJoin, apply_level_joins
from riskprep.operators.outliers import Fence, fit_sequential_fences, remove_outliers
from riskprep.operators.scaling import Moments, fit_moments
from riskprep.runtime import run_concurrently
from riskprep.schema import (
    CATEGORICAL_COLUMNS,
    GENDER,
    LABEL,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PERIOD,
)
from riskprep.sources.workspace import Workspace

SCALINGS = {"min_max": Moments.min_max_scaled, "standard": Moments.standardized}

_HAS_LABEL = f"{LABEL} IS NOT NULL"


@dataclass(frozen=True)
class PreprocessingConfig:
    """Configuration of the preprocessing steps and the columns they apply to.

    If ``test_fits_itself`` is set, the test set is imputed with its own medians and modes, and its minimum
    value in each one-hot column is an additional baseline level. Otherwise, no statistics are fitted on the
    test set. ``correct_skew`` log-transforms right-skewed ``scaled`` columns before scaling; unscaled
    numeric columns are only imputed. Among the categorical columns, gender is mapped to a code, the period
    of first contact is converted to a year, and the rest are one-hot encoded.
    """

    scaled: Sequence[str] = NUMERIC_COLUMNS
    trimmed: Sequence[str] = MEASURE_COLUMNS
    test_fits_itself: bool = True
    numeric: Sequence[str] = NUMERIC_COLUMNS
    categorical: Sequence[str] = CATEGORICAL_COLUMNS
    correct_skew: bool = False
    scaling: str = "min_max"

    def __post_init__(self) -> None:
        if not self.scaled:
            raise ValidationError("No columns are configured for scaling.")
        if non_numeric := sorted({*self.scaled, *self.trimmed} - set(self.numeric)):
            raise ValidationError(
                f"Only numeric columns can be scaled or trimmed, not {', '.join(non_numeric)}."
            )
        if self.scaling not in SCALINGS:
            raise ValidationError(f"The scaling must be one of {', '.join(SCALINGS)}.")

    @property
    def one_hot(self) -> list[str]:
        return [column for column in self.categorical if column not in (GENDER, PERIOD)]


STANDARD_CONFIG = PreprocessingConfig()
LEAK_FREE_CONFIG = PreprocessingConfig(trimmed=(), test_fits_itself=False)
NUMERICS_ONLY_CONFIG = PreprocessingConfig(categorical=())


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on a training set. ``baselines`` are extra levels encoded as all zeros."""

    fills: FillValues
    fences: list[Fence]
    ranges: dict[str, Moments]
    levels: CategoryLevels
    skewed: list[str]
    scaling: str
    baselines: dict[str, str | None] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        config: PreprocessingConfig = STANDARD_CONFIG,
        workspace: Workspace | None = None,
    ) -> Preprocessor:
        """Fit on a training set. Unlabelled rows contribute only to the imputation values.

        Pass the workspace where the result will be saved so that any level lookup tables are stored with it.
        """
        fills = fit_fill_values(train_df, config.numeric, config.categorical)
        labelled_df = fills.apply(train_df).filter(_HAS_LABEL)
        fences = fit_sequential_fences(labelled_df, config.trimmed)
        trimmed_df = remove_outliers(labelled_df, fences)
        (skewed, ranges), levels = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_scaling(trimmed_df, config),
            lambda: CategoryLevels.fit(trimmed_df, config.one_hot, workspace),
        )
        return cls(fills, fences, ranges, levels, skewed, config.scaling)

    @classmethod
    def from_dict(cls, state: Mapping[str, Any]) -> Preprocessor:
        return cls(
            FillValues(**state["fills"]),
            [Fence(**fence) for fence in state["fences"]],
            {column: Moments(**moments) for column, moments in state["ranges"].items()},
            CategoryLevels(**state["levels"]),
            state["skewed"],
            state["scaling"],
            state["baselines"],
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self) | {
            "feature_order": [*self._plain_features(), *self.levels.listed_names()]
        }

    def n_features(self) -> int:
        return len(self._plain_features()) + sum(self.levels.widths.values())

    def usable_numerics(self) -> list[str]:
        """Return the numeric columns, scaled or not, that had values at fit time. The rest are always null."""
        unfitted = [
            column for column, moments in self.ranges.items() if not moments.n_values
        ]
        return [
            name
            for name, median in self.fills.medians.items()
            if median is not None and name not in unfitted
        ]

    def joins(self) -> list[LevelJoin]:
        """Return the lookup joins required before evaluating :meth:`expressions`. Usually empty."""
        return self.levels.joins(self._encoded_values())

    def expressions(self) -> dict[str, str]:
        """Return the SQL expressions that compute each feature from a raw record, in feature order."""
        return self._plain_features() | {
            "dummies": self.levels.dummies(self._encoded_values())
        }

    def apply(self, df: DataFrame, *kept: str, **trailing_exprs: str) -> DataFrame:
        """Transform raw records, returning the ``kept`` columns, the features, then any trailing columns."""
        return project(
            apply_level_joins(df, self.joins()),
            *kept,
            **self.expressions(),
            **trailing_exprs,
        )

    def all_inputs(self) -> tuple[str, dict[str, int]]:
        """Return an array expression of all usable preprocessed features, and the feature count per raw column."""
        inputs = {column: column for column in self.usable_numerics()}
        if GENDER in self.fills.modes:
            inputs[GENDER] = GENDER
        if PERIOD in self.fills.modes:
            # If a period has no year, fall back to the year of the most frequent period, then to 0.
            year_match = re.search("[0-9]{4}", self.fills.modes[PERIOD])
            inputs[PERIOD] = (
                f"coalesce(anchor_year, {number(float(year_match[0]) if year_match else 0.0)})"
            )
        return (
            f"concat(array({', '.join(inputs.values())}), dummies)",
            dict.fromkeys(inputs, 1) | self.levels.widths,
        )

    def training_rows(self, train_df: DataFrame) -> DataFrame:
        """Return the raw labelled rows whose imputed values are within the fences."""
        imputed_exprs = self.fills.expressions()
        return remove_outliers(
            train_df.filter(_HAS_LABEL),
            [
                replace(fence, column=imputed_exprs[fence.column])
                for fence in self.fences
            ],
        )

    def _plain_features(self) -> dict[str, str]:
        imputed_exprs = self.fills.expressions()
        scale = SCALINGS[self.scaling]
        features = {column: imputed_exprs[column] for column in self.fills.medians}
        features |= {
            column: signed_log(imputed_exprs[column]) for column in self.skewed
        }
        features |= {
            column: scale(moments, features[column])
            for column, moments in self.ranges.items()
        }
        if GENDER in self.fills.modes:
            features[GENDER] = encode_gender(imputed_exprs[GENDER])
        if PERIOD in self.fills.modes:
            features["anchor_year"] = extract_start_year(imputed_exprs[PERIOD])
        return features

    def _encoded_values(self) -> dict[str, str]:
        imputed_exprs = self.fills.expressions()
        return imputed_exprs | {
            name: f"nullif({imputed_exprs[name]}, {text(level)})"
            for name, level in self.baselines.items()
        }


def fit_transform_splits(
    train_df: DataFrame,
    test_df: DataFrame,
    kept: Sequence[str],
    config: PreprocessingConfig = STANDARD_CONFIG,
    workspace: Workspace | None = None,
) -> tuple[Preprocessor, DataFrame]:
    """Fit on the training set and transform both splits, with the ``kept`` columns first and the label last."""
    preprocessor, test_statistics = run_concurrently(
        train_df.sparkSession,
        lambda: Preprocessor.fit(train_df, config, workspace),
        lambda: (
            _fit_test_statistics(test_df, config) if config.test_fits_itself else {}
        ),
    )
    train_features = preprocessor.apply(
        preprocessor.training_rows(train_df), *kept, **{LABEL: LABEL}
    )
    test_features = replace(preprocessor, **test_statistics).apply(
        test_df.filter(_HAS_LABEL), *kept, **{LABEL: LABEL}
    )
    return preprocessor, train_features.union(test_features)


def _fit_scaling(
    df: DataFrame, config: PreprocessingConfig
) -> tuple[list[str], dict[str, Moments]]:
    """Return the columns to log-transform and the post-transform moments of all scaled columns."""
    moments_by_column = fit_moments(df, config.scaled)
    skewed = [
        column
        for column, moments in moments_by_column.items()
        if config.correct_skew and moments.is_skewed
    ]
    if skewed:
        moments_by_column |= fit_moments(
            project(df, **{column: signed_log(column) for column in skewed}), skewed
        )
    return skewed, moments_by_column


def _fit_test_statistics(
    test_df: DataFrame, config: PreprocessingConfig
) -> dict[str, Any]:
    fills = fit_fill_values(test_df, config.numeric, config.categorical)
    min_exprs = {column: f"min({column})" for column in config.one_hot}
    baselines = (
        collect_aggregates(
            fills.apply(test_df).filter(_HAS_LABEL), **min_exprs
        ).asDict()
        if min_exprs
        else {}
    )
    return {"fills": fills, "baselines": baselines}
