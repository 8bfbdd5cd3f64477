"""A classifier bundled with its feature preprocessing, so that it can score raw records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from riskprep.frames import with_columns, project
from riskprep.functions.literals import number
from riskprep.learners.adaboost import Votes
from riskprep.learners.base import Classifier
from riskprep.learners.bayes import GaussianOdds
from riskprep.learners.kernel_svm import KernelMargin
from riskprep.learners.linear import Logistic, Margin
from riskprep.learners.trees import BoostedTrees, Forest
from riskprep.operators.level_tables import LevelJoin, apply_level_joins

_CLASSIFIER_TYPES = {
    cls.__name__: cls
    for cls in (
        BoostedTrees,
        Forest,
        GaussianOdds,
        KernelMargin,
        Logistic,
        Margin,
        Votes,
    )
}


@dataclass(frozen=True)
class RiskModel:
    """A fitted preprocessing pipeline and classifier.

    ``preparation`` preprocesses the raw columns, and ``inputs`` assembles the results into a feature array.
    Both are SQL expressions with the fitted statistics inlined as literals, so scoring is row-wise and also
    works on streaming DataFrames. A saved model contains executable code: only load it from a trusted location.

    ``settings`` records the training configuration. ``joins`` reference the stored lookup tables for
    high-cardinality categorical columns. ``input_widths`` gives the number of consecutive inputs derived from
    each raw column, for feature attribution. ``cutoff`` optionally overrides the classifier's decision
    threshold, above which class 1 is predicted.
    """

    preparation: Mapping[str, str]
    inputs: str
    classifier: Classifier
    settings: Mapping[str, Any] = field(default_factory=dict)
    joins: Sequence[LevelJoin] = ()
    input_widths: Mapping[str, int] = field(default_factory=dict)
    cutoff: float | None = None

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Replace the raw feature columns with their preprocessed values."""
        return with_columns(apply_level_joins(raw_df, self.joins), **self.preparation)

    def score(
        self, raw_df: DataFrame, *passthrough_cols: str, name: str = "risk_score"
    ) -> DataFrame:
        """Score raw records, returning the unchanged passthrough columns, the score and ``prediction``."""
        if not self.preparation:
            return self.score_prepared(raw_df, *passthrough_cols, name=name)
        prepared_df = self.prepare(
            project(raw_df, "*", raw=f"struct({', '.join(passthrough_cols)})")
        )
        return project(
            self.score_prepared(prepared_df, "raw", name=name),
            "raw.*",
            name,
            "prediction",
        )

    def score_prepared(
        self, prepared_df: DataFrame, *passthrough_cols: str, name: str = "risk_score"
    ) -> DataFrame:
        """Like :meth:`score`, but for rows that are already preprocessed."""
        scored_df = self.classifier.with_score(
            project(prepared_df, *passthrough_cols, inputs=self.inputs)
        )
        cutoff = self.classifier.cutoff if self.cutoff is None else self.cutoff
        return project(
            scored_df,
            *passthrough_cols,
            **{name: "score"},
            prediction=f"int(score > {number(cutoff)})",
        )

    def to_dict(self) -> dict[str, Any]:
        return {
            "preparation": dict(self.preparation),
            "inputs": self.inputs,
            "kind": type(self.classifier).__name__,
            "settings": dict(self.settings),
            "parameters": vars(self.classifier),
            "joins": [join._asdict() for join in self.joins],
            "input_widths": dict(self.input_widths),
            "cutoff": self.cutoff,
        }

    @classmethod
    def from_dict(cls, model_dict: Mapping[str, Any]) -> RiskModel:
        return cls(
            model_dict["preparation"],
            model_dict["inputs"],
            _CLASSIFIER_TYPES[model_dict["kind"]](**model_dict["parameters"]),
            model_dict["settings"],
            [LevelJoin(**join) for join in model_dict.get("joins", [])],
            model_dict.get("input_widths", {}),
            model_dict.get("cutoff"),
        )
