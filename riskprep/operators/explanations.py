"""Explain model scores with per-feature Shapley contributions."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.arrays import matrix_to_list_array, list_array_to_matrix
from riskprep.errors import ValidationError
from riskprep.frames import project, create_small_dataframe
from riskprep.functions.literals import number, text
from riskprep.learners.model import RiskModel
from riskprep.learners.shapley import TreeExplainer
from riskprep.learners.trees import Forest, TreeEnsemble


def feature_contributions(
    model: RiskModel, records_df: DataFrame, key_column: str, features: Sequence[str]
) -> DataFrame:
    """Return ``column_name``, ``base_score``, ``risk_score`` and ``contribution`` for each record and feature.

    The base score is the score of a record with all features missing. A record's contributions sum to its risk
    score minus the base score. For a forest they are exact Shapley values. For boosted trees they are the Shapley
    values of the log odds, rescaled to that sum.
    """
    ensemble = model.classifier
    if not isinstance(ensemble, TreeEnsemble):
        raise ValidationError("Only forests and boosted trees can be explained.")

    def score_records(df: DataFrame) -> DataFrame:
        return ensemble.with_score(
            project(model.prepare(df), key_column, inputs=model.inputs)
        )

    null_record_df = create_small_dataframe(
        records_df.sparkSession,
        [[None] * len(records_df.columns)],
        records_df.schema.toNullable().toDDL(),
    )
    baseline_row = score_records(null_record_df).first()
    explainer = TreeExplainer(
        ensemble, list(model.input_widths.values()), baseline_row.inputs
    )

    def explain(inputs: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            explainer.contributions(list_array_to_matrix(inputs))
        )

    base_score_expr = number(baseline_row.score)
    shapley_sum_expr = "aggregate(shares, 0D, (total, share) -> total + share)"
    scale_expr = f"IF(abs({shapley_sum_expr}) < 1e-6, score * (1 - score), (score - {base_score_expr}) / {shapley_sum_expr})"
    explained_df = project(
        score_records(records_df).withColumn(
            "shares", F.arrow_udf(explain, "array<double>")("inputs")
        ),
        "*",
        unit=(
            number(1 / len(ensemble.roots))
            if isinstance(ensemble, Forest)
            else scale_expr
        ),
    )
    contribution_exprs = {
        column: f"shares[{index}] * unit"
        for index, column in enumerate(model.input_widths)
    }
    stack_args = ", ".join(
        f"{text(column)}, {contribution_exprs.get(column, '0D')}" for column in features
    )
    contributions_df = explained_df.selectExpr(
        key_column,
        "score",
        f"stack({len(features)}, {stack_args}) AS (column_name, contribution)",
    )
    return project(
        contributions_df,
        key_column,
        "column_name",
        base_score=base_score_expr,
        risk_score="score",
        contribution="contribution",
    )
