"""Toxicity scoring by the per-word log-likelihood ratio between a toxic and a non-toxic language model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.frames import aggregate, project
from riskprep.llm.corpus import sample_labelled_texts, staged
from riskprep.llm.kneser_ney import (
    ClassModels,
    Smoothing,
    StoredModels,
    select_discriminative_stems,
)
from riskprep.llm.ordinal import OrdinalModel, SparseRows
from riskprep.llm.ragged import Ragged

# Per-word log-likelihood ratios are on the order of 0.01, so calibration needs a steep slope and weak regularisation.
_CALIBRATION_SCALE = 100.0
_CALIBRATION_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the logistic calibration that maps their log-likelihood ratio to a probability."""

    languages: ClassModels | StoredModels
    calibration: OrdinalModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    smoothing: Smoothing = Smoothing(),
    calibration_examples: int = 40_000,
) -> ToxicityModel:
    """Fit both language models on the full text of all labelled documents, and calibrate their log-likelihood ratio.

    Only the calibration's slope and intercept are fitted on a hash-based sample, of at most ``calibration_examples``.
    Labels other than 0 and 1 are ignored. Duplicate texts count once, and as toxic if any of them is labelled toxic.
    """
    labelled = sample_labelled_texts(
        docs, labels.filter(F.col(label_column).cast("int").isin(0, 1)), label_column
    )
    examples = staged(
        aggregate(labelled, ["text"], label="max(label)"), "toxicity-examples"
    )
    language_models = ClassModels.fit(
        examples, smoothing, select_discriminative_stems(examples, smoothing)
    )

    scored = language_models.compare(
        examples, "text", list, "ordinary double, toxic double"
    )
    log_ratios = project(
        scored, "label", difference="toxic - ordinary", draw="xxhash64(text)"
    ).dropna()
    sample = (
        log_ratios.orderBy("draw")
        .limit(calibration_examples)
        .toArrow()
        .sort_by("difference")
    )
    features = _build_calibration_features(sample["difference"].to_numpy())
    return ToxicityModel(
        language_models,
        OrdinalModel.fit(features, sample["label"].to_numpy(), 1, _CALIBRATION_PENALTY),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add the per-word ``log_likelihood_ratio`` and its calibrated ``score`` between 0 and 1.

    Texts are scored in full, and equal texts get equal scores. A text without words, such as a null or empty one, has
    ratio and score 0. A model trained without toxic examples scores everything 0. All rows are preserved, including
    duplicates, as are all columns except existing ones with the two output names. Empty input gives an empty result.
    There is no shuffle unless the model is too large to broadcast; it is then joined to the texts, with the same scores.
    """
    calibration = model.calibration

    def compute_scores(
        mean_log_likelihoods: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        non_toxic, toxic = mean_log_likelihoods
        log_ratio = np.nan_to_num(toxic - non_toxic)
        probability = (
            calibration.grade_chances(_build_calibration_features(log_ratio))
            @ calibration.grades
        )
        return log_ratio, np.where(np.isnan(toxic), 0, probability)

    return model.languages.compare(
        docs, text_column, compute_scores, "log_likelihood_ratio double, score double"
    )


def _build_calibration_features(log_ratios: np.ndarray) -> SparseRows:
    feature_indices = Ragged(
        np.zeros(len(log_ratios), np.intp), np.arange(len(log_ratios) + 1)
    )
    return SparseRows(feature_indices, _CALIBRATION_SCALE * log_ratios)
