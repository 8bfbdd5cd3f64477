"""Evaluation metrics for binary classifiers. Class 1 is positive, and every label must be 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, project
from riskprep.functions.numbers import safe_divide
from riskprep.operators.quantiles import approx_quantiles_expr
from riskprep.operators.running import with_running_totals
from riskprep.schema import LABEL

CONFUSION_AGGREGATES = {
    "tp": f"count_if(prediction = 1 AND {LABEL} = 1)",
    "fp": f"count_if(prediction = 1 AND {LABEL} = 0)",
    "fn": f"count_if(prediction = 0 AND {LABEL} = 1)",
    "tn": f"count_if(prediction = 0 AND {LABEL} = 0)",
}

RATE_METRICS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision_score": safe_divide("tp", "tp + fp"),
    "recall_score": safe_divide("tp", "tp + fn"),
    "f1_score": safe_divide("2 * tp", "2 * tp + fp + fn"),
}

# Fraction of positive-negative pairs in which the positive scores higher, with ties counted as half.
# Expects one row per distinct score. Products use doubles because the pair count can overflow 64 bits.
_AUC = """try_divide(sum(positives * (negatives_before + negatives / 2)),
    CAST(sum(positives) AS DOUBLE) * sum(negatives))"""

# Number of evenly spaced quantiles used to summarize each class. The rank error per class is at most
# 0.05% from the summary and 0.01% from the sketch, so the estimated AUC is off by at most 0.0012.
_SUMMARY_POINTS = 1000


def compute_confusion_metrics(
    predictions_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 of ``prediction`` for each group."""
    return project(
        aggregate(predictions_df, group_keys, **CONFUSION_AGGREGATES),
        "*",
        **RATE_METRICS,
    )


def compute_ranking_metrics(
    predictions_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute class counts, the exact AUC of ``score`` and the :func:`compute_confusion_metrics` output in one scan."""
    by_score_df = aggregate(
        predictions_df, [*group_keys, "score"], **CONFUSION_AGGREGATES
    )
    by_score_df = project(by_score_df, "*", positives="tp + fn", negatives="fp + tn")
    totals_df = aggregate(
        with_running_totals(by_score_df, group_keys, ["score"], ["negatives"]),
        group_keys,
        n_positive="sum(positives)",
        n_negative="sum(negatives)",
        **{name: f"sum({name})" for name in CONFUSION_AGGREGATES},
        auc=_AUC,
    )
    return project(totals_df, "*", **RATE_METRICS)


def collect_metrics(predictions_df: DataFrame) -> dict[str, float | None]:
    """Collect :func:`compute_ranking_metrics` over all rows; return an empty dict if there are no rows."""
    metric_rows = (
        compute_ranking_metrics(project(predictions_df, "*", scope="'all'"), ["scope"])
        .drop("scope")
        .collect()
    )
    return metric_rows[0].asDict() if metric_rows else {}


def compute_calibration_bins(
    scores_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the mean ``score`` and positive rate for each non-empty score bin of width 0.1.

    Bin 0 starts at a score of 0, and bin 9 includes a score of 1.
    """
    binned_df = project(
        scores_df, "*", band_no="CAST(least(greatest(score, 0D) * 10, 9D) AS INT)"
    )
    return aggregate(
        binned_df,
        [*group_keys, "band_no"],
        n_rows="count(*)",
        mean_score="avg(score)",
        case_share=f"avg({LABEL})",
        squared_error=f"avg(pow(score - {LABEL}, 2))",
    )


def estimate_auc(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute class counts and the approximate AUC of ``score`` without sorting all scores.

    Quantile summaries are rank-based, so ties and tightly clustered scores do not reduce accuracy.
    """
    probabilities = [
        (index + 0.5) / _SUMMARY_POINTS for index in range(_SUMMARY_POINTS)
    ]
    quantiles_df = aggregate(
        scores_df,
        [*group_keys, LABEL],
        n_rows="count(*)",
        points=approx_quantiles_expr("score", probabilities),
    )
    by_score_df = aggregate(
        project(
            quantiles_df, *group_keys, LABEL, "n_rows", score="explode(points)"
        ).repartition(*group_keys),
        [*group_keys, "score"],
        positives=f"count_if({LABEL} = 1)",
        negatives=f"count_if({LABEL} = 0)",
        n_positive=f"max(IF({LABEL} = 1, n_rows, 0))",
        n_negative=f"max(IF({LABEL} = 0, n_rows, 0))",
    )
    cumulative_negatives_expr = (
        f"sum(negatives) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY score)"
    )
    ranked_df = project(
        by_score_df, "*", negatives_before=f"{cumulative_negatives_expr} - negatives"
    )
    return aggregate(
        ranked_df,
        group_keys,
        n_positive="max(n_positive)",
        n_negative="max(n_negative)",
        auc=_AUC,
    )


def sweep_thresholds(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates for alerts at ``score > t / 100``, for every t from 0 to 100.

    Rows are aggregated once by the number of thresholds they exceed. All 101 results are then
    derived from those counts, of which there are at most 102 per class.
    """
    rounded_df = project(
        scores_df,
        "*",
        nearest="CAST(least(greatest(score, 0D), 1D) * 100 + 0.5D AS INT)",
    )
    binned_df = project(
        rounded_df,
        *group_keys,
        LABEL,
        n_passed="nearest + IF(score > nearest / 100, 1, 0)",
    )
    counts_df = aggregate(
        binned_df, [*group_keys, LABEL, "n_passed"], n_rows="count(*)"
    )
    confusion_df = aggregate(
        project(counts_df, "*", threshold_pct="explode(sequence(0, 100))"),
        [*group_keys, "threshold_pct"],
        tp=f"sum(IF(n_passed > threshold_pct AND {LABEL} = 1, n_rows, 0))",
        fp=f"sum(IF(n_passed > threshold_pct AND {LABEL} = 0, n_rows, 0))",
        fn=f"sum(IF(n_passed <= threshold_pct AND {LABEL} = 1, n_rows, 0))",
        tn=f"sum(IF(n_passed <= threshold_pct AND {LABEL} = 0, n_rows, 0))",
    )
    return project(
        confusion_df,
        "*",
        precision_score=RATE_METRICS["precision_score"],
        recall_score=RATE_METRICS["recall_score"],
        false_alarm_rate=safe_divide("fp", "fp + tn"),
    )
