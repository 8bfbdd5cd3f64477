"""AdaBoost with decision stumps (Freund and Schapire, 1997), fitting several stumps per pass over the data.

Sample weights are recomputed from the stumps fitted so far and are never stored. Each pass sums the
weights by class and feature bin, which gives the exact error of every split between bins. The sums are
also grouped by which side rows fall on for a shortlist of splits predicted to be selected next.
Reweighting by a shortlisted split only rescales those sums, so stumps are added without another pass as
long as a shortlisted split is near-optimal. Fifty stumps take about ten passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskprep.arrays import list_array_to_matrix
from riskprep.frames import aggregate, project
from riskprep.functions.literals import number
from riskprep.functions.numbers import balanced_sum
from riskprep.learners.base import Classifier, TrainingSet
from riskprep.operators.quantiles import coarse_quantiles
from riskprep.schema import LABEL

_SUB_BINS_PER_REFINEMENT = 16
_SHORTLIST_SIZE = 5
_LOOKAHEAD_STUMPS = 30
# Errors at or above this value are no better than random guessing, allowing for rounding error.
_RANDOM_GUESS_ERROR = 0.5 - 1e-12

# A (feature index, threshold) pair.
Split = tuple[int, float]


class DecisionStump(NamedTuple):
    """Predicts ``class_above`` if the feature exceeds the threshold, and the other class otherwise."""

    weighted_error: float
    input_no: int
    threshold: float
    class_above: int

    @property
    def cut(self) -> Split:
        return self.input_no, self.threshold

    @property
    def is_useful(self) -> bool:
        return 0 < self.weighted_error < _RANDOM_GUESS_ERROR

    @property
    def vote_weight(self) -> float:
        return math.log((1 - self.weighted_error) / self.weighted_error)


@dataclass(frozen=True)
class Votes(Classifier):
    """Scores each row as the weighted vote for class 1 minus the weighted vote for class 0."""

    cutoff = 0.0

    rules: Sequence[Sequence[float]]

    def as_rules(self) -> list[DecisionStump]:
        """Return ``rules`` as ``DecisionStump`` tuples, even if they were deserialized from JSON as plain lists."""
        return [DecisionStump(*fields) for fields in self.rules]

    def with_score(self, df: DataFrame) -> DataFrame:
        votes = [
            f"IF(inputs[{stump.input_no}] > {number(stump.threshold)}, 1, -1)"
            f" * {number(stump.vote_weight if stump.class_above else -stump.vote_weight)}"
            for stump in self.as_rules()
        ]
        return project(df, "*", score=balanced_sum(votes))


@dataclass(frozen=True)
class AdaBoost:
    """AdaBoost learner. Each stump's error is within ``slack`` of the best possible stump's in that round.

    Features start with ``n_bins`` bins, and any bin that could contain a better split is subdivided.
    Boosting stops early if the next stump would be perfect or no better than chance.
    """

    n_rules: int = 50
    slack: float = 0.009
    n_bins: int = 128

    def fit(self, train_set: TrainingSet) -> Votes:
        edges = _compute_quantile_edges(train_set, self.n_bins)
        stumps: list[DecisionStump] = []
        sums = _sum_weights(train_set.rows, edges, stumps, [])
        while len(stumps) < self.n_rules:
            histogram = sums.histogram()
            stump = histogram.choose(sums.shortlist, self.slack)
            lower_bounds = histogram.error_floors()
            if stump.weighted_error > lower_bounds.min() + self.slack:
                edges = histogram.refined(
                    edges, lower_bounds + self.slack / 2 < stump.weighted_error
                )
                sums = _sum_weights(train_set.rows, edges, stumps, sums.shortlist)
                continue
            if not stump.is_useful:
                break
            stumps.append(stump)
            if stump.cut in sums.shortlist:
                sums.reweight(stump)
            elif len(stumps) < self.n_rules:
                sums = _sum_weights(
                    train_set.rows,
                    edges,
                    stumps,
                    _forecast_splits(histogram, stump, self.slack / 3),
                )
        return Votes(stumps)


@dataclass(frozen=True)
class _Histogram:
    """Normalized sample weights by class and non-empty bin, with each bin's feature index and value range."""

    shares: np.ndarray
    input_no: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def choose(self, shortlist: Sequence[Split], tolerance: float) -> DecisionStump:
        """Select a stump from the shortlist, falling back to the best split between bins.

        A shortlisted split must be within ``tolerance`` of the error lower bound and have at least half the
        best split's advantage over chance.
        """
        best = self._best_rule()
        max_error = min(
            self.error_floors().min() + tolerance, (best.weighted_error + 0.5) / 2
        )
        candidates = (
            self._rule(split, class_above)
            for split in shortlist
            for class_above in (0, 1)
        )
        return min(
            (
                stump
                for stump in candidates
                if stump.is_useful and stump.weighted_error <= max_error
            ),
            default=best,
        )

    def error_floors(self) -> np.ndarray:
        """Return, for each bin, a lower bound on the error of any split inside it or at its upper edge.

        Moving a split from the upper edge into the bin reduces the error by at most one class's weight in that bin.
        """
        return (self._errors() - self.shares * (self.low < self.high)).min(axis=0)

    def refined(
        self, edges: Sequence[np.ndarray], is_coarse: np.ndarray
    ) -> list[np.ndarray]:
        """Return new bin edges that subdivide the bins flagged by ``is_coarse``."""
        sub_edges = np.linspace(
            self.low, self.high, _SUB_BINS_PER_REFINEMENT, endpoint=False, axis=1
        )
        return [
            np.union1d(old, sub_edges[is_coarse & (self.input_no == idx)])
            for idx, old in enumerate(edges)
        ]

    def expected_after(self, stump: DecisionStump) -> _Histogram:
        """Estimate the histogram after reweighting by a stump, assuming features are independent given the class."""
        is_split_feature = self.input_no == stump.input_no
        reweighted = (
            self.shares
            * is_split_feature
            * np.exp(stump.vote_weight * self._is_wrong(stump.cut, stump.class_above))
        )
        class_totals = self.shares[:, is_split_feature].sum(axis=1, keepdims=True)
        rescaled = self.shares * reweighted.sum(axis=1, keepdims=True) / class_totals
        return replace(
            self,
            shares=np.where(is_split_feature, reweighted, rescaled) / reweighted.sum(),
        )

    def _best_rule(self) -> DecisionStump:
        class_above, bin_idx = np.unravel_index(
            self._errors().argmin(), self.shares.shape
        )
        feature_idx = self.input_no[bin_idx]
        lower = self.high[bin_idx]
        upper = self.low[(self.input_no == feature_idx) & (self.low > lower)].min(
            initial=np.inf
        )
        midpoint = lower / 2 + upper / 2
        return self._rule(
            (int(feature_idx), float(midpoint if lower <= midpoint < upper else lower)),
            int(class_above),
        )

    def _rule(self, split: Split, class_above: int) -> DecisionStump:
        return DecisionStump(
            float(self.shares[self._is_wrong(split, class_above)].sum()),
            *split,
            class_above,
        )

    def _is_wrong(self, split: Split, class_above: int) -> np.ndarray:
        feature_idx, threshold = split
        return (self.input_no == feature_idx) & (
            (self.low > threshold) != (np.arange(2) == class_above)[:, None]
        )

    def _errors(self) -> np.ndarray:
        """Return the error of a split at each bin's upper edge, indexed by the class predicted above it."""
        errors = np.empty_like(self.shares)
        for feature_idx in np.unique(self.input_no):
            cum_weights = self.shares[:, self.input_no == feature_idx].cumsum(axis=1)
            errors[:, self.input_no == feature_idx] = (
                cum_weights + (cum_weights[:, -1:] - cum_weights)[::-1]
            )
        return errors


@dataclass(frozen=True)
class _WeightSums:
    """Sample weight sums by split bitmask, class and bin. Bit k is set for rows above the k-th shortlisted split."""

    shortlist: Sequence[Split]
    weights: np.ndarray
    input_no: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def histogram(self) -> _Histogram:
        # Every row is counted once per feature, so the bins of any one feature sum to the total weight.
        total = self.weights[..., self.input_no == 0].sum()
        return _Histogram(
            self.weights.sum(axis=0) / total, self.input_no, self.low, self.high
        )

    def reweight(self, stump: DecisionStump) -> None:
        is_above = (np.arange(len(self.weights)) >> self.shortlist.index(stump.cut)) & 1
        self.weights[
            is_above[:, None] != (np.arange(2) == stump.class_above)
        ] *= math.exp(stump.vote_weight)


def _forecast_splits(
    histogram: _Histogram, stump: DecisionStump, tolerance: float
) -> list[Split]:
    """Predict the splits likely to follow a stump. A misprediction costs an extra pass but does not affect accuracy."""
    splits: list[Split] = []
    for _ in range(_LOOKAHEAD_STUMPS):
        histogram = histogram.expected_after(stump)
        stump = histogram.choose(splits, tolerance)
        if stump.cut not in splits:
            splits.append(stump.cut)
        if len(splits) == _SHORTLIST_SIZE or not stump.is_useful:
            break
    return splits


def _compute_quantile_edges(train_set: TrainingSet, n_bins: int) -> list[np.ndarray]:
    """Compute upper bin edges at evenly spaced quantiles. Each quantile may be a frequent value, so gets its own bin."""
    values_df = train_set.rows.selectExpr("posexplode(inputs) AS (place, value)")
    summaries = coarse_quantiles(values_df, "place", np.linspace(0, 1, n_bins + 1))
    feature_quantiles = (
        summaries[feature_idx].quantiles for feature_idx in range(train_set.n_inputs)
    )
    return [
        np.union1d(quantiles, np.nextafter(quantiles, -np.inf))
        for quantiles in feature_quantiles
    ]


def _sum_weights(
    df: DataFrame,
    edges: Sequence[np.ndarray],
    stumps: Sequence[DecisionStump],
    shortlist: Sequence[Split],
) -> _WeightSums:
    """Aggregate sample weights in one pass. The result size is bounded by the bins and shortlist, not the row count."""
    bin_offsets = np.cumsum([0, *(len(feature_edges) + 1 for feature_edges in edges)])
    shape = (1 << len(shortlist), 2, bin_offsets[-1])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(math.prod(shape))
        low = np.full(shape[2], np.inf)
        high = np.full(shape[2], -np.inf)
        for batch in batches:
            features = list_array_to_matrix(batch["inputs"]).T.copy()
            labels = batch[LABEL].to_numpy()
            log_weight = np.zeros(len(labels))
            bitmask = np.zeros(len(labels), dtype=np.int64)
            for stump in stumps:
                is_misclassified = (features[stump.input_no] > stump.threshold) != (
                    labels == stump.class_above
                )
                log_weight += stump.vote_weight * is_misclassified
            for bit, (feature_idx, threshold) in enumerate(shortlist):
                bitmask += (features[feature_idx] > threshold) * (1 << bit)
            weight = np.exp(log_weight)
            cell_offset = (2 * bitmask + labels) * shape[2]
            for values, feature_edges, bin_offset in zip(
                features, edges, bin_offsets[:-1], strict=True
            ):
                bins = bin_offset + feature_edges.searchsorted(values)
                np.add.at(sums, cell_offset + bins, weight)
                np.minimum.at(low, bins, values)
                np.maximum.at(high, bins, values)
        cells = np.flatnonzero(sums)
        bins = cells % shape[2]
        yield pa.record_batch(
            {"cell": cells, "weight": sums[cells], "low": low[bins], "high": high[bins]}
        )

    partial_df = df.mapInArrow(
        sum_partition, "cell bigint, weight double, low double, high double"
    )
    totals_df = aggregate(
        partial_df, ["cell"], weight="sum(weight)", low="min(low)", high="max(high)"
    )
    totals_pdf = totals_df.toArrow().to_pandas()
    bitmask, label, bin_idx = np.unravel_index(totals_pdf["cell"], shape)
    bin_ranges = totals_pdf.groupby(bin_idx).agg({"low": "min", "high": "max"})
    weights = np.zeros((*shape[:2], len(bin_ranges)))
    weights[bitmask, label, bin_ranges.index.get_indexer(bin_idx)] = totals_pdf[
        "weight"
    ]
    feature_indices = bin_offsets.searchsorted(bin_ranges.index, side="right") - 1
    return _WeightSums(
        shortlist,
        weights,
        feature_indices,
        bin_ranges["low"].to_numpy(),
        bin_ranges["high"].to_numpy(),
    )
