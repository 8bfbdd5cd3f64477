"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), grown one level per pass.

Every tree is trained on all rows. Candidate splits are sampled before each pass, so the pass only has to
count classes on both sides of each split, for all nodes of all trees at once. The amount of data shuffled
and collected is bounded by the hyperparameters, regardless of the row count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskprep.arrays import list_array_to_matrix
from riskprep.learners.base import SEED, TrainingSet
from riskprep.learners.trees import Forest
from riskprep.operators.scaling import compute_bounding_box
from riskprep.schema import LABEL

# A node with no valid split routes all rows to its left child, where new candidates are sampled.
_NO_SPLIT_THRESHOLD = sys.float_info.max


class _LevelSplits(NamedTuple):
    """The splits of one level, indexed by tree and node. Candidate splits have a third axis for the candidate."""

    input_no: np.ndarray
    threshold: np.ndarray


@dataclass(frozen=True)
class ExtraTrees:
    """An extra-trees learner. Each node picks the best of ``n_candidates`` random splits, one per sampled feature.

    Thresholds are sampled uniformly from the feature's range, as narrowed by the node's ancestor splits.
    """

    n_trees: int = 60
    max_depth: int = 8
    n_candidates: int = 8
    min_leaf_rows: int = 3
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> Forest:
        df = training_set.spread().rows
        rng = np.random.default_rng(self.seed)
        low, high = (
            np.tile(bounds, (self.n_trees, 1, 1))
            for bounds in compute_bounding_box(df, "inputs")
        )
        positive_rates = np.full(
            (self.n_trees, 1), training_set.n_positive / training_set.n_rows
        )
        levels: list[_LevelSplits] = []
        for _ in range(self.max_depth):
            candidates = self._draw(rng, low, high)
            splits, positive_rates = self._choose(
                candidates, _count_split_classes(df, levels, candidates), positive_rates
            )
            low, high = _compute_child_ranges(low, high, splits)
            levels.append(splits)
        return Forest.from_nodes(_build_node_table(levels, positive_rates))

    def _draw(
        self, rng: np.random.Generator, low: np.ndarray, high: np.ndarray
    ) -> _LevelSplits:
        """Sample distinct features for each node, preferring non-constant ones, and a threshold for each feature."""
        input_no = np.argsort(rng.random(low.shape) + (low >= high), axis=2)[
            ..., : self.n_candidates
        ]
        start, end = (
            np.take_along_axis(bounds, input_no, axis=2) for bounds in (low, high)
        )
        return _LevelSplits(input_no, rng.uniform(start, end))

    def _choose(
        self, candidates: _LevelSplits, counts: np.ndarray, positive_rates: np.ndarray
    ) -> tuple[_LevelSplits, np.ndarray]:
        """Return each node's split with the lowest Gini impurity, and the positive class rates of its children."""
        sizes = counts.sum(axis=-1)
        side_rates = counts[..., 1] / np.maximum(sizes, 1)
        is_valid = (sizes >= self.min_leaf_rows).all(axis=-1) & (
            (positive_rates > 0) & (positive_rates < 1)
        )[..., None]
        impurity = np.where(
            is_valid, (counts[..., 0] * side_rates).sum(axis=-1), np.inf
        )
        best = (*np.indices(positive_rates.shape), impurity.argmin(axis=-1))
        splits = _LevelSplits(
            candidates.input_no[best],
            np.where(is_valid[best], candidates.threshold[best], _NO_SPLIT_THRESHOLD),
        )
        child_rates = np.where(
            is_valid[best][..., None], side_rates[best], positive_rates[..., None]
        )
        return splits, child_rates.reshape(self.n_trees, -1)


def _count_split_classes(
    df: DataFrame, levels: list[_LevelSplits], candidates: _LevelSplits
) -> np.ndarray:
    """Count rows by tree, node, candidate split, side and class in a single pass."""
    n_trees, n_nodes, n_candidates = candidates.input_no.shape
    count_cols = [f"count_{i}" for i in range(4 * n_candidates)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_trees, n_nodes * len(count_cols)), dtype=np.int64)
        for batch in batches:
            matrix = list_array_to_matrix(batch["inputs"])
            labels = batch[LABEL].to_numpy()
            values = matrix.ravel()
            row_offsets = np.arange(len(matrix)) * matrix.shape[1]
            for tree in range(n_trees):
                node = np.zeros(len(matrix), dtype=np.int64)
                for input_no, threshold in levels:
                    node = 2 * node + (
                        values.take(row_offsets + input_no[tree][node])
                        > threshold[tree][node]
                    )
                input_no, threshold = (
                    table[tree].take(node, axis=0) for table in candidates
                )
                is_right = values.take(row_offsets[:, None] + input_no) > threshold
                flat_indices = (
                    (node * len(count_cols) + labels)[:, None]
                    + 4 * np.arange(n_candidates)
                    + 2 * is_right
                )
                counts[tree] += np.bincount(
                    flat_indices.ravel(), minlength=counts.shape[1]
                )
        node_counts = counts.reshape(-1, len(count_cols))
        nonempty_nodes = np.flatnonzero(node_counts.any(axis=1))
        yield pa.record_batch(
            [nonempty_nodes, *node_counts[nonempty_nodes].T], ["node", *count_cols]
        )

    partial_counts_df = df.mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in ("node", *count_cols))
    )
    totals = (
        partial_counts_df.groupBy("node")
        .sum(*count_cols)
        .toArrow()
        .to_pandas()
        .set_index("node")
    )
    counts = totals.reindex(range(n_trees * n_nodes), fill_value=0).to_numpy()
    return counts.reshape(n_trees, n_nodes, n_candidates, 2, 2)


def _compute_child_ranges(
    low: np.ndarray, high: np.ndarray, splits: _LevelSplits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature ranges for the next level, where node n has children 2n and 2n + 1."""
    low = low.repeat(2, axis=1)
    high = high.repeat(2, axis=1)
    tree, node = np.nonzero(splits.threshold < _NO_SPLIT_THRESHOLD)
    high[tree, 2 * node, splits.input_no[tree, node]] = splits.threshold[tree, node]
    low[tree, 2 * node + 1, splits.input_no[tree, node]] = splits.threshold[tree, node]
    return low, high


def _build_node_table(
    levels: list[_LevelSplits], leaf_values: np.ndarray
) -> pd.DataFrame:
    def build_level_table(
        shape: tuple[int, ...], **columns: np.ndarray
    ) -> pd.DataFrame:
        tree_no, index_in_level = np.indices(shape)
        columns |= {"tree_no": tree_no, "node_no": shape[1] - 1 + index_in_level}
        return pd.DataFrame({name: column.ravel() for name, column in columns.items()})

    internal = pd.concat(
        build_level_table(splits.threshold.shape, **splits._asdict())
        for splits in levels
    )
    internal = internal.assign(
        left_no=2 * internal["node_no"] + 1, right_no=2 * internal["node_no"] + 2
    )
    return pd.concat(
        [internal, build_level_table(leaf_values.shape, value=leaf_values)]
    )
