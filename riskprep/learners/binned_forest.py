"""A histogram-based random forest for large datasets that grows all trees by one level per pass.

The algorithm matches Spark ML's random forest: Poisson bootstrap, feature subsampling at each node, maximum-gain
splits, and pruning of sibling leaves that predict the same class. Spark ML stores a weight and a node for every row
and tree, which takes kilobytes per row, and builds histograms for all trees at once. Here weights and nodes are
recomputed in each pass, one tree at a time, so a row takes one byte per feature and the histograms stay in the CPU
cache. Only the selected splits are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from riskprep.errors import ValidationError
from riskprep.learners.bins import N_BINS, N_CODES, BinnedTrainingSet
from riskprep.learners.trees import Forest

# Each class's contribution to a node's impurity, given its proportion of the rows.
_IMPURITY_FUNCTIONS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "entropy": lambda p: -p * np.log2(np.where(p > 0, p, 1)),
    "gini": lambda p: p * (1 - p),
}

# Inverse CDF lookup table that maps a 16-bit random number to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class _TreeLevel(NamedTuple):
    """The nodes evaluated for a split at one level of a tree. ``counts`` is indexed by node, side and class.

    Rows in bins up to and including ``last_bin`` go left. A node with no split has all its rows on the left.
    """

    input_no: np.ndarray
    last_bin: np.ndarray
    counts: np.ndarray

    def is_cut(self) -> np.ndarray:
        return self.counts[:, 1].any(axis=1)

    def is_open(self) -> np.ndarray:
        """Return a mask of impure children, indexed by node and side. In this order they form the next level."""
        return self.is_cut()[:, None] & self.counts.all(axis=2)

    def next_nodes(self) -> np.ndarray:
        """Map each node and code to a node in the next level. Rows in a leaf go to a sentinel node after the last."""
        is_open = np.pad(self.is_open(), ((0, 1), (0, 0)))
        children = np.where(is_open, is_open.cumsum().reshape(-1, 2) - 1, is_open.sum())
        goes_left = np.arange(N_CODES) // 2 <= np.append(self.last_bin, 0)[:, None]
        return np.where(goes_left, children[:, :1], children[:, 1:])


@dataclass(frozen=True)
class BinnedForest:
    """Fits a random forest to binned data using the hyperparameters of a ``RandomForest``."""

    n_trees: int
    max_depth: int
    min_leaf_rows: int
    impurity: str
    seed: int

    def __post_init__(self) -> None:
        if self.impurity.lower() not in _IMPURITY_FUNCTIONS:
            raise ValidationError(
                f"The impurity must be one of {', '.join(_IMPURITY_FUNCTIONS)}."
            )
        if min(self.n_trees, self.min_leaf_rows) < 1 or self.max_depth < 0:
            raise ValidationError(
                "A forest needs a tree, a row per leaf and a depth that is not negative."
            )

    def fit(self, train_set: BinnedTrainingSet) -> Forest:
        rng = self._random()
        n_inputs = len(train_set.thresholds)
        trees: list[list[_TreeLevel]] = [[] for _ in range(self.n_trees)]
        frontier_sizes = dict.fromkeys(range(self.n_trees), 1)
        while frontier_sizes:
            candidates = {
                tree_id: _draw_inputs(rng, n_nodes, n_inputs)
                for tree_id, n_nodes in frontier_sizes.items()
            }
            frontier_sizes = {}
            for tree_id, level in self._next_levels(train_set, trees, candidates):
                trees[tree_id].append(level)
                if len(trees[tree_id]) < self.max_depth and level.is_open().any():
                    frontier_sizes[tree_id] = level.is_open().sum()
        tables = (
            _build_node_table(tree, train_set.thresholds).assign(tree_no=tree_id)
            for tree_id, tree in enumerate(trees)
        )
        return Forest.from_nodes(pd.concat(tables))

    def _random(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % (1 << 64), spawn_key=spawn_key)
        )

    def _next_levels(
        self,
        train_set: BinnedTrainingSet,
        trees: list[list[_TreeLevel]],
        candidates: dict[int, np.ndarray],
    ) -> Iterator[tuple[int, _TreeLevel]]:
        """Compute each growing tree's next level in one pass, merging per-task histograms by tree to select splits."""
        n_inputs = len(train_set.thresholds)

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = {
                (row["partition_no"], row["block_no"]): np.frombuffer(
                    row["codes"], np.uint8
                ).reshape(-1, n_inputs)
                for batch in batches
                for row in batch.to_pylist()
            }
            for tree_id, feature_subsets in candidates.items() if blocks else ():
                samples = (
                    (codes, _bootstrap(self._random(tree_id, *key), len(codes)))
                    for key, codes in blocks.items()
                )
                counts = _compute_node_histograms(
                    samples, trees[tree_id], feature_subsets
                ).ravel()
                indices = np.flatnonzero(counts > 0)
                yield pa.record_batch(
                    {
                        "tree_no": [tree_id],
                        "places": [indices],
                        "counts": [counts[indices]],
                    }
                )

        def select_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                feature_subsets = candidates[tree_id := batch["tree_no"][0].as_py()]
                total += np.bincount(
                    batch["places"].flatten(),
                    batch["counts"].flatten(),
                    feature_subsets.size * N_CODES,
                )
            level = self._best_cuts(
                feature_subsets,
                total.astype(np.int64).reshape(*feature_subsets.shape, N_BINS, 2),
            )
            columns = {
                name: [values.ravel()] for name, values in level._asdict().items()
            }
            yield pa.record_batch({"tree_no": [tree_id], **columns})

        partial_df = train_set.blocks.mapInArrow(
            build_histograms, "tree_no bigint, places array<bigint>, counts array<int>"
        )
        schema = ", ".join(
            [
                "tree_no bigint",
                *(f"{name} array<bigint>" for name in _TreeLevel._fields),
            ]
        )
        best_splits = (
            partial_df.groupBy("tree_no")
            .applyInArrow(select_splits, schema)
            .toArrow()
            .sort_by("tree_no")
        )
        for row in best_splits.to_pandas().itertuples():
            yield row.tree_no, _TreeLevel(
                row.input_no, row.last_bin, row.counts.reshape(-1, 2, 2)
            )

    def _best_cuts(self, feature_subsets: np.ndarray, counts: np.ndarray) -> _TreeLevel:
        """Find each node's maximum-gain split from its counts by candidate feature, bin and class."""
        left = counts.cumsum(axis=2).reshape(len(feature_subsets), -1, 2)
        parent = left[:, -1:]
        (n_parent, imp_parent), (n_left, imp_left), (n_right, imp_right) = map(
            self._impurity, (parent, left, parent - left)
        )
        gain = n_left * (imp_parent - imp_left) + n_right * (imp_parent - imp_right)
        gain[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        node = np.arange(len(feature_subsets))
        best = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), N_BINS - 1)
        child_counts = np.stack(
            [left[node, best], parent[:, 0] - left[node, best]], axis=1
        )
        return _TreeLevel(
            feature_subsets[node, best // N_BINS], best % N_BINS, child_counts
        )

    def _impurity(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row count and impurity of each group, given class counts along the last axis."""
        impurity_fn = _IMPURITY_FUNCTIONS[self.impurity.lower()]
        size = counts[..., 0] + counts[..., 1]
        return size, sum(
            impurity_fn(counts[..., label] / np.maximum(size, 1)) for label in (0, 1)
        )


def _draw_inputs(rng: np.random.Generator, n_nodes: int, n_inputs: int) -> np.ndarray:
    """Sample ``ceil(sqrt(n_inputs))`` features without replacement for each node."""
    return (
        rng.random((n_nodes, n_inputs))
        .argsort(axis=1)[:, : math.ceil(math.sqrt(n_inputs))]
        .copy()
    )


def _bootstrap(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    """Draw each row's Poisson bootstrap weight for one tree."""
    random_ints = rng.bit_generator.random_raw(math.ceil(n_rows / 4)).view(np.uint16)
    return _POISSON_LOOKUP.take(random_ints[:n_rows])


def _compute_node_histograms(
    blocks: Iterator[tuple[np.ndarray, np.ndarray]],
    tree: list[_TreeLevel],
    feature_subsets: np.ndarray,
) -> np.ndarray:
    """Route weighted rows through a tree and count them by frontier node, candidate feature and code.

    A row's ``node_offset`` is its node index times ``N_CODES``, so adding a code gives its flat index into a level's
    lookup tables.
    """

    def repeat_per_code(feature_indices: np.ndarray) -> np.ndarray:
        return np.append(feature_indices, 0).repeat(N_CODES)

    # All indices are in range; mode="wrap" is used only because it is NumPy's cheapest bounds handling.
    def get_flat_index(
        feature_map: np.ndarray,
        node_offset: np.ndarray,
        codes: np.ndarray,
        row_offset: np.ndarray,
    ) -> np.ndarray:
        return node_offset + codes.take(
            row_offset + feature_map.take(node_offset, mode="wrap"), mode="wrap"
        )

    transitions = [
        (repeat_per_code(level.input_no), level.next_nodes().ravel() * N_CODES)
        for level in tree
    ]
    feature_maps = [
        repeat_per_code(feature_indices) for feature_indices in feature_subsets.T
    ]
    counts = np.zeros((len(feature_maps), len(feature_maps[0])), dtype=np.int32)
    for codes, weights in blocks:
        rows = np.flatnonzero(weights > 0)
        weights, row_offset, node_offset = (
            weights.take(rows).astype(np.int32),
            rows * codes.shape[1],
            np.intp(0),
        )
        for feature_map, next_offset in transitions:
            node_offset = next_offset.take(
                get_flat_index(feature_map, node_offset, codes, row_offset), mode="wrap"
            )
        for feature_map, histogram in zip(feature_maps, counts, strict=True):
            np.add.at(
                histogram,
                get_flat_index(feature_map, node_offset, codes, row_offset),
                weights,
            )
    return counts.reshape(len(feature_maps), -1, N_CODES)[:, :-1].swapaxes(0, 1)


def _build_node_table(tree: list[_TreeLevel], thresholds: np.ndarray) -> pd.DataFrame:
    """Build a tree's node table, where node n has children 2n + 1 and 2n + 2.

    A subtree that predicts only one class is pruned to a leaf.
    """
    counts = {0: tree[0].counts[0].sum(axis=0).tolist()}
    splits = {}
    node_ids = np.zeros(1, dtype=np.int64)
    for level in tree:
        children = 2 * node_ids[:, None] + (1, 2)
        is_split = level.is_cut()
        level_splits = zip(
            level.input_no[is_split].tolist(),
            thresholds[level.input_no, level.last_bin][is_split],
            strict=True,
        )
        splits.update(zip(node_ids[is_split].tolist(), level_splits, strict=True))
        counts.update(
            zip(
                children.ravel().tolist(),
                level.counts.reshape(-1, 2).tolist(),
                strict=True,
            )
        )
        node_ids = children[level.is_open()]

    def build_subtree(node_id: int) -> list[tuple]:
        if node_id in splits:
            left_id = 2 * node_id + 1
            right_id = 2 * node_id + 2
            descendants = build_subtree(left_id) + build_subtree(right_id)
            if (
                len(descendants) > 2
                or len({positive_rate > 0.5 for *_, positive_rate in descendants}) == 2
            ):
                return [
                    (node_id, *splits[node_id], left_id, right_id, np.nan),
                    *descendants,
                ]
        return [
            (
                node_id,
                np.nan,
                np.nan,
                np.nan,
                np.nan,
                counts[node_id][1] / max(sum(counts[node_id]), 1),
            )
        ]

    return pd.DataFrame(
        build_subtree(0),
        columns=["node_no", "input_no", "threshold", "left_no", "right_no", "value"],
    )
