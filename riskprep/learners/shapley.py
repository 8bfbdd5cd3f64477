"""Exact Shapley values of tree ensembles against a single reference row (Lundberg et al., 2020).

The value of a feature coalition is the summed tree output when those features come from the explained row and the
rest from the reference. Each tree is traversed once instead of enumerating all coalitions. Where the row and the
reference diverge at a node, both branches are followed, marking the split feature as present on one and absent on the
other. A leaf is then reached by exactly the coalitions that contain all of its present features and none of its
absent ones, so its Shapley weights have a closed form.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np

from riskprep.learners.trees import TreeEnsemble

# A single row can reach every leaf of a tree, so keep batches small.
_BATCH_ROWS = 1000


class TreeExplainer:
    """Attributes the difference in summed leaf values between a row and the reference to at most 63 features.

    ``input_widths`` gives the number of consecutive inputs derived from each feature.
    """

    def __init__(
        self,
        trees: TreeEnsemble,
        input_widths: Sequence[int],
        reference: Sequence[float],
    ) -> None:
        self._roots = trees.roots
        self._n_features = len(input_widths)
        self._input_no, self._threshold, self._value = map(
            np.asarray, (trees.input_no, trees.threshold, trees.value)
        )
        self._children = np.column_stack([trees.left, trees.right])
        self._feature_bit = np.repeat(1 << np.arange(self._n_features), input_widths)[
            self._input_no
        ]
        self._reference_side = (
            np.asarray(reference)[self._input_no] > self._threshold
        ).astype(np.intp)
        counts = range(self._n_features + 1)
        # Shapley weights: the fraction of permutations where a given feature is last among `a` and precedes `b` others.
        self._share = np.array(
            [
                [
                    a and factorial(a - 1) * factorial(b) / factorial(a + b)
                    for b in counts
                ]
                for a in counts
            ]
        )

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return the Shapley values as an array of shape ``(n_rows, n_features)``."""
        blocks = (
            inputs[start : start + _BATCH_ROWS]
            for start in range(0, len(inputs), _BATCH_ROWS)
        )
        return np.vstack([self._of_block(block) for block in blocks])

    def _of_block(self, inputs: np.ndarray) -> np.ndarray:
        shap_values = np.zeros((len(inputs), self._n_features))
        for root in self._roots:
            rows, leaves, present, absent = np.hstack(list(self._walk(root, inputs)))
            n_present = np.bitwise_count(present)
            n_absent = np.bitwise_count(absent)
            gain, loss = self._value[leaves] * (
                self._share[n_present, n_absent],
                self._share[n_absent, n_present],
            )
            for feature in range(self._n_features):
                attributions = gain * (present >> feature & 1) - loss * (
                    absent >> feature & 1
                )
                shap_values[:, feature] += np.bincount(rows, attributions, len(inputs))
        return shap_values

    def _walk(self, root: int, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the paths ending at each level, as row indices, leaves, and present and absent feature bitmasks."""
        paths = np.zeros((4, len(inputs)), np.int64)
        paths[0], paths[1] = np.arange(len(inputs)), root
        while paths.size:
            is_leaf = self._children[paths[1], 0] == paths[1]
            yield paths[:, is_leaf]
            rows, nodes, present, absent = paths[:, ~is_leaf]
            row_side = (
                inputs[rows, self._input_no[nodes]] > self._threshold[nodes]
            ).astype(np.intp)
            diverging = self._feature_bit[nodes] * (
                row_side != self._reference_side[nodes]
            )
            row_paths = np.array(
                [rows, self._children[nodes, row_side], present | diverging, absent]
            )
            reference_paths = np.array(
                [rows, self._children[nodes, 1 - row_side], present, absent | diverging]
            )
            paths = np.hstack(
                [
                    row_paths[:, diverging & absent == 0],
                    reference_paths[:, diverging & ~present != 0],
                ]
            )
