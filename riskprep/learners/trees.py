"""Flat array representation and scoring of decision tree ensembles.

Two hundred trees of depth ten are far too large for a generated ``CASE`` expression, so the trees are
traversed in numpy instead, one level at a time and vectorised over each Arrow batch.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskprep.arrays import list_array_to_matrix
from riskprep.learners.base import Classifier


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """The nodes of all trees, stored as parallel arrays. A leaf's left and right child point to itself.

    A row goes left when its feature value is less than or equal to the node's threshold.
    """

    roots: list[int]
    input_no: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> Self:
        """Build an ensemble from a table with one row per node, in any order. Node 0 is each tree's root.

        All nodes have ``tree_no`` and ``node_no``. Internal nodes also have ``input_no``, ``threshold``,
        ``left_no`` and ``right_no``, and leaves have ``value``. Columns that do not apply are null.
        """
        nodes = nodes.sort_values(["tree_no", "node_no"], ignore_index=True)
        node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])

        def get_child_indices(column: str) -> list[int]:
            child_ids = nodes[column].fillna(nodes["node_no"]).astype(int)
            return node_index.get_indexer(
                pd.MultiIndex.from_arrays([nodes["tree_no"], child_ids])
            ).tolist()

        return cls(
            roots=nodes.index[nodes["node_no"] == 0].tolist(),
            input_no=nodes["input_no"].fillna(0).astype(int).tolist(),
            threshold=nodes["threshold"].fillna(0.0).tolist(),
            left=get_child_indices("left_no"),
            right=get_child_indices("right_no"),
            value=nodes["value"].fillna(0.0).tolist(),
        )

    def leaf_sum(self) -> Column:
        """Return a column that sums the leaf values for each row's ``inputs`` across all trees."""
        roots, input_no, threshold, value = map(
            np.asarray, (self.roots, self.input_no, self.threshold, self.value)
        )
        children = np.column_stack([self.left, self.right]).ravel()
        depth = _compute_max_depth(roots, children)

        def sum_leaf_values(inputs: pa.Array) -> pa.Array:
            matrix = list_array_to_matrix(inputs)
            # Use column-major order so the few features that most nodes read stay in the CPU cache.
            flat_inputs = matrix.T.ravel()
            row_indices = np.arange(len(matrix))
            col_offsets = input_no * len(matrix)
            total = np.zeros(len(matrix))
            for root in roots:
                node = root
                for _ in range(depth):
                    is_right = flat_inputs.take(
                        row_indices + col_offsets.take(node)
                    ) > threshold.take(node)
                    node = children.take(2 * node + is_right)
                total += value.take(node)
            return pa.array(total)

        return F.arrow_udf(sum_leaf_values, "double")("inputs")


class Forest(TreeEnsemble):
    """An ensemble whose leaves store the positive class rate. The score is the mean across trees."""

    def with_score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", self.leaf_sum() / len(self.roots))


class BoostedTrees(TreeEnsemble):
    """An ensemble whose leaf values sum to the log odds of the positive class. The score is its probability."""

    def with_score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", 1 / (1 + F.exp(-self.leaf_sum())))

    def first(self, n_trees: int) -> BoostedTrees:
        """Return the model truncated to its first ``n_trees`` trees, equivalent to fitting with fewer iterations."""
        return replace(self, roots=self.roots[:n_trees])


def _compute_max_depth(roots: np.ndarray, children: np.ndarray) -> int:
    """Return the length of the longest root-to-leaf path in any tree."""
    depth, level = 0, roots
    while len(internal := level[children[2 * level] != level]):
        depth = depth + 1
        level = np.unique(children[np.concatenate([2 * internal, 2 * internal + 1])])
        if depth > len(children):
            raise ValueError("The nodes form a cycle, not trees.")
    return depth
