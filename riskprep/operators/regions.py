"""Spatial partitioning into regions with roughly equal point counts, using a k-d tree that stores only the splits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Points at or below ``cut`` on ``axis`` go to ``lower``. Each child is a split or a region ID."""

    axis: int
    cut: float
    lower: Split | int
    upper: Split | int


class Regions(NamedTuple):
    """Numbered regions that partition the bounding box from ``low`` to ``high``."""

    root: Split | int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def divide(
        cls, points: np.ndarray, max_points: int, low: np.ndarray, high: np.ndarray
    ) -> Regions:
        """Split at the median of the highest-variance axis until each region fits ``max_points`` or cannot be split."""
        region_ids = itertools.count()

        def build_subtree(node_points: np.ndarray) -> Split | int:
            has_variance = np.ptp(node_points, axis=0) > 0
            if len(node_points) <= max_points or not has_variance.any():
                return next(region_ids)
            axis = int(np.where(has_variance, node_points.var(axis=0), -1).argmax())
            values = node_points[:, axis]
            threshold = float(
                min(np.median(values), values[values < values.max()].max())
            )
            return Split(
                axis,
                threshold,
                build_subtree(node_points[values <= threshold]),
                build_subtree(node_points[values > threshold]),
            )

        return cls(build_subtree(points), low, high)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's region ID. Points outside the bounding box are assigned to the nearest region."""
        region_ids = np.empty(len(points), dtype=np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                region_ids[indices] = node
            elif len(indices):
                is_lower = points[indices, node.axis] <= node.cut
                stack += [
                    (node.lower, indices[is_lower]),
                    (node.upper, indices[~is_lower]),
                ]
        return region_ids

    def within_reach(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region ID with the indices of points whose squared distance to it is below their ``sq_radii`` entry.

        The caller may reduce ``sq_radii`` in place between iterations to prune the remaining traversal.
        """
        root_sq_dists = (
            np.maximum(np.maximum(self.low - points, points - self.high), 0) ** 2
        )
        stack = [(self.root, np.arange(len(points)), root_sq_dists)]
        while stack:
            node, indices, sq_dists = stack.pop()
            in_radius = sq_dists.sum(axis=1) < sq_radii[indices]
            indices = indices[in_radius]
            sq_dists = sq_dists[in_radius]
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            split_offset = points[indices, node.axis] - node.cut
            for child, distance in (
                (node.lower, split_offset),
                (node.upper, -split_offset),
            ):
                child_sq_dists = sq_dists.copy()
                child_sq_dists[:, node.axis] = np.maximum(
                    sq_dists[:, node.axis], np.maximum(distance, 0) ** 2
                )
                stack.append((child, indices, child_sq_dists))
