"""Distributed and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from riskprep.frames import aggregate, project
from riskprep.llm.corpus import staged


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``doc_id``, ``other_id``), label each connected ``doc_id`` with the smallest id in its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The edge count
    never grows, and neighbours are reduced by partial aggregation instead of being collected in one task.
    """
    edges = project(
        pairs, child="greatest(doc_id, other_id)", parent="least(doc_id, other_id)"
    ).filter("child > parent")
    while True:
        edges = staged(edges.distinct(), "edges")
        adjacency = edges.selectExpr(
            "stack(2, child, parent, parent, child) AS (node, neighbour)"
        )
        nodes = staged(
            aggregate(
                adjacency,
                ["node"],
                lowest="min(least(node, neighbour))",
                degree="count(*)",
            ),
            "nodes",
        )
        if nodes.filter("lowest < node AND degree > 1").count() == 0:
            return project(nodes, doc_id="node", component="lowest")
        large_star = project(
            edges.join(project(nodes, "lowest", parent="node"), "parent"),
            "child",
            parent="lowest",
        )
        roots = staged(aggregate(large_star, ["child"], root="min(parent)"), "roots")
        edges = project(
            large_star.join(roots, "child"),
            child="if(parent = root, child, parent)",
            parent="root",
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (left, right) pair in place. ``roots`` maps each node to the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
