"""Similarity self-join of documents on the Jaccard similarity of their word shingles, using the chosen-path method.

Documents with identical shingle sets are deduplicated into one weighted set. The chosen-path search produces candidate
groups, and the edges (similar pairs) within each group are verified exactly. Edges are counted and merged into
components in the task that finds them, so the full list of pairs is never materialised.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskprep.frames import aggregate, with_columns, project, union_all
from riskprep.llm.batches import iter_chunk_slices, map_chunks
from riskprep.llm.chosen_path import (
    ChosenPath,
    find_candidate_edges,
    compute_signatures,
)
from riskprep.llm.components import connected_components, union_components
from riskprep.llm.corpus import (
    broadcast_if_small,
    select_texts_by_id,
    staged,
    join_texts,
)
from riskprep.llm.hashing import splitmix64
from riskprep.llm.ragged import Ragged, run_offsets
from riskprep.llm.tiles import assign_tiles, map_tiles
from riskprep.llm.words import shingle_sets, split_words

_SET_KEY = ["n_shingles", "fingerprint_1", "fingerprint_2"]
# Fixed per-set overhead added to the shingle count when sizing blocks. It caps the number of short texts per block.
_BASE_LOAD_PER_SET = 1000
_MAX_INCIDENCE_CELLS = 1 << 22
# Prevents floating-point rounding from dropping a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = 5,
    block_shingles: int = 1_000_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``search.threshold``.
    ``n_links`` counts a document's neighbours, including exact duplicates. A cluster is a connected component; its
    ``class_id`` is its smallest id, and that document is marked ``kept``. There are no false positive links, and
    ``search`` determines the false negative rate. Each task compares at most two blocks of about ``block_shingles``
    shingles. Disabling ``count_links`` omits ``n_links`` and gives the same clusters, with far fewer comparisons for
    very large ones.

    Texts are compared in full, and null is treated as empty. A text shorter than one shingle matches only texts with
    the same words, and a text with no words matches only its exact duplicates. Rows are deduplicated by id, keeping
    the maximum text, and rows with a null id are dropped. Other columns are ignored; empty input gives an empty result.
    """
    texts = select_texts_by_id(docs)
    sketch_schema = "doc_id long, n_shingles long, fingerprint_1 long, fingerprint_2 long, tokens binary"
    sketches = staged(
        map_chunks(texts, partial(_compute_sketches, shingle_words), sketch_schema),
        "sketches",
    )
    sets = aggregate(
        sketches,
        _SET_KEY,
        doc_id="min(doc_id)",
        n_copies="count(*)",
        tokens="any_value(tokens)",
    )
    sets = staged(sets, "sets")

    groups = broadcast_if_small(
        connected_components(find_candidate_edges(sets, search))
    )
    candidates = project(
        sets.join(groups, "doc_id"),
        "doc_id",
        "n_copies",
        group="component",
        load=f"n_shingles + {_BASE_LOAD_PER_SET}",
    )
    verifier = _CandidateVerifier(
        texts, search.threshold, shingle_words, block_shingles, count_links
    )
    edges = staged(verifier.links(staged(candidates, "candidates")), "links")

    degrees = aggregate(edges, ["doc_id"], n_partners="sum(n_partners)").join(
        connected_components(edges), "doc_id"
    )
    linked_sets = project(
        sets.join(degrees, "doc_id", "left"),
        *_SET_KEY,
        class_id="coalesce(component, doc_id)",
        n_links="n_copies - 1 + coalesce(n_partners, 0)",
    ).filter("n_links > 0")
    clustered = sketches.join(
        broadcast_if_small(staged(linked_sets, "linked-sets")), _SET_KEY, "left"
    )
    clustered = project(
        clustered,
        "doc_id",
        class_id="coalesce(class_id, doc_id)",
        n_links="coalesce(n_links, 0)",
    )
    return with_columns(
        clustered if count_links else clustered.drop("n_links"),
        kept="doc_id = class_id",
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies the pairs within each candidate group using exact Jaccard similarity."""

    texts: DataFrame
    threshold: float
    shingle_words: int
    block_load: int
    count_links: bool

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return edges from a set's ``doc_id`` to an ``other_id`` in its cluster, with partial ``n_partners`` counts."""
        large_groups = aggregate(
            candidates,
            ["group"],
            size="count(*)",
            n_blocks=f"ceil(sum(load) / {self.block_load})",
        )
        large_groups = staged(large_groups.filter("n_blocks > 1"), "large-groups")
        if large_groups.count() == 0:
            return self._compared(with_columns(candidates, settled="false"))

        cores = staged(
            self._cores(candidates.join(broadcast_if_small(large_groups), "group")),
            "cores",
        )
        core_sizes = staged(
            aggregate(cores, ["group"], other_id="min(doc_id)", n_core="sum(n_copies)"),
            "core-sizes",
        )
        core_edges = cores.join(broadcast_if_small(core_sizes), "group")
        flagged = candidates.join(
            broadcast_if_small(project(cores, "doc_id", settled="true")),
            "doc_id",
            "left",
        )
        return union_all(
            [
                project(
                    core_edges, "doc_id", "other_id", n_partners="n_core - n_copies"
                ),
                self._compared(with_columns(flagged, settled="settled IS NOT NULL")),
            ]
        )

    def _compared(self, candidates: DataFrame) -> DataFrame:
        tiles = assign_tiles(candidates, self.block_load).drop("load", "settled")
        kernel = partial(_count_tile_edges, self.threshold, self.shingle_words)
        return map_tiles(
            join_texts(tiles, self.texts),
            kernel,
            "doc_id long, other_id long, n_partners long",
        )

    def _cores(self, candidates: DataFrame, n_voters: int = 9) -> DataFrame:
        """Find each large group's core, block by block: the candidates that need no comparison with each other.

        A small sample, the voters, is replicated to every block so that all blocks compute the same centre. With
        ``count_links``, the core is the candidates close enough to the centre that any two must be linked; otherwise
        it is all candidates connected to the centre within their block.
        """
        threshold = self.threshold
        shingle_words = self.shingle_words
        is_core = _is_near_centre if self.count_links else _is_connected_to_centre

        def select_core(block: pa.Table) -> pa.Table:
            sets = _build_shingle_sets(block["text"].combine_chunks(), shingle_words)
            voters = np.flatnonzero(block["votes"])
            core_mask = is_core(
                sets, voters[np.argsort(block["doc_id"].to_numpy()[voters])], threshold
            )
            return block.select(["group", "doc_id", "n_copies"]).filter(
                core_mask & block["own"].to_numpy()
            )

        assignments = with_columns(
            candidates,
            votes=f"doc_id = group OR pmod(xxhash64(doc_id, group), size) < {n_voters}",
            home="pmod(xxhash64(doc_id), n_blocks)",
        )
        blocks = with_columns(
            assignments,
            block="explode(if(votes, sequence(0L, n_blocks - 1), array(home)))",
        )
        blocks = project(
            blocks, "group", "block", "doc_id", "n_copies", "votes", own="block = home"
        )
        block_texts = join_texts(blocks, self.texts)
        return block_texts.groupBy("group", "block").applyInArrow(
            select_core, "group long, doc_id long, n_copies long"
        )


def _compute_sketches(shingle_words: int, rows: pa.RecordBatch) -> tuple:
    sets = shingle_sets(split_words(rows["text"]), shingle_words)
    hash_1, hash_2 = (
        np.add.reduceat(splitmix64(x), sets.starts).view(np.int64)
        for x in (sets.values, ~sets.values)
    )
    return rows["doc_id"], sets.sizes, hash_1, hash_2, compute_signatures(sets)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    return Ragged.concatenate(
        [
            shingle_sets(split_words(texts[chunk]), shingle_words)
            for chunk in iter_chunk_slices(texts)
        ]
    )


def _is_near_centre(sets: Ragged, voters: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the sets close enough to the centre that any two of them meet the threshold.

    The centre is the shingles present in a majority of voters. The intersection of two sets is at least the centre
    minus the shingles either lacks, and their union is at most the centre plus the shingles either adds.
    """
    shingles, n_votes = np.unique(sets.take(voters).values, return_counts=True)
    centre = shingles[2 * n_votes > len(voters)]
    overlap = Ragged(np.isin(sets.values, centre), sets.offsets).sums()
    distance = len(centre) - overlap + threshold * (sets.sizes - overlap)
    return 2 * distance <= (1 - threshold) * len(centre)


def _is_connected_to_centre(
    sets: Ragged, voters: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the sets in the same connected component as the centre.

    The centre is the voter with the largest total overlap with the other voters; ties go to the first.
    """
    centre = voters[_compute_intersection_sizes(sets.take(voters)).sum(axis=1).argmax()]
    roots = _find_component_roots(_build_adjacency_matrix(sets, threshold))
    return roots == roots[centre]


def _count_tile_edges(
    threshold: float, shingle_words: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> tuple:
    """Return each linked set's id, its component root across these tiles, and its neighbour count within its tile."""
    ids, n_copies, sides = (
        rows[name].to_numpy() for name in ("doc_id", "n_copies", "side")
    )
    sets = _build_shingle_sets(rows["text"], shingle_words)
    degrees, root_rows = np.empty((2, len(rows)), np.int64)
    for start, end in pairwise(offsets):
        tile = np.arange(start, end)
        adjacency = _build_adjacency_matrix(sets.take(tile), threshold) & (
            np.outer(sides[tile], sides[tile]) <= 0
        )
        degrees[tile], root_rows[tile] = (
            adjacency @ n_copies[tile],
            tile[_find_component_roots(adjacency)],
        )

    distinct_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(distinct_ids))
    has_edges = degrees > 0
    union_components(roots, nodes, nodes[root_rows])
    return ids[has_edges], distinct_ids[roots[nodes[has_edges]]], degrees[has_edges]


def _build_adjacency_matrix(sets: Ragged, threshold: float) -> np.ndarray:
    overlaps = _compute_intersection_sizes(sets)
    adjacency = overlaps >= (threshold - _ROUNDING_TOLERANCE) * (
        np.add.outer(sets.sizes, sets.sizes) - overlaps
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    union_components(roots, *np.nonzero(np.triu(adjacency)))
    return roots


def _compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using an incidence matrix of shared shingles."""
    order = np.argsort(sets.values)
    n_sets = len(sets.starts)
    inverted_index = Ragged(sets.owners[order], run_offsets(sets.values[order]))
    shared_shingles = np.flatnonzero(inverted_index.sizes > 1)
    overlaps = np.zeros((n_sets, n_sets), np.int32)
    batch_size = _MAX_INCIDENCE_CELLS // n_sets
    for start in range(0, len(shared_shingles), batch_size):
        postings = inverted_index.take(shared_shingles[start : start + batch_size])
        incidence = np.zeros((len(postings.starts), n_sets), np.float32)
        incidence[postings.owners, postings.values] = 1
        overlaps += (incidence.T @ incidence).astype(np.int32)
    return overlaps
