"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a fixed-length signature of MinHash tokens. A bucket samples ``1 / threshold`` signature
positions on average and splits on each: sets with the same token at that position go to the same child bucket. A pair
at the threshold therefore shares one child per level in expectation, while less similar pairs are quickly separated.
Small buckets are searched by brute force and large ones are split again. Independent runs are repeated until the false
negative rate is below the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskprep.frames import aggregate, project, union_all
from riskprep.llm.batches import map_batches
from riskprep.llm.components import union_components
from riskprep.llm.corpus import broadcast_if_small, staged
from riskprep.llm.hashing import compute_minhashes, splitmix64
from riskprep.llm.ragged import Ragged, row_indices_of, ranges
from riskprep.llm.tiles import assign_tiles, map_tiles

_N_TOKENS = 128
# Fraction of the false negative budget reserved for MinHash underestimating a pair's similarity.
_ESTIMATE_FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class ChosenPath:
    """Configuration for a chosen-path search.

    ``recall`` is the probability of finding a pair that is exactly at the threshold and must share a bucket down to the
    maximum depth. Recall is much higher for more similar pairs and for pairs whose buckets become small earlier.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 250
    levels_per_shuffle: int = 4
    max_shuffles: int = 3

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in [0.1, 1] and the recall strictly between 0 and 1."
            )

    @cached_property
    def min_shared_tokens(self) -> int:
        """Minimum number of shared tokens for a candidate pair. Pairs at the threshold very rarely share fewer."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_chances),
                _ESTIMATE_FALSE_NEGATIVE_RATE * (1 - self.recall),
            )
        )

    @cached_property
    def n_runs(self) -> int:
        """Number of independent runs needed to reach the target recall. All runs share the same shuffles."""
        n_shared = np.arange(_N_TOKENS + 1)
        match_prob, (n_children, extra_child_prob) = n_shared / _N_TOKENS, divmod(
            1 / self.threshold, 1
        )
        miss_prob = np.zeros(len(n_shared))
        for _ in range(self.levels_per_shuffle * self.max_shuffles):
            child_miss_prob = 1 - match_prob * (1 - miss_prob)
            miss_prob = child_miss_prob**n_children * (
                1 - extra_child_prob * (1 - child_miss_prob)
            )
        miss_prob[n_shared < self.min_shared_tokens] = 1
        return next(
            n
            for n in count(1)
            if self._shared_token_chances @ miss_prob**n <= 1 - self.recall
        )

    @property
    def _shared_token_chances(self) -> np.ndarray:
        """Binomial distribution of the shared token count for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(_N_TOKENS, k) * p**k * (1 - p) ** (_N_TOKENS - k)
                for k in range(_N_TOKENS + 1)
            ]
        )

    def descend(
        self, buckets: Ragged, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend ``levels_per_shuffle`` levels and return the row index and bucket id of each new assignment.

        A bucket's id is a hash of its path and seeds its sampling, so its sets do not need to be co-located.
        """
        rows = buckets.owners
        paths = splitmix64(buckets.values)
        for _ in range(self.levels_per_shuffle):
            n_children = (1 / self.threshold + (paths >> 40) / 2**24).astype(np.int64)
            parent = row_indices_of(n_children)
            rows = rows[parent]
            branches = splitmix64(
                paths[parent] + ranges(0, n_children).astype(np.uint64)
            )
            paths = splitmix64(branches ^ signatures[rows, branches % _N_TOKENS])
        return rows, paths.view(np.int64)


def compute_signatures(sets: Ragged) -> pa.Array:
    """Return each set's MinHash signature as a binary value of packed 16-bit tokens."""
    signatures = compute_minhashes(sets.values, sets.starts, _N_TOKENS).T.astype(
        "<u2", order="C"
    )
    return Ragged(
        signatures.ravel(), np.arange(len(signatures) + 1) * _N_TOKENS
    ).to_binary()


def find_candidate_edges(sets: DataFrame, search: ChosenPath) -> DataFrame:
    """Return edges (``doc_id``, ``other_id``) connecting the candidate pairs in ``sets`` (``doc_id``, ``tokens``).

    Each bucket emits a spanning forest rather than all pairs. Splitting cannot shrink a bucket of near-duplicates, so
    the sets in a large bucket are also compared with one leader, and similar sets join its cluster (``party``). Cluster
    members are already connected and are not compared with each other, so single-cluster buckets are pruned.
    """
    signatures = sets.select("doc_id", "tokens")
    members = project(
        signatures,
        "doc_id",
        "tokens",
        party="doc_id",
        buckets=f"sequence(1L, {search.n_runs}L)",
    )
    is_large = f"size > {search.bucket_limit}"
    leader_edges = []
    leaves = []
    for shuffles_left in reversed(range(search.max_shuffles)):
        children = map_batches(
            members,
            partial(_split_buckets, search),
            "bucket long, doc_id long, party long",
        )
        mixed_buckets = _filter_mixed_buckets(children)
        large_buckets = mixed_buckets.filter(is_large)
        if not shuffles_left or large_buckets.count() == 0:
            leaves.append(mixed_buckets)
            break
        if not leaves:
            # Most sets have no candidates by now, so exclude their signatures from subsequent joins.
            signatures = staged(
                signatures.join(mixed_buckets.select("doc_id").distinct(), "doc_id"),
                "tokens",
            )
        leaves.append(mixed_buckets.filter(f"NOT {is_large}"))
        leader_edges.append(_find_leader_edges(large_buckets, signatures, search))
        cluster_candidates = union_all(
            [large_buckets, project(leader_edges[-1], "doc_id", party="other_id")]
        )
        active_members = aggregate(
            cluster_candidates,
            ["doc_id"],
            party="min(party)",
            buckets="collect_list(bucket)",
        )
        members = active_members.join(signatures, "doc_id")

    leaf_members = project(
        union_all(leaves),
        "doc_id",
        group="bucket",
        load="1",
        settled=f"{is_large} AND party = leader",
    )
    tiles = assign_tiles(leaf_members, search.bucket_limit).select(
        "group", "tile", "doc_id"
    )
    tile_edges = map_tiles(
        tiles.join(signatures, "doc_id"),
        partial(_compare_within_tiles, search),
        "doc_id long, other_id long",
    )
    return union_all([tile_edges, *leader_edges])


def _to_token_matrix(column: pa.Array) -> np.ndarray:
    return Ragged.of_bytes(column).values.view("<u2").reshape(-1, _N_TOKENS)


def _split_buckets(
    search: ChosenPath, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        rows, buckets = search.descend(
            Ragged.of_lists(batch["buckets"]), _to_token_matrix(batch["tokens"])
        )
        yield buckets, batch["doc_id"].take(rows), batch["party"].take(rows)


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that contain multiple clusters, adding the bucket's ``size`` and ``leader``."""
    bucket_stats = aggregate(
        members,
        ["bucket"],
        size="count(*)",
        leader="min(party)",
        last_party="max(party)",
    )
    mixed_buckets = staged(
        bucket_stats.filter("leader < last_party").drop("last_party"), "buckets"
    )
    return staged(
        members.join(broadcast_if_small(mixed_buckets), "bucket"), "bucket-members"
    )


def _find_leader_edges(
    members: DataFrame, signatures: DataFrame, search: ChosenPath
) -> DataFrame:
    """Return edges from each set to its similar bucket leaders, comparing each (set, leader) pair once."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.Array]]:
        for batch in batches:
            n_shared = (
                _to_token_matrix(batch["tokens"])
                == _to_token_matrix(batch["leader_tokens"])
            ).sum(axis=1)
            yield batch.select(["doc_id", "leader"]).filter(
                n_shared >= search.min_shared_tokens
            ).columns

    pairs = members.filter("party != leader").select("doc_id", "leader").distinct()
    joined = pairs.join(signatures, "doc_id").join(
        project(signatures, leader="doc_id", leader_tokens="tokens"), "leader"
    )
    return staged(
        map_batches(joined, filter_similar_pairs, "doc_id long, other_id long"),
        "leader-links",
    )


def _compare_within_tiles(
    search: ChosenPath, rows: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compare sets pairwise within each tile, skipping pairs that are already connected. Vectorised across tiles."""
    signatures = _to_token_matrix(rows["tokens"])
    ids, nodes = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    active_rows = np.arange(len(rows))
    for distance in range(1, np.diff(offsets).max()):
        active_rows = active_rows[active_rows + distance < tile_ends[active_rows]]
        candidates = active_rows[
            roots[nodes[active_rows]] != roots[nodes[active_rows + distance]]
        ]
        matches = candidates[
            (signatures[candidates] == signatures[candidates + distance]).sum(axis=1)
            >= search.min_shared_tokens
        ]
        union_components(roots, nodes[matches], nodes[matches + distance])
    is_child = roots != np.arange(len(ids))
    return ids[is_child], ids[roots[is_child]]
