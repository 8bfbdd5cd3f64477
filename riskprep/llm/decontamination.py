"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is very low for a short item inside a long document. As in LSH Ensemble (Zhu
et al., 2016), items are therefore partitioned by size, and each partition converts the containment threshold into its
own Jaccard bound. Each partition sketches documents in windows sized to its largest item, using as many hash functions
as its bound requires. Candidates are then verified against the document's full shingle set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.frames import (
    aggregate,
    collect_aggregates,
    project,
    create_small_dataframe,
    union_all,
)
from riskprep.llm.batches import iter_chunk_slices, map_chunks, sanitize_text
from riskprep.llm.corpus import select_texts_by_id, staged
from riskprep.llm.hashing import compute_minhashes
from riskprep.llm.ragged import Ragged, row_indices_of, ranges, run_offsets
from riskprep.llm.words import shingle_sets, hash_shingles, split_words

_MATCH_SCHEMA = "doc_id long, item_id long, containment double"
_MIN_WINDOW_SIZE = 16
# Size of one item's sketch in the index, added to its text size when splitting the benchmark into blocks.
_SKETCH_BYTES = 1024


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.9999,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's word shingles.

    ``benchmark`` must have ``item_id`` and ``text``. Returns ``doc_id``, ``item_id`` and the exact ``containment``. A
    pair at the threshold is found with probability ``recall``, wherever its shingles occur in the document. Documents
    are never shuffled: the index is sent to the executors in blocks of about ``block_bytes``, with one pass per block.

    Texts are not truncated, and null text is treated as empty. Items with no words never match, and items shorter than
    a shingle match only documents with exactly the same words. Duplicate items count once, and items with the same id
    (including null) report their highest containment. Documents are deduplicated by id, keeping the lexicographically
    greatest text, and those with a null id are dropped. Other columns are ignored. If either input is empty, the result
    is empty.
    """
    search = _ContainmentSearch(threshold, shingle_size, recall)
    texts = select_texts_by_id(docs)
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    items = items.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    index_bytes = (
        collect_aggregates(
            items, size=f"sum(2L * octet_length(text) + {_SKETCH_BYTES})"
        ).size
        or 0
    )
    n_blocks = math.ceil(index_bytes / block_bytes)
    matches = [create_small_dataframe(docs.sparkSession, [], _MATCH_SCHEMA)]
    for block in range(n_blocks):
        rows = (
            items.where(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
            .distinct()
            .toArrow()
        )
        if len(rows):
            matches.append(
                staged(
                    map_chunks(
                        texts, _BenchmarkIndex(rows, search).matches, _MATCH_SCHEMA
                    ),
                    "benchmark-matches",
                )
            )
    return aggregate(
        union_all(matches), ["doc_id", "item_id"], containment="max(containment)"
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, maximum ``containment`` (0 if unmatched) and ``item_ids`` for each ``doc_id``."""
    ids = docs.select(F.col("doc_id").cast("long")).dropna()
    matches_by_doc = aggregate(
        union_all([ids, matches]),
        ["doc_id"],
        best="max(containment)",
        item_ids="array_sort(collect_list(item_id))",
    )
    report_columns = {
        "contaminated": "best IS NOT NULL",
        "containment": "coalesce(best, 0)",
        "item_ids": "item_ids",
    }
    return project(matches_by_doc, "doc_id", **report_columns)


@dataclass(frozen=True)
class _ContainmentSearch:
    threshold: float
    shingle_words: int
    recall: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall strictly between 0 and 1."
            )

    def n_functions(self, min_item_size: int, window_size: int) -> int:
        """Return the number of hash functions needed to reach the target recall.

        Each shared shingle is the MinHash of both its item and its window with probability at least 1 / combined size.
        """
        collision_prob = (
            self.threshold * min_item_size / (min_item_size + window_size - 1)
        )
        return math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))


class _SizePartition:
    """Inverted MinHash index over the items in one size range."""

    def __init__(
        self,
        items: np.ndarray,
        sets: Ragged,
        window_size: int,
        search: _ContainmentSearch,
    ) -> None:
        self._window = window_size
        self._n_functions = search.n_functions(int(sets.sizes.min()), window_size)
        keys = self._keys(sets.values, sets.starts)
        order = np.argsort(keys)
        self.postings = Ragged(
            items[order % len(items)].astype(np.int32), run_offsets(keys[order])
        )
        self._known_keys = pd.Index(keys[order][self.postings.starts])

    def collisions(self, doc_shingles: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the document row and posting list id for each window MinHash found in the index."""
        n_windows = -(-doc_shingles.sizes // self._window)
        rows = row_indices_of(n_windows)
        starts = doc_shingles.starts[rows] + self._window * ranges(0, n_windows)
        posting_ids = self._known_keys.get_indexer(
            self._keys(doc_shingles.values, starts)
        )
        hits = np.flatnonzero(posting_ids >= 0)
        return rows[hits % len(rows)], posting_ids[hits]

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        function_ids = np.arange(self._n_functions, dtype=np.int64)[:, None]
        return (
            function_ids << 32 | compute_minhashes(hashes, starts, self._n_functions)
        ).ravel()


class _BenchmarkIndex:
    """Index over one block of benchmark items, partitioned by shingle count rounded up to a power of two."""

    def __init__(self, items: pa.Table, search: _ContainmentSearch) -> None:
        self._search = search
        self._item_ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        self._sets = Ragged.concatenate(
            [
                shingle_sets(split_words(texts[chunk]), search.shingle_words)
                for chunk in iter_chunk_slices(texts)
            ]
        )
        window_sizes = np.maximum(
            2 ** np.ceil(np.log2(self._sets.sizes)), _MIN_WINDOW_SIZE
        )
        rows_by_size = {
            int(size): np.flatnonzero(window_sizes == size)
            for size in np.unique(window_sizes)
        }
        self._partitions = [
            _SizePartition(rows, self._sets.take(rows), size, search)
            for size, rows in rows_by_size.items()
        ]

    def matches(self, docs: pa.RecordBatch) -> tuple:
        doc_shingles = hash_shingles(
            split_words(docs["text"]), self._search.shingle_words
        )
        doc_rows, item_rows, containments = [], [], []
        for partition in self._partitions:
            rows, posting_ids = np.unique(partition.collisions(doc_shingles), axis=1)
            posting_ids_by_doc = Ragged(posting_ids, run_offsets(rows))
            for i, row in enumerate(rows[posting_ids_by_doc.starts]):
                candidates = np.unique(
                    partition.postings.take(posting_ids_by_doc.at(i)).values
                )
                scores = self._containments(candidates, doc_shingles.at(row))
                is_match = scores >= self._search.threshold
                doc_rows += [row] * int(is_match.sum())
                item_rows += candidates[is_match].tolist()
                containments += scores[is_match].tolist()
        doc_rows, item_rows = np.array([doc_rows, item_rows], np.int64)
        return (
            docs["doc_id"].take(doc_rows),
            self._item_ids.take(item_rows),
            containments,
        )

    def _containments(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        item_sets = self._sets.take(items)
        sorted_shingles = np.sort(doc_shingles)
        is_in_doc = (
            sorted_shingles.take(
                np.searchsorted(sorted_shingles, item_sets.values), mode="clip"
            )
            == item_sets.values
        )
        return Ragged(is_in_doc, item_sets.offsets).sums() / item_sets.sizes
