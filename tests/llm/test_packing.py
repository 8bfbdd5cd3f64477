"""Test that sequence packing is valid, preserves every token, and is optimal when the search completes."""

import zlib
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest

from riskprep.llm import queries
from riskprep.llm.bin_completion import best_fit_decreasing, bin_count_lower_bound, pack
from riskprep.llm.packing import assemble_sequences, pack_sequences
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_df,
    generate_text,
)
from tests.support import read_table_rows


def brute_force_min_bins(sizes: list[int], capacity: int) -> int:
    """Return the minimum number of bins over all possible item orderings."""

    @cache
    def solve_subset(item_mask: int) -> tuple[int, int]:
        candidates = []
        for item, size in enumerate(sizes):
            if item_mask >> item & 1:
                n_bins, bin_load = solve_subset(item_mask ^ 1 << item)
                candidates.append(
                    (n_bins, bin_load + size)
                    if bin_load + size <= capacity
                    else (n_bins + 1, size)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset(2 ** len(sizes) - 1)[0]


def assert_valid_packing(
    bins: list[list[int]], sizes: list[int], capacity: int
) -> None:
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < sum(sizes[item] for item in items) <= capacity for items in bins)


def assert_valid_chunks(
    chunks: list, tokens_by_doc: dict[int, list[int]], capacity: int
) -> None:
    """Assert that documents are chunked correctly and that sequences have no gaps or overflow.

    Only the first chunk of a document may be shorter than ``capacity``.
    """
    spans_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sequence_lengths[chunk.sequence_id]
            <= capacity - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        spans_by_doc[chunk.doc_id].append(
            (chunk.piece, chunk.start, chunk.start + chunk.length)
        )
    assert spans_by_doc.keys() == tokens_by_doc.keys()
    for doc_id, tokens in tokens_by_doc.items():
        end_offsets = range(len(tokens), 0, -capacity)[::-1]
        assert sorted(spans_by_doc[doc_id]) == [
            (i, max(end - capacity, 0), end) for i, end in enumerate(end_offsets)
        ]


def test_small_instances_are_solved_optimally():
    rng, n_improved = Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 40), (8, 20), (10, 18)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(12))]
        bins = pack(sizes, 40, max_steps=10**7)
        assert_valid_packing(bins, sizes, 40)
        assert (
            bin_count_lower_bound(sizes, 40)
            <= len(bins)
            == brute_force_min_bins(sizes, 40)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 40))
    assert n_improved >= 5


@pytest.mark.parametrize(("max_steps", "least_gain"), [(0, 0), (50, 0), (100_000, 3)])
def test_step_limited_search_is_no_worse_than_best_fit_decreasing(
    max_steps, least_gain
):
    sizes = Random(0).choices(range(200, 700), k=2000)
    bins = pack(sizes, 2048, max_steps)
    assert_valid_packing(bins, sizes, 2048)
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - least_gain


def test_query_packs_reference_tokens_near_optimally(spark, medium_data, library_ids):
    tokens_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 0]
        for row in read_table_rows(medium_data, "documents")
    }
    chunks = queries.packed_pieces(spark, medium_data).collect()

    assert_valid_chunks(chunks, tokens_by_doc, 2048)
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[chunk.doc_id], "<u4")[chunk.start :][: chunk.length]
        )
    assert (
        len({chunk.sequence_id for chunk in chunks})
        <= sum(map(len, tokens_by_doc.values())) // 2048 + 2
    )


@pytest.mark.usefixtures("scattered")
def test_document_tokens_round_trip_across_multiple_shards(
    spark, tokenizer, library_ids
):
    rng = Random(0)
    rows = [(i, generate_text(rng, rng.randrange(60))) for i in range(200)]
    rows += [(200, " a" * 63), (201, " a" * 64)]
    tokens_by_doc = {doc_id: [*library_ids(text), 7] for doc_id, text in rows}
    packed_df, reordered_df = (
        pack_sequences(documents(spark, input_rows), tokenizer, 64, 7, 9000)
        for input_rows in (rows, rows[::-1])
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    assert_valid_chunks(chunks, tokens_by_doc, 64)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 3
    assert sorted(reordered_df.collect()) == sorted(chunks)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        packed_tokens = np.frombuffer(sequence.token_ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        assert (
            packed_tokens.tolist()
            == tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_handles_edge_case_rows(spark, tokenizer, library_ids):
    tokens_by_doc = {
        doc_id: [*library_ids(text), 0] for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    }
    assert_valid_chunks(
        pack_sequences(make_edge_case_df(spark), tokenizer).collect(),
        tokens_by_doc,
        2048,
    )


def test_handles_empty_input(spark, tokenizer):
    assert pack_sequences(documents(spark, []), tokenizer).collect() == []
