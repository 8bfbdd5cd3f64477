"""A sparse suffix array that still finds every duplicate substring of a given length.

A window is a substring of that length. Its anchor (minimizer) is its short substring with the smallest hash, so equal
windows have equal anchors at equal offsets. Adjacent windows usually share an anchor; together they form a segment.
Only the suffixes that start at anchors are sorted, each with the bytes of its segment, which is a few dozen times
less data than sorting all suffixes.

Each segment is one record. Its ``text`` has the anchor at a fixed column and is zero-padded outside its windows, which
start at columns ``first`` to ``last``. Column 0 corresponds to offset ``origin`` in document ``doc_id``. ``bucket`` is
the range partition in which the record is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from riskprep.llm.hashing import splitmix64, sliding_uint64
from riskprep.llm.multikey_sort import common_prefix_lengths, multikey_ranks
from riskprep.llm.ragged import (
    Ragged,
    offsets_of,
    is_run_start,
    row_indices_of,
    ranges,
    run_offsets,
)

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_WINDOWS_PER_SLICE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Segmenter:
    """Builds, sorts and compares segments for given window and anchor lengths. Anchors are capped at half a window."""

    def __init__(self, window: int, anchor: int) -> None:
        if not 1 <= window <= 10_000:
            raise ValueError(
                "The length of repeated strings must lie between 1 and 10,000."
            )
        self.window = window
        self.anchor = max(1, min(anchor, window // 2))
        self.reach = window - self.anchor
        self.width, self.mean_windows = self.reach + window, self.reach // 2 + 1
        text_field = ("text", "u1", (self.width,))
        position_fields = [
            ("first", "<i2"),
            ("last", "<i2"),
            ("origin", "<i4"),
            ("doc_id", "<i8"),
        ]
        self.dtype = np.dtype([text_field, *position_fields, ("bucket", "<i4")])

    def cut(self, doc_ids: np.ndarray, texts: Ragged) -> Iterator[np.ndarray]:
        """Yield segments that contain each window of each text exactly once, one slice of the input at a time."""
        for slice_start in range(
            0, len(texts.values) - self.window + 1, _WINDOWS_PER_SLICE
        ):
            data = texts.values[
                slice_start : slice_start + _WINDOWS_PER_SLICE + self.window - 1
            ]
            window_anchors = self._anchor_places(data)
            runs = run_offsets(window_anchors)
            anchors = window_anchors[runs[:-1]]
            rows = np.searchsorted(texts.offsets, slice_start + anchors, "right") - 1
            text_start = texts.offsets[rows] - slice_start
            text_end = texts.offsets[rows + 1] - slice_start
            first = np.maximum(runs[:-1], text_start)
            last = np.minimum(runs[1:] - 1, text_end - self.window)

            in_bounds = first <= last
            origin = anchors[in_bounds] - self.reach
            segments = np.zeros(len(origin), self.dtype)
            segments["first"], segments["last"] = (
                first[in_bounds] - origin,
                last[in_bounds] - origin,
            )
            segments["origin"], segments["doc_id"] = (
                origin - text_start[in_bounds],
                doc_ids[rows[in_bounds]],
            )
            contexts = sliding_window_view(np.pad(data, self.reach), self.width)[
                anchors[in_bounds]
            ]
            segments["text"] = contexts * self._covered(segments)
            yield segments

    def single_windows(self, segments: np.ndarray) -> np.ndarray:
        """Explode segments into one record per window, with the window's start aligned to the anchor column."""
        n_windows = segments["last"] - segments["first"] + 1
        rows = row_indices_of(n_windows)
        columns = ranges(segments["first"], n_windows)
        windows = np.zeros(len(rows), self.dtype)
        windows["text"][:, self.reach :] = sliding_window_view(
            segments["text"], self.window, axis=1
        )[rows, columns]
        windows["first"] = windows["last"] = self.reach
        windows["origin"] = segments["origin"][rows] + columns - self.reach
        windows["doc_id"] = segments["doc_id"][rows]
        return windows

    def leading_bytes(self, records: np.ndarray, width: int) -> np.ndarray:
        """Return the first ``width`` bytes of each record's suffix as a numpy byte string."""
        return _to_byte_strings(records["text"][:, self.reach : self.reach + width])

    def spread_keys(self, windows: np.ndarray) -> np.ndarray:
        """Salt each window with a hash of its position, so that a splitter can fall between equal windows."""
        salt = splitmix64(
            splitmix64(windows["doc_id"]) + windows["origin"].astype(np.uint64)
        )
        return _to_byte_strings(
            np.hstack(
                [windows["text"][:, self.reach :], salt.view(np.uint8).reshape(-1, 8)]
            )
        )

    def pack(
        self, records: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[bytes], list[bytes]]:
        """Compress each run of records into two blocks: the text without zero padding, and the remaining fields."""
        compress = zstandard.ZstdCompressor().compress
        text_blocks = []
        metadata_blocks = []
        metadata = records.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, self.width :
        ]
        sizes = records["last"].astype(np.int64) - records["first"] + self.window
        text_bytes = records["text"][self._covered(records)]
        text_offsets = offsets_of(sizes)
        for start, end in pairwise(offsets):
            text_blocks.append(
                compress(text_bytes[text_offsets[start] : text_offsets[end]])
            )
            metadata_blocks.append(compress(metadata[start:end].T.tobytes()))
        return text_blocks, metadata_blocks

    def unpack(
        self, text_blocks: list[bytes], metadata_blocks: list[bytes]
    ) -> np.ndarray:
        """Decompress the blocks produced by :meth:`pack` into a single record array."""
        decompress = zstandard.ZstdDecompressor().decompress
        metadata_size = self.dtype.itemsize - self.width
        metadata = np.hstack(
            [
                np.frombuffer(block, np.uint8).reshape(metadata_size, -1)
                for block in (b"", *map(decompress, metadata_blocks))
            ]
        )
        records = np.zeros(metadata.shape[1], self.dtype)
        records.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, self.width :
        ] = metadata.T
        records["text"][self._covered(records)] = np.frombuffer(
            b"".join(map(decompress, text_blocks)), np.uint8
        )
        return records

    def sort(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate records, keeping the earliest. Return them sorted by suffix, and the spans of the duplicates."""
        extents = np.column_stack([records["first"], records["last"]]).view(np.uint8)
        ranks = multikey_ranks(
            records["text"][:, self.reach :], records["text"][:, : self.reach], extents
        )
        is_duplicate = _has_earlier_occurrence(
            ranks, records["doc_id"], records["origin"]
        )
        unique_indices = np.flatnonzero(~is_duplicate)
        duplicates = records[is_duplicate]
        sorted_records = records.take(unique_indices[np.argsort(ranks[unique_indices])])
        return sorted_records, self.spans(
            duplicates, duplicates["first"], duplicates["last"]
        )

    def shared_windows(self, sorted_records: np.ndarray) -> np.ndarray:
        """Return the spans of windows that duplicate an earlier window. The records must be sorted and distinct.

        Two windows at the same column are equal if their records match far enough both from the anchor on and before
        it. Both are checked with the longest common prefixes (LCP) of adjacent records, first in suffix order and then
        in reversed-text order.
        """
        forward_lcp = common_prefix_lengths(sorted_records["text"][:, self.reach :])
        shares_anchor = (forward_lcp >= self.anchor) | np.roll(
            forward_lcp >= self.anchor, -1
        )
        records = sorted_records[shares_anchor]
        forward_lcp = forward_lcp[shares_anchor]
        reversed_text = records["text"][:, self.window - 1 :: -1]
        order = np.argsort(multikey_ranks(reversed_text))
        backward_lcp = common_prefix_lengths(reversed_text[order])
        backward_rank = np.argsort(order)

        first = np.maximum(
            records["first"],
            self.window
            - np.maximum(backward_lcp, np.roll(backward_lcp, -1))[backward_rank],
        )
        last = np.minimum(
            records["last"],
            np.maximum(forward_lcp, np.roll(forward_lcp, -1)) - self.anchor,
        )
        doc_ids = records["doc_id"].copy()
        origins = records["origin"].copy()
        is_duplicate = np.zeros((len(records), self.reach + 1), bool)
        for column in range(self.reach + 1):
            if len(rows := np.flatnonzero((first <= column) & (column <= last))):
                forward_group = np.cumsum(forward_lcp < self.anchor + column)[rows]
                backward_group = np.cumsum(backward_lcp < self.window - column)[
                    backward_rank[rows]
                ]
                _, group_ids = np.unique(
                    forward_group << 32 | backward_group, return_inverse=True
                )
                is_duplicate[rows, column] = _has_earlier_occurrence(
                    group_ids, doc_ids[rows], origins[rows]
                )
        rows, edges = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        return self.spans(records[rows[::2]], edges[::2], edges[1::2] - 1)

    def spans(
        self, records: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the document span covered by each record's windows from column ``first`` to column ``last``."""
        return make_spans(
            records["doc_id"],
            records["origin"] + first,
            records["origin"] + last + self.window,
        )

    def _anchor_places(self, data: np.ndarray) -> np.ndarray:
        """Return the offset of each window's anchor: its substring with the smallest hash, leftmost on ties."""
        words64 = sliding_uint64(data)
        n_positions = len(data) - self.anchor + 1
        keys = words64[:n_positions] << 8 * max(8 - self.anchor, 0)
        for offset in range(self.anchor - 8, 0, -8):
            keys = splitmix64(keys) ^ words64[offset : offset + n_positions]
        keys = splitmix64(keys) & ~_LOW_32_BITS_MASK | np.arange(
            n_positions, dtype=np.uint64
        )
        n_covered = 1
        while step := min(n_covered, self.reach + 1 - n_covered):
            keys = np.minimum(keys[:-step], keys[step:])
            n_covered = n_covered + step
        return (keys & _LOW_32_BITS_MASK).view(np.int64)

    def _covered(self, segments: np.ndarray) -> np.ndarray:
        """Return a mask of the columns covered by each segment's windows."""
        masks = sliding_window_view(
            np.pad(np.ones(self.width, bool), self.reach), self.width
        )
        return (
            masks[self.reach - segments["first"]]
            & masks[2 * self.reach - segments["last"].astype(np.intp)]
        )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans. The result is sorted by document and start offset."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    doc_base = np.cumsum(is_run_start(spans["doc_id"])) << 32
    max_end = np.maximum.accumulate(doc_base + spans["end"])
    is_start = doc_base + spans["start"] > np.append(0, max_end)[:-1]
    return make_spans(
        spans["doc_id"][is_start],
        spans["start"][is_start],
        (max_end - doc_base)[np.roll(is_start, -1)],
    )


def make_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(doc_ids), SPAN_DTYPE)
    spans["doc_id"], spans["start"], spans["end"] = doc_ids, starts, ends
    return spans


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _has_earlier_occurrence(
    group_ids: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag occurrences that have an earlier one in their group. Group ids must be less than ``len(group_ids)``."""
    first_doc, first_position = np.full((2, len(group_ids)), np.iinfo(np.int64).max)
    doc_ids = doc_ids.astype(np.int64)
    positions = positions.astype(np.int64)
    np.minimum.at(first_doc, group_ids, doc_ids)
    in_first_doc = doc_ids == first_doc[group_ids]
    np.minimum.at(first_position, group_ids[in_first_doc], positions[in_first_doc])
    return ~in_first_doc | (positions > first_position[group_ids])
