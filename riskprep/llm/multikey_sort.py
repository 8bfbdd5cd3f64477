"""Multikey quicksort (Bentley and Sedgewick, 1997) and longest common prefixes for fixed-length byte strings."""

from __future__ import annotations

import numpy as np


def multikey_ranks(*key_parts: np.ndarray) -> np.ndarray:
    """Rank each string by the number of smaller strings. Strings are rows of the horizontally stacked byte matrices.

    Each partition is split three ways on an eight-byte symbol, and only strings equal to the pivot advance to the next
    symbol. All partitions are split in the same iteration, which replaces recursion with a vectorised loop.
    """
    symbols = _symbols(key_parts)
    n_strings, n_symbols = symbols.shape
    ranks = np.empty(n_strings, np.int64)
    rows = np.random.default_rng(0).permutation(n_strings)
    partition_ids = np.zeros(n_strings, np.intp)
    keys = symbols[rows, 0]
    starts, depths = np.zeros((2, 1), np.int64)
    while len(rows):
        # The rows are shuffled, so the last row of each partition is a random pivot.
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = keys
        row_pivots = pivots[partition_ids]
        is_equal = keys == row_pivots
        bucket_ids = 3 * partition_ids + 2 * (keys > row_pivots) + is_equal

        sizes = np.bincount(bucket_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        depths = (depths[:, None] + (0, 1, 0)).ravel()
        is_active = (sizes.ravel() > 1) & (depths < n_symbols)
        if not (is_pending := is_active[bucket_ids]).all():
            done = np.flatnonzero(~is_pending)
            pending = np.flatnonzero(is_pending)
            ranks[rows[done]] = starts[bucket_ids[done]]
            rows = rows[pending]
            bucket_ids = bucket_ids[pending]
            keys = keys[pending]
            is_equal = is_equal[pending]

        equal_indices = np.flatnonzero(is_equal)
        keys[equal_indices] = symbols[
            rows[equal_indices], depths[bucket_ids[equal_indices]]
        ]
        partition_ids = (np.cumsum(is_active) - 1)[bucket_ids]
        starts = starts[is_active]
        depths = depths[is_active]
    return ranks


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each row of a byte matrix and the previous row; 0 for the first row."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


def _symbols(key_parts: tuple[np.ndarray, ...]) -> np.ndarray:
    width = sum(part.shape[1] for part in key_parts)
    padded = np.zeros((len(key_parts[0]), width + -width % 8), np.uint8)
    np.concatenate(key_parts, axis=1, out=padded[:, :width])
    return padded.view("<u8").byteswap(inplace=True)
