"""Vectorised hash functions. All are deterministic, so task retries produce the same results."""

from __future__ import annotations

import numpy as np

from riskprep.llm.ragged import offsets_of, ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, up to and including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span in ``data``."""
    blocks = sliding_uint64(data)
    hashes = splitmix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(extra_blocks ^ splitmix64(offsets)), offsets_of(n_extra_blocks)[:-1]
    )
    return hashes


def compute_minhashes(
    hashes: np.ndarray, starts: np.ndarray, n_functions: int
) -> np.ndarray:
    """Compute MinHashes of the non-empty sets beginning at ``starts``: one row per hash function, one column per set."""
    hashes32 = hashes.astype(np.uint32)
    permuted = np.empty_like(hashes32)
    minhashes = np.empty((n_functions, len(starts)), np.uint32)
    for multiplier, row in zip(
        splitmix64(np.arange(n_functions)).astype(np.uint32) | 1, minhashes, strict=True
    ):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    return minhashes
