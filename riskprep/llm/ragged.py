"""NumPy helpers for ragged arrays: variable-length lists stored as a flat values array and row offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Return a zero-copy view of the bytes of an Arrow string or binary array. The input must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build a ragged array from an Arrow array of numeric lists. The input must not contain nulls."""
        return cls(
            lists.flatten().to_numpy(), offsets_of(lists.value_lengths().to_numpy())
        )

    @classmethod
    def concatenate(cls, arrays: list[Ragged]) -> Ragged:
        sizes = np.concatenate([array.sizes for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), offsets_of(sizes)
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return row_indices_of(self.sizes)

    def at(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return Ragged(self.values[ranges(starts, sizes)], offsets_of(sizes))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self.starts), np.result_type(self.values, np.int64))
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.starts[is_nonempty], dtype=totals.dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_indices_of(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal consecutive rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))
