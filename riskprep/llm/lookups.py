"""Run NumPy kernels against lookup tables that are too large to broadcast.

Each chunk of texts emits the keys it needs, and a join fetches only the matching entries. Task memory therefore
scales with the chunk size rather than the size of the lookup tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskprep.frames import project, union_all
from riskprep.llm.batches import with_kernel_columns, map_batches
from riskprep.llm.corpus import staged
from riskprep.llm.ragged import run_offsets

# A chunk's matching rows from each lookup table, unordered, keyed by the name of the table's join key column.
LookupEntries = dict[str, pa.Table]
KeyKernel = Callable[[pa.RecordBatch, LookupEntries], np.ndarray]


@dataclass(frozen=True)
class ChunkedLookup:
    """Staged input rows and the lookup entries joined so far, both tagged with a ``chunk`` id."""

    rows: DataFrame
    entries: dict[str, DataFrame]

    @classmethod
    def of(cls, df: DataFrame) -> ChunkedLookup:
        """Chunk the input, using each chunk's first row id as its chunk id. Requires a non-null ``text`` column."""
        indexed = with_kernel_columns(
            df, "text", lambda texts: [np.arange(len(texts))], "place long"
        )
        return cls(
            staged(
                project(
                    indexed, *df.columns, chunk="monotonically_increasing_id() - place"
                ),
                "chunks",
            ),
            {},
        )

    def joined(self, **lookups: tuple[DataFrame, KeyKernel]) -> ChunkedLookup:
        """Join more lookup tables. Each keyword maps a join key to its table and a function extracting a chunk's keys."""
        new_entries = {
            key: self._look_up(key, lookup_df, get_keys)
            for key, (lookup_df, get_keys) in lookups.items()
        }
        return ChunkedLookup(self.rows, self.entries | new_entries)

    def map(
        self,
        kernel: Callable[[pa.RecordBatch, LookupEntries], Sequence[Any]],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each chunk and its lookup entries, and return the resulting columns.

        If no table has been joined, there is no shuffle, so a chunk may be split across several kernel calls.
        """
        if not self.entries:
            return map_batches(
                self.rows,
                lambda batches: (
                    kernel(batch, {}) for batch in _split_by_chunk(batches)
                ),
                schema,
            )
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        join_keys = list(self.entries)

        def apply_kernel(chunk: pa.Table, matches: pa.Table) -> pa.Table:
            entries = {
                key: matches.filter(matches[key].is_valid()) for key in join_keys
            }
            return pa.table(
                list(kernel(pa.concat_batches(chunk.to_batches()), entries)),
                schema=arrow_schema,
            )

        entries_by_chunk = union_all(self.entries.values()).groupBy("chunk")
        return (
            self.rows.groupBy("chunk")
            .cogroup(entries_by_chunk)
            .applyInArrow(apply_kernel, schema)
        )

    def _look_up(
        self, key: str, lookup_df: DataFrame, get_keys: KeyKernel
    ) -> DataFrame:
        def emit_keys(
            chunk: pa.RecordBatch, entries: LookupEntries
        ) -> tuple[np.ndarray, np.ndarray]:
            distinct_keys = pd.unique(get_keys(chunk, entries))
            return np.full(len(distinct_keys), chunk["chunk"][0].as_py()), distinct_keys

        return staged(
            self.map(emit_keys, f"chunk long, {key} long")
            .join(lookup_df, key)
            .distinct(),
            f"{key}-entries",
        )


def _split_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches at chunk boundaries."""
    for batch in batches:
        for start, stop in pairwise(run_offsets(batch["chunk"].to_numpy())):
            yield batch[start:stop]
