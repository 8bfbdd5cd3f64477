"""A keyed table maintained by upserting numbered increments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from riskprep.frames import aggregate, project
from riskprep.runtime import MERGE_BUCKETS, materialize
from riskprep.sources.workspace import Workspace

# A stored part is compacted with new rows unless its input row count exceeds theirs by more than this factor.
_COMPACTION_RATIO = 2


@dataclass(frozen=True)
class MergeTable:
    """A table with one row per key, where each increment is applied as an upsert.

    ``rules`` maps each non-key column to the SQL aggregate that combines a key's rows, such as ``max(x)`` or
    ``sum(n)``. Rows are hash-partitioned into buckets by the first key, and a merge reads and writes only the
    affected buckets. Only parts of comparable size are compacted, so the number of parts per bucket and of
    rewrites per row both grow logarithmically with the table's history. The increment number and active parts
    are committed atomically with the data: an increment is either merged and recorded, or neither.
    """

    workspace: Workspace
    name: str
    keys: Sequence[str]
    rules: Mapping[str, str]

    def exists(self) -> bool:
        return self.workspace.has(self.name)

    def has_merged(self, increment_no: int) -> bool:
        """Return whether the increment has been merged. Assumes increments are merged in ascending order."""
        return self.exists() and increment_no <= self._notes()["increment_no"]

    def merge(self, increment_no: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Does nothing if the increment is already merged."""
        if self.has_merged(increment_no):
            return
        df = materialize(df)
        metadata = self._notes()
        new_version = self.workspace.next_version(self.name)
        parts_to_compact = []
        for bucket, n_rows in self._bucket_sizes(df, metadata).items():
            parts = metadata["parts"][bucket]
            while parts and parts[-1]["n_rows"] <= _COMPACTION_RATIO * n_rows:
                parts_to_compact.append((parts[-1]["version"], bucket))
                n_rows += parts.pop()["n_rows"]
            parts.append({"version": new_version, "n_rows": n_rows})
        if parts_to_compact:
            df = self._combine(
                self.workspace.read_partitions(
                    self.name, "bucket", parts_to_compact
                ).unionByName(df)
            )
        bucketed_df = self._with_bucket(df, metadata).hint("rebalance", "bucket")
        self.workspace.write(
            self.name,
            bucketed_df,
            partition_by="bucket",
            notes=metadata | {"increment_no": increment_no},
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed merge. If ``near`` is given, read only the buckets its rows hash to."""
        metadata = self._notes()
        buckets = (
            range(len(metadata["parts"]))
            if near is None
            else self._bucket_sizes(near, metadata)
        )
        parts_to_read = [
            (part["version"], bucket)
            for bucket in buckets
            for part in metadata["parts"][bucket]
        ]
        df = self.workspace.read_partitions(self.name, "bucket", parts_to_read)
        return (
            self._combine(df)
            if any(len(metadata["parts"][bucket]) > 1 for bucket in buckets)
            else df
        )

    def _notes(self) -> dict[str, Any]:
        """Return the table metadata. ``parts`` lists each bucket's active versions and their input row counts."""
        if self.exists():
            return self.workspace.notes(self.name)
        return {"parts": [[] for _ in range(MERGE_BUCKETS.of(self.workspace.spark))]}

    def _with_bucket(self, df: DataFrame, metadata: Mapping[str, Any]) -> DataFrame:
        return project(
            df,
            "*",
            bucket=f"int(pmod(xxhash64({self.keys[0]}), {len(metadata['parts'])}))",
        )

    def _bucket_sizes(
        self, df: DataFrame, metadata: Mapping[str, Any]
    ) -> dict[int, int]:
        return dict(
            aggregate(
                self._with_bucket(df, metadata), ["bucket"], n_rows="count(*)"
            ).collect()
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return aggregate(df, self.keys, **self.rules)
