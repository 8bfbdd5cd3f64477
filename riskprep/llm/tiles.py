"""Pairwise comparison within groups, with bounded task size regardless of group size.

Each group is hash-partitioned into blocks. A tile is one block or a pair of blocks. Nearly all groups fit in one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskprep.frames import aggregate, with_columns, project
from riskprep.llm.batches import map_batches
from riskprep.llm.corpus import broadcast_if_small, staged
from riskprep.llm.ragged import run_offsets


def assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate each member (``group``, ``doc_id``, ``load``, ``settled``) to every ``tile`` it belongs to.

    Members flagged ``settled`` need not be compared with each other, so their blocks are paired only with unsettled
    blocks. Every other pair in a group is compared in exactly one tile, where the product of their ``side`` values is
    not positive.
    """
    block_counts = aggregate(
        members,
        ["group"],
        n_open=f"ceil(sum(if(settled, 0, load)) / {block_load})",
        n_settled=f"ceil(sum(if(settled, load, 0)) / {block_load})",
    )
    replicated = with_columns(
        members.join(
            broadcast_if_small(staged(block_counts.filter("n_open > 0"), "blocks")),
            "group",
        ),
        block="if(settled, n_open + pmod(xxhash64(doc_id), n_settled), pmod(xxhash64(doc_id), n_open))",
        partner="explode(sequence(0L, n_open + if(settled, 0, n_settled) - 1))",
    )
    tile_expr = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return project(
        replicated,
        *members.columns,
        tile=tile_expr,
        side="tinyint(sign(block - partner))",
    )


def map_tiles(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete tiles, passing each batch and the offsets of its tiles."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence[Any]]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(batch["group"].to_numpy(), batch["tile"].to_numpy())[
                :-1
            ]
            if len(offsets) > 1:
                yield kernel(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield kernel(batch, np.array([0, len(batch)]))

    return map_batches(
        df.repartition("group", "tile").sortWithinPartitions("group", "tile"),
        process_partition,
        schema,
    )
