"""Training data binned to one byte per feature, for tree learners that make many passes over it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskprep.arrays import list_array_to_matrix
from riskprep.frames import aggregate, project
from riskprep.learners.base import TrainingSet
from riskprep.runtime import materialize
from riskprep.schema import LABEL

# Matches Spark ML's default maxBins. Each feature value is encoded as 2 * bin index + row label.
N_BINS = 32
N_CODES = 2 * N_BINS

# Sized so that a block's codes fit in the CPU cache and a task's blocks fit in memory.
_BLOCK_CODES = 3 << 18
_MIN_BLOCK_ROWS = 1024
_CODES_PER_TASK = 64 << 20
_MAX_SUMMARY_VALUES = 8 * N_BINS


@dataclass(frozen=True)
class BinnedTrainingSet:
    """A binned training set, stored as ``blocks`` of row-major ``codes``.

    ``thresholds[i, b]`` is the upper edge of bin b for feature i. Each block is keyed by ``partition_no`` and
    ``block_no``, and contains the same rows on any cluster.
    """

    blocks: DataFrame
    thresholds: np.ndarray

    @classmethod
    def of(cls, training_set: TrainingSet) -> BinnedTrainingSet:
        rows_per_block = max(_MIN_BLOCK_ROWS, _BLOCK_CODES // training_set.n_inputs)
        thresholds = _compute_bin_thresholds(training_set.rows, rows_per_block)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_no, block in enumerate(_iter_blocks(batches, rows_per_block)):
                columns = zip(
                    thresholds, list_array_to_matrix(block["inputs"]).T, strict=True
                )
                bins = np.array(
                    [edges.searchsorted(values) for edges, values in columns],
                    dtype=np.uint8,
                )
                codes = 2 * bins + block[LABEL].to_numpy().astype(np.uint8)
                block_key = {
                    "partition_no": block["partition_no"][0].as_py(),
                    "block_no": block_no,
                }
                yield pa.RecordBatch.from_pylist(
                    [block_key | {"codes": codes.T.tobytes()}]
                )

        rows = project(
            training_set.rows, LABEL, "inputs", partition_no="spark_partition_id()"
        )
        blocks_df = rows.mapInArrow(
            encode_partition, "partition_no bigint, block_no bigint, codes binary"
        )
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(
            training_set.n_rows * training_set.n_inputs / (n_cores * _CODES_PER_TASK)
        )
        repartitioned_df = blocks_df.repartitionById(
            n_tasks, (blocks_df.partition_no + blocks_df.block_no).cast("int")
        )
        return cls(materialize(repartitioned_df), thresholds)


def _compute_bin_thresholds(rows: DataFrame, rows_per_block: int) -> np.ndarray:
    """Return the upper edges of approximately equal-frequency bins per feature. Unused bins have infinite edges."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, rows_per_block):
            matrix = list_array_to_matrix(block["inputs"]).astype(float, copy=False)
            if not np.isfinite(matrix).all():
                raise ValueError("Inputs must not be null, NaN or infinite.")
            values, counts = zip(*map(_summarize_column, matrix.T), strict=True)
            input_no = np.arange(len(values)).repeat([*map(len, values)])
            yield pa.record_batch(
                {
                    "input_no": input_no,
                    "value": np.concatenate(values),
                    "n": np.concatenate(counts),
                }
            )

    def compute_feature_edges(summary: pa.Table) -> pa.Table:
        summary = summary.sort_by("value")
        edges = _compute_bin_edges(summary["value"].to_numpy(), summary["n"].to_numpy())
        return pa.table({"input_no": summary["input_no"][:1], "ends": [edges]})

    summaries_df = rows.select("inputs").mapInArrow(
        summarize_partition, "input_no bigint, value double, n bigint"
    )
    merged_df = aggregate(summaries_df, ["input_no", "value"], n="sum(n)")
    edges_df = merged_df.groupBy("input_no").applyInArrow(
        compute_feature_edges, "input_no bigint, ends array<double>"
    )
    return list_array_to_matrix(edges_df.toArrow().sort_by("input_no")["ends"])


def _summarize_column(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts. At high cardinality, values are rounded up to the next quantile."""
    values, counts = np.unique(column, return_counts=True)
    if len(values) <= _MAX_SUMMARY_VALUES:
        return values, counts
    ranks = counts.cumsum()
    quantile_indices = np.unique(
        ranks.searchsorted(np.linspace(0, len(column), _MAX_SUMMARY_VALUES))
    )
    return values[quantile_indices], np.diff(ranks[quantile_indices], prepend=0)


def _compute_bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent values. If there are too many, keep the one nearest each quantile."""
    edges = values[:-1] / 2 + values[1:] / 2
    if len(edges) >= N_BINS:
        ranks = counts.cumsum()[:-1]
        target_ranks = np.arange(1, N_BINS) * counts.sum() / N_BINS
        edges = edges[
            np.unique(np.searchsorted((ranks[:-1] + ranks[1:]) / 2, target_ranks))
        ]
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def _iter_blocks(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Yield a partition in blocks of ``n_rows``, regardless of Arrow batch size. The last block may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= n_rows:
            rows = pa.Table.from_batches(buffer)
            yield rows.slice(0, n_rows)
            buffer = rows.slice(n_rows).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
