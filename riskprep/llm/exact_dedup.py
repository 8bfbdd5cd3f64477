"""Sort-based exact deduplication.

Texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent, and each text is
compared in full with the previous one. The partition key ends with the id, so a heavily duplicated text is spread over
many partitions to avoid skew. Runs at partition boundaries are then merged by comparing their texts as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskprep.llm.corpus import staged
from riskprep.llm.ragged import row_indices_of

# A range boundary stores a prefix of this many bytes plus the text's digest, so its size is independent of text length.
_SPLITTER_BYTES = 48
_RUN_SCHEMA = "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, edge_no long, edge_content binary"


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    Exactly one row is kept per group of byte-identical normalised texts: the one with the smallest or largest id,
    according to ``keep``. Null text is treated as empty, and texts are compared in full regardless of length. Identical
    rows count as ordinary duplicates. A row with a null id is kept only if every id in its group is null. Other columns
    are ignored, and empty input returns an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    sort_order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = (normalise(text) if normalise else text).cast("binary")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), content.alias("content")
    ).withColumns(
        {
            "lead": F.substring("content", 1, _SPLITTER_BYTES),
            "text_sha256": F.sha2("content", 256),
        }
    )
    sorted_docs = (
        keyed_docs.repartitionByRange("lead", "text_sha256", sort_order("doc_id"))
        .sortWithinPartitions("lead", "text_sha256", "content", sort_order("doc_id"))
        .select("doc_id", "text_sha256", "content")
    )
    return _merge_boundary_runs(
        staged(sorted_docs.mapInArrow(_mark_duplicate_runs, _RUN_SCHEMA), "sorted-runs")
    )


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of identical texts in a sorted partition. Rows of an unfinished run are buffered without their text."""
    first_boundary_id = 2 * TaskContext.get().partitionId()
    boundary_id = first_boundary_id
    pending_rows = []
    pending_content = None
    for batch in batches:
        content = batch["content"]
        rows = batch.drop_columns("content")
        if pending_content is None:
            pending_content = content[0].as_py()
        is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(
            np.append(content[0].as_py() != pending_content, is_new_run)
        )
        if len(starts):
            yield _build_run_batch(
                pa.concat_batches([*pending_rows, rows[: starts[0]]]),
                [0],
                boundary_id,
                pending_content,
            )
            yield _build_run_batch(
                rows[starts[0] : starts[-1]], starts[:-1] - starts[0]
            )
            boundary_id = None
            pending_rows = []
            pending_content = content[starts[-1]].as_py()
            rows = rows[starts[-1] :]
        # Copy the rows, since a slice would keep the batch's texts in memory.
        pending_rows.append(rows.take(np.arange(len(rows))))
    if pending_rows:
        yield _build_run_batch(
            pa.concat_batches(pending_rows), [0], first_boundary_id + 1, pending_content
        )


def _build_run_batch(
    rows: pa.RecordBatch,
    starts: np.ndarray | list[int],
    edge_no: int | None = None,
    content: bytes | None = None,
) -> pa.RecordBatch:
    """Build the output batch for complete runs. A run at a partition boundary also stores its text in its first row."""
    sizes = np.diff(starts, append=len(rows))
    run_indices = row_indices_of(sizes)
    first_row_indices = np.asarray(starts)[run_indices]
    boundary_content = pa.array([] if edge_no is None else [content], pa.binary())
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "text_sha256": rows["text_sha256"],
            "keep_id": rows["doc_id"].take(first_row_indices),
            "group_size": sizes[run_indices],
            "kept": first_row_indices == np.arange(len(rows)),
            "edge_no": pa.repeat(pa.scalar(edge_no, pa.int64()), len(rows)),
            "edge_content": pa.concat_arrays(
                [
                    boundary_content,
                    pa.nulls(len(rows) - len(boundary_content), pa.binary()),
                ]
            ),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that span partitions. Each partition has at most two boundary runs, which bounds the broadcast size."""
    content_window = Window.partitionBy("edge_content")
    ordered_window = content_window.orderBy("edge_no")
    boundary_runs = runs.filter(F.col("edge_content").isNotNull()).select(
        "edge_no",
        F.first("keep_id").over(ordered_window).alias("united_keep_id"),
        F.sum("group_size").over(content_window).alias("united_size"),
        (F.row_number().over(ordered_window) == 1).alias("comes_first"),
    )
    return runs.join(F.broadcast(boundary_runs), "edge_no", "left").select(
        "doc_id",
        F.coalesce("united_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("united_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("comes_first", F.lit(True))).alias("kept"),
        "text_sha256",
    )
