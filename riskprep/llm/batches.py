"""Helpers for applying numpy kernels to a DataFrame's text column in small chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskprep.llm.ragged import offsets_of

CHUNK_ROWS = 4096
CHUNK_BYTES = 1 << 19


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for kernels, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``CHUNK_ROWS`` texts and ``max_bytes``. An oversized text gets its own slice, unsplit."""
    offsets = offsets_of(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields sequences of columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in kernel(batches)
        )

    return df.mapInArrow(apply_kernel, schema)


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence[Any]], schema: str
) -> DataFrame:
    """Apply a kernel to each chunk of rows and return its output columns. Requires a non-null ``text`` column."""
    return map_batches(
        df,
        lambda batches: (
            kernel(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ),
        schema,
    )


def with_kernel_columns(
    df: DataFrame,
    text_column: str,
    kernel: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that a kernel computes from each text, replacing existing columns with the same names.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(kernel(texts[chunk])), schema=arrow_schema)
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not evaluate it a second time for a filter on its result.
    result_struct = F.arrow_udf(
        apply_kernel, StructType.fromDDL(schema)
    ).asNondeterministic()(sanitize_text(text_column))
    temp_column = f"result_{uuid.uuid4().hex}"
    fields = {name: F.col(temp_column)[name] for name in arrow_schema.names}
    return (
        df.withColumn(temp_column, result_struct).withColumns(fields).drop(temp_column)
    )
