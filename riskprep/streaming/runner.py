"""Helpers for writing streams to workspace tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskprep.frames import create_small_dataframe
from riskprep.sources.merge_table import MergeTable
from riskprep.sources.workspace import Workspace

# Defaults that the session can override. RocksDB is used because state without a watermark would outgrow the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` limits the size of each micro-batch. With an ``interval`` such as '1 minute', the job
    polls for new files until it is stopped; without one, it processes all available data and then terminates.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Unlike batch queries, streaming queries do no partial deduplication before the shuffle. Deduplicating each
    Arrow batch first prevents a burst of duplicates, such as from a stuck monitor, from causing task skew.
    """

    def is_first_in_batch(key_structs: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_structs))
        indexed_keys = pa.Table.from_struct_array(key_structs).append_column(
            "place", pa.array(row_indices)
        )
        first_occurrences = indexed_keys.group_by(
            list(keys), use_threads=False
        ).aggregate([("place", "min")])
        return pa.array(np.isin(row_indices, first_occurrences["place_min"]))

    # Only the key columns are sent to the Python worker, in the same call as any model scoring UDF.
    is_first = F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(
        F.struct(*keys)
    )
    return (
        stream_df.withColumn("is_first", is_first)
        .filter("is_first")
        .drop("is_first")
        .dropDuplicates(list(keys))
    )


def append_to_table(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    trigger: Pace,
    partition_by: str | None = None,
) -> DataFrame:
    """Append a stream to a Parquet table through Spark's file sink, and return the table."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", workspace.path(name)
    )
    _run_query(
        writer.partitionBy(partition_by) if partition_by else writer,
        workspace,
        name,
        trigger,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(workspace.path(name))


def merge_into_table(
    stream_df: DataFrame,
    table: MergeTable,
    transform: Callable[[DataFrame, int], DataFrame],
    trigger: Pace,
) -> DataFrame:
    """Merge ``transform(batch_df, batch_id)`` into a table for each micro-batch, and return the table."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_merged(batch_id):
            # A batch replayed after a restart must still be fully consumed so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_id, transform(batch_df, batch_id))

    _run_query(
        stream_df.writeStream.foreachBatch(merge_batch),
        table.workspace,
        table.name,
        trigger,
    )
    if not table.exists():
        merge_batch(
            create_small_dataframe(
                stream_df.sparkSession, [], stream_df.schema.toDDL()
            ),
            -1,
        )
    return table.read()


def _run_query(
    writer: DataStreamWriter, workspace: Workspace, name: str, trigger: Pace
) -> None:
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", workspace.path(f"progress/{name}")
    ).trigger(**trigger_options)

    # A query copies the session config at startup, so the defaults can be unset as soon as it has started.
    conf = workspace.spark.conf
    missing_settings = [
        setting for setting in _STATE_SETTINGS if conf.get(setting, None) is None
    ]
    try:
        for setting in missing_settings:
            conf.set(setting, _STATE_SETTINGS[setting])
        query = writer.start()
    finally:
        for setting in missing_settings:
            conf.unset(setting)
    try:
        query.awaitTermination()
    finally:
        query.stop()
