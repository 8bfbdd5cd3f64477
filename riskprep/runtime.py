"""Spark runtime utilities: size thresholds, shared scratch space, checkpointing and concurrency."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class PlanThreshold:
    """A size threshold at which an operator switches execution plan. It does not affect results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


ROWS_PER_TASK = PlanThreshold("spark.riskprep.rowsPerTask", 500_000)
MAX_COLLECTED_ROWS = PlanThreshold("spark.riskprep.maxCollectedRows", 100_000)
MAX_BROADCAST_BYTES = PlanThreshold("spark.riskprep.maxBroadcastBytes", 64 << 20)
MAX_INLINED_ITEMS = PlanThreshold("spark.riskprep.maxInlinedItems", 256)
MERGE_BUCKETS = PlanThreshold("spark.riskprep.mergeBuckets", 16)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, which has a single machine, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskprep-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/riskprep/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row work.

    Large tables already have many more partitions than cores and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores)
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
