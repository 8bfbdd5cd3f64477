"""Versioned storage for a job's output directory.

Each write adds a new version instead of overwriting: ``<root>/<name>/version=1/`` contains a table's
data files, and the manifest ``<root>/<name>/version=1.json``, written last, commits the version.
Readers use the latest committed version. An interrupted job therefore leaves the previous output
readable, a restarted job can detect completed outputs, and no job ever deletes anything. Each output
supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskprep.frames import create_small_dataframe
from riskprep.runtime import new_shared_path
from riskprep.sources.folder import Folder

_VERSION = re.compile(r"version=(\d+)(\.json)?")

_CSV_DIALECT = {"header": "true", "escape": '"'}
# By default, Spark trims whitespace from CSV values on write.
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": "true"}}


@dataclass(frozen=True)
class Workspace:
    """Named, versioned tables and JSON documents under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None) -> Workspace:
        """Open a workspace at ``output_dir``, defaulting to a new path in the cluster's shared directory."""
        return cls(
            spark,
            (
                str(output_dir).rstrip("/")
                if output_dir
                else new_shared_path(spark, "output")
            ),
        )

    def for_run(self, run_id: str | None = None) -> Workspace:
        """Return the workspace for a run. Pass an existing ``run_id`` to resume it, or omit it to start a new run."""
        run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return Workspace(self.spark, self.path(f"runs/{run_id}"))

    def path(self, name: str, version: int | None = None) -> str:
        return (
            f"{self.root}/{name}"
            if version is None
            else f"{self.root}/{name}/version={version}"
        )

    def versions(self, name: str) -> list[int]:
        """List the committed versions of an output, oldest first."""
        return sorted(int(entry[1]) for entry in self._entries(name) if entry[2])

    def next_version(self, name: str) -> int:
        """Return the next version number, taking uncommitted writes into account."""
        return 1 + max((int(entry[1]) for entry in self._entries(name)), default=0)

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Write and commit a new version of a table, and return a DataFrame that reads it back."""
        version = self.next_version(name)
        options = _WRITE_OPTIONS.get(file_format, {})
        rows.write.save(
            self.path(name, version), file_format, partitionBy=partition_by, **options
        )
        manifest = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "notes": dict(notes or {}),
        }
        self._complete(name, version, manifest)
        return self._load(name, [version], manifest)

    def read(self, name: str, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the latest version of a table, or the union of the given versions."""
        versions = versions or [self._newest(name)]
        return self._load(name, versions, self.read_json(name, versions[-1]))

    def read_partitions(
        self, name: str, column: str, partitions: Sequence[tuple[int, Any]]
    ) -> DataFrame:
        """Read the given ``(version, value)`` partitions of a Parquet table partitioned by ``column``."""
        declared_schema = StructType.fromJson(self.read_json(name)["schema"])
        schema = StructType(
            [field for field in declared_schema if field.name != column]
        )
        paths = [
            f"{self.path(name, version)}/{column}={value}"
            for version, value in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema.toDDL())
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read the latest version of a Parquet table, inferring the schema from its files if it has any."""
        df = self.read(name)
        return (
            self.spark.read.parquet(self.path(name, self._newest(name)))
            if df.inputFiles()
            else df
        )

    def read_appended(self, name: str) -> DataFrame:
        """Read the union of all versions of an append-only table."""
        return self.read(name, self.versions(name))

    def notes(self, name: str, version: int | None = None) -> dict[str, Any]:
        """Return the ``notes`` metadata from the manifest of a table version."""
        return self.read_json(name, version)["notes"]

    def table_once(
        self, name: str, build: Callable[[], DataFrame], **options: Any
    ) -> DataFrame:
        """Read a table, building and writing it first if it has no committed version."""
        return (
            self.read(name) if self.has(name) else self.write(name, build(), **options)
        )

    def write_json(self, name: str, document: Any) -> None:
        """Write a new version of a small JSON document, such as a report, fitted statistics or a model."""
        self._complete(name, self.next_version(name), document)

    def read_json(self, name: str, version: int | None = None) -> Any:
        return json.loads(
            self._folder(name).read_text(
                f"version={version or self._newest(name)}.json"
            )
        )

    def json_once(self, name: str, build: Callable[[], Any]) -> Any:
        """Read a JSON document, building and writing it first if it has no committed version."""
        if not self.has(name):
            self.write_json(name, build())
        return self.read_json(name)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def _entries(self, name: str) -> list[re.Match[str]]:
        return [
            entry
            for entry in map(_VERSION.fullmatch, self._folder(name).names())
            if entry
        ]

    def _newest(self, name: str) -> int:
        if not (versions := self.versions(name)):
            raise FileNotFoundError(f"{self.path(name)} has no complete version")
        return versions[-1]

    def _complete(self, name: str, version: int, document: Any) -> None:
        self._folder(name).add_text(f"version={version}.json", json.dumps(document))

    def _load(
        self, name: str, versions: Sequence[int], manifest: Mapping[str, Any]
    ) -> DataFrame:
        paths = [self.path(name, version) for version in versions]
        schema = StructType.fromJson(manifest["schema"])
        options = dict(_READ_OPTIONS.get(manifest["format"], {}))
        if len(paths) > 1:
            options["basePath"] = self.path(name)
        df = self.spark.read.load(paths, manifest["format"], schema, **options)
        return df if df.columns == schema.names else df.selectExpr(*schema.names)
