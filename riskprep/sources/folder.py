"""Small text file I/O through the Hadoop FileSystem API, on HDFS, an object store or local disk."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Lists, reads and creates small files in a directory. Files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path_type(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, content: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path_type(self._path, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Could not add {target_path.toString()}")
