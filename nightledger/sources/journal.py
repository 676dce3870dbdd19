"""The warehouse commit log: numbered JSON entries that list each table's data folders."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentRunError(RuntimeError):
    """Raised when another run has committed to the warehouse since this run opened it."""


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


class Journal:
    """Reads and appends entries via the Hadoop FileSystem API, so any Spark path is supported."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._folder = f"{root}/_journal"

    def latest(self) -> dict | None:
        names = [name for name in self.children(self._folder) if name.endswith(".json")]
        if not names:
            return None
        stream = self._files.open(self._path(f"{self._folder}/{max(names)}"))
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def add(self, entry: dict) -> None:
        """Commit an entry atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{self._folder}/{uuid.uuid4().hex}.draft")
        final_path = self._path(f"{self._folder}/{entry['number']:012d}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise ConcurrentRunError(
                f"{self._folder} already has entry {entry['number']}"
            )

    def children(self, folder: str) -> list[str]:
        """List the names in a warehouse folder, or return an empty list if it does not exist."""
        path = self._path(folder)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]
