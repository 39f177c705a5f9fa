"""Read and write small control files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A Hadoop FileSystem API wrapper for a folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        prefix = f"{self.uri}/"
        paths = (entry.getPath().toString() for entry in self._matching(pattern))
        return [path.removeprefix(prefix) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last entry matching a glob pattern, or None if none match."""
        entries = self._matching(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path_of(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> bool:
        """Write a file atomically by renaming a temp file. Return False if the target exists."""
        temp_path = self._path_of(self._path, f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        target_path = self._path_of(self._path, name)
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _matching(self, pattern: str):
        return self._files.globStatus(self._path_of(self._path, pattern)) or []
