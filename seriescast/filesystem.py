"""Lightweight metadata operations on the file system configured for the Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return ``path`` with its scheme and authority, so it resolves the same on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List entry names in ``directory`` non-recursively; empty if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising an error if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if ``path`` already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
