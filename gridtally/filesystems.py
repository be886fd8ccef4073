"""Filesystem operations not covered by DataFrame readers and writers."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through Spark's Hadoop FileSystem. File names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._root).toString()

    def size(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names matching a glob pattern, in ascending order."""
        return [
            self._name_of(status, pattern)
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)``, if any, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return self._name_of(statuses[-1], pattern) if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        return self._fs.rename(self._child(name), self._child(new_name))

    def _child(self, name: str):
        return self._new_path(self._root, name)

    @staticmethod
    def _name_of(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().rsplit("/", pattern.count("/") + 1)[1:]
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that tasks resolve it the same way Spark does."""
    return path.rstrip("/") if urlsplit(path).scheme else Folder(spark, path).uri


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified URI. For use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
    return arrow_fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
