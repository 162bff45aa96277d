"""Minimal file system operations for any storage the Spark session can access."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's name, full URI and size in bytes."""

    name: str
    uri: str
    size: int


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str | None = None) -> bool:
        """Return whether this path exists or, if ``name`` is given, whether that child does."""
        return self._system.exists(
            self._new_path(self._path, name) if name else self._path
        )

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for other storage."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else ()
        return sorted(status.getPath().getName() for status in statuses)

    def files(self) -> list[FileEntry]:
        """List this file, or the files directly in this folder, sorted by name."""
        statuses = (
            status for status in self._system.listStatus(self._path) if status.isFile()
        )
        uris_and_sizes = (
            (status.getPath().toString(), status.getLen()) for status in statuses
        )
        return sorted(
            FileEntry(uri.rpartition("/")[2], uri, size) for uri, size in uris_and_sizes
        )

    def remove_at_exit(self) -> None:
        """Mark this temporary folder for deletion when the session's JVM exits."""
        self._system.deleteOnExit(self._path)

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, folder: str, name: str, text: str) -> bool:
        """Publish a new subfolder containing one small file. Return False if it already exists.

        On some file systems a rename can overwrite a file, but never a non-empty folder. If two
        jobs race to publish the same folder, only one therefore reads back its own text.
        """
        temp_dir = self._new_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._system.create(self._new_path(temp_dir, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        renamed = self._system.rename(temp_dir, self._new_path(self._path, folder))
        return renamed and self.read_text(f"{folder}/{name}") == text
