"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._new_path(self.path)).toUri().toASCIIString()

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._new_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file with this name exists."""
        return self._fs.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_pending-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(posixpath.join(self.path, name))

    def _child(self, name: str):
        return self._new_path(posixpath.join(self.path, name))


class TemporaryFolder(Folder):
    """A new, uniquely named temporary directory. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(
            spark, posixpath.join(parent_dir, f"{label}-{uuid.uuid4().hex}")
        )
        self._made = self._new_path(self.path)
        self.make()

    def remove(self) -> None:
        """Recursively delete the directory created by this instance."""
        self._fs.delete(self._made, True)
