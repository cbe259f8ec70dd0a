"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# File systems that support atomic directory renames.
_ATOMIC_SCHEMES = ("file", "hdfs")


def to_glob_pattern(path: str) -> str:
    """Return a glob pattern that matches exactly ``path``.

    The streaming file source expects a plain path to be an existing directory, whereas a glob
    may also match a single file or nothing at all.
    """
    return f"{_escape_glob(path[:-1])}[{path[-1]}]"


class Folder:
    """A directory on any file system accessible to Spark. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(root).toString()

    @property
    def moves_atomically(self) -> bool:
        return self.path.partition(":")[0] in _ATOMIC_SCHEMES

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = (
            self._system.globStatus(
                self._hadoop_path(f"{_escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._system.create(self._child(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory."""
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._hadoop_path(self.path))

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A newly created, uniquely named directory. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def discard(self) -> None:
        """Recursively delete the directory created by this instance."""
        self._system.delete(self._hadoop_path(self.path), True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._hadoop_path(self.path))


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
