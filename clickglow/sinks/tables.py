"""Versioned Parquet tables with idempotent writes.

Plain Parquet has no transactions, so each write goes to its own directory,
``<table>/<version>_<attempt>``, and is committed with a marker file. Readers use the latest
committed attempt of each version. Failed writes are therefore invisible, a retry supersedes the
earlier attempt, and files that a reader may be using are never overwritten.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickglow.plans.groups import latest
from clickglow.sources.files import Folder, ManagedFolder

# Commit markers: an append adds to earlier versions, while a snapshot supersedes them.
_APPEND_MARKER = "_FINISHED_ADDITION"
_SNAPSHOT_MARKER = "_FINISHED_SNAPSHOT"

# Append-only tables never trigger cleanup, so cap the write history to bound memory use.
_MAX_TRACKED_WRITES = 10_000


class VersionedTable:
    """A table consisting of its latest snapshot and all subsequent appends.

    Superseded directories written by this instance are deleted one snapshot later, which bounds
    storage for long-running streams. The table owner must clean up directories from earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema: StructType | None = None
        self._written: deque[tuple[int, ManagedFolder]] = deque(
            maxlen=_MAX_TRACKED_WRITES
        )
        self._last_snapshot = -1

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Append ``rows`` as ``version`` and return the stored rows. Usable with ``foreachBatch``."""
        return self._write(rows, version, _APPEND_MARKER)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table contents with ``rows`` and return the stored rows."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        snapshot = self._write(rows, version, _SNAPSHOT_MARKER)
        if version > self._last_snapshot:
            while self._written[0][0] < self._last_snapshot:
                self._written.popleft()[1].discard()
            self._last_snapshot = version
        return snapshot

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._finished())

    def read(self) -> DataFrame:
        """Read the current table contents."""
        paths = []
        for _, (path, marker) in sorted(self._finished().items(), reverse=True):
            paths.append(path)
            if marker == _SNAPSHOT_MARKER:
                break
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return self._load(paths)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows written in ``version``."""
        return self._load([self.path_of(version)])

    def path_of(self, version: int) -> str:
        """Return the path of the Parquet directory for ``version``."""
        path, _ = self._finished(str(version))[version]
        return path

    def _write(self, rows: DataFrame, version: int, marker: str) -> DataFrame:
        attempt_dir = ManagedFolder(
            self._spark, self._folder.path, f"{version}_{time.time_ns()}"
        )
        rows.write.mode("append").parquet(attempt_dir.path)
        attempt_dir.touch(marker)
        self._schema = rows.schema
        self._written.append((version, attempt_dir))
        return self._load([attempt_dir.path])

    def _finished(self, version_glob: str = "*") -> dict[int, tuple[str, str]]:
        commits = (
            name.split("/")
            for name in self._folder.find(f"{version_glob}_*/_FINISHED_*")
        )
        return {
            int(attempt_dir.split("_")[0]): (
                f"{self._folder.path}/{attempt_dir}",
                marker,
            )
            for attempt_dir, marker in commits
        }

    def _load(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, as ordered by ``order_by``.

    An upsert writes only the incoming rows, so its cost is independent of table size. Every
    ``compact_every`` batches, the table is compacted into a snapshot to keep reads fast. Rows are
    deduplicated by their ordering values, so out-of-order or replayed batches give the same result.
    ``retention_filter`` optionally selects the rows to keep during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        compact_every: int = 50,
        retention_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._table = VersionedTable(spark, path)
        self._keys = keys
        self._newness = order_by
        self._compact_every = compact_every
        self._retain = retention_filter or (lambda rows: rows)
        self._versions = count(max(self._table.versions(), default=0) + 1)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of rows. Usable as a ``foreachBatch`` callback.

        ``batch_id`` is ignored: it resets with a new checkpoint, while table versions keep rising.
        """
        version = next(self._versions)
        self._table.append(rows, version)
        if version % self._compact_every == 0:
            self._table.replace(self._retain(self.read()), version)

    def compact(self) -> None:
        """Compact the table into a snapshot immediately."""
        self._table.replace(self._retain(self.read()), next(self._versions))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return latest(self._table.read(), self._keys, self._newness)
