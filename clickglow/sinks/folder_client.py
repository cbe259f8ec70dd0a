"""File-backed store clients for dry runs whose output must be read back from a shared directory.

``FolderClient`` keeps one small file per user, so any task can look up a key. ``JournalClient``
appends to one file per task, for write-heavy runs whose output is read with Spark. Neither needs a
server, which suits dry runs and tests; production requires a real store client.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import time
import uuid
from collections.abc import Callable, Mapping
from itertools import count
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from clickglow.functions.store_layout import META_SUFFIX
from clickglow.plans.groups import latest
from clickglow.sources.files import Folder

_RECORD_SCHEMA = (
    "store_key string, scores map<string, double>, texts map<string, string>, ttl_s int, "
    "expires_ms long"
)


def read_journal_keys(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest state of each key in the journals at ``path``, including expired keys."""
    Folder(spark, path).create()
    schema = (
        f"name string, journal long, line long, records array<struct<{_RECORD_SCHEMA}>>"
    )
    journal_df = spark.read.schema(schema).json(path)
    return latest(journal_df, ["name"], ["journal", "line"]).selectExpr(
        "inline(records)"
    )


class FolderClient:
    """Stores keys in ``folder`` and expires them by wall-clock time or a fixed ``now_ms``."""

    def __init__(
        self, folder: str, now_ms: int | None = None, **connection: object
    ) -> None:
        uri = (
            quote(folder, safe=":/@")
            if urlsplit(folder).scheme
            else os.path.abspath(folder)
        )
        self._files, self._root = FileSystem.from_uri(uri)
        self._files.create_dir(self._root)
        self._now_ms = now_ms

    def pipeline(self, transaction: bool) -> _Pipeline:
        return _Pipeline(
            self, int(time.time() * 1000) if self._now_ms is None else self._now_ms
        )

    def close(self) -> None:
        """No-op: no resources are held between requests."""

    def name_of(self, key: str) -> str:
        return (
            hashlib.sha256(key.removesuffix(META_SUFFIX).encode()).hexdigest() + ".json"
        )

    def load(self, name: str) -> list[dict]:
        try:
            with self._files.open_input_stream(f"{self._root}/{name}") as file:
                return json.loads(file.read())
        except FileNotFoundError:
            return []

    def save(self, name: str, records: list[dict]) -> None:
        temp_path = f"{self._root}/_{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path) as file:
            file.write(json.dumps(records).encode())
        self._files.move(temp_path, f"{self._root}/{name}")


class JournalClient(FolderClient):
    """Appends the state of a user's keys after each request to a journal, committed on close.

    The client is write-only, so a request must fully replace both keys, as ``KeyValueStore`` does.
    A journal's sequence number is the count of journals already committed, which orders writes
    without a clock.
    """

    def __init__(
        self, folder: str, now_ms: int | None = None, **connection: object
    ) -> None:
        super().__init__(folder, now_ms)
        existing_files = self._files.get_file_info(FileSelector(self._root))
        self._number = sum(
            not file.base_name.startswith("_") for file in existing_files
        )
        self._name = f"{uuid.uuid4().hex}.json.gz"
        self._lines = count()
        self._file = self._files.open_output_stream(
            f"{self._root}/_{self._name}", compression=None
        )
        self._journal = gzip.open(self._file, "wb", compresslevel=1)

    def close(self) -> None:
        self._journal.close()
        self._file.close()
        self._files.move(f"{self._root}/_{self._name}", f"{self._root}/{self._name}")

    def name_of(self, key: str) -> str:
        return key.removesuffix(META_SUFFIX)

    def load(self, name: str) -> list[dict]:
        return []

    def save(self, name: str, records: list[dict]) -> None:
        metadata = {"name": name, "journal": self._number, "line": next(self._lines)}
        self._journal.write(
            json.dumps({**metadata, "records": records}).encode() + b"\n"
        )


class _Pipeline:
    """A command queue. A user's two keys share a file, so they are always updated together."""

    def __init__(self, client: FolderClient, now_ms: int) -> None:
        self._client = client
        self._now_ms = now_ms
        self._queued: list[tuple[tuple[str, ...], Callable[[dict], object]]] = []
        self._changed: set[str] = set()

    def delete(self, *keys: str) -> None:
        self._change(dict.clear, *keys)

    def zadd(self, key: str, mapping: Mapping[str, float]) -> None:
        self._change(
            lambda record: record.setdefault("scores", {}).update(mapping), key
        )

    def hset(self, key: str, mapping: Mapping[str, str]) -> None:
        self._change(lambda record: record.setdefault("texts", {}).update(mapping), key)

    def expire(self, key: str, seconds: int) -> None:
        expires_ms = self._now_ms + 1000 * seconds
        self._change(
            lambda record: record.update(ttl_s=seconds, expires_ms=expires_ms), key
        )

    def pexpireat(self, key: str, expires_ms: int) -> None:
        self._change(lambda record: record.update(expires_ms=expires_ms), key)

    def zrevrange(self, key: str, start: int, end: int, withscores: bool) -> None:
        def get_ranked_entries(record: dict) -> list[tuple[str, float]]:
            entries = record.get("scores", {}).items()
            return sorted(entries, key=lambda entry: entry[::-1], reverse=True)[
                start : end + 1
            ]

        self._queued.append(((key,), get_ranked_entries))

    def hgetall(self, key: str) -> None:
        self._queued.append(((key,), lambda record: record.get("texts", {})))

    def execute(self) -> list:
        file_cache: dict[str, dict[str, dict]] = {}

        def get_record(key: str) -> dict:
            if (name := self._client.name_of(key)) not in file_cache:
                unexpired_records = filter(self._is_live, self._client.load(name))
                file_cache[name] = {
                    record.pop("store_key"): record for record in unexpired_records
                }
            return file_cache[name].setdefault(key, {})

        replies = [
            [command(get_record(key)) for key in keys][0]
            for keys, command in self._queued
        ]
        for name in self._changed:
            records = file_cache[name].items()
            self._client.save(
                name, [{"store_key": key, **data} for key, data in records if data]
            )
        return replies

    def _change(self, command: Callable[[dict], None], *keys: str) -> None:
        self._queued.append((keys, command))
        self._changed.update(map(self._client.name_of, keys))

    def _is_live(self, record: dict) -> bool:
        return "expires_ms" not in record or record["expires_ms"] > self._now_ms
