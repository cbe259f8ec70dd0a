"""An in-memory store client for dry runs that returns a record of each command as its reply."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Mapping
from itertools import count

from clickglow.settings import SERVED_DECIMALS
from clickglow.sinks.key_value import Connection

DRY_RUN = Connection("dry-run")

# ``rewrites`` is the running count of deletes for the key; the sizes are the key's entry counts.
RECORD_TYPE = (
    "struct<command: string, store_key: string, args: array<string>, flush_id: string, "
    "is_transaction: boolean, rewrites: long, size_before: int, size_after: int>"
)


class RecordingClient:
    """A fake client that starts empty, never expires keys and tracks only per-key counts."""

    def __init__(self, **connection: object) -> None:
        self.connection = connection
        self.sizes: Counter[str] = Counter()
        self.rewrites: Counter[str] = Counter()
        self._name = uuid.uuid4().hex
        self._flushes = count()

    def pipeline(self, transaction: bool) -> _Pipeline:
        return _Pipeline(self, f"{self._name}-{next(self._flushes)}", transaction)

    def close(self) -> None:
        self.sizes.clear()
        self.rewrites.clear()


class _Pipeline:
    """A queue of commands that are applied together on ``execute()``."""

    def __init__(
        self, client: RecordingClient, flush_id: str, is_transaction: bool
    ) -> None:
        self._client = client
        self._flush = (flush_id, is_transaction)
        self._queued: list[tuple[str, str, list[str]]] = []

    def delete(self, key: str, *other_keys: str) -> None:
        self._queued.append(("delete", key, list(other_keys)))

    def zadd(self, key: str, mapping: Mapping[str, float]) -> None:
        entries = [
            f"{member}={score:.{SERVED_DECIMALS}f}" for member, score in mapping.items()
        ]
        self._queued.append(("add_scores", key, entries))

    def hset(self, key: str, mapping: Mapping[str, str]) -> None:
        self._queued.append(
            ("set_meta", key, [f"{name}={text}" for name, text in mapping.items()])
        )

    def expire(self, key: str, seconds: int) -> None:
        self._queued.append(("expire", key, [str(seconds)]))

    def execute(self) -> list[tuple]:
        sizes = self._client.sizes
        rewrites = self._client.rewrites
        records = []
        for command, key, args in self._queued:
            size_before = sizes[key]
            if command == "delete":
                rewrites[key] += 1
                for deleted_key in (key, *args):
                    del sizes[deleted_key]
            elif command != "expire":
                sizes[key] += len(args)
            key_stats = (rewrites[key], size_before, sizes[key])
            records.append((command, key, args, *self._flush, *key_stats))
        return records
