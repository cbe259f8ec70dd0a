"""Reads and writes ranked lists in a key-value store with sorted sets, hashes and key expiry.

The client is injected. It must provide ``close()`` and ``pipeline(transaction=...)``, whose result
queues ``delete``, ``zadd``, ``hset`` and ``expire`` and sends them with ``execute()``.
Lookups also require ``zrevrange`` and ``hgetall``, and backfills require ``pexpireat``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import chain, islice
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform

from clickglow.functions import store_layout as layout
from clickglow.operators.changelog import (
    DELETE_COMMANDS,
    REPLACE_COMMANDS,
    UPDATE_ORDER,
    get_latest_lists,
)
from clickglow.plans.scan import chunks, scan_partitions, sorted_by_key
from clickglow.settings import Serving, require_positive


@dataclass(frozen=True)
class Connection:
    """Connection settings for the store."""

    host: str
    port: int = 10_000
    username: str = "default"
    password: str | None = field(default=None, repr=False)
    tls: bool = True
    connect_timeout_s: float = 5.0
    socket_timeout_s: float = 2.0
    health_check_s: int = 30

    def __post_init__(self) -> None:
        if not self.host.strip():
            raise ValueError("the store needs a host")
        require_positive(
            port=self.port,
            connect_timeout_s=self.connect_timeout_s,
            socket_timeout_s=self.socket_timeout_s,
        )

    def client_arguments(self) -> dict[str, Any]:
        """Return these settings as keyword arguments for the client constructor."""
        return {
            "host": self.host,
            "port": self.port,
            "username": self.username,
            "password": self.password,
            "ssl": self.tls,
            "ssl_cert_reqs": "required" if self.tls else None,
            "socket_connect_timeout": self.connect_timeout_s,
            "socket_timeout": self.socket_timeout_s,
            "socket_keepalive": True,
            "health_check_interval": self.health_check_s,
        }


@dataclass(frozen=True)
class KeyValueStore:
    """A sink for the ranked list changelog. Each task opens and closes its own client.

    Every write fully replaces a user's two keys, so task and batch retries are idempotent.
    A failed request fails the task, and Spark retries or reports it.

    In ``batched`` mode only each user's latest list is sent, and a reader may see missing keys
    between the delete and the rewrite. In ``per_row`` mode every update is one transaction, and a
    user's updates go through one connection to preserve their order.

    The TTL runs from the write time or, with ``expire_from_update``, from the time the update was
    emitted. The latter prevents a backfill of an old changelog from restoring stale lists.
    """

    client_class: Callable[..., Any]
    connection: Connection
    serving: Serving = Serving()
    expire_from_update: bool = False

    def write(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch of updates. The signature is compatible with ``foreachBatch``."""
        self.receipts(updates).write.format("noop").mode("append").save()

    def receipts(self, updates: DataFrame, reply_type: str | None = None) -> DataFrame:
        """Return one acknowledgement row per update sent.

        The writes are a side effect of evaluating the result, so evaluate it only once.

        Args:
            updates: The changelog.
            reply_type: The DDL type of the store's reply to a command. If given, the ``replies``
                column holds the replies to the update's commands; otherwise it is null.
        """
        if self.serving.write_mode == "batched":
            commands_df = get_latest_lists(updates).select(*_command_columns())
        else:
            deduplicated_df = updates.select(*_command_columns()).distinct()
            commands_df = sorted_by_key(deduplicated_df, ["user_id"], UPDATE_ORDER)
        schema = (
            f"user_id string, update_id long, replies array<{reply_type or 'string'}>"
        )
        if self.expire_from_update:
            commands_df = commands_df.selectExpr(
                "*", f"bigint(updated_ms) + {self.serving.ttl_ms}"
            )
        send = partial(
            send_updates, self._connect, self.serving, keep_replies=bool(reply_type)
        )
        return scan_partitions(commands_df.drop("updated_ms"), send, schema)

    def lookup(self, users_df: DataFrame, count: int) -> DataFrame:
        """Fetch the served list for each ``user_id``: ``rank``, product, score, title and price.

        Only these users' keys are fetched. A user without a list gets a single row with rank 0.
        A failed read fails the task rather than being reported as a missing list.
        """
        key = layout.ranking_key("user_id")
        keys_df = users_df.select("user_id", key, layout.meta_key(key))
        schema = (
            "user_id string, rank int, product_id string, score double, packed string"
        )
        entries_df = scan_partitions(
            keys_df, partial(fetch_lists, self._connect, count), schema
        )
        packed = col("packed")
        unpacked = {
            "title": layout.unpack_title(packed),
            "price": layout.unpack_price(packed),
        }
        return entries_df.withColumns(unpacked).drop("packed")

    @property
    def _connect(self) -> Callable[[], Any]:
        return partial(self.client_class, **self.connection.client_arguments())


@cache
def _command_columns() -> tuple[Column | str, ...]:
    """Return the columns that serialize an update into the store's key and value format.

    Cached because building them takes hundreds of JVM calls, which would slow every micro-batch.
    """
    key = layout.ranking_key("user_id")
    return (
        "user_id",
        *UPDATE_ORDER,
        key.alias("ranking_key"),
        layout.meta_key(key).alias("meta_key"),
        "recs.product_id",
        "recs.score",
        transform("recs", lambda rec: layout.pack_meta(rec.title, rec.price)).alias(
            "packed"
        ),
    )


def send_updates(
    connect: Callable[[], Any],
    serving: Serving,
    updates: Iterator[tuple],
    keep_replies: bool,
) -> Iterator[tuple]:
    """Send one partition's updates, yielding an acknowledgement for each once the store replies."""
    is_atomic = serving.write_mode == "per_row"
    batches = chunks(updates, 1 if is_atomic else serving.flush_users)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with closing(connect()) as client:
        for batch in chain([first_batch], batches):
            pipeline = client.pipeline(transaction=is_atomic)
            for (
                _,
                _,
                ranking_key,
                meta_key,
                products,
                scores,
                packed,
                *expires_ms,
            ) in batch:
                pipeline.delete(ranking_key, meta_key)
                if not products:
                    continue
                pipeline.zadd(ranking_key, dict(zip(products, scores)))
                pipeline.hset(meta_key, mapping=dict(zip(products, packed)))
                for key in (ranking_key, meta_key):
                    if expires_ms:
                        pipeline.pexpireat(key, *expires_ms)
                    else:
                        pipeline.expire(key, serving.ttl_s)
            replies = iter(pipeline.execute())
            for user_id, update_id, _, _, products, *_ in batch:
                update_replies = islice(
                    replies, REPLACE_COMMANDS if products else DELETE_COMMANDS
                )
                yield user_id, update_id, list(update_replies) if keep_replies else None


def fetch_lists(
    connect: Callable[[], Any], count: int, wanted: Iterator[tuple]
) -> Iterator[tuple]:
    """Fetch a partition's lists, using one transaction per user to read both keys consistently."""
    first_row = next(wanted, None)
    if first_row is None:
        return
    with closing(connect()) as client:
        for user_id, ranking_key, meta_key in chain([first_row], wanted):
            pipeline = client.pipeline(transaction=True)
            pipeline.zrevrange(ranking_key, 0, count - 1, withscores=True)
            pipeline.hgetall(meta_key)
            ranking, meta = pipeline.execute()
            if not ranking:
                yield user_id, 0, None, None, None
            for rank, (product, score) in enumerate(ranking, 1):
                yield user_id, rank, product, score, meta.get(product)
