"""Parquet-backed serving store, for auditing and for deployments without a key-value store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from clickglow.functions import store_layout as layout
from clickglow.operators.changelog import UPDATE_ORDER, get_latest_lists
from clickglow.operators.store import ENTRY_KEYS, Store
from clickglow.settings import Serving
from clickglow.sinks.tables import UpsertTable

# Sentinel version for keys from the initial load, so that any update takes precedence.
_LOADED = -(2**63)


class TableStore:
    """Sink that writes the recommendation changelog to a ranking table and a metadata table.

    The tables ``serving_ranks`` and ``serving_meta`` have one row per ``store_key``, with its
    ``entries``, expiry and version. Every batch upserts both. A deleted key remains as a tombstone
    with no entries, whose version prevents a late update from restoring it. With ``purge_expired``,
    compaction removes keys that had expired as of the latest update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        serving: Serving = Serving(),
        purge_expired: bool = True,
    ) -> None:
        self._serving = serving
        retention_filter = _drop_expired if purge_expired else None
        self._ranks, self._meta = (
            UpsertTable(
                spark,
                f"{path}/serving_{name}",
                ["store_key"],
                UPDATE_ORDER,
                20,
                retention_filter,
            )
            for name in Store._fields
        )

    def load(self, existing: Store) -> None:
        """Bootstrap from an existing store. Loaded keys remain until their user is updated."""
        version_cols = {name: lit(_LOADED) for name in UPDATE_ORDER}
        packed = col("packed")
        meta_entry = _build_meta_entry(
            col("product_id"),
            packed,
            layout.unpack_title(packed),
            layout.unpack_price(packed),
        )
        table_specs = [
            (self._ranks, struct("product_id", "score")),
            (self._meta, meta_entry),
        ]
        for (table, entry), rows in zip(table_specs, existing):
            entries = array_sort(collect_list(entry)).alias("entries")
            table.upsert(
                rows.groupBy("store_key", "expires_ms")
                .agg(entries)
                .withColumns(version_cols)
            )

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch of updates. Usable as a ``foreachBatch`` callback."""

        def to_rank_entry(rec: Column) -> Column:
            return struct(rec.product_id.alias("product_id"), rec.score.alias("score"))

        def to_meta_entry(rec: Column) -> Column:
            packed = layout.pack_meta(rec.title, rec.price)
            return _build_meta_entry(rec.product_id, packed, rec.title, rec.price)

        key = layout.ranking_key("user_id")
        updated_ms = col("updated_ms").cast("long")
        latest_lists = get_latest_lists(updates).persist()
        try:
            for table, store_key, to_entry in (
                (self._ranks, key, to_rank_entry),
                (self._meta, layout.meta_key(key), to_meta_entry),
            ):
                rows = latest_lists.select(
                    store_key.alias("store_key"),
                    (updated_ms + self._serving.ttl_ms).alias("expires_ms"),
                    transform("recs", to_entry).alias("entries"),
                    updated_ms,
                    "update_id",
                )
                table.upsert(rows, batch_id)
        finally:
            latest_lists.unpersist()

    def compact(self) -> None:
        """Compact each table into a snapshot without waiting for its next scheduled compaction."""
        self._ranks.compact()
        self._meta.compact()

    def entries(self, now_ms: int) -> DataFrame:
        """Return each entry unexpired at ``now_ms`` with its ``rank``, excluding the initial load."""

        def explode_entries(table: UpsertTable) -> DataFrame:
            unexpired = table.read().filter(
                f"updated_ms > {_LOADED} AND expires_ms > {now_ms}"
            )
            user_id = layout.extract_user_id(col("store_key")).alias("user_id")
            entries = unexpired.select(
                user_id, "updated_ms", "expires_ms", posexplode("entries")
            )
            return entries.selectExpr("*", "col.*", "pos + 1 AS rank")

        metadata = explode_entries(self._meta).select(
            "user_id", "product_id", "title", "price"
        )
        joined = explode_entries(self._ranks).join(
            metadata, ["user_id", "product_id"], "left"
        )
        return joined.select(
            "user_id",
            "rank",
            "product_id",
            "title",
            "price",
            "score",
            "updated_ms",
            "expires_ms",
        )

    def read(self) -> Store:
        """Return rankings and metadata by store key, including expired keys not yet purged."""
        table_specs = ((self._ranks, "score"), (self._meta, "packed"))
        return Store(
            *(
                table.read()
                .select("*", inline("entries"))
                .select(*ENTRY_KEYS, value_col, "expires_ms")
                for table, value_col in table_specs
            )
        )


def _build_meta_entry(
    product_id: Column, packed: Column, title: Column, price: Column
) -> Column:
    """Build a metadata struct. Typed values are included because packing loses a null title."""
    fields = {
        "product_id": product_id,
        "packed": packed,
        "title": title,
        "price": price,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _drop_expired(keys: DataFrame) -> DataFrame:
    max_updated_ms = keys.agg(F.max("updated_ms")).scalar()
    return keys.filter(
        col("expires_ms").isNull() | (col("expires_ms") > max_updated_ms)
    )
