"""The serving store as two tables: rankings (``score``) and metadata (``packed``).

Both have one row per ``store_key`` and ``product_id``, with the key's ``expires_ms``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from clickglow.functions import store_layout as layout
from clickglow.operators.catalog import with_catalog
from clickglow.operators.changelog import get_latest_lists
from clickglow.plans.groups import join_summary, top_k
from clickglow.settings import Serving

ENTRY_KEYS = ["store_key", "product_id"]


class Store(NamedTuple):
    """The ranking and metadata tables of the serving store."""

    ranks: DataFrame
    meta: DataFrame

    @classmethod
    def of_entries(cls, entries: DataFrame) -> Store:
        """Build a store from catalog-enriched entries, each expiring at its ``expires_ms``."""
        ranking_key = layout.ranking_key("user_id")
        ranks = entries.withColumn("store_key", ranking_key)
        meta = entries.withColumns(
            {
                "store_key": layout.meta_key(ranking_key),
                "packed": layout.pack_meta(col("title"), col("price")),
            }
        )
        return cls(
            ranks.select(*ENTRY_KEYS, "score", "expires_ms"),
            meta.select(*ENTRY_KEYS, "packed", "expires_ms"),
        )

    @classmethod
    def of_changelog(cls, updates: DataFrame, serving: Serving) -> Store:
        """Build a store by applying a changelog to an empty store."""
        expiry_expr = f"bigint(updated_ms) + {serving.ttl_ms} AS expires_ms"
        return cls.of_entries(
            get_latest_lists(updates).selectExpr("user_id", expiry_expr, "inline(recs)")
        )

    def together(self) -> DataFrame:
        """Union the ranking and metadata tables, filling missing columns with nulls."""
        combined = self.ranks.unionByName(self.meta, allowMissingColumns=True)
        return combined.select(*ENTRY_KEYS, "score", "packed", "expires_ms")

    def live_at(self, now_ms: int) -> Store:
        """Return the store without the keys that have expired by ``now_ms``."""
        return Store(
            *(
                table.filter(f"expires_ms IS NULL OR expires_ms > {now_ms}")
                for table in self
            )
        )

    def without(self, users: DataFrame) -> Store:
        """Return the store without the given users' ranking and metadata keys."""
        return self._joined(users, "left_anti")

    def only(self, users: DataFrame) -> Store:
        """Return the store with only the given users' ranking and metadata keys."""
        return self._joined(users, "left_semi")

    def _joined(self, users: DataFrame, how: str) -> Store:
        ranking_key = layout.ranking_key("user_id")
        keys_by_table = [
            users.select(key.alias("store_key"))
            for key in (ranking_key, layout.meta_key(ranking_key))
        ]
        return Store(
            *(
                table.join(keys, "store_key", how)
                for table, keys in zip(self, keys_by_table)
            )
        )


def compact(updates: DataFrame) -> DataFrame:
    """Return one row per entry of each user's latest list. Earlier lists are never merged in."""
    projected = updates.withColumn(
        "recs", expr("arrays_zip(recs.product_id, recs.score)")
    )
    entries = get_latest_lists(projected).select(
        "user_id", "updated_ms", posexplode("recs")
    )
    return entries.select(
        layout.ranking_key("user_id").alias("store_key"),
        "col.product_id",
        expr("pos + 1 AS rank"),
        "col.score",
        col("updated_ms").cast("long"),
    )


def deleted_users(updates: DataFrame) -> DataFrame:
    """Return the users whose latest list is empty, with its update time as ``deleted_ms``."""
    update_flags = updates.withColumn("is_empty", size("recs.score") == 0).drop("recs")
    tombstones = get_latest_lists(update_flags).filter("is_empty")
    return tombstones.selectExpr("user_id", "bigint(updated_ms) AS deleted_ms")


def with_entry_counts(
    users: DataFrame, store: Store, ranks_count_col: str, meta_count_col: str
) -> DataFrame:
    """Add each user's ranking and metadata row counts under the given column names."""
    for table, count_col in zip(store, (ranks_count_col, meta_count_col)):
        counts = table.groupBy("store_key").agg(F.count("*").alias(count_col))
        user_counts = counts.select(
            layout.extract_user_id(col("store_key")).alias("user_id"), count_col
        )
        users = users.join(user_counts, "user_id", "left")
    return users.fillna(0, [ranks_count_col, meta_count_col])


def expiry_report(store: Store, now_ms: int) -> DataFrame:
    """Report each key's size, status (``live``, ``expired`` or ``no_expiry``) and remaining TTL."""
    key_counts = store.together().groupBy("store_key", "expires_ms").count()
    return key_counts.selectExpr(
        "store_key",
        "count AS entries",
        f"CASE WHEN expires_ms IS NULL THEN 'no_expiry' WHEN expires_ms <= {now_ms} THEN 'expired' "
        "ELSE 'live' END AS status",
        f"IF(expires_ms > {now_ms}, expires_ms - {now_ms}, NULL) AS remaining_ms",
    )


def unpack(meta: DataFrame) -> DataFrame:
    """Unpack the metadata table into typed columns."""
    return meta.select(
        layout.extract_user_id(col("store_key")).alias("user_id"),
        "product_id",
        layout.unpack_title(col("packed")).alias("title"),
        layout.unpack_price(col("packed")).alias("price"),
    )


def lookup(store: Store, users: DataFrame, count: int) -> DataFrame:
    """Look up each user's top ``count`` products. Ties use descending id, as in a sorted set."""
    user_store = store.only(users)
    top_entries = top_k(
        user_store.ranks, ["store_key"], [desc("score"), desc("product_id")], count
    )
    ranked = top_entries.withColumn("user_id", layout.extract_user_id(col("store_key")))
    return ranked.join(
        unpack(user_store.meta), ["user_id", "product_id"], "left"
    ).select("user_id", "rank", "product_id", "score", "title", "price")


def find_inconsistencies(store: Store, max_entries: int) -> DataFrame:
    """Find users whose ranking and metadata disagree or whose ranking exceeds ``max_entries``.

    Uses two aggregations instead of a join.
    """
    is_ranking = col("score").isNotNull()
    entries = (
        store.together()
        .groupBy(
            layout.extract_user_id(col("store_key")).alias("user_id"), "product_id"
        )
        .agg(
            bool_or(is_ranking).alias("is_ranked"),
            bool_or(~is_ranking).alias("is_described"),
            F.max(when(is_ranking, col("expires_ms"))).alias("ranks_expire"),
            F.max(when(~is_ranking, col("expires_ms"))).alias("meta_expire"),
        )
    )
    user_summary = entries.groupBy("user_id").agg(
        expr("count_if(is_ranked) AS ranked"),
        expr("count_if(is_described) AS described"),
        expr("count_if(NOT is_described) AS missing_meta"),
        expr("count_if(NOT is_ranked) AS orphan_meta"),
        expr(f"count_if(is_ranked) > {max_entries} AS overlong"),
        expr(
            "bool_or(is_ranked) AND bool_or(is_described) "
            "AND max(ranks_expire) IS DISTINCT FROM max(meta_expire) AS expiry_differs"
        ),
    )
    return user_summary.filter(
        "missing_meta > 0 OR orphan_meta > 0 OR overlong OR expiry_differs"
    )


def reconcile_meta(store: Store, catalog: DataFrame) -> DataFrame:
    """Compare stored metadata (``old_packed``) with expected metadata (``new_packed``) per entry.

    ``action`` is ``insert``, ``update``, ``delete``, or null if the entry is up to date.
    """
    expected = with_catalog(
        store.ranks.select(*ENTRY_KEYS), catalog, "title", "price"
    ).select(
        layout.meta_key("store_key").alias("store_key"),
        "product_id",
        layout.pack_meta(col("title"), col("price")).alias("new_packed"),
    )
    stored = store.meta.select(*ENTRY_KEYS, col("packed").alias("old_packed"))
    return expected.join(stored, ENTRY_KEYS, "full").selectExpr(
        *ENTRY_KEYS,
        "CASE WHEN old_packed IS NULL THEN 'insert' WHEN new_packed IS NULL THEN 'delete' "
        "WHEN old_packed <> new_packed THEN 'update' END AS action",
        "old_packed",
        "new_packed",
    )


def merge_meta(store: Store, reconciled: DataFrame) -> DataFrame:
    """Return the repaired metadata. Keys keep their expiry; new keys inherit their ranking's."""
    existing = store.meta.select("store_key", lit(0).alias("choice"), "expires_ms")
    inherited = store.ranks.select(layout.meta_key("store_key"), lit(1), "expires_ms")
    preferred_expiry = min_by("expires_ms", "choice").alias("expires_ms")
    expiries = existing.union(inherited).groupBy("store_key").agg(preferred_expiry)
    retained = reconciled.filter("new_packed IS NOT NULL").selectExpr(
        *ENTRY_KEYS, "new_packed AS packed"
    )
    return join_summary(retained, expiries, ["store_key"])
