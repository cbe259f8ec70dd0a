"""Jobs that write, read and repair the serving store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from clickglow.jobs.common import Output, StreamOutput, read_catalog, read_store
from clickglow.operators import store
from clickglow.operators.ranking import distinct_users
from clickglow.plans.groups import time_span
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import Scoring, Serving
from clickglow.sinks.folder_client import FolderClient
from clickglow.sinks.key_value import KeyValueStore
from clickglow.sinks.recording import DRY_RUN, RECORD_TYPE, RecordingClient
from clickglow.sinks.table_store import TableStore
from clickglow.sources.tables import read_table, stream_table
from clickglow.streaming.runner import await_all


def serving_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the changelog into the serving table, keeping only each user's latest list."""
    compacted = store.compact(read_table(spark, data_dir, "rec_updates"))
    return Output(spark, "serving_replace", output).save("serving", compacted)


def serving_ranking_rows(
    spark: SparkSession, data_dir: str, serving: Serving = Serving()
) -> DataFrame:
    """Rebuild the store's rankings from the changelog alone, e.g. after data loss."""
    return store.Store.of_changelog(
        read_table(spark, data_dir, "rec_updates"), serving
    ).ranks


def serving_meta_rows(
    spark: SparkSession, data_dir: str, serving: Serving = Serving()
) -> DataFrame:
    """Rebuild the store's metadata from the changelog alone, e.g. after data loss."""
    return store.Store.of_changelog(
        read_table(spark, data_dir, "rec_updates"), serving
    ).meta


def serving_tombstone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete users whose latest list is empty from the store, and count the removed entries."""
    out = Output(spark, "serving_tombstone", output)
    snapshot = read_store(spark, data_dir)
    deleted = out.save(
        "deleted", store.deleted_users(read_table(spark, data_dir, "rec_updates"))
    )
    out.save_store(snapshot.without(deleted))
    return store.with_entry_counts(deleted, snapshot, "ranks_removed", "meta_removed")


def serving_ttl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove keys that have expired as of the first request, and report keys with no TTL."""
    now_ms = time_span(
        read_table(spark, data_dir, "page_requests"), "requested_ms"
    ).first_ms
    snapshot = read_store(spark, data_dir)
    Output(spark, "serving_ttl", output).save_store(snapshot.live_at(now_ms))
    return store.expiry_report(snapshot, now_ms)


def serving_lookup(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Look up each requesting user's top N products in the store, with titles and prices."""
    requests = read_table(spark, data_dir, "page_requests")
    live = read_store(spark, data_dir).live_at(
        time_span(requests, "requested_ms").first_ms
    )
    return store.lookup(live, distinct_users(requests), scoring.top_n)


def unpack_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store's packed metadata values into typed columns."""
    return store.unpack(read_table(spark, data_dir, "serving_meta"))


def store_consistency_audit(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Find users whose rankings and metadata are inconsistent after interrupted writes."""
    return store.find_inconsistencies(read_store(spark, data_dir), scoring.top_n)


def store_meta_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge current titles and prices into the store's metadata, and return the changes."""
    snapshot = read_store(spark, data_dir)
    reconciled = checkpoint_rows(
        store.reconcile_meta(snapshot, read_catalog(spark, data_dir))
    )
    merged = store.merge_meta(snapshot, reconciled)
    Output(spark, "meta_refresh", output).save("serving_meta", merged)
    return reconciled.filter("action IS NOT NULL")


def serving_sink_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    serving: Serving = Serving(),
) -> DataFrame:
    """Apply streamed replacements, deletes and TTLs to the existing rankings and metadata."""
    out = StreamOutput(spark, "serving_sink", output)
    table_store = TableStore(spark, out.path("store"), serving, purge_expired=False)
    table_store.load(read_store(spark, data_dir))
    updates = stream_table(spark, data_dir, "rec_updates")
    await_all([out.runner.for_each_batch(updates, table_store.write, "store")])
    table_store.compact()
    return table_store.read().together()


def write_kv_batched(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: KeyValueStore = KeyValueStore(RecordingClient, DRY_RUN),
) -> DataFrame:
    """Batch-write each user's latest list to a recording store, and return the commands."""
    receipts = _write_updates(
        spark, data_dir, Output(spark, "write_batched", output), target
    )
    return receipts.select("user_id", posexplode("replies")).selectExpr(
        "user_id",
        "pos + 1 AS step",
        "col.command",
        "col.store_key",
        "col.args",
        "col.flush_id",
    )


def write_kv_per_row(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: KeyValueStore = KeyValueStore(
        RecordingClient, DRY_RUN, Serving(write_mode="per_row")
    ),
) -> DataFrame:
    """Write one transaction per update to a recording store, and return the transactions."""
    receipts = _write_updates(
        spark, data_dir, Output(spark, "write_per_row", output), target
    )
    return receipts.selectExpr(
        "update_id",
        "user_id",
        "replies[0].rewrites AS position",
        "size(replies) AS commands",
        "replies[0].size_before AS entries_before",
        "coalesce(get(replies, 1), replies[0]).size_after AS entries_after",
    )


def read_kv_bulk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    serving: Serving = Serving(ttl_s=1800),
) -> DataFrame:
    """Load the changelog into a recording store, then bulk-read each requesting user's list.

    The store's clock is fixed at the latest update time. To read from a live store, only
    ``KeyValueStore.lookup`` is needed.
    """
    updates = read_table(spark, data_dir, "rec_updates")
    now_ms = int(time_span(updates, "updated_ms").last_ms)
    client_factory = partial(
        FolderClient, Output(spark, "read_kv", output).path("store"), now_ms
    )
    target = KeyValueStore(client_factory, DRY_RUN, serving, expire_from_update=True)
    target.write(updates)
    requesting_users = distinct_users(read_table(spark, data_dir, "page_requests"))
    return target.lookup(requesting_users, scoring.top_n)


def _write_updates(
    spark: SparkSession, data_dir: str, out: Output, target: KeyValueStore
) -> DataFrame:
    updates = read_table(spark, data_dir, "rec_updates")
    return out.save("receipts", target.receipts(updates, RECORD_TYPE))
