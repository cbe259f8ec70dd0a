"""Tests for persisted job outputs and rerun behaviour."""

import pytest

from clickglow import Scoring
from clickglow.jobs import recommend, serving
from clickglow.jobs.common import read_catalog, read_store
from clickglow.jobs.common_sql import PARSED
from clickglow.operators import saved_state, store
from clickglow.sinks.tables import VersionedTable
from clickglow.sources.tables import read_table
from tests.support import as_tuples, assert_same_rows


def stored(spark, output_dir, table_name):
    return VersionedTable(spark, f"{output_dir}/{table_name}").read()


def test_backfill_rerun_overwrites_previous_output(spark, rough, tmp_path):
    recommend.recommend_backfill(spark, rough.dir, str(tmp_path))
    entries_df = recommend.recommend_backfill(
        spark, rough.dir, str(tmp_path), Scoring(top_n=2)
    )
    expires_ms = rough.value(
        "SELECT max(epoch_ms(arrived_at)) + 30000 FROM topic_messages"
    )
    expected_ranks = [
        (f"recs:{{{row[0]}}}", row[2], row[5], expires_ms)
        for row in as_tuples(entries_df)
    ]
    assert_same_rows(stored(spark, tmp_path, "serving_ranks"), expected_ranks)

    meta_df = stored(spark, tmp_path, "serving_meta")
    price_columns = ["user_id", "product_id", "price"]
    assert_same_rows(
        store.unpack(meta_df).select(price_columns), entries_df.select(price_columns)
    )
    assert as_tuples(meta_df.select("expires_ms").distinct()) == [(expires_ms,)]

    rejected_sql = f"""WITH {PARSED} SELECT msg_offset, msg_value
        FROM parsed JOIN topic_messages USING (partition_no, msg_offset) WHERE user_id IS NULL"""
    quarantine_df = stored(spark, tmp_path, "quarantine")
    assert_same_rows(
        quarantine_df.select("msg_offset", "msg_value"), rough.rows(rejected_sql)
    )


def test_tombstones_delete_only_matching_ranking_and_meta_keys(spark, rough, tmp_path):
    report_df = serving.serving_tombstone(spark, rough.dir, str(tmp_path))
    deleted_users = {user_id for user_id, *_ in as_tuples(report_df)}
    for table, suffix in (("serving_ranks", ""), ("serving_meta", ":meta")):
        deleted_keys = {f"recs:{{{user_id}}}{suffix}" for user_id in deleted_users}
        expected = [
            row for row in rough.rows(f"FROM {table}") if row[0] not in deleted_keys
        ]
        assert_same_rows(stored(spark, tmp_path, table), expected)


def test_ttl_removes_only_expired_keys(spark, rough, tmp_path):
    serving.serving_ttl(spark, rough.dir, str(tmp_path))
    is_unexpired = "expires_ms IS NULL OR expires_ms > (SELECT min(requested_ms) FROM page_requests)"
    for table in ("serving_ranks", "serving_meta"):
        assert_same_rows(
            stored(spark, tmp_path, table),
            rough.rows(f"FROM {table} WHERE {is_unexpired}"),
        )


def test_metadata_refresh_is_idempotent(spark, rough, tmp_path):
    serving.store_meta_refresh(spark, rough.dir, str(tmp_path))
    refreshed = read_store(spark, rough.dir)._replace(
        meta=stored(spark, tmp_path, "serving_meta")
    )
    reconciled_df = store.reconcile_meta(refreshed, read_catalog(spark, rough.dir))
    assert reconciled_df.filter("action IS NOT NULL").isEmpty()

    expiries = dict(
        rough.rows("SELECT store_key || ':meta', expires_ms FROM serving_ranks")
    )
    expiries |= dict(rough.rows("SELECT store_key, expires_ms FROM serving_meta"))
    assert all(
        expires_ms == expiries[key]
        for key, _, _, expires_ms in as_tuples(refreshed.meta)
    )


def test_playback_rejects_existing_checkpoint(spark, rough, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(FileExistsError):
        recommend.stream_updates(spark, rough.dir, str(tmp_path))
