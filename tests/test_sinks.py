"""Tests for idempotent table writes and the table-backed and key-value serving stores."""

from unittest.mock import MagicMock, call

import pytest
from pyspark.errors import PySparkException

from clickglow import Serving
from clickglow.sinks.key_value import (
    Connection,
    KeyValueStore,
    fetch_lists,
    send_updates,
)
from clickglow.sinks.table_store import TableStore
from clickglow.sinks.tables import UpsertTable, VersionedTable
from clickglow.sources.tables import SCHEMAS
from tests.support import as_tuples, assert_same_rows

KETTLE = ("A", "Kettle", 30.0, 4.0)
LAMP = ("B", "Lamp", 12.5, 1.0)


def changelog(spark, *updates):
    return spark.createDataFrame(list(updates), SCHEMAS["rec_updates"])


def ids(df):
    return sorted(value for (value,) in as_tuples(df))


def send(client, serving, count, products=("A",)):
    values = (products, [4.0], ["Kettle|30.0"])
    updates = [(f"u{i}", i, f"k{i}", f"m{i}", *values) for i in range(count)]
    return list(
        send_updates(lambda: client, serving, iter(updates), keep_replies=False)
    )


def test_appending_existing_version_overwrites_it(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/a table")
    table.append(spark.range(0, 2), 0)
    table.append(spark.range(2, 9), 1)
    table.append(spark.range(2, 4), 1)
    assert ids(VersionedTable(spark, f"{tmp_path}/a table").read()) == [0, 1, 2, 3]


def test_failed_write_is_not_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
        )
    assert (table.versions(), ids(table.read())) == ([0], [0, 1])


def test_replace_removes_superseded_snapshots_from_current_run_only(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert table.versions() == [0, 3, 4]
    assert table.read().count() == 5


def test_compaction_keeps_latest_rows_when_batch_is_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["age"], compact_every=2)
    batches = [[("a", 5), ("b", 1)], [("a", 2)], [("b", 3)], [("c", 1)]]
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            spark.createDataFrame(batches[batch_id], "key string, age int"), batch_id
        )
    assert_same_rows(table.read(), [("a", 5), ("b", 3), ("c", 1)])


def test_upserts_continue_when_new_checkpoint_resets_batch_ids(spark, tmp_path):
    for ages in ([1, 2, 3], [4]):
        table = UpsertTable(spark, str(tmp_path), ["key"], ["age"], compact_every=2)
        for batch_id, age in enumerate(ages):
            df = spark.createDataFrame(
                [("a", age), (f"only {age}", age)], "key string, age int"
            )
            table.upsert(df, batch_id)
    assert_same_rows(
        table.read(), [("a", 4), *((f"only {age}", age) for age in range(1, 5))]
    )


def test_retried_snapshot_retains_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 2, 2, 2):
        table.replace(spark.range(version), version)
    assert table.versions() == [1, 2]


def test_table_store_replaces_lists_and_ignores_stale_updates(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    newer_df = changelog(spark, (3, "u1", [LAMP], 2000.0), (4, "u2", [], 2000.0))
    store.write(changelog(spark, (1, "u1", [KETTLE], 1000.0)), 0)
    store.write(newer_df, 1)
    store.write(newer_df, 1)
    store.write(
        changelog(spark, (2, "u1", [KETTLE], 2000.0), (9, "u2", [KETTLE], 1999.0)), 2
    )
    expected = [
        ("recs:{u1}", "B", 1.0, None, 32_000),
        ("recs:{u1}:meta", "B", None, "Lamp|12.5", 32_000),
    ]
    assert_same_rows(store.read().together(), expected)


def test_expired_lists_are_filtered_on_read_and_purged_on_compaction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(
        changelog(spark, (1, "old", [KETTLE], 0.0), (2, "new", [LAMP], 30_000.0)), 0
    )
    assert ids(store.entries(29_999).select("user_id")) == ["new", "old"]
    assert ids(store.entries(30_000).select("user_id")) == ["new"]
    store.compact()
    assert ids(store.read().together().select("store_key")) == [
        "recs:{new}",
        "recs:{new}:meta",
    ]


def test_fetch_lists_reads_both_keys_in_one_transaction_and_propagates_errors():
    client = MagicMock()
    client.pipeline().execute.side_effect = [
        [[("A", 4.0)], {"A": "x|1.0"}],
        [[], {}],
        TimeoutError,
    ]
    rows = fetch_lists(
        lambda: client, 10, iter([(f"u{i}", f"k{i}", f"m{i}") for i in range(3)])
    )
    assert next(rows) == ("u0", 1, "A", 4.0, "x|1.0")
    client.pipeline.assert_called_with(transaction=True)
    assert client.pipeline().method_calls == [
        call.zrevrange("k0", 0, 9, withscores=True),
        call.hgetall("m0"),
        call.execute(),
    ]
    assert next(rows) == ("u1", 0, None, None, None)
    with pytest.raises(TimeoutError):
        next(rows)
    client.close.assert_called_once()


def test_send_updates_replaces_keys_and_sets_ttl():
    client = MagicMock()
    send(client, Serving(ttl_s=45), 1)
    assert client.pipeline().method_calls == [
        call.delete("k0", "m0"),
        call.zadd("k0", {"A": 4.0}),
        call.hset("m0", mapping={"A": "Kettle|30.0"}),
        call.expire("k0", 45),
        call.expire("m0", 45),
        call.execute(),
    ]


def test_send_updates_only_deletes_keys_for_empty_list():
    client = MagicMock()
    send(client, Serving(), 1, products=[])
    assert client.pipeline().method_calls == [call.delete("k0", "m0"), call.execute()]


@pytest.mark.parametrize(("mode", "requests"), [("batched", 3), ("per_row", 5)])
def test_write_mode_controls_flushes_and_transactions(mode, requests):
    client = MagicMock()
    assert len(send(client, Serving(write_mode=mode, flush_users=2), 5)) == 5
    assert (
        client.pipeline.call_args_list
        == [call(transaction=mode == "per_row")] * requests
    )
    assert client.pipeline().execute.call_count == requests
    client.close.assert_called_once()


def test_failed_final_flush_raises_and_closes_client():
    client = MagicMock()
    client.pipeline().execute.side_effect = [[], TimeoutError]
    with pytest.raises(TimeoutError):
        send(client, Serving(flush_users=2), 3)
    client.close.assert_called_once()


def test_empty_partition_does_not_open_connection():
    connect = MagicMock()
    assert not list(send_updates(connect, Serving(), iter([]), keep_replies=False))
    connect.assert_not_called()


def test_tasks_use_connection_settings_and_propagate_errors(spark):
    def failing_client_factory(**settings):
        raise ConnectionError("{host}:{port} {ssl} {socket_timeout}".format(**settings))

    # The host and password are dummy test values.
    connection = Connection(
        "store.invalid", 7000, password="not-a-secret", socket_timeout_s=0.5
    )
    assert "not-a-secret" not in repr(connection)
    with pytest.raises(PySparkException, match="store.invalid:7000 True 0.5"):
        KeyValueStore(failing_client_factory, connection).write(
            changelog(spark, (1, "u1", [], 0.0))
        )
