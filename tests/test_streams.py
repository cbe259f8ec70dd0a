"""Tests for streaming failure recovery, late data handling and sources."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from clickglow import Scoring, Serving
from clickglow.jobs import messages, recommend, serving, streams
from clickglow.sinks.key_value import Connection, KeyValueStore
from clickglow.sinks.recording import RecordingClient
from clickglow.sinks.table_store import TableStore
from clickglow.sinks.tables import VersionedTable
from clickglow.sources import topic
from clickglow.sources.counter import counter_stream
from clickglow.sources.files import Folder
from clickglow.sources.playback import ROWS_PER_CORE_SETTING, Playback
from clickglow.sources.tables import SCHEMAS, read_table
from clickglow.streaming.carts import CartAlerts
from clickglow.streaming.conversion import ConversionLog
from clickglow.streaming.recommender import (
    CATALOG_BYTES_SETTING,
    CatalogEnricher,
    start_recommender,
)
from clickglow.streaming.resends import drop_resends
from clickglow.streaming.runner import Runner, await_all, run_playbacks
from clickglow.streaming.scorer import score_stream
from clickglow.streaming.shopper import EmitMode, ScorerOptions, TimingMode
from tests.support import (
    as_tuples,
    assert_same_rows,
    make_clicks_df,
    settings,
    write_tables,
)

# The broker address is a dummy test value.
KAFKA_OPTIONS = {"kafka.bootstrap.servers": "broker.invalid:9093"}


def append_and_read_stream(df, path):
    """Append the DataFrame to a Parquet directory and return a stream that reads from it."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.readStream.schema(df.schema).parquet(path)


class StreamHarness:
    """Runs a transformation on batches of clicks, restarting from the checkpoint for each one."""

    def __init__(self, spark, base_dir, transform):
        self._spark = spark
        self._folder = base_dir
        self._transform = transform
        self.state_rows = self.updated_rows = None

    def send(self, clicks_df):
        stream_df = append_and_read_stream(clicks_df, f"{self._folder}/in")
        emitted = []
        query = Runner("feed", f"{self._folder}/checkpoint").for_each_batch(
            self._transform(stream_df),
            lambda df, _: emitted.extend(df.collect()),
            "test",
        )
        await_all([query])
        operators = json.loads(query.lastProgress.json)["stateOperators"]
        self.state_rows = sum(operator["numRowsTotal"] for operator in operators)
        self.updated_rows = sum(operator["numRowsUpdated"] for operator in operators)
        return emitted


def collect_batches(playback, tmp_path):
    batches = []
    runner = Runner("order", str(tmp_path), "50 milliseconds")

    def collect(batch_df, _):
        batches.append(sorted(row.id for row in batch_df.collect()))

    run_playbacks(
        lambda: [runner.for_each_batch(playback.read_stream(), collect, "test")],
        playback,
    )
    return batches


def at(seconds):
    return datetime.fromtimestamp(seconds, UTC)


@pytest.mark.parametrize("can_rename", [True, False])
def test_playback_keeps_order_and_limits_hot_key_batches(
    spark, tmp_path, monkeypatch, can_rename
):
    monkeypatch.setattr(Folder, "moves_atomically", can_rename)
    df = spark.range(400).repartition(3).selectExpr("id", "'guest' AS user_id")
    with settings(spark, {ROWS_PER_CORE_SETTING: "100"}):
        batches = collect_batches(Playback(df, "id"), tmp_path)
    assert len(batches) == 4 and max(map(len, batches)) < 130
    assert sum(batches, []) == list(range(400))


def test_batch_that_fails_after_write_is_not_double_counted(spark, tmp_path):
    clicks_df = make_clicks_df(spark, [("u", "view", "a", 0)] * 3)
    stream_df = append_and_read_stream(clicks_df, f"{tmp_path}/in")
    table = VersionedTable(spark, f"{tmp_path}/lists")
    attempts = []

    def write_then_fail_once(batch_df, batch_id):
        table.append(batch_df, batch_id)
        attempts.append(batch_id)
        if attempts == [0, 1]:
            raise ConnectionError("lost before the commit")

    def run_query():
        options = ScorerOptions(TimingMode.CLICKS_ONLY, emit=EmitMode.EVERY_CLICK)
        recs_df = score_stream(stream_df, Scoring(), options)
        runner = Runner("crash", f"{tmp_path}/checkpoint")
        await_all([runner.for_each_batch(recs_df, write_then_fail_once, "scorer")])

    run_query()
    append_and_read_stream(clicks_df, f"{tmp_path}/in")
    with pytest.raises(StreamingQueryException):
        run_query()
    run_query()
    assert attempts == [0, 1, 1]
    assert sorted(row.total_score for row in table.read().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_batch_updates_state_only_for_users_with_clicks(spark, tmp_path):
    options = ScorerOptions(TimingMode.CLICKS_ONLY)
    harness = StreamHarness(
        spark, tmp_path, lambda df: score_stream(df, Scoring(), options)
    )
    harness.send(make_clicks_df(spark, [(f"u{n}", "view", "a", 0) for n in range(300)]))
    (row,) = harness.send(
        make_clicks_df(spark, [("u7", "view", "b", 1), ("u7", "cart", "c", 2)])
    )
    assert row.products == ["c", "b", "a"]
    assert (harness.state_rows, harness.updated_rows) == (300, 1)


def test_event_time_mode_accepts_late_clicks_and_evicts_inactive_users(spark, tmp_path):
    options = ScorerOptions(TimingMode.EVENT_CLOCK)
    harness = StreamHarness(
        spark, tmp_path, lambda df: score_stream(df, Scoring(), options)
    )
    harness.send(make_clicks_df(spark, [("u", "view", "a", 1000)]))

    (late,) = harness.send(make_clicks_df(spark, [("u", "cart", "b", 1)]))
    assert (late.updated_ms, late.products, late.scores) == (
        1_000_000,
        ["b", "a"],
        [4.0, 1.0],
    )

    (decayed,) = harness.send(make_clicks_df(spark, [(None, None, None, 1121)]))
    assert (decayed.cause, decayed.scores, harness.state_rows) == (
        "sweep",
        [2.0, 0.5],
        1,
    )

    (cleared,) = harness.send(make_clicks_df(spark, [(None, None, None, 9000)]))
    assert (cleared.cause, cleared.products, harness.state_rows) == ("cleared", [], 0)


@pytest.mark.parametrize("mode", ["batched", "per_row"])
def test_recommender_writes_store_keys_and_deletes_them_after_decay(
    spark, rough, tmp_path, mode
):
    class FileRecordingClient(RecordingClient):
        def close(self):
            (tmp_path / "keys.json").write_text(json.dumps(self.sizes))

    def publish_and_get_key_sizes(seconds, value):
        message = (0, seconds, at(seconds), None, value)
        append_and_read_stream(
            spark.createDataFrame([message], SCHEMAS["topic_messages"]),
            f"{tmp_path}/topic",
        )
        query = start_recommender(
            topic.Topic("folder", f"{tmp_path}/topic"),
            read_table(spark, rough.dir, "product_catalog"),
            KeyValueStore(
                FileRecordingClient, Connection("dry-run"), Serving(write_mode=mode)
            ),
            f"{tmp_path}/quarantine",
            Runner("served", f"{tmp_path}/checkpoint"),
            options=ScorerOptions(TimingMode.EVENT_CLOCK),
        )
        await_all([query])
        return json.loads((tmp_path / "keys.json").read_text())

    click = b'{"user_id": "u", "product_id": "p1"}'
    assert publish_and_get_key_sizes(100, click) == {"recs:{u}": 1, "recs:{u}:meta": 1}
    assert publish_and_get_key_sizes(700, None) == {}


def test_deduplication_emits_originals_immediately_and_expires_state(spark, tmp_path):
    def make_events_df(*received_seconds):
        event_time = datetime(2026, 1, 1, tzinfo=UTC)
        rows = [
            (s, "u", "view", None, "a", event_time, s * 1000) for s in received_seconds
        ]
        return spark.createDataFrame(rows, SCHEMAS["shop_events"])

    harness = StreamHarness(spark, tmp_path, drop_resends)
    assert [row.receipt_id for row in harness.send(make_events_df(100, 160))] == [100]
    assert [row.receipt_id for row in harness.send(make_events_df(220, 281))] == [281]
    heartbeat_df = spark.createDataFrame(
        [(*[None] * 6, 400_000)], SCHEMAS["shop_events"]
    )
    assert (harness.send(heartbeat_df), harness.state_rows) == ([], 0)


def test_abandoned_carts_are_reported_once_and_evicted_from_state(
    spark, rough, tmp_path
):
    alerts = CartAlerts(
        read_table(spark, rough.dir, "product_catalog"), f"{tmp_path}/carts"
    )

    def process_clicks(*clicks):
        stream_df = append_and_read_stream(
            make_clicks_df(spark, clicks), f"{tmp_path}/in"
        )
        runner = Runner("carts", f"{tmp_path}/checkpoint")
        await_all([alerts.start(stream_df, runner)])
        result_dfs = (alerts.read(), alerts.open_carts(runner))
        return [
            "".join(sorted(row.product_id for row in df.collect())) for df in result_dfs
        ]

    cart_events = [("u", "cart", "a", 10), ("u", "cart", "b", 10)]
    assert process_clicks(*cart_events, ("u", "purchase", "c", 610)) == ["", "ab"]
    assert process_clicks(("u", "purchase", "a", 610), ("u", "cart", "c", 610)) == [
        "",
        "b",
    ]
    assert process_clicks(("other", "view", "d", 611)) == ["b", ""]
    assert process_clicks(("other", "view", "d", 9000)) == ["b", ""]


def test_requests_match_clicks_regardless_of_which_stream_is_ahead(spark, tmp_path):
    log = ConversionLog(spark, f"{tmp_path}/log")

    def append_inputs(request_seconds, clicks):
        rows = [(s, "u", s * 1000, "detail", None) for s in request_seconds]
        requests_df = spark.createDataFrame(rows, SCHEMAS["page_requests"])
        return [
            append_and_read_stream(requests_df.coalesce(1), f"{tmp_path}/requests"),
            append_and_read_stream(
                make_clicks_df(spark, clicks).coalesce(1), f"{tmp_path}/clicks"
            ),
        ]

    def collect_outcomes():
        query.processAllAvailable()
        return sorted(as_tuples(log.read().select("request_id", "delay_ms")))

    stream_dfs = append_inputs([], [("u", "cart", "a", 130), ("u", "view", "a", 200)])
    query = log.start(
        *stream_dfs, Runner("match", f"{tmp_path}/checkpoint", "100 milliseconds")
    )
    try:
        assert collect_outcomes() == []
        append_inputs([9, 10, 300, 500], [])
        assert collect_outcomes() == [(9, None), (10, 120_000)]
        append_inputs([500], [("u", "purchase", "a", 301), ("other", "view", "a", 302)])
        assert collect_outcomes()[2:] == [(300, 1000)]
        append_inputs([590, 900], [("u", "cart", "a", 621), ("u", "view", "a", 622)])
        assert collect_outcomes()[3:] == [(500, None), (590, 31_000)]
    finally:
        query.stop()


def test_wall_clock_mode_evicts_inactive_user_and_store_expires_stale_list(
    spark, tmp_path
):
    clicks = [
        {"user_id": kind, "product_id": "a", "event_type": kind}
        for kind in ("cold", "keen")
    ]
    records = [
        (0, n, at(0), None, json.dumps(click).encode())
        for n, click in enumerate(clicks)
    ]
    data_dir = write_tables(
        tmp_path / "data", topic_messages=records, product_catalog=[]
    )
    scoring = Scoring(half_life_s=0.25, weights={"keen": 1e100}, sweep_ms=400)
    active_df = recommend.recommend_stream_wall_clock(
        spark, data_dir, f"{tmp_path}/out", scoring, Serving(ttl_s=20), idle_ms=1500
    )
    (entry,) = active_df.collect()
    assert entry.user_id == "keen"

    ranks_df = VersionedTable(spark, f"{tmp_path}/out/store/serving_ranks").read()
    history = (
        ranks_df.where("store_key = 'recs:{cold}'").orderBy("updated_ms").collect()
    )
    assert (len(history[0].entries), history[-1].entries) == (1, [])
    assert (
        TableStore(spark, f"{tmp_path}/out/store")
        .entries(entry.updated_ms + 20_000)
        .isEmpty()
    )


@pytest.mark.parametrize("limit", ["0", "1000"], ids=["joined", "broadcast"])
def test_catalog_enrichment_gives_same_rows_for_join_and_broadcast(
    spark, capsys, limit
):
    catalog_df = spark.createDataFrame(
        [("a", "Kettle", None, 30.0, 0)], SCHEMAS["product_catalog"]
    )
    recs_df = spark.createDataFrame(
        [("u", 1, 1, ["unlisted", "a"], [2.00004, 1.0]), ("gone", 1, 1, [], [])],
        "user_id string, updated_ms long, update_id long, products array<string>, "
        "scores array<double>",
    )
    with settings(spark, {CATALOG_BYTES_SETTING: limit}):
        changelog_df = CatalogEnricher(catalog_df).as_changelog(recs_df)
    expected_recs = [("unlisted", None, None, 2.0), ("a", "Kettle", 30.0, 1.0)]
    assert_same_rows(changelog_df, [("u", 1, 1, expected_recs), ("gone", 1, 1, [])])
    changelog_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == (limit == "0")


def test_sample_one_hour_late_is_counted_after_restart(spark, tmp_path):
    def run_and_get_counts(*samples):
        rows = [
            (sample_id, at(seconds), 1, "scoring", 0, 5.0)
            for sample_id, seconds in samples
        ]
        data_dir = write_tables(tmp_path / "data", latency_samples=rows)
        result_df = streams.stream_latency_percentiles_approx(
            spark, data_dir, f"{tmp_path}/out"
        )
        return [row.samples for row in result_df.orderBy("interval_start").collect()]

    assert run_and_get_counts((1, 0), (2, 3700)) == [1, 1]
    assert run_and_get_counts((1, 0), (3, 100)) == [2, 1]


def test_folder_topic_preserves_per_user_order_across_restart(spark, tmp_path):
    for ids in (range(59, -1, -1), range(60, 100)):
        clicks = [
            (n, f"u{n % 7}" if n % 9 else None, "view", None, str(n), None, n)
            for n in ids
        ]
        data_dir = write_tables(tmp_path / "data", shop_events=clicks)
        messages.publish_events_stream(spark, data_dir, f"{tmp_path}/out")
    published = (
        spark.read.parquet(f"{tmp_path}/out/topic").toPandas().sort_values("msg_offset")
    )
    published["n"] = [
        int(json.loads(value)["product_id"]) for value in published["msg_value"]
    ]
    assert sorted(published["n"]) == list(range(100))
    for _, partition in published.groupby("partition_no"):
        assert list(partition["msg_offset"]) == list(range(len(partition)))
    for _, user_rows in published.groupby("msg_key"):
        assert (
            user_rows["partition_no"].nunique() == 1
            and user_rows["n"].is_monotonic_increasing
        )


def test_each_batch_updates_ranks_and_meta_and_stale_update_cannot_undo_delete(
    spark, tmp_path
):
    write_tables(
        tmp_path / "data",
        serving_ranks=[("recs:{gone}", "A", 1.0, 5), ("recs:{idle}", "A", 2.0, 5)],
        serving_meta=[
            ("recs:{gone}:meta", "A", "x|1.0", 5),
            ("recs:{idle}:meta", "A", "odd", 5),
        ],
    )

    def apply_updates(*updates):
        data_dir = write_tables(tmp_path / "data", rec_updates=updates)
        serving.serving_sink_stream(spark, data_dir, f"{tmp_path}/out")
        paths = (
            f"{tmp_path}/out/store/serving_{suffix}" for suffix in ("ranks", "meta")
        )
        store_dfs = (
            VersionedTable(spark, path).read().orderBy("store_key") for path in paths
        )
        return [
            [[e.product_id for e in row.entries] for row in df.collect()]
            for df in store_dfs
        ]

    recs = [("B", "Lamp", 12.5, 1.0)]
    assert apply_updates((2, "gone", [], 90_000.0)) == [[[], ["A"]]] * 2
    assert (
        apply_updates((1, "gone", recs, 1.0), (3, "new", recs, 1e6))
        == [[[], ["A"], ["B"]]] * 2
    )


def test_kafka_topic_defaults_to_latest_offsets_and_gzip_compression():
    source = topic.Topic(
        "kafka", "clicks", {**KAFKA_OPTIONS, "maxOffsetsPerTrigger": "10"}
    )
    read_opts = {
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }
    assert source.read_options == read_opts | KAFKA_OPTIONS
    write_opts = {"topic": "clicks", "kafka.compression.type": "gzip"}
    assert (
        topic.Topic("kafka", "clicks", KAFKA_OPTIONS).write_options
        == write_opts | KAFKA_OPTIONS
    )


def test_kafka_records_convert_to_and_from_messages(spark, rough):
    messages_df = read_table(spark, rough.dir, "topic_messages")
    records_df = messages_df.toDF("partition", "offset", "timestamp", "key", "value")
    assert topic.from_kafka_records(records_df).schema == messages_df.schema
    assert_same_rows(topic.from_kafka_records(records_df), messages_df)
    assert topic.to_kafka_records(messages_df).columns == ["key", "value"]


@pytest.mark.parametrize(
    "arguments", [("queue", "clicks"), ("folder", " "), ("kafka", "clicks")]
)
def test_invalid_topic_config_is_rejected(arguments):
    with pytest.raises(ValueError):
        topic.Topic(*arguments)


def test_counter_stream_numbers_rows_without_gaps(spark, tmp_path):
    rows = []
    runner = Runner("counter", str(tmp_path), "200 milliseconds")
    counter_df = counter_stream(spark, rows_per_second=50, partitions=2).select(
        "counter"
    )
    query = runner.for_each_batch(
        counter_df, lambda df, _: rows.extend(as_tuples(df)), "test"
    )
    for _ in range(300):
        if rows or query.awaitTermination(0.1):
            break
    query.stop()
    assert len(rows) >= 50 and sorted(rows) == [
        (number,) for number in range(len(rows))
    ]
