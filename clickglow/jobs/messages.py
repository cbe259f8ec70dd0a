"""Jobs that publish click events to the topic and consume them from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from clickglow.functions.clock import MINUTE_MS
from clickglow.jobs.common import StreamOutput
from clickglow.operators.messages import (
    CLICK_FIELDS,
    MESSAGE_ID,
    encode_clicks,
    parse_messages,
)
from clickglow.operators.scoring import RECEIPT_ORDER
from clickglow.plans.groups import time_span
from clickglow.sources.counter import schedule_clicks
from clickglow.sources.tables import SCHEMAS, read_table, stream_table
from clickglow.sources.topic import Topic
from clickglow.streaming import transport
from clickglow.streaming.runner import await_all

# Cap the micro-batch size: one task sorts each topic partition, and hot keys can skew partitions.
_PUBLISHED_BYTES_PER_BATCH = str(64 << 20)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw message bytes into a click's five string fields, with nulls for invalid input."""
    parsed = parse_messages(read_table(spark, data_dir, "topic_messages"))
    return parsed.select(*MESSAGE_ID, *CLICK_FIELDS)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize archived clicks as keyed JSON messages in batch, to seed or backfill a topic."""
    return encode_clicks(read_table(spark, data_dir, "shop_events"))


def counter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived click a consecutive sequence number, replay time and partition."""
    events = read_table(spark, data_dir, "shop_events").select(*RECEIPT_ORDER)
    return schedule_clicks(events).drop("received_ms")


def publish_events_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally publish clicks to a compressed file-backed topic and return its messages."""
    out = StreamOutput(spark, "publish_events", output)
    clicks = stream_table(
        spark, data_dir, "shop_events", maxBytesPerTrigger=_PUBLISHED_BYTES_PER_BATCH
    )
    topic = Topic("folder", out.path("topic"))
    await_all([transport.start_publishing(clicks, topic, out.runner)])
    published = spark.read.schema(SCHEMAS["topic_messages"]).parquet(topic.location)
    return published.selectExpr(
        "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )


def ingest_events_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new topic messages into event and quarantine tables, and return rows from both."""
    out = StreamOutput(spark, "ingest_events", output)
    landing_path = out.path("landed")
    await_all(
        [
            transport.start_ingest(
                spark, Topic.archived(spark, data_dir), landing_path, out.runner
            )
        ]
    )
    reader = spark.read.schema(
        "partition_no long, msg_offset long, status string, user_id string, product_id string, "
        "destination string, arrival_date date, arrival_hour int"
    )
    return reader.parquet(landing_path).drop("destination")


def read_event_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subscribe_after_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Subscribe to the topic mid-stream and return consumption statistics per partition.

    The first run skips the initial ``subscribe_after_ms``. Restarts resume from the checkpoint.
    """
    out = StreamOutput(spark, "read_events", output)
    backlog = out.table("backlog")
    ledger = out.table("ledger")
    if not backlog.versions():
        archive = read_table(spark, data_dir, "topic_messages")
        start_ms = (
            time_span(archive, unix_millis("arrived_at")).first_ms + subscribe_after_ms
        )
        backlog.replace(transport.get_offsets_before(archive, start_ms))
    topic = Topic.archived(spark, data_dir)
    await_all(
        [
            transport.start_offset_ledger(
                spark, topic, ledger, out.runner, backlog.read()
            )
        ]
    )
    return ledger.read()
