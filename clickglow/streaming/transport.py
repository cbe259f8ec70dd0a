"""Publish clicks to topics, ingest topics into tables, and track consumed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from clickglow.operators.messages import (
    encode_clicks,
    parse_messages,
    route_messages,
    with_arrival_time,
)
from clickglow.operators.scoring import RECEIPT_ORDER
from clickglow.sinks.tables import VersionedTable
from clickglow.sources.topic import Topic
from clickglow.streaming.runner import Runner

LANDING_PARTITIONS = ("destination", "arrival_date", "arrival_hour")


def start_publishing(
    events: DataFrame, destination: Topic, runner: Runner
) -> StreamingQuery:
    """Publish a stream of typed clicks as compressed JSON messages, keyed by shopper."""
    messages = encode_clicks(
        events, *(name for name in RECEIPT_ORDER if name in events.columns)
    )
    return runner.start(events.sparkSession, destination.writer(messages), "publish")


def start_ingest(
    spark: SparkSession, source: Topic, path: str, runner: Runner
) -> StreamingQuery:
    """Ingest a topic into hourly ``destination=events`` and ``destination=quarantine`` partitions.

    Both are committed atomically, so every message is in exactly one of them.
    """
    messages = with_arrival_time(parse_messages(source.read_stream(spark)))
    return runner.append_to(
        route_messages(messages), path, "ingest", LANDING_PARTITIONS
    )


def get_offsets_before(messages: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return each partition's latest offset before ``cutoff_ms``, as ``backlog_end``."""
    backlog = messages.filter(col("arrived_at") < timestamp_millis(lit(cutoff_ms)))
    return backlog.groupBy("partition_no").agg(F.max("msg_offset").alias("backlog_end"))


def start_offset_ledger(
    spark: SparkSession,
    source: Topic,
    ledger: VersionedTable,
    runner: Runner,
    backlog_offsets: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain a ledger of consumed messages, offset ranges, gaps and bytes per partition.

    A broker skips the backlog for a new subscription automatically. For a file source, pass the
    output of ``get_offsets_before`` as ``backlog_offsets``.
    """
    messages = source.read_stream(spark)
    if backlog_offsets is not None:
        messages = messages.join(backlog_offsets, "partition_no", "left").filter(
            "backlog_end IS NULL OR msg_offset > backlog_end"
        )
    partition_stats = messages.groupBy("partition_no").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        expr("max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets"),
        expr("sum(coalesce(length(msg_value), 0)) AS value_bytes"),
    )
    return runner.for_each_batch(
        partition_stats, ledger.replace, "ledger", mode="complete"
    )
