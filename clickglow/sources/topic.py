"""Message topics backed by Kafka or by a Parquet directory holding equivalent records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickglow.settings import require_positive
from clickglow.sources.tables import SCHEMAS, stream_options

TOPIC_KINDS = ("kafka", "folder")


@dataclass(frozen=True)
class Topic:
    """A message source or sink.

    Attributes:
        kind: ``kafka`` or ``folder``.
        location: The Kafka topic name or directory path.
        options: Spark connector options, such as brokers, TLS and SASL settings, and the
            micro-batch size limit (``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``).
        partitions: Number of topic partitions to use when writing to a directory.
    """

    kind: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False, hash=False)
    partitions: int = 16

    @classmethod
    def archived(cls, spark: SparkSession, data_dir: str) -> Topic:
        """Create a topic that reads the ``topic_messages`` table in place."""
        options = stream_options(spark, data_dir, "topic_messages")
        return cls("folder", options.pop("path"), options)

    def __post_init__(self) -> None:
        require_positive(partitions=self.partitions)
        if self.kind not in TOPIC_KINDS:
            raise ValueError(
                f"topic kind must be one of {TOPIC_KINDS}, got {self.kind!r}"
            )
        if not self.location.strip():
            raise ValueError("a topic needs a name or a path")
        if self.kind == "kafka" and not self.options.get("kafka.bootstrap.servers"):
            raise ValueError("a Kafka topic needs the option kafka.bootstrap.servers")

    @property
    def format(self) -> str:
        return "kafka" if self.kind == "kafka" else "parquet"

    @property
    def read_options(self) -> dict[str, str]:
        """Source options. Kafka starts at the latest offsets unless resuming from a checkpoint.

        Micro-batch size is capped by default, so a backlog is processed in chunks that fit a task.
        """
        if self.kind == "kafka":
            defaults = {
                "subscribe": self.location,
                "startingOffsets": "latest",
                "maxOffsetsPerTrigger": "2000000",
            }
        elif "maxFilesPerTrigger" in self.options:
            defaults = {"path": self.location}
        else:
            defaults = {"path": self.location, "maxBytesPerTrigger": str(64 << 20)}
        return {**defaults, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        """Sink options. Compression defaults to gzip, which all Kafka-compatible brokers accept."""
        if self.kind == "kafka":
            return {
                "topic": self.location,
                "kafka.compression.type": "gzip",
                **self.options,
            }
        return {"path": self.location, "compression": "gzip", **self.options}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream with the ``topic_messages`` schema."""
        reader = spark.readStream.format(self.format).options(**self.read_options)
        if self.kind == "kafka":
            return from_kafka_records(reader.load())
        return reader.schema(SCHEMAS["topic_messages"]).load()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Create a writer for a stream with ``msg_key`` and ``msg_value`` columns.

        For ``folder`` topics, any extra columns determine message order within a micro-batch.
        """
        if self.kind == "kafka":
            records = to_kafka_records(messages)
        else:
            records = _assign_partitions_and_offsets(messages, self.partitions)
        return records.writeStream.format(self.format).options(**self.write_options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``topic_messages`` schema."""
    return records.select(
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects."""
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def _assign_partitions_and_offsets(
    messages: DataFrame, num_partitions: int
) -> DataFrame:
    """Hash-partition by key and assign contiguous per-partition offsets that survive restarts.

    Messages with a null key are hashed by value. All messages get their micro-batch's timestamp.
    """
    sort_cols = messages.drop("msg_key", "msg_value").columns
    output_schema = (
        "partition_no long, msg_offset long, msg_key binary, msg_value binary"
    )

    def assign_offsets(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        pdf = pd.concat(batches).sort_values(sort_cols, kind="stable")
        start_offset = state.get[0] if state.exists else 0
        state.update((start_offset + len(pdf),))
        yield pdf.drop(columns=sort_cols).assign(
            msg_offset=range(start_offset, start_offset + len(pdf))
        )

    key, value = (col(name).cast("binary") for name in ("msg_key", "msg_value"))
    partition_no = pmod(xxhash64(coalesce(key, value)), lit(num_partitions))
    with_offsets = (
        messages.select(partition_no.alias("partition_no"), key, value, *sort_cols)
        .groupBy("partition_no")
        .applyInPandasWithState(
            assign_offsets,
            output_schema,
            "next long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    arrived_at = current_timestamp().alias("arrived_at")
    return with_offsets.select(
        "partition_no", "msg_offset", arrived_at, "msg_key", "msg_value"
    )
