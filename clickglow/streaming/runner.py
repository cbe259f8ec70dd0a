"""Helpers for starting named, checkpointed queries and running them over replayed history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickglow.session import conf_defaults
from clickglow.sources.playback import Playback

STREAM_DEFAULTS = {
    # State is stored off-heap and on disk, and a commit uploads only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sessions are merged before the shuffle, so a hot key sends one row per task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Runner:
    """Starts the queries of one streaming job, each with its own name and checkpoint.

    Attributes:
        name: The job's name.
        checkpoint: The directory for offsets and state. Restarting with it resumes the job.
        trigger_interval: The processing-time trigger interval, such as ``"2 seconds"``. If unset,
            the queries process all available input and then terminate.
    """

    name: str
    checkpoint: str
    trigger_interval: str | None = None

    def __post_init__(self) -> None:
        if not self.checkpoint.strip():
            raise ValueError("a streaming job needs a checkpoint folder")

    def query_name(self, step: str) -> str:
        return f"{self.name}_{step}"

    def checkpoint_of(self, step: str) -> str:
        return f"{self.checkpoint}/{step}"

    def part(self, name: str) -> Runner:
        """Return a child runner for part of the job, with its own query names and checkpoints."""
        return replace(
            self, name=self.query_name(name), checkpoint=self.checkpoint_of(name)
        )

    def watermark_of(self, spark: SparkSession, step: str) -> int:
        """Read the latest watermark of a stopped query from its checkpoint, in milliseconds."""
        commits_df = spark.read.schema("nextBatchWatermarkMs long").json(
            f"{self.checkpoint_of(step)}/commits"
        )
        return commits_df.groupBy().max().first()[0]

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, step: str
    ) -> StreamingQuery:
        """Start a writer whose sink is already configured."""
        if self.trigger_interval:
            writer = writer.trigger(processingTime=self.trigger_interval)
        else:
            writer = writer.trigger(availableNow=True)
        # AQE cannot coalesce a stateful query's shuffle partitions, so default to one per core.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with conf_defaults(spark, STREAM_DEFAULTS | shuffle_conf):
            return writer.start(
                queryName=self.query_name(step),
                checkpointLocation=self.checkpoint_of(step),
            )

    def append_to(
        self, df: DataFrame, path: str, step: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream to a Parquet directory with exactly-once semantics."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self.start(df.sparkSession, writer, step)

    def for_each_batch(
        self,
        df: DataFrame,
        sink: Callable[[DataFrame, int], object],
        step: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``sink``. Delivery is at-least-once, so a batch may repeat."""
        writer = df.writeStream.outputMode(mode).foreachBatch(sink)
        return self.start(df.sparkSession, writer, step)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def stop_when_idle(query: StreamingQuery, idle_ms: int) -> None:
    """Stop ``query`` once it has completed an empty batch ``idle_ms`` after its last input.

    A query with processing-time timers keeps running batches, so it never terminates on its own.
    """
    last_input_time = None
    try:
        while not query.awaitTermination(0.2):
            batch_start = None
            for progress in query.recentProgress:
                batch_start = datetime.fromisoformat(progress.timestamp)
                if progress.numInputRows or last_input_time is None:
                    last_input_time = batch_start
            if batch_start and batch_start - last_input_time > timedelta(
                milliseconds=idle_ms
            ):
                break
    finally:
        query.stop()


def run_playbacks(
    start_queries: Callable[[], Sequence[StreamingQuery]],
    *playbacks: Playback,
    stop_midway: bool = False,
) -> None:
    """Run the queries from ``start_queries`` over each playback period, then close the playbacks.

    The queries need a runner with a trigger interval. With ``stop_midway`` they are restarted after
    the first period, so the remaining periods rely solely on recovery from their checkpoints.
    """
    running: list[StreamingQuery] = []

    def stop_queries() -> None:
        while running:
            running.pop().stop()

    try:
        while not all(playback.is_delivered for playback in playbacks):
            for playback in playbacks:
                playback.deliver()
            running.extend(() if running else start_queries())
            for query in running:
                query.processAllAvailable()
                if not query.isActive:
                    raise RuntimeError(f"{query.name} ended before its playback")
            if stop_midway or not all(
                playback.feeds_running_queries for playback in playbacks
            ):
                stop_queries()
            stop_midway = False
    finally:
        stop_queries()
        for playback in playbacks:
            playback.close()
