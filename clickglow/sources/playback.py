"""Replay an archived table in time order for order-sensitive streaming queries.

The file source reads files in arrival order, so the table is copied once, partitioned by time
period, without sorting. An atomic rename exposes each partition to the running query as one
micro-batch. Object stores lack atomic renames, so there the query restarts from its checkpoint for
each partition. Queries that do not depend on order read their table directly instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, percentile_approx, when

from clickglow.plans.workspace import shared_folder
from clickglow.sources.files import ManagedFolder, to_glob_pattern
from clickglow.sources.topic import Topic

ROWS_PER_CORE_SETTING = "spark.clickglow.playback.rowsPerCore"
MIN_BATCHES_SETTING = "spark.clickglow.playback.minBatches"

# The start of the year 9000: late enough to close every window and to fire every timer.
END_OF_TIME_MS = 221_845_392_000_000

_MIN_FILE_ROWS = 10_000
_PASSES_OVER_STATE = 4
_MAX_SHARES_PER_KEY = 8
_READ_ALL_FILES_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1), "maxFileAge": "36500d"}


class Playback:
    """Replay a table as one micro-batch per period. As with a topic, rows in a batch are unordered.

    Periods are sized for a target row count per core, which also limits the rows for any one key.

    Args:
        rows: The table to replay.
        timestamp_ms: Each row's non-null timestamp, in epoch milliseconds.
        key: The stream's grouping column.
        heartbeat_ms: If set, the stream ends with an otherwise null row at this timestamp to close
            earlier windows and fire earlier timers. Requires ``timestamp_ms`` to be a column name.
        min_batches: Minimum number of periods, provided there are enough distinct timestamps.
        cuts: Start times of all periods except the first, used to align with another playback.
        keeps_keys: Whether the query retains every key indefinitely in sharded state. Each batch
            then rewrites state that grows with the table, so the number of periods is capped, as
            long as the hottest key's rows per period still fit in one task in columnar form.
    """

    def __init__(
        self,
        rows: DataFrame,
        timestamp_ms: Column | str = "received_ms",
        key: str = "user_id",
        heartbeat_ms: int | None = None,
        min_batches: int = 1,
        cuts: Sequence[int] | None = None,
        keeps_keys: bool = False,
    ) -> None:
        spark = rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        row_counts = (
            rows.groupBy(key).count().selectExpr("sum(count)", "max(count)").first()
        )
        total_rows, max_key_rows = (count or 0 for count in row_counts)
        if cuts is None:
            rows_per_core = int(spark.conf.get(ROWS_PER_CORE_SETTING, "500000"))
            required_batches = math.ceil(
                max(total_rows / cores, max_key_rows) / rows_per_core
            )
            if keeps_keys:
                hot_key_batches = math.ceil(
                    max_key_rows / (_MAX_SHARES_PER_KEY * rows_per_core)
                )
                required_batches = min(
                    required_batches, max(_PASSES_OVER_STATE, hot_key_batches)
                )
            num_batches = max(
                required_batches,
                min_batches,
                int(spark.conf.get(MIN_BATCHES_SETTING, "1")),
            )
            cuts = _quantiles(rows, timestamp_ms, num_batches)
        self.cuts = list(cuts)

        timestamp_col = (
            col(timestamp_ms) if isinstance(timestamp_ms, str) else timestamp_ms
        )
        bucketed = _with_period(rows, timestamp_col, self.cuts)
        if len(rows.inputFiles()) < (
            num_partitions := min(cores, total_rows // _MIN_FILE_ROWS)
        ):
            bucketed = bucketed.repartition(num_partitions)
        if heartbeat_ms is not None:
            heartbeat_row = spark.range(0, 1, 1, 1).select(
                lit(heartbeat_ms).cast("long").alias(timestamp_ms),
                lit(len(self.cuts)).alias("period"),
            )
            bucketed = bucketed.unionByName(heartbeat_row, allowMissingColumns=True)

        self._folder = ManagedFolder(spark, shared_folder(spark), "playback")
        if total_rows or heartbeat_ms is not None:
            bucketed.write.mode("append").partitionBy("period").parquet(
                self._folder.path
            )
        else:
            rows.write.parquet(f"{self._folder.path}/period=0")
        self._spark = spark
        self._schema = rows.schema
        self._period = -1

    @property
    def is_delivered(self) -> bool:
        return self._period >= len(self.cuts)

    @property
    def feeds_running_queries(self) -> bool:
        """Whether a running query can pick up the next period without a restart."""
        return self._folder.moves_atomically

    def deliver(self) -> None:
        """Advance to the next period."""
        self._period += 1
        if self.feeds_running_queries and self._folder.find(f"period={self._period}"):
            self._folder.move(f"period={self._period}", f"delivered{self._period}")

    def read_stream(self) -> DataFrame:
        """Read the delivered rows as a stream."""
        reader = self._spark.readStream.schema(self._schema).options(
            **_READ_ALL_FILES_OPTIONS
        )
        return reader.parquet(self._files)

    def as_topic(self) -> Topic:
        """Expose the playback of a message table as a topic."""
        return Topic("folder", self._files, _READ_ALL_FILES_OPTIONS)

    def close(self) -> None:
        """Delete this playback's staged copy of the table."""
        self._folder.discard()

    @property
    def _files(self) -> str:
        if self.feeds_running_queries:
            return to_glob_pattern(f"{self._folder.path}/delivered") + "*"
        return to_glob_pattern(f"{self._folder.path}/period={self._period}")


def _quantiles(
    rows: DataFrame, timestamp_ms: Column | str, num_periods: int
) -> list[int]:
    if num_periods == 1:
        return []
    fractions = expr(
        f"array({', '.join(f'{n / num_periods}D' for n in range(1, num_periods))})"
    )
    accuracy = max(10_000, 20 * num_periods)
    (cuts,) = rows.agg(percentile_approx(timestamp_ms, fractions, accuracy)).first()
    return sorted(set(cuts or ()))


def _with_period(
    rows: DataFrame, timestamp_col: Column, cuts: Sequence[int]
) -> DataFrame:
    """Add ``period``, the number of sorted ``cuts`` at or before each row's timestamp.

    Uses a binary search with one projection per level, so it stays within Spark codegen.
    """
    boundaries = expr(f"array({', '.join(f'{cut}L' for cut in cuts)})")
    period = col("period")
    rows = rows.withColumn("period", lit(0))
    for step in (2**level for level in reversed(range(len(cuts).bit_length()))):
        increment = when(
            get(boundaries, period + step - 1) <= timestamp_col, step
        ).otherwise(0)
        rows = rows.withColumn("period", period + increment)
    return rows
