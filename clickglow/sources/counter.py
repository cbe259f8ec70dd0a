"""Fixed-rate sequences of numbered rows for load tests and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros

from clickglow.plans.groups import time_span
from clickglow.plans.timeline import Timeline
from clickglow.settings import require_positive

ROWS_PER_SECOND = 100_000
PARTITIONS = 16

# Row numbering is global, so split the work at a much lower threshold than usual.
_SLICE_SCALE = 0.01


def counter_stream(
    spark: SparkSession,
    rows_per_second: int = ROWS_PER_SECOND,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Return an unbounded, fixed-rate stream with ``counter`` and ``due_at`` columns."""
    require_positive(rows_per_second=rows_per_second, partitions=partitions)
    rate_stream = spark.readStream.format("rate").load(
        rowsPerSecond=rows_per_second, numPartitions=partitions
    )
    return rate_stream.select(
        col("value").alias("counter"), col("timestamp").alias("due_at")
    )


def schedule_clicks(
    events: DataFrame,
    rows_per_second: int = ROWS_PER_SECOND,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Number clicks from 0 in receipt order and assign each a replay time and partition.

    Adds ``counter``, ``due_at`` and ``partition_no``. Replay starts at the earliest receipt time.
    """
    require_positive(rows_per_second=rows_per_second, partitions=partitions)
    start_us = time_span(events).first_ms * 1000
    timeline = Timeline.of(
        events, [], ["received_ms", "receipt_id"], slice_scale=_SLICE_SCALE
    )
    delay_us = expr(f"cast(counter AS decimal(19)) * 1000000 DIV {rows_per_second}")
    return timeline.position("counter").result.withColumns(
        {
            "due_at": timestamp_micros(delay_us + start_us),
            "partition_no": (col("counter") % partitions).cast("int"),
        }
    )
