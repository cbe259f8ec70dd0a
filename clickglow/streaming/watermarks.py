"""Helpers that let every row advance the watermark, including rows that a job filters out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis

WATERMARK_COLUMN = "clock"


def filter_with_watermark(
    stream: DataFrame,
    event_time_ms: Column,
    condition: Column,
    watermark_delay_ms: int = 0,
) -> DataFrame:
    """Add the watermarked timestamp column ``clock``, then filter rows by ``condition``.

    Args:
        stream: The input streaming DataFrame.
        event_time_ms: Each row's event time in epoch milliseconds. Must not be null.
        condition: The filter predicate. Dropped rows, such as heartbeats, still advance the watermark.
        watermark_delay_ms: How far a row may lag behind the latest event time of earlier batches.
    """
    timestamped = stream.withColumn(WATERMARK_COLUMN, timestamp_millis(event_time_ms))
    watermarked = timestamped.withWatermark(
        WATERMARK_COLUMN, f"{watermark_delay_ms} milliseconds"
    )
    # Spark pushes a predicate below the watermark unless it references the watermarked column.
    return watermarked.filter(condition | col(WATERMARK_COLUMN).isNull())


def with_timer_watermark(df: DataFrame, watermarked: DataFrame) -> DataFrame:
    """Let a stateful function on ``df`` use the watermark of ``watermarked`` and keep late rows.

    Event-time timers require a watermarked column, but Spark drops rows that are late by that
    column. An all-null column with the watermark metadata enables timers without dropping rows.
    """
    null_timestamp = (
        lit(None)
        .cast("timestamp")
        .alias(WATERMARK_COLUMN, metadata=watermarked.schema[WATERMARK_COLUMN].metadata)
    )
    return df.drop(WATERMARK_COLUMN).select("*", null_timestamp)
