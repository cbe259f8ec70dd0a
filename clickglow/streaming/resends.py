"""Streaming deduplication of re-sent clicks that emits each original immediately.

``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate and evicts state at a time that
depends on batch boundaries, and a session window would delay every click until no more duplicates
can arrive. This operator stores only a 128-bit fingerprint and a timestamp for each recent click,
in shards that are matched against a batch with a single sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickglow.streaming.watermarks import filter_with_watermark, with_timer_watermark

_TEXT_FIELDS = ("user_id", "event_type", "category", "product_id")
_OCCURRENCE_COLUMNS = ["print_high", "print_low", "received_ms"]
_OCCURRENCES_PER_SHARD = 4096
_MIN_SHARDS = 64


def estimate_dedup_shards(events: DataFrame, within_ms: int = 60_000) -> int:
    """Estimate the shard count for a few thousand clicks per shard at the archive's peak load."""
    period_counts_df = events.groupBy(expr(f"received_ms div {within_ms}")).count()
    (peak_count,) = period_counts_df.agg(F.max("count")).first()
    return max(_MIN_SHARDS, (peak_count or 0) // _OCCURRENCES_PER_SHARD)


def drop_resends(
    events: DataFrame,
    within_ms: int = 60_000,
    shards: int = _MIN_SHARDS,
    disorder_ms: int = 0,
) -> DataFrame:
    """Drop clicks that follow an identical click, kept or dropped, by at most ``within_ms``.

    A click without ``event_ts`` cannot be identified and is never treated as a duplicate.

    Args:
        events: A stream with the columns of ``shop_events``.
        within_ms: How long a click is retained in state after its last occurrence.
        shards: The number of state rows; fixed for the lifetime of a checkpoint.
        disorder_ms: How far a click may lag behind the latest click of an earlier batch.
    """
    watermarked_df = filter_with_watermark(
        events, col("received_ms"), col("receipt_id").isNotNull(), disorder_ms
    )
    # Pass the timestamp as an integer to avoid time zone conversion and pandas range limits.
    clicks_df = watermarked_df.selectExpr(
        "receipt_id",
        *_TEXT_FIELDS,
        "event_ts IS NOT NULL AS has_time",
        "coalesce(unix_micros(event_ts), receipt_id) AS time_or_id",
        "received_ms",
    )
    schema = clicks_df.schema
    # The hash skips nulls, so include a null indicator for each field.
    dedup_key = [*_TEXT_FIELDS, *map(isnull, _TEXT_FIELDS), "has_time", "time_or_id"]
    hashed_df = clicks_df.withColumns(
        {name: xxhash64(lit(name), *dedup_key) for name in ("print_high", "print_low")}
    ).withColumn("shard", pmod("print_low", lit(shards)))

    def deduplicate_shard(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(batches).sort_values("receipt_id")
        stored = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
            -1, 3
        )
        occurrences = np.concatenate([stored, rows[_OCCURRENCE_COLUMNS].to_numpy()])
        is_original, is_latest = _find_duplicate_chain_bounds(occurrences, within_ms)

        latest_ms = int(occurrences[:, 2].max())
        should_retain = is_latest & (
            occurrences[:, 2] + within_ms >= latest_ms - disorder_ms
        )
        state.update((occurrences[should_retain].tobytes(),))
        state.setTimeoutTimestamp(
            max(latest_ms + within_ms, state.getCurrentWatermarkMs(), 1)
        )
        yield rows.loc[is_original[len(stored) :], schema.fieldNames()]

    grouped_by_shard = with_timer_watermark(hashed_df, watermarked_df).groupBy("shard")
    deduplicated_df = grouped_by_shard.applyInPandasWithState(
        deduplicate_shard,
        schema,
        "sightings binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    event_ts = "IF(has_time, timestamp_micros(time_or_id), NULL) AS event_ts"
    return deduplicated_df.selectExpr(
        "receipt_id", *_TEXT_FIELDS, event_ts, "received_ms"
    )


def _find_duplicate_chain_bounds(
    occurrences: np.ndarray, within_ms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the start of each duplicate chain and the last occurrence of each click."""
    order = np.lexsort(occurrences.T[::-1])
    deltas = np.diff(occurrences[order], axis=0)
    is_new_fingerprint = deltas[:, :2].any(axis=1)
    is_original, is_latest = np.ones((2, len(order)), bool)
    is_original[order[1:]] = is_new_fingerprint | (deltas[:, 2] > within_ms)
    is_latest[order[:-1]] = is_new_fingerprint
    return is_original, is_latest
