"""Affinity scores computed as a time-decayed sum in a single aggregation.

No intermediate state is evicted, so click order does not matter and sums combine map-side.
See ``replay`` for the exact, order-dependent scores that the live scorer maintains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, unix_millis

from clickglow.functions.decay import apply_decay, event_weight
from clickglow.settings import Scoring

USER_PRODUCT_KEYS = ("user_id", "product_id")
RECEIPT_ORDER = ("received_ms", "receipt_id")

# 0.5 raised to this power underflows to exactly zero in double precision.
_UNDERFLOW_HALF_LIVES = 1076


def normalize_clicks(
    events: DataFrame,
    *,
    user_id: Column,
    product_id: Column,
    event_type: Column,
    time: Column,
) -> DataFrame:
    """Map an event table to the schema that the scoring operators expect."""
    return events.select(
        user_id.cast("string").alias("user_id"),
        product_id.cast("string").alias("product_id"),
        event_type.alias("event_type"),
        unix_millis(time).alias("received_ms"),
    )


def filter_scorable(events: DataFrame) -> DataFrame:
    """Return the clicks with a non-null ``user_id`` and ``product_id``."""
    return events.filter("user_id IS NOT NULL AND product_id IS NOT NULL")


def with_weight(events: DataFrame, scoring: Scoring) -> DataFrame:
    """Add a ``weight`` column based on each click's event type."""
    return events.withColumn("weight", event_weight(col("event_type"), scoring))


def decayed_sum(
    as_of_ms: Column | int, scoring: Scoring, time: str = "received_ms"
) -> Column:
    """Build an aggregate that sums weights, each decayed from ``time`` to ``as_of_ms``."""
    return F.sum(apply_decay(col("weight"), lit(as_of_ms) - col(time), scoring))


def affinity_scores(
    events: DataFrame,
    as_of_ms: int,
    scoring: Scoring,
    keys: Sequence[str] = USER_PRODUCT_KEYS,
) -> DataFrame:
    """Compute ``score``, ``events`` and ``last_ms`` per non-null key, as of ``as_of_ms``."""
    predicate = " AND ".join(
        [f"received_ms <= {as_of_ms}", *(f"{key} IS NOT NULL" for key in keys)]
    )
    return (
        with_weight(events.filter(predicate), scoring)
        .groupBy(*keys)
        .agg(
            decayed_sum(as_of_ms, scoring).alias("score"),
            count("*").alias("events"),
            F.max("received_ms").alias("last_ms"),
        )
    )


def filter_above_floor(scores: DataFrame, scoring: Scoring) -> DataFrame:
    """Return the rows whose unrounded ``score`` is at or above the floor."""
    return scores.filter(col("score") >= scoring.floor)


def live_scores(events: DataFrame, as_of_ms: int, scoring: Scoring) -> DataFrame:
    """Return each user-product ``score`` that is still at or above the floor at ``as_of_ms``."""
    scores = affinity_scores(
        _drop_fully_decayed(events, as_of_ms, scoring), as_of_ms, scoring
    )
    return filter_above_floor(scores, scoring).select(*USER_PRODUCT_KEYS, "score")


def event_time_scores(events: DataFrame, as_of_ms: int, scoring: Scoring) -> DataFrame:
    """Compute live scores by event time, along with ``arrival_score`` by arrival time.

    Arrival time is used when a click has no event time or the device clock runs ahead.
    """
    clicks = with_weight(
        filter_scorable(_drop_fully_decayed(events, as_of_ms, scoring)), scoring
    )
    scores = (
        clicks.withColumn("clicked_ms", least(unix_millis("event_ts"), "received_ms"))
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            decayed_sum(as_of_ms, scoring, "clicked_ms").alias("score"),
            decayed_sum(as_of_ms, scoring).alias("arrival_score"),
        )
    )
    return filter_above_floor(scores, scoring)


def _drop_fully_decayed(
    events: DataFrame, as_of_ms: int, scoring: Scoring
) -> DataFrame:
    """Drop clicks after ``as_of_ms`` or decayed to exactly zero, so archive scans can skip them."""
    oldest_ms = as_of_ms - int(_UNDERFLOW_HALF_LIVES * scoring.half_life_ms)
    return events.filter(col("received_ms").between(oldest_ms, as_of_ms))
