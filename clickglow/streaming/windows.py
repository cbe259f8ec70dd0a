"""Windowed stream aggregations. All use built-ins that partially aggregate before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    percentile_approx,
    unix_millis,
    when,
    window,
)

from clickglow.operators.latency import PERCENTS, is_valid_latency
from clickglow.operators.scoring import with_weight
from clickglow.plans.groups import top_k
from clickglow.settings import Scoring
from clickglow.streaming.watermarks import WATERMARK_COLUMN, filter_with_watermark


def aggregate_product_windows(
    events: DataFrame,
    scoring: Scoring,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
    max_drift_ms: int = 120_000,
) -> DataFrame:
    """Aggregate weight and click count per product over sliding windows of device time.

    Clicks whose device time differs from server time by more than ``max_drift_ms`` are dropped
    without skewing the watermark. The rest are out of order by at most twice that limit.
    """
    clicked_ms = unix_millis("event_ts")
    is_within_drift = F.abs(clicked_ms - col("received_ms")) <= max_drift_ms
    clicks = filter_with_watermark(
        events,
        when(is_within_drift, clicked_ms).otherwise(col("received_ms")),
        is_within_drift & col("product_id").isNotNull(),
        2 * max_drift_ms,
    )
    return (
        with_weight(clicks, scoring)
        .groupBy(
            window(WATERMARK_COLUMN, window_duration, slide_duration), "product_id"
        )
        .agg(F.sum("weight").alias("weight"), count("*").alias("events"))
        .selectExpr("window.start AS window_start", "product_id", "weight", "events")
    )


def get_top_products(closed_windows: DataFrame, k: int) -> DataFrame:
    """Return each window's top ``k`` products by weight. A closed window arrives in one batch."""
    ranked = top_k(
        closed_windows, ["window_start"], [desc("weight"), asc("product_id")], k
    )
    return ranked.select("window_start", "rank", "product_id", "weight", "events")


def latency_windows(
    samples: DataFrame,
    window_duration: str = "5 minutes",
    watermark_delay: str | None = None,
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Deduplicate samples and emit approximate percentiles per stage and window as updates.

    Without a ``watermark_delay``, arbitrarily late samples count, so every id stays in state.
    With one, such as ``"1 hour"``, older ids and windows are evicted from state.
    """
    valid_samples = samples.filter(is_valid_latency(col("latency_ms")))
    if watermark_delay is not None:
        valid_samples = valid_samples.withWatermark("measured_at", watermark_delay)
    quantiles = percentile_approx(
        "latency_ms", [percent / 100 for percent in percentiles], 5000
    )
    return (
        valid_samples.dropDuplicates(["sample_id", "measured_at"])
        .groupBy(window("measured_at", window_duration), "stage")
        .agg(count("*").alias("samples"), quantiles.alias("quantiles"))
        .selectExpr(
            "window.start AS interval_start",
            "stage",
            "samples",
            *(f"quantiles[{i}] AS p{percent}" for i, percent in enumerate(percentiles)),
        )
    )
