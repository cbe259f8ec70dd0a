"""Exact latency percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, when

from clickglow.functions.numbers import is_finite
from clickglow.plans.groups import join_summary
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import checkpoint_rows

PERCENTS = (50, 90, 95, 99)


def is_valid_latency(latency_ms: Column) -> Column:
    """Return whether the latency is finite and non-negative. The result is never null."""
    return is_finite(latency_ms) & (latency_ms >= 0)


def exact_percentiles(
    samples: DataFrame, keys: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return valid and rejected counts and linearly interpolated percentiles per non-null key.

    Spark's ``percentile`` holds all values of a group in one task's memory. This instead builds a
    histogram, computes cumulative counts in slices and looks up the values at the target ranks.
    """
    latency_ms = col("latency_ms")
    histogram = checkpoint_rows(
        samples.select(
            "sample_id",
            *keys,
            when(is_valid_latency(latency_ms), latency_ms).alias("value"),
        )
        .distinct()
        .groupBy(*keys, "value")
        .count()
    )
    sample_counts = histogram.groupBy(*keys).agg(
        expr("sum(IF(value IS NULL, 0, count)) AS samples"),
        expr("sum(IF(value IS NULL, count, 0)) AS rejected"),
    )
    sorted_histogram = Timeline.of(
        histogram.filter("value IS NOT NULL"), keys, ["value"]
    )
    cumulative = sorted_histogram.sum_before("below", col("count")).result
    rejected = histogram.filter("value IS NULL")

    def interpolate_percentile(percent: int) -> Column:
        position = (col("samples") - 1) * percent / 100
        lower, upper = (
            F.max(when(col("below") <= rank, col("value")))
            for rank in (floor(position), ceil(position))
        )
        return (lower + (upper - lower) * (position - floor(position))).alias(
            f"p{percent}"
        )

    return (
        join_summary(
            cumulative.unionByName(rejected, allowMissingColumns=True),
            sample_counts,
            keys,
        )
        .groupBy(*keys, "samples", "rejected")
        .agg(*map(interpolate_percentile, percents))
    )
