"""Per-key selections and aggregations that reduce their input before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    desc,
    explode,
    row_number,
    struct,
    when,
)


class TimeSpan(NamedTuple):
    """The minimum and maximum timestamps of a table, in epoch milliseconds."""

    first_ms: int
    last_ms: int


def time_span(df: DataFrame, timestamp_ms: Column | str = "received_ms") -> TimeSpan:
    """Return the range of a timestamp column, scanning only that column, or zeros if empty."""
    first_ms, last_ms = df.agg(F.min(timestamp_ms), F.max(timestamp_ms)).first()
    return TimeSpan(first_ms or 0, last_ms or 0)


def top_k(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based ``rank`` column.

    Spark plans this as a window group limit on both sides of the shuffle, so a hot key shuffles at
    most ``k`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the row with the greatest ``version_cols``."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join a one-row-per-key summary onto ``df``, keeping skew join optimization possible.

    The summary is broadcast if Spark measures it to be small. Otherwise AQE splits skewed
    partitions, but only if no other operator shares the join's shuffles. Passing a join key through
    a generator hides its partitioning, so no shuffle is shared with upstream or downstream steps.
    """

    def hide_partitioning(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(keys[0], explode(array(keys[0])))

    return hide_partitioning(df.join(hide_partitioning(summary_df), list(keys), how))


def ordered_list(sort_key: Column | str, value: Column) -> Column:
    """Collect non-null values into an array ordered by ``sort_key``. Use only on bounded groups."""
    entry = when(value.isNotNull(), struct(sort_key, value.alias("value")))
    return array_sort(collect_list(entry)).getField("value")
