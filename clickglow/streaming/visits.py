"""Sessionize each shopper's clickstream into visits.

The shared guest account is never idle, so storing products and categories in session state would
grow it without bound. The stream keeps only counters per visit, and writes product and category
counts per time bucket. A bucket is no longer than the session gap, so it belongs to exactly one
visit and the two tables can be combined with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from clickglow.functions.clock import floor_to
from clickglow.sinks.tables import VersionedTable
from clickglow.streaming.runner import Runner
from clickglow.streaming.watermarks import WATERMARK_COLUMN, filter_with_watermark

_VISIT_KEY = ["user_id", "start_ms"]


class VisitLog:
    """A log of clickstream visits, each ended by an inactivity gap longer than ``gap_ms``."""

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = 300_000) -> None:
        self._visits = VersionedTable(spark, f"{path}/visits")
        self._tallies = VersionedTable(spark, f"{path}/tallies")
        self._gap_ms = gap_ms

    def start(
        self, events: DataFrame, runner: Runner, watermark_delay_ms: int = 0
    ) -> list[StreamingQuery]:
        """Start the queries that append completed visits and per-batch click counts."""
        has_user_id = col("user_id").isNotNull()
        # Add half a millisecond so that events exactly ``gap_ms`` apart stay in the same session.
        session_window = F.session_window(
            WATERMARK_COLUMN, f"{self._gap_ms * 1000 + 500} microseconds"
        )
        visits = (
            filter_with_watermark(
                events, col("received_ms"), has_user_id, watermark_delay_ms
            )
            .groupBy(session_window, "user_id")
            .agg(
                F.min("received_ms").alias("start_ms"),
                F.max("received_ms").alias("end_ms"),
                count("*").alias("events"),
                expr("count_if(event_type = 'purchase') AS purchases"),
            )
            .drop("session_window")
        )
        return [
            runner.for_each_batch(visits, self._visits.append, "visits"),
            runner.for_each_batch(events.filter(has_user_id), self._tally, "tallies"),
        ]

    def read(self) -> DataFrame:
        """Return completed visits with distinct product count, top category and its click share."""
        visits = self._visits.read()
        first_bucket_ms = floor_to(col("start_ms"), self._gap_ms)
        buckets = sequence(first_bucket_ms, "end_ms", lit(self._gap_ms))
        click_counts = self._tallies.read().join(
            visits.select(*_VISIT_KEY, explode(buckets).alias("block_ms")),
            ["user_id", "block_ms"],
        )
        product_counts = click_counts.groupBy(*_VISIT_KEY).agg(
            count_distinct("product_id").alias("products")
        )
        top_categories = (
            click_counts.filter("category IS NOT NULL")
            .groupBy(*_VISIT_KEY, "category")
            .agg(F.sum("count").alias("clicks"))
            .groupBy(*_VISIT_KEY)
            .agg(
                expr("min(struct(-clicks, category)).category AS main_category"),
                expr("max(clicks) / sum(clicks) AS main_share"),
            )
        )
        enriched = visits.join(product_counts, _VISIT_KEY).join(
            top_categories, _VISIT_KEY, "left"
        )
        return enriched.select(
            *_VISIT_KEY,
            "end_ms",
            "events",
            "products",
            "purchases",
            "main_category",
            "main_share",
        )

    def _tally(self, batch: DataFrame, batch_id: int) -> None:
        bucket_ms = floor_to(col("received_ms"), self._gap_ms).alias("block_ms")
        click_counts = batch.groupBy(
            "user_id", bucket_ms, "product_id", "category"
        ).count()
        self._tallies.append(click_counts, batch_id)
