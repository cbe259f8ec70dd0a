"""Incrementally refresh a score table from each interval's clicks, without rereading history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from clickglow.operators.ranking import top_products
from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    filter_above_floor,
    decayed_sum,
    filter_scorable,
    with_weight,
)
from clickglow.plans.groups import TimeSpan
from clickglow.settings import Scoring
from clickglow.sinks.tables import VersionedTable

INTERVAL_MS = 300_000


def merge_clicks(
    snapshot: DataFrame, events: DataFrame, end_ms: int, scoring: Scoring
) -> DataFrame:
    """Merge new clicks into a score snapshot, decay and anchor it at ``end_ms``, and apply floor and cap."""
    clicks = with_weight(filter_scorable(events), scoring).select(
        *USER_PRODUCT_KEYS, "weight", "received_ms"
    )
    scores = (
        clicks.union(snapshot.select(*USER_PRODUCT_KEYS, "score", "anchor_ms"))
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(decayed_sum(end_ms, scoring).alias("score"))
    )
    top_scores = top_products(filter_above_floor(scores, scoring), scoring.max_tracked)
    return top_scores.withColumn("anchor_ms", lit(end_ms).cast("long"))


def refresh_scores(
    scores_table: VersionedTable,
    runs_table: VersionedTable,
    initial_scores: DataFrame,
    events: DataFrame,
    span: TimeSpan,
    scoring: Scoring,
    interval_ms: int = INTERVAL_MS,
) -> list[int]:
    """Process pending intervals through the end of ``span`` and return their end timestamps.

    Each run overwrites ``scores_table``, which removes expired products and users. Every score is
    re-anchored, so there are no unchanged rows for a partial write to skip. The run then appends
    its summary to ``runs_table`` as a commit marker, so a rerun or restart resumes from the last
    committed run's scores without double counting.
    """
    committed = runs_table.versions()
    snapshot = scores_table.read_version(committed[-1]) if committed else initial_scores
    first_start_ms = (
        committed[-1] if committed else span.first_ms - span.first_ms % interval_ms
    )
    interval_ends = [
        start + interval_ms
        for start in range(first_start_ms, span.last_ms + 1, interval_ms)
    ]
    for end_ms in interval_ends:
        new_events = events.filter(
            col("received_ms").between(end_ms - interval_ms, end_ms - 1)
        )
        snapshot = scores_table.replace(
            merge_clicks(snapshot, new_events, end_ms, scoring), end_ms
        )
        runs_table.append(run_summary(snapshot), end_ms)
    return interval_ends


def run_summary(scores: DataFrame) -> DataFrame:
    """Return the tracked product count, top product and total score per run and user."""
    return scores.groupBy(col("anchor_ms").alias("run_end_ms"), "user_id").agg(
        F.max("rank").alias("tracked"),
        min_by("product_id", "rank").alias("top_product"),
        F.sum("score").alias("total_score"),
    )
