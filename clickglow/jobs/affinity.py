"""Jobs that compute and rank user-product affinity scores from archived clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, unix_millis

from clickglow.functions.json_text import with_json_fields
from clickglow.jobs.common import current_scores, read_catalog, read_clicks
from clickglow.operators import point_in_time, ranking, replay, running
from clickglow.operators import scoring as scores
from clickglow.operators.catalog import normalize_catalog
from clickglow.plans.groups import time_span
from clickglow.settings import Scoring
from clickglow.sources.tables import read_table

# Scoring for a slower-paced site with its own event types in ``events`` and products in ``part``.
SITE_SCORING = Scoring(
    weights={"view": 1.0, "click": 1.5, "signup": 4.0, "purchase": 8.0},
    half_life_s=86_400,
)
PART_COLUMNS = {
    "product_id": "p_partkey",
    "title": "p_name",
    "category": "p_type",
    "price": "p_retailprice",
    "catalog_pos": "p_partkey",
}


def event_weights(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Filter to scorable clicks and assign each the weight for its event type."""
    clicks_df = scores.filter_scorable(read_table(spark, data_dir, "shop_events"))
    weighted_df = scores.with_weight(clicks_df, scoring)
    return weighted_df.select(
        "receipt_id", *scores.USER_PRODUCT_KEYS, "event_type", "weight"
    )


def affinity_scores(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute a recency-weighted affinity score for each user-product pair with clicks."""
    return scores.affinity_scores(*read_clicks(spark, data_dir), scoring)


def rank_products(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rank each user's products that still score at or above the floor."""
    return ranking.rank_all(current_scores(spark, data_dir, scoring))


def cap_tracked(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Keep each user's top products up to the tracking cap and report what is dropped."""
    return ranking.cap_report(current_scores(spark, data_dir, scoring), scoring)


def top_n(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return each user's current top-N recommendations with titles and prices."""
    scores_df = current_scores(spark, data_dir, scoring)
    return ranking.recommendations(scores_df, read_catalog(spark, data_dir), scoring)


def collect_recs(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Build each user's serving record, with an empty list if all scores are below the floor."""
    events_df, now_ms = read_clicks(spark, data_dir)
    scores_df = scores.live_scores(events_df, now_ms, scoring)
    recs_df = ranking.recommendations(scores_df, read_catalog(spark, data_dir), scoring)
    return ranking.build_user_lists(ranking.distinct_users(events_df), recs_df, now_ms)


def top_n_mapped_events(
    spark: SparkSession, data_dir: str, scoring: Scoring = SITE_SCORING
) -> DataFrame:
    """Run the recommender on another site's tables using a column mapping."""
    events_df = read_table(spark, data_dir, "events")
    clicks_df = scores.normalize_clicks(
        with_json_fields(events_df, "details", col("props"), ["k"]),
        user_id=concat(lit("user-"), col("user_id").cast("string")),
        product_id=col("details.k"),
        event_type=col("event_type"),
        time=col("ts"),
    )
    scores_df = scores.live_scores(
        clicks_df, time_span(events_df, unix_millis("ts")).last_ms, scoring
    )
    catalog_df = normalize_catalog(read_table(spark, data_dir, "part"), PART_COLUMNS)
    return ranking.recommendations(scores_df, catalog_df, scoring)


def event_time_affinity(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rank products using event time instead of arrival time, so late clicks weigh less."""
    scores_df = scores.event_time_scores(*read_clicks(spark, data_dir), scoring)
    top_products_df = ranking.top_products(scores_df, scoring.top_n)
    return top_products_df.select(
        "user_id", "rank", "product_id", "score", "arrival_score"
    )


def affinity_replay_on_event(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rebuild scorer state by replaying clicks in order with the score floor and tracking cap."""
    state_df = replay.replay_clicks(read_table(spark, data_dir, "shop_events"), scoring)
    entries_df = ranking.explode_ranked_lists(state_df, "user_id", "anchor_ms")
    return entries_df.select(*scores.USER_PRODUCT_KEYS, "rank", "score", "anchor_ms")


def affinity_replay_continuous(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Replay each user-product pair, evicting scores as soon as they decay below the floor."""
    return running.final_affinity(read_table(spark, data_dir, "shop_events"), scoring)


def running_affinity(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return the clicked product's score immediately before and after each click."""
    return running.running_affinity(read_table(spark, data_dir, "shop_events"), scoring)


def replay_agreement(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Report where a decayed-sum backfill and the scorer recommend different products."""
    return replay.compare_with_plain_sum(*read_clicks(spark, data_dir), scoring)


def recs_at_request_time(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute the point-in-time top N for each page request from the clicks received by then."""
    requests_df = read_table(spark, data_dir, "page_requests")
    events_df = read_table(spark, data_dir, "shop_events")
    return point_in_time.lists_at_requests(requests_df, events_df, scoring)


def half_life_backtest(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Backtest half-lives by how well the top-N recommendations predict purchases."""
    return point_in_time.backtest_half_lives(
        read_table(spark, data_dir, "shop_events"), scoring
    )
