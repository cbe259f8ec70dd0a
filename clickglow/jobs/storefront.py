"""Jobs for carousels other than the personalized top N, plus browsing and purchase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickglow.jobs.common import current_scores, read_catalog, read_clicks
from clickglow.operators import (
    carousels,
    embeddings,
    look_alikes,
    product_graph,
    shoppers,
)
from clickglow.operators.ranking import distinct_users
from clickglow.settings import Scoring
from clickglow.sources.tables import read_table


def recently_viewed(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Build the recently-viewed carousel: each user's last N distinct products."""
    catalog = read_catalog(spark, data_dir)
    return carousels.recently_viewed(
        _read_events(spark, data_dir), catalog, scoring.top_n
    )


def because_you_viewed(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Build the because-you-viewed carousel: the most frequent next views for each product."""
    return carousels.viewed_next(_read_events(spark, data_dir), scoring.top_n)


def co_interest_products(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Find each product's top N related products by co-occurrence in current user interests."""
    return carousels.co_interest(current_scores(spark, data_dir, scoring), scoring)


def trending_products(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rank the currently trending products in each category."""
    events, now_ms = read_clicks(spark, data_dir)
    return carousels.trending(events, read_catalog(spark, data_dir), now_ms, scoring)


def recs_with_fallback(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Recommend N products per requesting user, padding short lists with globally popular ones."""
    users = distinct_users(read_table(spark, data_dir, "page_requests"))
    events, now_ms = read_clicks(spark, data_dir)
    return carousels.recommend_with_fallback(
        users, events, read_catalog(spark, data_dir), now_ms, scoring
    )


def vector_candidates_approx(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Recommend unseen products whose embeddings are nearest to each user's current interests."""
    events, now_ms = read_clicks(spark, data_dir)
    vectors = read_table(spark, data_dir, "product_vectors")
    return embeddings.recommend_unseen_products(events, vectors, now_ms, scoring)


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each user to a similar user by overlap in the products they interacted with."""
    return look_alikes.find_similar_users(_read_events(spark, data_dir))


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over users' browsing paths."""
    return product_graph.compute_pagerank(_read_events(spark, data_dir))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products that users often navigate between, for list diversification or bundling."""
    return product_graph.cluster_products(_read_events(spark, data_dir))


def category_affinity(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Aggregate each user's affinity by category, and flag their primary category."""
    events, now_ms = read_clicks(spark, data_dir)
    return shoppers.category_affinity(
        events, read_catalog(spark, data_dir), now_ms, scoring
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-cart-purchase funnel over user-product pairs, per category."""
    return shoppers.conversion_funnel(
        _read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to two A/B test arms by a portable hash and compare their purchases."""
    return shoppers.experiment_readout(
        _read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")
