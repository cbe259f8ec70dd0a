"""Additional storefront carousels: recently viewed, related, trending and fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    posexplode,
    struct,
)

from clickglow.functions.decay import ranking_order, weakness
from clickglow.operators.catalog import with_catalog
from clickglow.operators.product_graph import moves
from clickglow.operators.ranking import top_products
from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    filter_above_floor,
    affinity_scores,
    decayed_sum,
    live_scores,
    filter_scorable,
    with_weight,
)
from clickglow.plans.groups import join_summary, ordered_list, top_k
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import Scoring


def recently_viewed(events: DataFrame, catalog: DataFrame, top_n: int) -> DataFrame:
    """Return each user's ``top_n`` most recently viewed distinct products."""
    grouped_views = _filter_views(events).groupBy(*USER_PRODUCT_KEYS)
    view_stats = grouped_views.agg(
        F.max("received_ms").alias("last_ms"), count("*").alias("views")
    )
    ranked = top_k(view_stats, ["user_id"], [desc("last_ms"), asc("product_id")], top_n)
    recent_views = ranked.select("user_id", "rank", "product_id", "last_ms", "views")
    return with_catalog(recent_views, catalog, "title", "price")


def viewed_next(events: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products viewed right after each product, ranked by distinct users."""
    transitions = checkpoint_rows(
        moves(_filter_views(events))
        .groupBy(
            col("source").alias("product_id"), col("target").alias("next_product_id")
        )
        .agg(count_distinct("user_id").alias("users"), count("*").alias("moves"))
    )
    totals = transitions.groupBy("product_id").agg(F.sum("moves").alias("all_moves"))
    order = [desc("users"), desc("moves"), asc("next_product_id")]
    top_transitions = top_k(transitions, ["product_id"], order, top_n).join(
        totals, "product_id"
    )
    return top_transitions.selectExpr(
        "product_id",
        "rank",
        "next_product_id",
        "users",
        "moves",
        "moves / all_moves AS share",
    )


def co_interest(scores: DataFrame, scoring: Scoring) -> DataFrame:
    """Return each product's top co-occurring products, ranked by cosine similarity.

    Co-occurrence is counted only within a user's tracked list, which is capped at ``max_tracked``,
    so the work per user is bounded regardless of click volume.
    """
    tracked_lists = checkpoint_rows(
        top_products(scores, scoring.max_tracked)
        .groupBy("user_id")
        .agg(array_sort(collect_list("product_id")).alias("products"))
        .select("products")
    )
    exploded = tracked_lists.select(
        "products", posexplode("products").alias("place", "product_id")
    )
    user_counts = exploded.groupBy("product_id").agg(count("*").alias("trackers"))
    pair_counts = (
        exploded.selectExpr(
            "product_id",
            "explode(slice(products, place + 2, size(products))) AS other_product_id",
        )
        .groupBy("product_id", "other_product_id")
        .agg(count("*").alias("shared_users"))
    )
    for key in ("product_id", "other_product_id"):
        pair_counts = join_summary(
            pair_counts, user_counts.toDF(key, f"trackers_of_{key}"), [key]
        )
    symmetric_pairs = pair_counts.selectExpr(
        "stack(2, product_id, other_product_id, other_product_id, product_id)",
        "shared_users",
        "shared_users / sqrt(double(trackers_of_product_id) * trackers_of_other_product_id)",
    ).toDF("product_id", "other_product_id", "shared_users", "similarity")
    order = ranking_order("similarity", "other_product_id")
    return top_k(symmetric_pairs, ["product_id"], order, scoring.top_n).select(
        "product_id", "rank", "other_product_id", "shared_users", "similarity"
    )


def trending(
    events: DataFrame, catalog: DataFrame, as_of_ms: int, scoring: Scoring
) -> DataFrame:
    """Return the top products per category by time-decayed score, including anonymous clicks."""
    product_scores = (
        with_weight(
            events.filter(f"product_id IS NOT NULL AND received_ms <= {as_of_ms}"),
            scoring,
        )
        .groupBy("product_id")
        .agg(
            decayed_sum(as_of_ms, scoring).alias("score"),
            count_distinct("user_id").alias("users"),
        )
    )
    enriched = with_catalog(
        filter_above_floor(product_scores, scoring), catalog, "category", "title"
    )
    ranked = top_k(
        enriched.filter("category IS NOT NULL"),
        ["category"],
        ranking_order(),
        scoring.top_n,
    )
    return ranked.select("category", "rank", "product_id", "title", "score", "users")


def recommend_with_fallback(
    users: DataFrame,
    events: DataFrame,
    catalog: DataFrame,
    as_of_ms: int,
    scoring: Scoring,
) -> DataFrame:
    """Return personalized recommendations for each of ``users``, padded with trending products.

    Any trending product skipped as a duplicate already fills a slot in the user's list, so the
    global top N is enough for every user and is attached as a single scalar subquery.
    """
    top_n = scoring.top_n

    def build_entry(source: str) -> Column:
        return struct("product_id", lit(source).alias("source"), "score")

    trending_recs = (
        affinity_scores(filter_scorable(events), as_of_ms, scoring, keys=["product_id"])
        .join(catalog, "product_id", "left_semi")
        .orderBy(*ranking_order())
        .limit(top_n)
        .agg(ordered_list(weakness(col("score")), build_entry("trending")))
    )
    personal_recs = (
        top_products(live_scores(events, as_of_ms, scoring), top_n)
        .groupBy("user_id")
        .agg(ordered_list("rank", build_entry("personal")).alias("own"))
    )
    padded_recs = expr(
        "concat(own, filter(favourites, one -> NOT array_contains(own.product_id, one.product_id)))"
    )
    return (
        users.join(personal_recs, "user_id", "left")
        .withColumns(
            {"own": coalesce("own", array()), "favourites": trending_recs.scalar()}
        )
        .select("user_id", posexplode(F.slice(padded_recs, 1, top_n)))
        .selectExpr("user_id", "pos + 1 AS rank", "col.*")
    )


def _filter_views(events: DataFrame) -> DataFrame:
    return filter_scorable(events).filter("event_type = 'view'")
