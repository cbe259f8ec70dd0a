"""User reports: category affinity, conversion funnels and A/B experiment results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from clickglow.functions.clock import floor_to
from clickglow.functions.hashing import portable_bucket
from clickglow.functions.numbers import is_positive
from clickglow.operators.catalog import with_catalog
from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    RECEIPT_ORDER,
    decayed_sum,
    filter_scorable,
    with_weight,
)
from clickglow.plans.groups import join_summary
from clickglow.settings import Scoring


def category_affinity(
    events: DataFrame, catalog: DataFrame, as_of_ms: int, scoring: Scoring
) -> DataFrame:
    """Compute each user's affinity per category. ``is_home`` marks their most-clicked category.

    A click uses its product's catalog category, falling back to the page category.
    """
    clicks = with_weight(
        filter_scorable(events).filter(f"received_ms <= {as_of_ms}"), scoring
    )
    category_scores = (
        with_catalog(
            clicks.withColumnRenamed("category", "page_category"), catalog, "category"
        )
        .withColumn("category", coalesce("category", "page_category"))
        .filter("category IS NOT NULL")
        .groupBy("user_id", "category")
        .agg(count("*").alias("events"), decayed_sum(as_of_ms, scoring).alias("score"))
    )
    user_summary = category_scores.groupBy("user_id").agg(
        F.sum("score").alias("total"),
        expr("min(struct(-events, category)).category AS home"),
    )
    return join_summary(category_scores, user_summary, ["user_id"]).selectExpr(
        *category_scores.columns,
        "try_divide(score, total) AS share",
        "category = home AS is_home",
    )


def with_purchase_after(
    clicks: DataFrame, events: DataFrame, within_ms: int, strict: bool = False
) -> DataFrame:
    """Add ``bought``: whether the user buys the clicked product in the next ``within_ms``.

    With time buckets of that length, only the last purchase in the click's bucket and the first
    in the next bucket matter, so each click joins at most one small row. With ``strict``, a
    purchase in the same millisecond as the click does not count.
    """
    bucket_ms = floor_to(col("received_ms"), within_ms)
    is_same_bucket = col("block_ms") == bucket_ms
    purchases = (
        filter_scorable(events)
        .filter("event_type = 'purchase'")
        .withColumn("block_ms", explode(array(bucket_ms, bucket_ms - within_ms)))
        .groupBy(*USER_PRODUCT_KEYS, "block_ms")
        .agg(
            F.max(when(is_same_bucket, col("received_ms"))).alias("last_ms"),
            F.min(when(~is_same_bucket, col("received_ms"))).alias("next_ms"),
        )
    )
    bucketed_clicks = clicks.withColumn("block_ms", bucket_ms)
    joined = join_summary(
        bucketed_clicks, purchases, [*USER_PRODUCT_KEYS, "block_ms"], "left"
    )
    bought_expr = f"last_ms - received_ms >= {int(strict)} OR next_ms - received_ms <= {within_ms}"
    return joined.selectExpr(
        *clicks.columns, f"coalesce({bought_expr}, false) AS bought"
    )


def conversion_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count user-product pairs at each step of the view, cart, purchase funnel, per category.

    A pair converts if a cart event falls between its first view and its last purchase. Checking
    this takes a small join and one aggregation rather than a sort of all clicks.
    """
    clicks = filter_scorable(events).select(
        *USER_PRODUCT_KEYS, "event_type", struct(*RECEIPT_ORDER).alias("at")
    )
    purchases = clicks.filter("event_type = 'purchase'").groupBy(*USER_PRODUCT_KEYS)
    last_purchases = purchases.agg(F.max("at").alias("bought_at"))
    converted_carts = (
        join_summary(
            clicks.filter("event_type = 'cart'"), last_purchases, USER_PRODUCT_KEYS
        )
        .filter("at < bought_at")
        .selectExpr(*USER_PRODUCT_KEYS, "'paid_cart'", "at")
    )

    def occurs_after_first_view(step: str) -> Column:
        first_view = F.min(when(col("event_type") == "view", col("at")))
        return F.max(when(col("event_type") == step, col("at"))) > first_view

    funnel_flags = (
        clicks.filter("event_type IN ('view', 'cart')")
        .union(converted_carts)
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            expr("bool_or(event_type = 'view') AS viewed"),
            occurs_after_first_view("cart").alias("carted"),
            occurs_after_first_view("paid_cart").alias("purchased"),
        )
        .filter("viewed")
    )
    return (
        with_catalog(funnel_flags, catalog, "category")
        .groupBy("category")
        .agg(
            count("*").alias("viewed"),
            count_if("carted").alias("carted"),
            count_if("purchased").alias("purchased"),
        )
        .selectExpr(
            "*",
            "carted / viewed AS cart_rate",
            "try_divide(purchased, carted) AS purchase_rate",
        )
    )


def experiment_readout(
    events: DataFrame, catalog: DataFrame, salt: str = "ab", control_percent: int = 50
) -> DataFrame:
    """Report purchases and revenue per user for each arm of the experiment named by ``salt``."""
    identified_events = events.filter("user_id IS NOT NULL")
    price = col("price")
    purchases = with_catalog(
        identified_events.filter("event_type = 'purchase'"), catalog, "price"
    ).select(
        "user_id",
        lit(1).alias("purchases"),
        when(is_positive(price), price).otherwise(0.0).alias("revenue"),
    )
    user_totals = (
        purchases.union(identified_events.selectExpr("user_id", "0", "0D"))
        .groupBy("user_id")
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    in_control = portable_bucket(col("user_id"), salt, 100) < control_percent
    return user_totals.groupBy(
        when(in_control, "control").otherwise("treatment").alias("arm")
    ).agg(
        count("*").alias("users"),
        expr("count_if(purchases > 0) AS buyers"),
        F.sum("purchases").alias("purchases"),
        avg("revenue").alias("mean_revenue"),
        expr("stddev_samp(revenue) / sqrt(count(*)) AS revenue_std_error"),
    )
