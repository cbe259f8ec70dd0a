"""Rank product scores and build recommendation lists for serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from clickglow.functions.decay import ranking_order, served_score, weakness
from clickglow.operators.catalog import with_catalog
from clickglow.plans.groups import ordered_list, top_k
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import Scoring


def top_products(scores: DataFrame, limit: int) -> DataFrame:
    """Return each user's top ``limit`` products with their ``rank``."""
    return top_k(scores, ["user_id"], ranking_order(), limit)


def rank_all(scores: DataFrame) -> DataFrame:
    """Compute ``rank`` for all of each user's products, handling skewed users such as crawlers."""
    checkpointed = checkpoint_rows(
        scores.withColumn("weakness", weakness(col("score")))
    )
    ranked = (
        Timeline.of(checkpointed, ["user_id"], ["weakness", "product_id"])
        .position("rank")
        .result
    )
    return ranked.selectExpr("user_id", "product_id", "int(rank + 1) AS rank", "score")


def cap_report(scores: DataFrame, scoring: Scoring) -> DataFrame:
    """Report each user's products within the cap, and the count and total score of those dropped."""
    within_cap = col("rank") <= scoring.max_tracked
    return (
        rank_all(scores)
        .groupBy("user_id")
        .agg(
            ordered_list("rank", when(within_cap, col("product_id"))).alias("kept"),
            max_by("score", when(within_cap, col("rank"))).alias("weakest_kept"),
            count_if(~within_cap).alias("dropped"),
            F.sum(when(within_cap, 0.0).otherwise(col("score"))).alias("dropped_score"),
        )
    )


def with_product_details(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add title and price and round scores for serving. Only ranked products are looked up."""
    key_cols = [
        name for name in ranked.columns if name not in ("rank", "product_id", "score")
    ]
    return with_catalog(ranked, catalog, "title", "price").select(
        *key_cols,
        "rank",
        "product_id",
        "title",
        "price",
        served_score("score").alias("score"),
    )


def recommendations(
    scores: DataFrame, catalog: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return one row per user and recommended product, with title, price and rounded score."""
    return with_product_details(top_products(scores, scoring.top_n), catalog)


def collect_lists(entries: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Aggregate enriched entries into one ``recs`` array per key, skipping null products."""
    entry = struct("product_id", "title", "price", "score")
    recs = ordered_list("rank", when(col("product_id").isNotNull(), entry))
    return entries.groupBy(*keys).agg(recs.alias("recs"))


def build_user_lists(
    users: DataFrame, entries: DataFrame, updated_ms: int
) -> DataFrame:
    """Build a record for each user in ``users``. An empty list tells the store to delete the user."""
    user_lists = users.join(collect_lists(entries), "user_id", "left")
    return user_lists.select(
        "user_id",
        coalesce("recs", array()).alias("recs"),
        lit(float(updated_ms)).alias("updated_ms"),
    )


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``user_id``."""
    return df.select("user_id").filter("user_id IS NOT NULL").distinct()


def explode_ranked_lists(
    df: DataFrame, *keep_cols: Column | str, keep_empty: bool = False
) -> DataFrame:
    """Explode the parallel arrays ``products`` and ``scores`` into ranked rows."""
    explode_fn = posexplode_outer if keep_empty else posexplode
    entries = df.select(*keep_cols, explode_fn(arrays_zip("products", "scores")))
    return entries.withColumns(
        {
            "rank": col("pos") + 1,
            "product_id": col("col.products"),
            "score": col("col.scores"),
        }
    ).drop("pos", "col")
