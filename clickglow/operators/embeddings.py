"""Recommendations and re-ranking from item embeddings and user profile vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from clickglow.functions import vectors
from clickglow.functions.numbers import is_positive
from clickglow.operators.scoring import USER_PRODUCT_KEYS, live_scores, filter_scorable
from clickglow.operators.vector_search import top_unseen_items
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import Scoring

DIMENSIONS = 16


def unit_vectors(rows: DataFrame, column: str, size: int = DIMENSIONS) -> DataFrame:
    """Replace ``column`` with an L2-normalized ``vector`` column.

    Drops rows whose vector is all zeros or does not consist of exactly ``size`` finite values.
    """
    with_norm = rows.filter(F.size(column) == size).withColumn(
        "_norm", vectors.norm(column, size)
    )
    other_columns = [name for name in rows.columns if name != column]
    unit_vector = vectors.divide_by_scalar(column, "_norm", size).alias("vector")
    return with_norm.filter(is_positive(col("_norm"))).select(
        *other_columns, unit_vector
    )


def recommend_unseen_products(
    events: DataFrame,
    embeddings: DataFrame,
    as_of_ms: int,
    scoring: Scoring,
    size: int = DIMENSIONS,
) -> DataFrame:
    """Return each user's top unseen products by cosine similarity to their current profile."""
    items = checkpoint_rows(unit_vectors(embeddings, "embedding", size))
    profiles = checkpoint_rows(
        live_scores(events, as_of_ms, scoring)
        .join(items, "product_id")
        .groupBy("user_id")
        .agg(vectors.weighted_sum("vector", "score", size).alias("profile"))
    )
    seen_items = filter_scorable(events).select(*USER_PRODUCT_KEYS).distinct()
    recs = top_unseen_items(
        unit_vectors(profiles, "profile", size), items, seen_items, scoring.top_n
    )
    return recs.withColumnRenamed("score", "cosine")


def with_profile_boost(
    held: DataFrame, items: DataFrame, size: int = DIMENSIONS
) -> DataFrame:
    """Add ``model_score``: score * (1 + the product's cosine similarity to the user's profile).

    Args:
        held: Each user's tracked products, so the row count per user is bounded.
        items: The output of ``unit_vectors``. A product without a vector keeps its score.
        size: The number of vector dimensions.
    """
    profile = vectors.elementwise(
        "sum(score * vector[{i}]) OVER (PARTITION BY user_id)", size
    )
    cosine = try_divide(
        vectors.dot("vector", "profile", size), vectors.norm("profile", size)
    )
    boosted_score = col("score") * (1 + coalesce(cosine, lit(0.0)))
    with_profile = held.join(items, "product_id", "left").withColumn("profile", profile)
    return with_profile.select(*held.columns, boosted_score.alias("model_score"))
