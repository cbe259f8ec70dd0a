"""Product embeddings and collaborative filtering from a single matrix factorization.

The user-product matrix is reduced to its leading singular vectors by randomized subspace
iteration (Halko, Martinsson and Tropp, 2011). Each multiplication is a join and a sum, so hot keys
(guests and bestsellers) are combined map-side and ids need no dense index. Initial vectors are
hashes of the ids and all sums are exact, so results are deterministic regardless of partitioning.

The matrix is shuffled once per dimension; after that, only vectors are shuffled. A user or product
with many entries is salted across several buckets (``lane``), and its vector is replicated to each.
If their measured size is small enough, product vectors are broadcast instead. The matrix then stays
partitioned by user, so user sums are computed locally and no per-entry vectors are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    log1p,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from clickglow.functions import vectors
from clickglow.operators.catalog import with_catalog
from clickglow.operators.embeddings import DIMENSIONS, unit_vectors
from clickglow.operators.scoring import USER_PRODUCT_KEYS, filter_scorable, with_weight
from clickglow.operators.vector_search import top_unseen_items
from clickglow.plans.groups import join_summary, top_k
from clickglow.plans.slices import min_slice_rows
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import (
    materialize_as_parquet,
    checkpoint_rows,
    checkpoint_partitioned,
)
from clickglow.settings import Scoring

# Added to a product's user count before normalizing by it, so that rare products do not dominate.
_AUDIENCE_SMOOTHING = 5

# Terms are scaled by this factor and rounded to integers, which makes sums order-independent.
_FIXED_POINT_SCALE = 2**36

_MAX_BROADCAST_BYTES = 32 << 20


class Factors(NamedTuple):
    """A factorized interaction matrix.

    Attributes:
        matrix: The interaction ``strength`` per ``user_id`` and ``product_id``.
        products: The ``vector``, ``events``, ``audience`` and ``reach`` per ``product_id``.
        shoppers: The ``vector`` per ``user_id``, a strength-weighted sum of product vectors.
    """

    matrix: DataFrame
    products: DataFrame
    shoppers: DataFrame


def factorize(
    events: DataFrame, scoring: Scoring, size: int, iterations: int = 3
) -> Factors:
    """Learn a vector per product, such that products with the same users have similar vectors."""
    pairs = materialize_as_parquet(
        with_weight(filter_scorable(events), scoring)
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(log1p(F.sum("weight")).alias("interest"), F.count("*").alias("events"))
    )
    # L2-normalize each user's row so that a crawler has no more weight than any other user,
    # and downweight products by popularity so that bestsellers do not dominate every factor.
    user_norm = expr(f"sqrt({_fixed_point_sum_sql('interest * interest')}) AS say")
    num_salts = ceil(F.count("*") / min_slice_rows(events.sparkSession))
    users = pairs.groupBy("user_id").agg(user_norm, num_salts.alias("user_id_lanes"))
    products = pairs.groupBy("product_id").agg(
        F.sum("events").alias("events"),
        F.count("*").alias("audience"),
        expr(f"sqrt(count(*) + {_AUDIENCE_SMOOTHING}) AS reach"),
        num_salts.alias("product_id_lanes"),
    )
    joined = join_summary(
        join_summary(pairs, users, ["user_id"]), products, ["product_id"]
    )
    strength = expr("interest / say / reach AS strength")
    matrix = materialize_as_parquet(
        joined.select(*USER_PRODUCT_KEYS, strength, "user_id_lanes", "product_id_lanes")
    )
    by_shopper = _partition_with_salt(matrix, "user_id", "product_id")
    project_to_products = _build_matrix_multiplier(
        by_shopper, "user_id", "product_id", size
    )
    if _can_broadcast(products, size):
        project_to_users = partial(_sum_user_vectors, by_shopper, size)
    else:
        by_product = _partition_with_salt(matrix, "product_id", "user_id")
        project_to_users = _build_matrix_multiplier(
            by_product, "product_id", "user_id", size
        )

    basis = products.withColumn("vector", _random_vector(size))
    for _ in range(iterations):
        basis = materialize_as_parquet(project_to_products(project_to_users(basis)))
    basis = checkpoint_rows(basis.drop("product_id_lanes").join(products, "product_id"))
    product_factors = checkpoint_rows(_orthonormalize(basis, size))
    user_factors = project_to_users(product_factors).select("user_id", "vector")
    return Factors(
        matrix.select(*USER_PRODUCT_KEYS, "strength"), product_factors, user_factors
    )


def product_embeddings(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Return a unit-length ``embedding`` for each product with at least ``min_events`` clicks.

    All clicks have equal weight, since co-browsing indicates similarity even without a purchase.
    """
    factors = factorize(events, Scoring(weights={}), DIMENSIONS)
    products = factors.products.filter(col("events") >= min_events)
    # A product not captured by the leading factors has a zero vector, so fall back to a random one.
    is_nonzero = vectors.norm("vector", DIMENSIONS) > 0
    vector = when(is_nonzero, col("vector")).otherwise(_random_vector(DIMENSIONS))
    raw_vectors = products.select(
        "product_id", "events", explode(array(vector)).alias("raw")
    )
    return unit_vectors(raw_vectors, "raw").selectExpr(
        "product_id", "events", "cast(vector AS array<float>) AS embedding"
    )


def category_agreement(
    embeddings: DataFrame, catalog: DataFrame, min_events: int = 20
) -> DataFrame:
    """Return how often a product's nearest neighbour shares its category, and the chance rate."""
    eligible = embeddings.filter(col("events") >= min_events)
    categorized = with_catalog(eligible, catalog, "category").filter(
        "category IS NOT NULL"
    )
    items = checkpoint_rows(
        categorized.selectExpr("product_id", "embedding AS vector", "category")
    )
    # Query each product as a user who has seen only that product, which excludes self-matches.
    queries = items.withColumn("user_id", col("product_id"))
    nearest = top_unseen_items(
        queries.select("user_id", "vector"),
        items,
        queries.select(*USER_PRODUCT_KEYS),
        1,
    )
    chance_rate = expr(
        "try_divide(sum(count * (count - 1D)), sum(count) * (sum(count) - 1D))"
    )
    return (
        nearest.join(
            items.selectExpr("product_id AS user_id", "category AS own"), "user_id"
        )
        .join(items.select("product_id", "category"), "product_id")
        .agg(
            F.count("*").alias("products"),
            expr("avg(int(category = own)) AS agreement"),
        )
        .withColumn(
            "chance", items.groupBy("category").count().agg(chance_rate).scalar()
        )
    )


class Recommender(NamedTuple):
    """User and product vectors whose inner product predicts interest, plus past interactions."""

    shoppers: DataFrame
    products: DataFrame
    touched: DataFrame

    @classmethod
    def from_factors(cls, factors: Factors) -> Recommender:
        """Build a model that reconstructs each user's row of the matrix from the factors."""
        matrix, products, users = factors
        return cls(
            users.selectExpr("user_id", "cast(vector AS array<float>) AS vector"),
            products.selectExpr(
                "product_id", "transform(vector, x -> float(x * reach)) AS vector"
            ),
            matrix.select(*USER_PRODUCT_KEYS),
        )

    def recommend(self, count: int) -> DataFrame:
        """Return the top ``count`` unseen products for each user."""
        return top_unseen_items(self.shoppers, self.products, self.touched, count)


def recommend_most_popular(factors: Factors, count: int) -> DataFrame:
    """Return the popularity baseline: each user's top ``count`` unseen products by user count.

    Products are ranked once globally. Each user's candidates are limited to the top ``count``
    plus one for every product they have already seen.
    """
    by_popularity = factors.products.selectExpr("product_id", "-audience AS rarity")
    ranked = (
        Timeline.of(by_popularity, [], ["rarity", "product_id"])
        .position("place")
        .result
    )
    seen = factors.matrix.select(*USER_PRODUCT_KEYS)
    ranks = seen.groupBy("user_id").agg(
        expr(f"sequence(0, count(*) + {count - 1}) AS places")
    )
    candidates = ranks.select("user_id", explode("places").alias("place")).join(
        ranked, "place"
    )
    unseen = candidates.join(seen, list(USER_PRODUCT_KEYS), "left_anti")
    return top_k(unseen, ["user_id"], [col("place")], count)


def count_hits(recommended: DataFrame, holdout_events: DataFrame) -> DataFrame:
    """Return a single row counting the recommendations that their user later clicked."""
    hits = recommended.join(
        holdout_events.select(*USER_PRODUCT_KEYS).distinct(),
        list(USER_PRODUCT_KEYS),
        "left_semi",
    )
    return hits.agg(F.count("*").alias("hits"))


def _fixed_point_sum_sql(term: str) -> str:
    return f"sum(rint({term} * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}"


def _random_vector(size: int) -> Column:
    return vectors.elementwise("hash({i}, product_id) / 2147483648D", size)


def _weighted_sum(size: int) -> Column:
    return vectors.elementwise(
        _fixed_point_sum_sql("strength * vector[{i}]"), size
    ).alias("vector")


def _can_broadcast(products: DataFrame, size: int) -> bool:
    """Return whether broadcast joins are enabled and the product vectors fit the size limit."""
    if products.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return False
    (n_bytes,) = products.selectExpr(
        f"sum(octet_length(product_id) + {8 * size}L)"
    ).first()
    return (n_bytes or 0) <= _MAX_BROADCAST_BYTES


def _sum_user_vectors(
    by_shopper: DataFrame, size: int, products: DataFrame
) -> DataFrame:
    joined = by_shopper.join(
        broadcast(products.select("product_id", "vector")), "product_id"
    )
    return joined.groupBy("user_id", "user_id_lanes").agg(_weighted_sum(size))


def _partition_with_salt(matrix: DataFrame, source: str, target: str) -> DataFrame:
    """Checkpoint the matrix, partitioned by ``source`` and the salt column ``lane``."""
    salt = pmod(xxhash64(target), f"{source}_lanes").alias("lane")
    salted = matrix.select(
        *USER_PRODUCT_KEYS, "strength", salt, "user_id_lanes", "product_id_lanes"
    )
    return checkpoint_partitioned(salted, [source, "lane"])


def _build_matrix_multiplier(
    entries: DataFrame, source: str, target: str, size: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps ``source`` to ``target`` vectors by matrix multiplication."""
    all_salts = expr(f"explode(sequence(0, {source}_lanes - 1)) AS lane")
    weighted_sum = _weighted_sum(size)

    def multiply(factors: DataFrame) -> DataFrame:
        joined = entries.join(
            factors.select(source, all_salts, "vector"), [source, "lane"]
        )
        return joined.groupBy(target, f"{target}_lanes").agg(weighted_sum)

    return multiply


def _orthonormalize(products: DataFrame, size: int) -> DataFrame:
    """Whiten the vectors, collecting only a ``size`` by ``size`` Gram matrix to the driver."""
    (max_abs,) = products.selectExpr(
        "max(greatest(array_max(vector), -array_min(vector)))"
    ).first()
    scale = max_abs or 1.0
    moments = vectors.elementwise(
        _fixed_point_sum_sql(f"col * vector[{{i}}] / {scale**2!r}D"), size
    )
    gram = np.zeros((size, size))
    coordinates = products.select("vector", posexplode("vector"))
    for row, sums in coordinates.groupBy("pos").agg(moments).collect():
        gram[row] = sums
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > 1e-9 * eigvals.max()
    whitening = (
        (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]))
        @ eigvecs[:, nonzero].T
        / scale
    )

    @arrow_udf("array<double>")
    def whiten(vector: pa.Array) -> pa.Array:
        rows = vector.flatten().to_numpy().reshape(-1, size)
        return pa.array(
            list(np.einsum("ij,jk", rows, whitening)), pa.list_(pa.float64())
        )

    return products.withColumn("vector", whiten("vector"))
