"""Shopper segmentation: k-means over each shopper's share of clicks per category.

Clusters are initialized by top category, which Spark's ``KMeans`` does not support. This makes the
result deterministic and never worse than grouping by top category. Shares and centroids are stored
in long format, with a row per category, so any number of categories is supported.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    transform,
    when,
    zip_with,
)

from clickglow.functions.vectors import elementwise
from clickglow.operators.catalog import with_catalog
from clickglow.operators.scoring import USER_PRODUCT_KEYS, filter_scorable
from clickglow.plans.groups import join_summary
from clickglow.plans.workspace import materialize_as_parquet

# Terms are scaled by this factor and rounded to integers, so sums do not depend on row order.
_FIXED_POINT_SCALE = 2**44


class Segmentation(NamedTuple):
    """``shoppers`` has segments and distances; ``centres`` has each centroid's category shares."""

    shoppers: DataFrame
    centres: DataFrame


def segment_shoppers(
    events: DataFrame, catalog: DataFrame, n_segments: int = 8, tolerance: float = 0.005
) -> Segmentation:
    """Run k-means until the fraction of shoppers to be reassigned is at most ``tolerance``."""
    shares = materialize_as_parquet(_compute_category_shares(events, catalog))
    assignments = _assign_initial_segments(shares, n_segments)
    while True:
        centroids = materialize_as_parquet(_compute_centroids(shares, assignments))
        distances = materialize_as_parquet(
            _compute_centroid_distances(shares, centroids, n_segments).join(
                assignments, "user_id"
            )
        )
        (reassigned_fraction,) = distances.selectExpr(
            "avg(int(nearest <> segment))"
        ).first()
        if (reassigned_fraction or 0) <= tolerance:
            columns = ("user_id", "events", "segment", "distances[segment] AS distance")
            return Segmentation(distances.selectExpr(*columns), centroids)
        assignments = distances.selectExpr("user_id", "nearest AS segment")


def _compute_category_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    clicks = with_catalog(
        filter_scorable(events).select(*USER_PRODUCT_KEYS), catalog, "category"
    )
    counts = (
        clicks.filter("category IS NOT NULL").groupBy("user_id", "category").count()
    )
    totals = counts.groupBy("user_id").agg(F.sum("count").alias("events"))
    return join_summary(counts, totals, ["user_id"]).selectExpr(
        "user_id", "category", "events", "count / events AS share"
    )


def _assign_initial_segments(shares: DataFrame, n_segments: int) -> DataFrame:
    """Assign shoppers by top category: the most common get a segment each, the rest share one."""
    top_categories = shares.groupBy("user_id").agg(
        expr("min(struct(-share, category)).category AS favourite")
    )
    shopper_counts = (
        top_categories.groupBy("favourite").count().orderBy(desc("count"), "favourite")
    )
    segment_cases = (
        when(col("favourite") == row.favourite, segment)
        for segment, row in enumerate(shopper_counts.take(n_segments - 1))
    )
    return top_categories.select(
        "user_id", coalesce(*segment_cases, lit(n_segments - 1)).alias("segment")
    )


def _compute_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    return (
        shares.join(assignments, "user_id")
        .groupBy("segment", "category")
        .agg(
            expr(
                f"double(sum(cast(rint(share * {_FIXED_POINT_SCALE}) AS decimal(20)))) / {_FIXED_POINT_SCALE} AS total"
            )
        )
        .join(
            broadcast(assignments.groupBy("segment").count()), "segment"
        )  # One row per segment.
        .selectExpr("segment", "category", "total / count AS share")
    )


def _compute_centroid_distances(
    shares: DataFrame, centroids: DataFrame, n_segments: int
) -> DataFrame:
    """Return each shopper's squared ``distances`` to the centroids and the ``nearest`` segment.

    The distance to an empty segment is infinite.
    """
    norms_by_segment = dict(
        centroids.groupBy("segment")
        .agg(expr(_fixed_point_sum_sql("share * share")))
        .collect()
    )
    squared_norms = lit(
        [norms_by_segment.get(segment, float("inf")) for segment in range(n_segments)]
    )
    centroids_by_category = centroids.groupBy("category").agg(
        elementwise("max(IF(segment = {i}, share, 0))", n_segments).alias("centre")
    )
    partial_distances = elementwise(
        _fixed_point_sum_sql("share * (share - 2 * centre[{i}])"), n_segments
    )
    rounded = transform("distances", lambda distance: F.round(distance, 11))
    return (
        join_summary(shares, centroids_by_category, ["category"])
        .groupBy("user_id", "events")
        .agg(partial_distances.alias("gaps"))
        .withColumn(
            "distances", zip_with("gaps", squared_norms, lambda a, b: F.abs(a + b))
        )
        .withColumn(
            "nearest", (array_position(rounded, array_min(rounded)) - 1).cast("int")
        )
        .drop("gaps")
    )


def _fixed_point_sum_sql(term: str) -> str:
    return f"sum(rint({term} * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}"
