"""Point-in-time store contents for page requests and purchases, rebuilt from the changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, struct, when

from clickglow.functions.clock import MINUTE_MS, floor_to
from clickglow.operators.catalog import with_catalog
from clickglow.operators.changelog import UPDATE_ORDER
from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    RECEIPT_ORDER,
    filter_scorable,
)
from clickglow.plans.as_of import JoinSide, as_of_join
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import Serving


def served_lists(
    requests: DataFrame, updates: DataFrame, serving: Serving
) -> DataFrame:
    """Return each request's lookup ``status`` and, for a hit, the products in served order."""
    products_expr = "sort_array(arrays_zip(recs.score, recs.product_id), false).product_id AS products"
    matched = as_of_join(
        _requests_join_side(requests),
        _updates_join_side(updates, products_expr),
        ["user_id"],
    )
    status = expr(
        "CASE WHEN user_id IS NULL THEN 'anonymous' WHEN match IS NULL THEN 'unknown' "
        "WHEN size(match.products) = 0 THEN 'deleted' "
        f"WHEN requested_ms - match.updated_ms >= {serving.ttl_ms} THEN 'expired' ELSE 'hit' END"
    )
    return matched.withColumn("status", status).selectExpr(
        "request_id",
        "status",
        "match.update_id",
        "requested_ms - match.updated_ms AS age_ms",
        "IF(status = 'hit', match.products, array()) AS products",
    )


def hit_rate(
    requests: DataFrame, updates: DataFrame, serving: Serving, full_length: int
) -> DataFrame:
    """Report hit rate, hits of ``full_length`` entries and mean list age per minute and surface."""
    list_lengths = _updates_join_side(updates, "size(recs.score) AS entries")
    matched = as_of_join(
        _requests_join_side(requests, "surface"), list_lengths, ["user_id"]
    )
    age_ms = expr("requested_ms - match.updated_ms")
    is_hit = (col("match.entries") > 0) & (age_ms < serving.ttl_ms)
    minute_ms = floor_to(col("requested_ms"), MINUTE_MS).alias("minute_ms")
    return matched.groupBy(minute_ms, "surface").agg(
        count("*").alias("requests"),
        count_if(is_hit).alias("hits"),
        count_if(is_hit & (col("match.entries") == full_length)).alias("full_lists"),
        (count_if(is_hit) / count("*")).alias("hit_rate"),
        avg(when(is_hit, age_ms)).alias("mean_age_ms"),
    )


def find_outages(
    updates: DataFrame, requests: DataFrame, serving: Serving
) -> DataFrame:
    """Find gaps between a list's expiry and its next write, and count the missed requests."""
    update_flags = _updates_join_side(updates, "size(recs.score) > 0 AS is_filled").rows
    history = Timeline.of(
        update_flags.distinct(), ["user_id"], UPDATE_ORDER, like=update_flags
    )
    outages = checkpoint_rows(
        history.previous("before", struct("updated_ms", "is_filled"))
        .result.filter("is_filled AND before.is_filled")
        .selectExpr(
            "user_id",
            f"before.updated_ms + {serving.ttl_ms} AS start_ms",
            "updated_ms AS end_ms",
        )
        .filter("start_ms < end_ms")
    )
    missed_requests = (
        as_of_join(
            _requests_join_side(requests),
            JoinSide(outages, "start_ms", "start_ms"),
            ["user_id"],
        )
        .filter("requested_ms < match.end_ms")
        .selectExpr("user_id", "match.start_ms", "match.end_ms", "1 AS missed")
    )
    return (
        outages.withColumn("missed", lit(0))
        .unionByName(missed_requests)
        .groupBy("user_id", "start_ms", "end_ms")
        .agg(F.sum("missed").alias("missed_requests"))
    )


def attribute_purchases(
    events: DataFrame, updates: DataFrame, catalog: DataFrame, serving: Serving
) -> DataFrame:
    """Attribute each purchase to the list being served just before it, with the product's rank."""
    purchases = (
        filter_scorable(events)
        .filter("event_type = 'purchase'")
        .select(*USER_PRODUCT_KEYS, *RECEIPT_ORDER)
    )
    matched = as_of_join(
        JoinSide(purchases, *RECEIPT_ORDER),
        _updates_join_side(updates, "recs.product_id AS products"),
        ["user_id"],
        strict=True,
    )
    is_served = f"size(match.products) > 0 AND received_ms - match.updated_ms < {serving.ttl_ms}"
    attributed = matched.withColumn(
        "served", expr(f"IF({is_served}, match, NULL)")
    ).selectExpr(
        "receipt_id",
        *USER_PRODUCT_KEYS,
        "served.update_id",
        "int(nullif(array_position(served.products, product_id), 0)) AS served_rank",
    )
    return with_catalog(attributed, catalog, "price")


def _requests_join_side(requests: DataFrame, *extra_cols: str) -> JoinSide:
    projected = requests.select("user_id", "requested_ms", "request_id", *extra_cols)
    return JoinSide(projected, "requested_ms", "request_id", has_copies=True)


def _updates_join_side(updates: DataFrame, recs_expr: str) -> JoinSide:
    """Build the changelog side of an as-of join, reducing each list to ``recs_expr``."""
    projected = updates.selectExpr(
        "user_id", "bigint(updated_ms) AS updated_ms", "update_id", recs_expr
    )
    return JoinSide(projected, *UPDATE_ORDER, has_copies=True)
