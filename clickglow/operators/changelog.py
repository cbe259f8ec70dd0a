"""Latest state, metrics, write load and compaction for the changelog of ranked lists.

Each row holds a user's full list, and an empty list is a tombstone that deletes the user. Delivery
is at least once, so rows may be duplicated; every operator counts them only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from clickglow.functions.clock import SECOND_MS, floor_to
from clickglow.plans.groups import latest
from clickglow.plans.scan import scan_groups
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import Serving

UPDATE_ORDER = ("updated_ms", "update_id")

# Store commands per update: one delete, then two writes and two expiries unless the list is empty.
DELETE_COMMANDS = 1
REPLACE_COMMANDS = 5


def get_latest_lists(updates: DataFrame) -> DataFrame:
    """Return the latest update for each user, including empty lists."""
    return latest(updates, ["user_id"], UPDATE_ORDER)


def list_history(updates: DataFrame) -> Timeline:
    """Return a per-user timeline of deduplicated updates, with product ids in ``products``."""
    projected = updates.selectExpr(
        "user_id",
        "bigint(updated_ms) AS updated_ms",
        "update_id",
        "recs.product_id AS products",
    )
    return Timeline.of(projected.distinct(), ["user_id"], UPDATE_ORDER, like=projected)


def churn(updates: DataFrame) -> DataFrame:
    """Count each user's updates, added and removed products, reorders and top product changes."""
    with_previous = list_history(updates).previous("before", col("products")).result
    changes = with_previous.selectExpr(
        "user_id",
        "size(array_except(products, coalesce(before, array()))) AS entered",
        "size(array_except(coalesce(before, array()), products)) AS departed",
        "products <> before AS differs",
        "get(products, 0) <> get(before, 0) AS new_leader",
    )
    return changes.groupBy("user_id").agg(
        count("*").alias("updates"),
        F.sum("entered").alias("entered"),
        F.sum("departed").alias("departed"),
        expr("count_if(differs AND entered = 0 AND departed = 0) AS reorders"),
        count_if("new_leader").alias("leader_changes"),
    )


def write_load(updates: DataFrame) -> DataFrame:
    """Count store commands per second, with and without coalescing to each user's latest update."""
    command_count = when(col("entries") == 0, DELETE_COMMANDS).otherwise(
        REPLACE_COMMANDS
    )
    second_ms = floor_to(col("updated_ms").cast("long"), SECOND_MS).alias("second_ms")
    per_user = (
        updates.select("user_id", *UPDATE_ORDER, size("recs.score").alias("entries"))
        .distinct()
        .groupBy(second_ms, "user_id")
        .agg(
            count("*").alias("updates"),
            expr("count_if(entries = 0) AS deletes"),
            F.sum(command_count).alias("commands"),
            max_by(command_count, struct(*UPDATE_ORDER)).alias("coalesced_commands"),
            F.sum("entries").alias("entries"),
        )
        .withColumn("users", lit(1))
    )
    metrics = [
        "updates",
        "deletes",
        "users",
        "entries",
        "commands",
        "coalesced_commands",
    ]
    return per_user.groupBy("second_ms").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def exposure(updates: DataFrame, catalog: DataFrame, serving: Serving) -> DataFrame:
    """Return each product's total time recommended, time ranked first and distinct user count."""
    exposures = (
        list_history(updates)
        .following("next_ms", col("updated_ms"))
        .result.withColumn(
            "standing_ms", expr(f"least(next_ms - updated_ms, {serving.ttl_ms})")
        )
        .filter("standing_ms > 0")
        .select(
            "user_id",
            "standing_ms",
            posexplode("products").alias("place", "product_id"),
        )
    )
    exposure_totals = exposures.groupBy("product_id").agg(
        count_distinct("user_id").alias("users"),
        F.sum("standing_ms").alias("exposure_ms"),
        expr("sum(IF(place = 0, standing_ms, 0)) AS leading_ms"),
    )
    catalog_products = catalog.select("product_id", lit(True).alias("listed"))
    return (
        catalog_products.join(exposure_totals, "product_id", "full")
        .fillna(0)
        .fillna(False)
    )


def drop_redundant_updates(updates: DataFrame, serving: Serving) -> DataFrame:
    """Keep updates that change a list's ranking or renew it once half its TTL has elapsed.

    Adds the ``reason`` each was kept and the number ``skipped`` since the previous kept update.
    """
    renewal_ms = serving.ttl_ms // 2
    history = list_history(updates).position("update_no")
    history = history.previous("before", struct("products", "updated_ms"))
    flagged = history.rows.withColumns(
        {
            "reason": expr(
                "CASE WHEN before IS NULL THEN 'first' "
                "WHEN products <> before.products THEN 'changed' END"
            ),
            "can_renew": expr("size(products) > 0 AND updated_ms > before.updated_ms"),
        }
    )
    history = history.with_rows(checkpoint_rows(flagged.drop("products", "before")))

    # Each renewal depends on the previous one, so they need a sequential scan. It reads one run of
    # identical lists at a time and at most one update per millisecond, however many the user has.
    run_start = expr("IF(reason IS NULL, NULL, struct(update_no, updated_ms))")
    candidates = (
        history.last_known("run", run_start)
        .rows.filter(
            f"reason IS NULL AND can_renew AND updated_ms >= run.updated_ms + {renewal_ms}"
        )
        .withColumns({"run_no": col("run.update_no"), "run_ms": col("run.updated_ms")})
    )
    renewals = scan_groups(
        candidates,
        ["user_id", "run_no"],
        ["updated_ms"],
        ["run_ms", "updated_ms", "update_id", "update_no"],
        partial(_select_ttl_renewals, renewal_ms),
        "updated_ms long, update_id long, update_no long, reason string",
    ).drop("run_no")

    compacted = (
        history.rows.filter("reason IS NOT NULL")
        .select(*renewals.columns)
        .union(renewals)
    )
    compacted_history = Timeline.of(
        compacted, ["user_id"], ["update_no"], like=history.rows
    )
    return compacted_history.previous(
        "kept_before", col("update_no")
    ).result.selectExpr(
        "update_id",
        "user_id",
        "updated_ms",
        "reason",
        "coalesce(update_no - kept_before - 1, 0) AS skipped",
    )


def _select_ttl_renewals(
    renewal_ms: int, candidates: Iterator[tuple]
) -> Iterator[tuple]:
    last_renewed_ms = None
    for run_start_ms, updated_ms, update_id, update_no in candidates:
        if (
            updated_ms - (run_start_ms if last_renewed_ms is None else last_renewed_ms)
            >= renewal_ms
        ):
            last_renewed_ms = updated_ms
            yield updated_ms, update_id, update_no, "keepalive"
