"""The scorer's saved state: one JSON object per user, ``{"product": [score, anchor_ms]}``.

All of a user's entries are stored in one row, so every operation here is a narrow transformation,
except ``encode``, which requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    explode_outer,
    expr,
    forall,
    get,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from clickglow.functions.decay import apply_decay, count_steps_above_floor, weakness
from clickglow.functions.json_text import with_json_map
from clickglow.functions.numbers import is_finite
from clickglow.operators.ranking import top_products
from clickglow.plans.groups import ordered_list
from clickglow.settings import Scoring


def decode(saved_state: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``entries`` (``product_id``, ``score``, ``anchor_ms``), keeping order.

    ``entries`` is null unless the payload is a JSON object whose values are all pairs of numbers.
    """

    def parse_entry(map_entry: Column) -> Column:
        score = get(map_entry.value, 0)
        anchor_ms = get(map_entry.value, 1).try_cast("long")
        entry = struct(
            map_entry.key.alias("product_id"),
            score.alias("score"),
            anchor_ms.alias("anchor_ms"),
        )
        return when(
            (size(map_entry.value) == 2) & is_finite(score) & anchor_ms.isNotNull(),
            entry,
        )

    parsed = with_json_map(saved_state, "object", col("payload"), "array<double>")
    entries = array(transform(map_entries("object"), parse_entry))
    valid_entries = F.filter(
        entries, lambda arr: forall(arr, lambda entry: entry.isNotNull())
    )
    return parsed.select(
        *saved_state.columns, explode_outer(valid_entries).alias("entries")
    )


def filter_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Return the rows whose payload was parsed successfully, without the raw payload."""
    return decoded.filter("entries IS NOT NULL").drop("payload")


def filter_invalid_payloads(decoded: DataFrame) -> DataFrame:
    """Return the rows that failed to parse, keeping the raw payload for quarantine."""
    return decoded.filter("entries IS NULL").drop("entries")


def explode_scores(decoded: DataFrame) -> DataFrame:
    """Return one row per saved product, with its position in the payload as ``place``."""
    entries = decoded.select("user_id", posexplode("entries").alias("place", "entry"))
    return entries.select("user_id", "place", "entry.*")


def import_report(decoded: DataFrame) -> DataFrame:
    """Return one ``ok`` row per saved product, or one ``empty`` or ``unusable`` row per user."""
    return decoded.selectExpr(
        "user_id",
        "CASE WHEN entries IS NULL THEN 'unusable' WHEN size(entries) = 0 THEN 'empty' "
        "ELSE 'ok' END AS status",
        "inline_outer(entries)",
    ).select("user_id", "product_id", "status", "score", "anchor_ms")


def build_entry(product_id: Column, score: Column, anchor_ms: Column) -> Column:
    """Build the key-value struct for one product in a payload."""
    return struct(product_id.alias("key"), array(score, anchor_ms).alias("value"))


def encode_payload(entries: Column) -> Column:
    """Serialize an array of ``build_entry`` structs to JSON, preserving order."""
    return to_json(map_from_entries(entries))


def encode(scores: DataFrame, as_of_ms: int, scoring: Scoring) -> DataFrame:
    """Encode live scores at ``as_of_ms`` as a ``payload`` and first sweep time per user."""
    entry = build_entry(col("product_id"), col("score"), lit(as_of_ms))
    return (
        top_products(scores, scoring.max_tracked)
        .groupBy("user_id")
        .agg(encode_payload(ordered_list("rank", entry)).alias("payload"))
        .withColumn("expiry_ms", lit(float(as_of_ms + scoring.sweep_ms)))
    )


def advance(decoded: DataFrame, to_ms: int, scoring: Scoring) -> DataFrame:
    """Decay the saved scores to ``to_ms``, then prune, rank and re-anchor them at that time."""
    now_ms = lit(to_ms).cast("long")
    retained = decoded.select(
        "user_id",
        posexplode(_retained_entries_at(now_ms, scoring)).alias("place", "held"),
    )
    return retained.select(
        "user_id",
        "held.product_id",
        expr("place + 1 AS rank"),
        "held.score",
        now_ms.alias("anchor_ms"),
    )


def eviction_times(decoded: DataFrame, scoring: Scoring) -> DataFrame:
    """Compute when each user's state is evicted if they stay idle, without simulating sweeps."""
    first_sweep_ms = col("expiry_ms").cast("long")
    scores = transform(
        "entries", lambda entry: _score_at(entry, first_sweep_ms, scoring)
    )
    sweeps_survived = count_steps_above_floor(col("best"), scoring.sweep_ms, scoring)
    return (
        filter_valid_payloads(decoded)
        .withColumn("best", array_max(scores))
        .withColumn("survived", when(first_sweep_ms.isNotNull(), sweeps_survived))
        .select(
            "user_id",
            size("entries").alias("products"),
            (first_sweep_ms + col("survived") * scoring.sweep_ms).alias("cleared_ms"),
            (col("survived") + 1).alias("sweeps"),
        )
    )


def lists_at_sweeps(decoded: DataFrame, scoring: Scoring) -> DataFrame:
    """Return each idle user's list at the first sweep and at every sweep that evicts a product.

    After the first sweep all scores decay at the same rate, so each product's last sweep can be
    computed directly and the hundreds of no-op sweeps are never generated.
    """
    first_sweep_ms = col("expiry_ms").cast("long")
    elapsed_ms = col("sweep_no") * scoring.sweep_ms

    def with_lifetime(entry: Column) -> Column:
        return entry.withField(
            "sweeps", count_steps_above_floor(entry.score, scoring.sweep_ms, scoring)
        )

    return (
        filter_valid_payloads(decoded)
        .filter("expiry_ms IS NOT NULL")
        .withColumn(
            "held",
            transform(_retained_entries_at(first_sweep_ms, scoring), with_lifetime),
        )
        .withColumn("sweep_no", expr("explode(array_union(array(0L), held.sweeps))"))
        .withColumn("left", expr("filter(held, product -> product.sweeps > sweep_no)"))
        .select(
            "user_id",
            (first_sweep_ms + elapsed_ms).alias("sweep_ms"),
            size("left").alias("tracked"),
            F.slice("left.product_id", 1, scoring.top_n).alias("products"),
            apply_decay(get("left.score", 0), elapsed_ms, scoring).alias("top_score"),
        )
    )


def _score_at(entry: Column, now_ms: Column, scoring: Scoring) -> Column:
    return apply_decay(entry.score, now_ms - entry.anchor_ms, scoring)


def _retained_entries_at(now_ms: Column, scoring: Scoring) -> Column:
    """Return the ``entries`` a sweep at ``now_ms`` retains, best first, ties in payload order."""

    def decay_and_prune(entry: Column, position: Column) -> Column:
        score = _score_at(entry, now_ms, scoring)
        decayed_entry = struct(
            weakness(score).alias("weakness"),
            position.alias("place"),
            entry.product_id.alias("product_id"),
            score.alias("score"),
        )
        return when(score >= scoring.floor, decayed_entry)

    retained = sort_array(array_compact(transform("entries", decay_and_prune)))
    return F.slice(retained, 1, scoring.max_tracked)
