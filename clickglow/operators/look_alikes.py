"""Approximate matching of similar users by the Jaccard similarity of their product sets.

Comparing all users who share a product is quadratic. Users are instead sorted by multiple MinHash
orderings and compared with their neighbours, which is linear regardless of bucket skew. The search
repeats with new seeds for unmatched users until a pass yields few new matches. Signatures are
aggregated across rows, so no user's product set has to fit in a single row.

Most neighbours are dissimilar. A per-user product bitmap gives an upper bound on each pair's
similarity, so those pairs are pruned as they are generated and are never shuffled. Each user's
remaining candidate with the highest bound is scored first, then only those that could beat it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    size,
    struct,
    xxhash64,
)

from clickglow.operators.scoring import filter_scorable
from clickglow.plans.groups import join_summary
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import materialize_as_parquet, scratch_table

# Each ordering buckets users by two MinHash values and sorts each bucket by the next three.
_NUM_ORDERINGS = 40
_NEIGHBOURS = 4
_RUN_LENGTH = 4096

# Sets up to this size are intersected as arrays; larger ones use a join with the same result.
_MAX_ARRAY_SIZE = 2000

# The columns of a user's product bitmap, 64 bits each.
_WORDS = [f"word{n}" for n in range(4)]


def find_similar_users(
    events: DataFrame, threshold: float = 0.3, min_yield: float = 0.05
) -> DataFrame:
    """Match users to an ``other_user_id`` with exact Jaccard ``similarity``. May miss some matches.

    Args:
        events: The click events.
        threshold: The minimum similarity for a match.
        min_yield: Stop when a pass adds at most this fraction of the matches found by all passes.
    """
    members = materialize_as_parquet(
        filter_scorable(events)
        .select("user_id", xxhash64("product_id").alias("item"))
        .distinct()
    )
    exact_matches, representatives = _deduplicate_sets(members)
    members = materialize_as_parquet(
        join_summary(members, representatives, ["user_id"])
    )

    small_sets = members.filter(col("size") <= _MAX_ARRAY_SIZE).groupBy("user_id")
    arrays = materialize_as_parquet(small_sets.agg(collect_list("item").alias("items")))
    # Smaller sets cannot reach the similarity threshold against a set too large for an array.
    large_sets = members.filter(col("size") >= threshold * _MAX_ARRAY_SIZE)
    score_pairs = partial(_compared, arrays=arrays, members=large_sets)

    matches = [exact_matches]
    n_matches = 0
    unmatched = representatives.select("user_id")
    for attempt in count():
        with scratch_table(
            _find_candidate_pairs(members, unmatched, attempt, threshold)
        ) as candidates:
            matches.append(
                materialize_as_parquet(
                    _select_best_match(
                        _score_candidate_pairs(candidates, score_pairs), threshold
                    )
                )
            )
        n_new = matches[-1].count()
        n_matches += n_new
        if n_new <= min_yield * n_matches:
            return _select_best_match(reduce(DataFrame.unionByName, matches), threshold)
        unmatched = unmatched.join(matches[-1], "user_id", "left_anti")


def _deduplicate_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return matches between identical sets, and a representative user and size per distinct set."""
    digest = "struct(count(*) AS size, bit_xor(item) AS low, bit_xor(xxhash64(item)) AS high)"
    digests = materialize_as_parquet(
        members.groupBy("user_id").agg(expr(f"{digest} AS digest"))
    )
    sets = digests.groupBy("digest").agg(
        F.min("user_id").alias("first_owner"), F.max("user_id").alias("last_owner")
    )
    exact_matches = join_summary(
        digests, sets.filter("first_owner <> last_owner"), ["digest"]
    ).selectExpr(
        "user_id",
        "IF(user_id = first_owner, last_owner, first_owner) AS other_user_id",
        "1D AS similarity",
    )
    return exact_matches, sets.selectExpr("first_owner AS user_id", "digest.size")


def _find_candidate_pairs(
    members: DataFrame, unmatched: DataFrame, seed: int, threshold: float
) -> DataFrame:
    """Pair unmatched users with their MinHash neighbours, pruning by similarity upper bound."""
    minhashes = ", ".join(
        f"min(xxhash64({seed}, {i}, item))" for i in range(2 * _NUM_ORDERINGS + 3)
    )
    word_index = f"pmod(shiftright(item, 6), {len(_WORDS)})"
    bit_mask = "shiftleft(1L, int(item & 63))"
    bitmap = [
        expr(f"bit_or(IF({word_index} = {n}, {bit_mask}, 0)) AS {w}")
        for n, w in enumerate(_WORDS)
    ]
    signatures = materialize_as_parquet(
        members.repartition(
            "user_id", expr(f"pmod(item, size div {_MAX_ARRAY_SIZE} + 1)")
        )
        .groupBy("user_id", "size")
        .agg(expr(f"array({minhashes}) AS s"), *bitmap)
        .join(unmatched.withColumn("waits", lit(True)), "user_id", "left")
    )
    user_columns = ["user_id", "size", "waits", *_WORDS]
    bucketed = (
        signatures.selectExpr(
            "*", f"explode(sequence(0, {2 * _NUM_ORDERINGS - 1}, 2)) AS i"
        )
        .withColumn("bucket", expr("xxhash64(s[i], s[i + 1])"))
        .selectExpr(*user_columns, "bucket", "s[i + 2]", "s[i + 3]", "s[i + 4]")
        .toDF(*user_columns, "bucket", "first", "second", "third")
    )
    ordered = Timeline.of(
        bucketed, ["bucket"], ["first", "second", "third", "user_id"], slice_scale=4
    )
    # Consecutive runs overlap so that no neighbours are lost at window partition boundaries.
    run_ids = (
        f"sequence(place div {_RUN_LENGTH}, (place + {_NEIGHBOURS}) div {_RUN_LENGTH})"
    )
    run_window = Window.partitionBy("bucket", "run").orderBy("place")
    user_struct = struct(*user_columns)
    neighbours = array(
        *(lag(user_struct, i + 1).over(run_window) for i in range(_NEIGHBOURS))
    )
    # Each differing bit implies at least one product that only one of the two users has.
    hamming_distance = " + ".join(f"bit_count({w} ^ near.{w})" for w in _WORDS)
    return (
        ordered.position("place")
        .result.withColumn("run", explode(expr(run_ids)))
        .select(*user_columns, neighbours.alias("ahead"))
        .select(*user_columns, explode("ahead").alias("near"))
        .filter("near.user_id <> user_id")
        .withColumn("sizes", expr("size + near.size"))
        .withColumn(
            "most_shared",
            expr(f"least(size, near.size, (sizes - ({hamming_distance})) div 2)"),
        )
        .withColumn("bound", expr("most_shared / (sizes - most_shared)"))
        .filter(col("bound") >= threshold)
        .selectExpr(
            "stack(2, user_id, near.user_id, waits, near.user_id, user_id, near.waits) "
            "AS (user_id, other_user_id, waits)",
            "bound",
            "sizes",
            f"greatest(size, near.size) > {_MAX_ARRAY_SIZE} AS is_large",
        )
        .filter("waits")
        .drop("waits")
    )


def _score_candidate_pairs(
    candidates: DataFrame, score_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score a subset of candidate pairs that is guaranteed to include each user's best one."""
    top_candidate = F.max(struct("bound", "other_user_id", "sizes", "is_large")).alias(
        "best"
    )
    initial_scores = materialize_as_parquet(
        score_pairs(
            candidates.groupBy("user_id").agg(top_candidate).select("user_id", "best.*")
        )
    )
    # If the top candidate reaches its upper bound, no other candidate can score higher.
    cutoffs = initial_scores.filter("similarity < bound").selectExpr(
        "user_id", "similarity AS bar"
    )
    remaining = (
        candidates.join(materialize_as_parquet(cutoffs), "user_id")
        .filter("bound >= bar")
        .drop("bar")
        .distinct()
    )
    return initial_scores.unionByName(score_pairs(remaining))


def _compared(pairs: DataFrame, arrays: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair."""
    pairs = materialize_as_parquet(pairs)
    pair_columns = ["user_id", "other_user_id", "bound", "sizes"]
    small_set_overlaps = (
        pairs.join(arrays.toDF("user_id", "mine"), "user_id")
        .join(arrays.toDF("other_user_id", "theirs"), "other_user_id")
        .select(*pair_columns, size(array_intersect("mine", "theirs")))
    )
    other_members = members.selectExpr(
        "user_id AS other_user_id", "item", "true AS is_shared"
    )
    large_set_overlaps = (
        pairs.filter("is_large")
        .join(members.select("user_id", "item"), "user_id")
        .join(other_members, ["other_user_id", "item"], "left")
        .groupBy(*pair_columns)
        .agg(F.count("is_shared").alias("shared"))
    )
    return large_set_overlaps.union(small_set_overlaps).withColumn(
        "similarity", expr("shared / (sizes - shared)")
    )


def _select_best_match(pairs: DataFrame, threshold: float) -> DataFrame:
    best_match = F.max(struct("similarity", "other_user_id")).alias("best")
    matches = (
        pairs.filter(col("similarity") >= threshold).groupBy("user_id").agg(best_match)
    )
    return matches.select("user_id", "best.other_user_id", "best.similarity")
