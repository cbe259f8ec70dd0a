"""Maximum inner product search for each user's top unseen products.

Products are partitioned into cells of bounded size, and each task multiplies one cell by one
bounded group of users, so only the top results per user are materialized as rows. Each user probes
the cell with the highest-scoring centroid first, and then only the cells whose bounding ball could
still contain a better item. The result is exact for any catalog size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    asc,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from clickglow.plans.groups import join_summary, top_k
from clickglow.plans.workspace import materialize_as_parquet, checkpoint_rows

CELL_SIZE = 2048
_SHOPPERS_PER_GROUP = 2048
_SHOPPERS_PER_BLOCK = 256
_RESULT_SCHEMA = "user_id string, rank int, product_id string, score double"

# Cell centroids are sent to every task. Past this limit, cell size grows instead of cell count.
_MAX_PIVOTS = 4096


def top_unseen_items(
    users: DataFrame,
    items: DataFrame,
    seen_items: DataFrame,
    count: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``user_id``, ``rank``, ``product_id`` and ``score`` for each user's top unseen items.

    Args:
        users: ``user_id`` and ``vector``. Read more than once, so should be materialized.
        items: ``product_id`` and ``vector``. Should also be materialized.
        seen_items: The distinct ``user_id`` and ``product_id`` pairs to exclude from the results.
        count: Results per user; fewer only if the user has fewer unseen items.
        cell_size: Approximate maximum number of items per task.
    """
    item_count = items.count()
    if not item_count:
        return items.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    cells = _assign_cells(
        items, item_count, max(cell_size, math.ceil(2 * item_count / _MAX_PIVOTS))
    )
    cell_ids, centroids, radii = _bounding_balls(cells)

    @arrow_udf("long")
    def find_best_cell(vector: pa.Array) -> pa.Array:
        return pa.array(
            [cell_ids[np.argmax(centroids @ row)] for row in _to_matrix(vector)],
            pa.int64(),
        )

    @arrow_udf("array<long>")
    def find_candidate_cells(vector: pa.Array, threshold: pa.Array) -> pa.Array:
        rows = zip(_to_matrix(vector), threshold.fill_null(-math.inf).to_numpy())
        candidate_ids = [
            cell_ids[centroids @ row + np.linalg.norm(row) * radii >= min_score]
            for row, min_score in rows
        ]
        return pa.array(candidate_ids, pa.list_(pa.int64()))

    routed = users.withColumn("cell", find_best_cell("vector"))
    initial_probes = routed.withColumn("bar", lit(None).cast("double"))
    initial_results = checkpoint_rows(
        _search_cells(*_with_group_counts(initial_probes, cells), seen_items, count)
    )
    thresholds = initial_results.filter(col("rank") == count).selectExpr(
        "user_id", "score AS bar"
    )
    other_cells = array_remove(
        find_candidate_cells("vector", "bar"), col("cell")
    ).alias("cell")
    with_thresholds = routed.join(thresholds, "user_id", "left")
    extra_probes = materialize_as_parquet(
        with_thresholds.select("user_id", "vector", "bar", other_cells)
    )
    extra_probes = extra_probes.withColumn("cell", explode("cell"))
    candidates = initial_results.union(
        _search_cells(*_with_group_counts(extra_probes, cells), seen_items, count)
    )
    return top_k(candidates, ["user_id"], [desc("score"), asc("product_id")], count)


def _with_group_counts(
    probes: DataFrame, cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``groups``, the number of user groups probing each cell, to both DataFrames."""
    group_counts = probes.groupBy("cell").agg(
        ceil(F.count("*") / _SHOPPERS_PER_GROUP).alias("groups")
    )
    return join_summary(probes, group_counts, ["cell"]), cells.join(
        group_counts, "cell"
    )


def _search_cells(
    probes: DataFrame, cells: DataFrame, seen_items: DataFrame, count: int
) -> DataFrame:
    """Return each probed cell's top items that meet the user's score threshold (``bar``), if set.

    Each cell is replicated to every group of users that probes it.
    """
    # Collecting seen items per cell bounds each list by the cell size.
    excluded = (
        seen_items.join(cells.select("product_id", "cell"), "product_id")
        .groupBy("user_id", "cell")
        .agg(collect_list("product_id").alias("excluded"))
    )
    salted_probes = (
        probes.join(excluded, ["user_id", "cell"], "left")
        .withColumn("part", expr("pmod(xxhash64(user_id), groups)"))
        .select("cell", "part", "user_id", "vector", "bar", "excluded")
    )
    replicated_cells = cells.selectExpr(
        "cell AS item_cell",
        "explode(sequence(0, groups - 1)) AS copy",
        "product_id",
        "vector item",
    )
    cogrouped = salted_probes.groupBy("cell", "part").cogroup(
        replicated_cells.groupBy("item_cell", "copy")
    )

    def rank_group(left: pa.Table, right: pa.Table) -> pa.Table:
        return _rank_cell(left, right, count)

    return cogrouped.applyInArrow(rank_group, _RESULT_SCHEMA)


def _rank_cell(users: pa.Table, cell: pa.Table, count: int) -> pa.Table:
    # Sort the inputs so that tie-breaking and floating-point rounding are deterministic.
    users = users.sort_by("user_id")
    cell = cell.sort_by("product_id")
    product_ids = cell["product_id"].combine_chunks()
    item_vectors = _to_matrix(cell["item"])
    results = []
    for start in range(0, len(users), _SHOPPERS_PER_BLOCK):
        block = users.slice(start, _SHOPPERS_PER_BLOCK)
        scores = _to_matrix(block["vector"]) @ item_vectors.T
        excluded = block["excluded"].combine_chunks()
        excluded_idx = pc.index_in(pc.list_flatten(excluded), product_ids).to_numpy()
        scores[pc.list_parent_indices(excluded).to_numpy(), excluded_idx] = -np.inf

        kth = -min(count, len(product_ids))
        threshold = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth], np.finfo(float).min
        )
        threshold = np.fmax(threshold, block["bar"].to_numpy())
        user_idx, item_idx = np.nonzero(scores >= threshold[:, None])
        order = np.lexsort((item_idx, -scores[user_idx, item_idx], user_idx))
        user_idx = user_idx[order]
        item_idx = item_idx[order]
        rank = np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx) + 1
        ranked = {
            "user_id": block["user_id"].take(user_idx),
            "rank": rank.astype(np.int32),
            "product_id": product_ids.take(item_idx),
            "score": scores[user_idx, item_idx],
        }
        results.append(pa.table(ranked).filter(rank <= count))
    return pa.concat_tables(results)


def _assign_cells(items: DataFrame, item_count: int, cell_size: int) -> DataFrame:
    """Assign each item to its nearest sampled pivot, and split oversized cells by hash."""
    sampled = items.orderBy(xxhash64("product_id")).take(
        math.ceil(2 * item_count / cell_size)
    )
    pivots = np.array([row.vector for row in sampled], dtype=float)
    half_squared_norms = (pivots**2).sum(axis=1) / 2

    @arrow_udf("long")
    def find_nearest_pivot(vector: pa.Array) -> pa.Array:
        nearest = [
            np.argmax(pivots @ row - half_squared_norms) for row in _to_matrix(vector)
        ]
        return pa.array(nearest, pa.int64())

    assigned = checkpoint_rows(items.withColumn("pivot", find_nearest_pivot("vector")))
    splits = assigned.groupBy("pivot").agg(
        ceil(F.count("*") / cell_size).alias("splits")
    )
    cell = expr(f"pivot + {len(pivots)} * pmod(hash(product_id), splits) AS cell")
    return assigned.join(splits, "pivot").select("product_id", "vector", cell)


def _bounding_balls(cells: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, centroid and radius of every cell."""

    def compute_bounding_ball(cell: pa.Table) -> pa.Table:
        item_vectors = _to_matrix(cell["vector"])
        centroid = item_vectors.mean(axis=0)
        # Pad the radius so that rounding error cannot prune an item that ties with the threshold.
        radius = np.linalg.norm(
            item_vectors - centroid, axis=1
        ).max() + 1e-9 * np.linalg.norm(centroid)
        return pa.table(
            {"cell": cell["cell"][:1], "centre": [centroid], "radius": [radius]}
        )

    schema = "cell long, centre array<double>, radius double"
    table = (
        cells.groupBy("cell")
        .applyInArrow(compute_bounding_ball, schema)
        .toArrow()
        .sort_by("cell")
    )
    return (
        table["cell"].to_numpy(),
        _to_matrix(table["centre"]),
        table["radius"].to_numpy(),
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().astype(float).reshape(len(column), -1)
