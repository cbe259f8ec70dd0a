"""PageRank and clustering on the graph of user transitions between products."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    monotonically_increasing_id,
)

from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    RECEIPT_ORDER,
    filter_scorable,
)
from clickglow.plans.groups import join_summary, top_k
from clickglow.plans.scan import chunks, scan_partitions
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import materialize_as_parquet, checkpoint_rows

_STEPS_PER_CHECKPOINT = 8
_MAX_ADJACENCY_LIST_SIZE = 4096


def moves(clicks: DataFrame) -> DataFrame:
    """Return ``user_id``, ``source`` and ``target`` for consecutive clicks on different products."""
    timeline = Timeline.of(
        clicks.select(*USER_PRODUCT_KEYS, *RECEIPT_ORDER), ["user_id"], RECEIPT_ORDER
    )
    transitions = timeline.previous("source", col("product_id")).result.filter(
        "source <> product_id"
    )
    return transitions.selectExpr("user_id", "source", "product_id AS target")


def compute_pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank over transitions; ``share`` is each product's stationary probability.

    Args:
        events: Click events.
        damping: Probability of following an edge rather than teleporting to a random product.
        tolerance: Stop when no rank's relative change in one iteration exceeds this value.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping!r}")
    products, adjacency = _build_indexed_graph(filter_scorable(events))
    num_nodes = max(1, products.count())

    def update_ranks(ranks: DataFrame, teleport: float) -> DataFrame:
        contributions = adjacency.join(ranks.hint("shuffle_hash"), "node").selectExpr(
            "*", "inline(exits)"
        )
        return contributions.groupBy(col("target").alias("node")).agg(
            expr(f"{teleport!r}D + {damping!r}D * sum(share * chance) AS share"),
            expr("max(IF(node = target, share, NULL)) AS before"),
        )

    ranks = products.selectExpr("node", f"1D / {num_nodes} AS share")
    propagated_mass, max_change = damping, math.inf
    while max_change > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            # Rank mass not propagated along an edge teleports, including that of dangling nodes.
            ranks = update_ranks(ranks, teleport=(1 - propagated_mass) / num_nodes)
        ranks = checkpoint_rows(ranks)
        total, prev_total, max_change = ranks.selectExpr(
            "coalesce(sum(share), 1)",
            "coalesce(sum(before), 1)",
            "coalesce(max(abs(share / before - 1)), 0)",
        ).first()
        propagated_mass = (total - (1 - propagated_mass)) / prev_total
        ranks = ranks.selectExpr("node", f"share / {total!r}D AS share")
    return products.join(ranks, "node").select(
        "product_id", "share", "moves_in", "moves_out"
    )


def _build_indexed_graph(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return products with numeric ``node`` ids, and their size-bounded adjacency lists (``exits``)."""
    # Zero-weight self-loops keep every product in every iteration without an outer join.
    self_loops = clicks.selectExpr("product_id", "product_id", "0")
    transitions = (
        moves(clicks).selectExpr("source", "target", "1 AS moves").union(self_loops)
    )
    edges = checkpoint_rows(
        transitions.groupBy("source", "target").agg(F.sum("moves").alias("moves"))
    )
    products = checkpoint_rows(
        edges.selectExpr(
            "stack(2, target, moves, 0L, source, 0L, moves) AS (product_id, in, out)"
        )
        .groupBy("product_id")
        .agg(F.sum("in").alias("moves_in"), F.sum("out").alias("moves_out"))
        .withColumn("node", monotonically_increasing_id())
    )
    bucket = expr(f"pmod(hash(target), moves_out DIV {_MAX_ADJACENCY_LIST_SIZE} + 1)")
    adjacency = (
        edges.join(
            products.selectExpr("product_id AS source", "node", "moves_out"), "source"
        )
        .join(products.selectExpr("product_id AS target", "node AS to"), "target")
        .groupBy("node", bucket)
        .agg(
            expr(
                "collect_list(struct(to AS target, moves / greatest(moves_out, 1) AS chance))"
            )
        )
        .toDF("node", "part", "exits")
    )
    return products, checkpoint_rows(adjacency.drop("part"))


def cluster_products(events: DataFrame, num_neighbors: int = 3) -> DataFrame:
    """Cluster products that users frequently switch between.

    Two products are linked if each is among the other's top ``num_neighbors`` neighbors, ranked by
    the number of distinct users who moved between them. Requiring mutual neighbors prevents
    bestsellers from merging everything into one cluster.
    """
    clicks = filter_scorable(events)
    canonical_pair = [
        "least(source, target) AS one",
        "greatest(source, target) AS other",
    ]
    weighted_edges = (
        moves(clicks)
        .selectExpr("user_id", *canonical_pair)
        .groupBy("one", "other")
        .agg(count_distinct("user_id").alias("strength"))
        .selectExpr("stack(2, one, other, other, one) AS (source, target)", "strength")
    )
    neighbors = top_k(
        weighted_edges, ["source"], [desc("strength"), asc("target")], num_neighbors
    )
    links = (
        neighbors.selectExpr(*canonical_pair)
        .groupBy("one", "other")
        .count()
        .filter("count = 2")
    )

    labels = checkpoint_rows(connected_components(links.select("one", "other")))
    clusters = labels.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = join_summary(labels, clusters, ["component"]).withColumnRenamed(
        "node", "product_id"
    )
    return (
        clicks.select("product_id")
        .distinct()
        .join(assignments, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(cluster_id, product_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def connected_components(links: DataFrame, links_per_run: int = 100_000) -> DataFrame:
    """Label each ``node`` in the edges ``(one, other)`` with a representative of its ``component``.

    Uses randomized contraction: each task finds the components within a bounded batch of edges, and
    every node merges into the node with the smallest hash that any task connected it to. Each pass
    removes at least a constant fraction of the nodes, so even a long chain takes only a logarithmic
    number of passes over a shrinking graph.
    """
    labels, links = None, materialize_as_parquet(links)
    find_roots = partial(_find_local_roots, links_per_run)
    for salt in count():
        hashed = links.selectExpr(
            *(f"xxhash64({salt}, {endpoint})" for endpoint in links.columns), "*"
        )
        roots = scan_partitions(hashed, find_roots, "old string, draw long, new string")
        mapping = materialize_as_parquet(
            roots.groupBy("old").agg(expr("min(struct(draw, new)).new AS new"))
        )
        if labels is None:
            labels = mapping.toDF("node", "component")
        else:
            labels = _relabel_nodes(labels, "component", mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(links, "one", mapping), "other", mapping
        )
        links = materialize_as_parquet(contracted.filter("one <> other").distinct())
        if links.isEmpty():
            return labels


def _find_local_roots(links_per_run: int, links: Iterator[tuple]) -> Iterator[tuple]:
    """Run union-find on each batch of edges, using the smallest ``(hash, id)`` node as the root."""

    def find_root(node: tuple) -> tuple:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in chunks(links, links_per_run):
        parents: dict[tuple, tuple] = {}
        for src_hash, dst_hash, src, dst in batch:
            parent, child = sorted(
                [find_root((src_hash, src)), find_root((dst_hash, dst))]
            )
            parents[child] = parent
        yield from (
            (node_id, *find_root((node_hash, node_id)))
            for node_hash, node_id in parents
        )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, coalesce("new", column)).select(*df.columns)
