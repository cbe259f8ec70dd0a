"""Cluster near-duplicates using LSH bands, verifying every link on the full shingle sets.

Any two texts that share a band and meet the similarity threshold end up in the same component.
Candidate pairs are never materialized, and no task has to hold an entire bucket:

1. Identical texts are deduplicated before the band join. Texts that share a band become nodes, and
   nodes in larger buckets get smaller ids, so an original sorts before its edited copies.
2. Each node is assigned to a tile of bounded size, along with its anchor (its lowest-id neighbour)
   and other nodes with that anchor. A task finds the connected components of each tile. This step
   is linear and resolves nearly all buckets, even for a huge cluster whose copies are similar to
   the original but not to each other.
3. Buckets that still span multiple components are resolved exactly. After pruning nodes with too
   many unique shingles to match anything, the ``stray`` nodes (those outside the bucket's lowest-id
   component) are compared with all the others, tile by tile.

Only step 3 can be superlinear: it scales with stray nodes times the nodes they share buckets with.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from clickglow.llm.batches import map_texts
from clickglow.llm.columns import let, null_safe_key, with_struct_fields
from clickglow.llm.shingles import shingle_sets
from clickglow.operators.product_graph import connected_components
from clickglow.plans.groups import join_summary
from clickglow.plans.workspace import (
    materialize_as_parquet,
    scratch_table,
    scratch_tables,
)

BLOCK_NODES_SETTING = "spark.clickglow.llm.blockNodes"

# A node with more shingles than this counts as multiple nodes when sizing blocks.
_SHINGLES_PER_NODE = 2048
_COLUMNS_PER_BATCH = 4096
_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "bands": pa.list_(pa.int64())})


def text_key() -> Column:
    """Return a 128-bit digest of ``text``, treating null as an empty string."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def link_documents(
    docs: DataFrame,
    compute_bands: Callable[[list[np.ndarray]], np.ndarray],
    shingle_words: int,
    min_jaccard: float,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for every row.

    ``compute_bands`` returns the band keys for a batch of shingle sets. ``component_id`` is the
    minimum ``doc_id`` in the row's connected component. Texts with no words are never linked.
    Bands and shingle sets are deleted from the shared directory once the result is materialized.
    """
    block_nodes = int(docs.sparkSession.conf.get(BLOCK_NODES_SETTING, "256"))
    threshold = Fraction(min_jaccard).limit_denominator(10_000)

    def compute_sketches(texts: pa.Array) -> list[tuple]:
        sets = shingle_sets(texts, shingle_words)
        return list(zip(map(len, sets), compute_bands(sets)))

    keyed = docs.select("doc_id", text_key().alias("text_key"), "text")
    sketched = with_struct_fields(
        keyed, map_texts("text", compute_sketches, _SKETCH_TYPE)
    ).drop("text")
    with scratch_tables() as materialize:
        # Delete the bands before shuffling the texts, which is when disk usage peaks.
        with scratch_table(sketched) as sketches, scratch_table(
            _index_distinct_texts(sketches)
        ) as banded:
            candidates = materialize(_find_candidates(banded))
            doc_keys = materialize(sketches.drop("bands"))
            texts = materialize(banded.drop("bands"))
        buckets = candidates.select("node", explode("buckets").alias("bucket"))
        anchored = candidates.drop("buckets").join(_assign_anchors(buckets), "node")
        nodes = materialize(texts.join(anchored, "text_no").drop("text_no"))
        sets = materialize(_with_shingle_sets(nodes, keyed, shingle_words))

        edges = materialize(
            _find_tile_components(_build_anchor_tiles(sets, block_nodes), threshold)
        )
        unresolved = materialize(_find_unresolved_nodes(buckets, edges))
        if not unresolved.isEmpty():
            linkable = materialize(_filter_linkable_nodes(unresolved, sets, threshold))
            edges = edges.union(
                _find_tile_components(_stray_tiles(linkable, block_nodes), threshold)
            )

        grouped = join_summary(
            doc_keys, _get_min_doc_ids(texts, nodes, edges), ["text_key"], "left"
        )
        component_id = coalesce("smallest", "doc_id").alias("component_id")
        return materialize_as_parquet(
            grouped.select("doc_id", "text_key", "n_shingles", component_id)
        )


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of a tile's sets. The diagonal is not meaningful."""
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    order = shingles.argsort()
    shingles = shingles[order]
    set_ids = set_ids[order]
    same_as_next = np.append(shingles[1:] == shingles[:-1], False)
    same_as_prev = np.roll(same_as_next, 1)
    is_shared = same_as_next | same_as_prev
    columns = np.cumsum(same_as_next & ~same_as_prev)[is_shared] - 1
    set_ids = set_ids[is_shared]

    counts = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        batch = slice(*columns.searchsorted([start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _index_distinct_texts(sketches: DataFrame) -> DataFrame:
    """Assign a ``text_no`` to each distinct text with words. Ids are stable once materialized."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))
        .withColumn("text_no", monotonically_increasing_id())
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Find texts that share ``buckets`` and assign ``node`` ids by descending total bucket size."""
    members = texts.select("text_no", explode("bands").alias("bucket"))
    return (
        join_summary(
            members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
        .groupBy("text_no")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .orderBy(desc("company"), "text_no")
        .select("text_no", "buckets", monotonically_increasing_id().alias("node"))
    )


def _assign_anchors(buckets: DataFrame) -> DataFrame:
    """Return each node's ``anchor``: the minimum node id across its buckets, including its own."""
    min_nodes = buckets.groupBy("bucket").agg(F.min("node").alias("first_node"))
    neighbours = join_summary(buckets, min_nodes, ["bucket"])
    return neighbours.groupBy("node").agg(F.min("first_node").alias("anchor"))


def _with_shingle_sets(
    candidates: DataFrame, keyed_docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute shingle sets for the candidates only.

    Including the id in the join key avoids skew from heavily duplicated texts. Candidates grow with
    the corpus, so they are never broadcast. They are far smaller than the texts in each partition,
    and a shuffle hash join avoids sorting all the non-candidate texts.
    """

    def pack_shingles(texts: pa.Array) -> list[bytes]:
        return [shingles.tobytes() for shingles in shingle_sets(texts, shingle_words)]

    doc_id = null_safe_key("doc_id")
    return (
        keyed_docs.withColumn("doc_id", doc_id)
        .join(
            candidates.withColumn("doc_id", doc_id).hint("shuffle_hash"),
            ["doc_id", "text_key"],
        )
        .dropDuplicates(["doc_id", "text_key"])
        .select(
            "node",
            "anchor",
            map_texts("text", pack_shingles, pa.binary()).alias("shingles"),
        )
        .withColumn("n_shingles", expr("length(shingles) div 8"))
    )


def _count_blocks(block_nodes: int, condition: Column) -> Column:
    weight = when(condition, greatest(col("n_shingles") / _SHINGLES_PER_NODE, lit(1.0)))
    return ceil(coalesce(F.sum(weight), lit(0.0)) / block_nodes)


def _build_anchor_tiles(sets: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition each anchor's nodes into blocks and replicate the anchor to every block."""
    members = sets.filter("node <> anchor")
    block_counts = members.groupBy("anchor").agg(
        _count_blocks(block_nodes, lit(True)).alias("n_blocks")
    )
    member_blocks = join_summary(members, block_counts, ["anchor"]).withColumn(
        "block", expr("pmod(xxhash64(node), n_blocks)")
    )
    anchor_blocks = (
        sets.withColumn("anchor", col("node"))
        .join(block_counts, "anchor")
        .withColumn("block", explode(expr("sequence(0, n_blocks - 1)")))
    )
    return member_blocks.unionByName(anchor_blocks).select(
        "anchor", "block", "node", "shingles"
    )


def _find_unresolved_nodes(buckets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components.

    Buckets are grouped by ``arena``, their minimum component id. ``stray`` flags the nodes outside
    that component.
    """
    roots = edges.groupBy("node").agg(F.min("root").alias("root"))
    members = buckets.join(roots, "node", "left").withColumn(
        "part", coalesce("root", "node")
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(F.min("part").alias("arena"), F.max("part").alias("last_part"))
        .filter("arena < last_part")
    )
    unresolved = join_summary(members, unresolved_buckets, ["bucket"])
    return unresolved.selectExpr("arena", "node", "part <> arena AS stray").distinct()


def _filter_linkable_nodes(
    unresolved: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Attach shingle sets, pruning nodes with too many shingles found in no other unresolved node.

    In the best case, a node shares all its remaining shingles with the smallest set in its
    ``arena``. This upper bound on similarity eliminates the large buckets of texts that share only
    boilerplate, and of heavily edited copies.
    """
    unresolved_sets = sets.join(unresolved, "node", "left_semi")
    size = col("n_shingles")

    def hash_shingles(packed: Column) -> Column:
        indices = sequence(lit(0), size - 1)
        return transform(indices, lambda i: xxhash64(substring(packed, 8 * i + 1, 8)))

    unique_counts = (
        unresolved_sets.select(
            "node", explode(let(col("shingles"), hash_shingles)).alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    node_sizes = unresolved.join(sets.select("node", "n_shingles"), "node")
    min_sizes = node_sizes.groupBy("arena").agg(F.min(size).alias("fewest"))
    max_intersection = size - coalesce("n_own", lit(0))
    min_union = size + greatest(col("fewest") - max_intersection, lit(0))
    return (
        join_summary(node_sizes, min_sizes, ["arena"])
        .join(unique_counts, "node", "left")
        .filter(
            max_intersection * threshold.denominator >= min_union * threshold.numerator
        )
        .select("arena", "node", "stray")
        .join(sets.drop("anchor"), "node")
    )


def _stray_tiles(contenders: DataFrame, block_nodes: int) -> DataFrame:
    """Build tiles pairing each block of ``stray`` nodes with every other block in its ``arena``.

    Blocks of stray nodes are numbered first.
    """
    is_stray = col("stray")
    block_counts = contenders.groupBy("arena").agg(
        _count_blocks(block_nodes, is_stray).alias("n_stray"),
        _count_blocks(block_nodes, ~is_stray).alias("n_settled"),
    )
    node_hash = xxhash64("node")
    block = when(is_stray, pmod(node_hash, "n_stray")).otherwise(
        col("n_stray") + pmod(node_hash, "n_settled")
    )
    return (
        join_summary(contenders, block_counts.filter("n_stray > 0"), ["arena"])
        .withColumn("block", block)
        .withColumn(
            "other", expr("explode(sequence(0, n_stray + if(stray, n_settled, 0) - 1))")
        )
        .filter("block <> other OR n_stray + n_settled = 1")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("arena", "low", "high", "node", "shingles")
    )


def _find_tile_components(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum id reachable in its tile.

    Only edges verified against ``threshold`` are followed.
    """

    def find_components(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        intersection = compute_intersection_sizes(sets)
        sizes = np.array([len(s) for s in sets])
        union = sizes[:, None] + sizes - intersection
        adjacency = intersection * threshold.denominator >= union * threshold.numerator
        roots = nodes
        while (
            (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
            < roots
        ).any():
            roots = min_roots
        return pa.table({"node": nodes[roots < nodes], "root": roots[roots < nodes]})

    tile_key = tiles.drop("node", "shingles").columns
    return tiles.groupBy(*tile_key).applyInArrow(
        find_components, "node long, root long"
    )


def _get_min_doc_ids(texts: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    string_edges = edges.selectExpr("string(node) AS one", "string(root) AS other")
    components = connected_components(string_edges).selectExpr(
        "bigint(node) AS node", "component"
    )
    members = nodes.join(components, "node")
    min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    linked = join_summary(
        members.select("text_key", "component"), min_doc_ids, ["component"]
    )
    return texts.join(linked, "text_key", "left").select(
        "text_key", coalesce("smallest", "doc_id").alias("smallest")
    )
