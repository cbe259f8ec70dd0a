"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

``compute_source_targets`` converts weights to token targets, ``allocate_block_quotas`` converts
those to whole blocks per shard, and ``select_blocks`` fills the quotas from a seeded ordering of
each source. Blocks and quotients are never fully enumerated, so small blocks add no cost. All steps
are DataFrame expressions, and only the table with one row per source is ever sorted globally.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clickglow.llm.columns import null_safe_key, make_temp_column_names
from clickglow.plans.workspace import materialize_as_parquet


@dataclass(frozen=True)
class Mix:
    """Settings for a mix of ``budget`` times the corpus size, up to ``max_epochs`` per source."""

    budget: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 64
    n_shards: int = 8
    seed: int = 0


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum ``size`` by ``source`` as ``source_size``. Null is a valid source; a null size is 0."""
    return docs.groupBy("source").agg(F.sum(_size_or_zero()).alias("source_size"))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``, assigning ``weights`` round-robin in source code point order, nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", lit(list(map(float, weights)))[position % len(weights)]
    )


def compute_source_targets(sources: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Add a token ``target``, given one row per ``source`` with ``source_size`` and ``weight``.

    The budget is split by weight. Any excess over a source's capacity is redistributed to the
    others until all targets fit or all sources are exhausted. Sources with a null, zero or negative
    weight get a target of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * mix.max_epochs).otherwise(0)
    capacity_window = Window.orderBy(try_divide(capacity, weight), "source")
    preceding_rows = capacity_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()

    def sum_remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - coalesce(
            F.sum(used).over(preceding_rows), lit(0)
        )

    # Water-filling: tokens per unit of weight, assuming exactly the preceding sources are
    # exhausted. The actual level is the maximum of these values.
    level = try_divide(
        sum_remaining(col("source_size") * mix.budget, capacity),
        sum_remaining(weight, weight),
    )
    allocation = weight * coalesce(F.max("level").over(all_rows), lit(0.0))
    levels = sources.select("source", "source_size", "weight", level.alias("level"))
    return levels.withColumn("target", least(capacity, allocation)).drop("level")


def allocate_block_quotas(targets: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Return the quota (``first_block``, ``blocks``) for each ``source`` and ``shard``.

    Blocks are allocated in descending order of ``target / (2 * allocated blocks + 1)``, with ties
    broken by source, and that sequence is split into equal contiguous ranges, one per shard. Every
    shard is therefore close to the target mix, and rounding errors do not accumulate across shards.
    """
    all_rows = Window.partitionBy()
    n_blocks = F.round(F.sum("target").over(all_rows) / mix.block_tokens).cast(
        "decimal(20)"
    )
    shard_targets = (
        targets.filter("target > 0")
        .select(
            "source",
            "target",
            (col("target") / F.sum("target").over(all_rows)).alias("share"),
            count("*").over(all_rows).alias("n_sources"),
            n_blocks.alias("n_blocks"),
        )
        .withColumn("shard", explode(sequence(lit(0), lit(mix.n_shards - 1))))
        .withColumn("house", expr(f"n_blocks * (shard + 1) div {mix.n_shards}"))
        .repartition("shard")
    )
    # Of the first `house` blocks, a source gets at least its share of `house - n_sources` and at
    # most its share of `house + n_sources`. Only quotients between these bounds need ranking.
    candidates = shard_targets.withColumn(
        "sure", expr("floor(share * greatest(house - n_sources, 0))")
    )
    candidates = candidates.withColumn(
        "held", explode(expr("sequence(sure, ceil(share * (house + n_sources)))"))
    )
    shard_window = Window.partitionBy("shard")
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(
        shard_window.orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    remaining_blocks = col("house") - F.sum(expr("if(held = sure, sure, 0)")).over(
        shard_window
    )
    cumulative = (
        candidates.withColumn("won", rank <= remaining_blocks)
        .groupBy("shard", "source")
        .agg((F.min("sure") + count_if("won")).alias("reached"))
    )
    start = lag("reached", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    blocks = col("reached") - start
    return cumulative.select(
        "source", "shard", start.alias("first_block"), blocks.alias("blocks")
    )


def select_blocks(docs: DataFrame, targets: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Add the token spans sampled from each document, given ``doc_id``, ``source`` and ``size``.

    Each source's documents are ordered by a seeded hash to form a token stream that repeats
    ``max_epochs`` times. Quotas are consecutive blocks of that stream, truncated only at its end.
    ``pieces`` lists the ``shard``, ``epoch``, ``first_token`` and ``tokens`` of every span of the
    document that falls in a selected block, and ``taken`` is their total token count.
    ``source_size`` and ``target`` are source-level values.

    Documents with no tokens or no target have no pieces, and duplicate rows count as separate
    documents. The result does not depend on partitioning. Stream offsets are summed within hash
    ranges (lanes), so a skewed source is spread across all tasks.
    """
    key_col, lane_col, start_col, plan_col = make_temp_column_names(
        docs, "source", "lane", "start", "plan"
    )
    lane_bits = (
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    doc_hash = xxhash64(lit(mix.seed), "doc_id")
    keyed = docs.withColumns(
        {
            key_col: null_safe_key("source"),
            lane_col: shiftright(doc_hash, 64 - lane_bits),
        }
    )

    lane_sizes = (
        keyed.groupBy(key_col, lane_col)
        .agg(F.sum(_size_or_zero()))
        .toDF("key", "lane", "lane_size")
    )
    plans = _build_lane_plans(lane_sizes, materialize_as_parquet(targets), mix).toDF(
        key_col, lane_col, plan_col
    )

    lane_window = Window.partitionBy(key_col, lane_col).orderBy(
        doc_hash, "doc_id", "size"
    )
    running_size = F.sum(_size_or_zero()).over(
        lane_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offset = col(plan_col).lane_start + col(start_col)

    def clip_to_doc(span: Column) -> Column:
        first_token = greatest(span.start - doc_offset, lit(0))
        tokens = least(span.end - doc_offset, _size_or_zero()) - first_token
        return struct(
            span.shard.alias("shard"),
            span.epoch.alias("epoch"),
            first_token.alias("first_token"),
            tokens.alias("tokens"),
        )

    pieces = F.filter(
        transform(col(plan_col).stretches, clip_to_doc), lambda x: x.tokens > 0
    )
    sampled_tokens = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, x: acc + x.tokens
    )
    return (
        keyed.withColumn(start_col, running_size - _size_or_zero())
        .join(plans, [key_col, lane_col])
        .withColumns({name: col(plan_col)[name] for name in ("source_size", "target")})
        .withColumn("pieces", pieces)
        .withColumn("taken", sampled_tokens)
        .drop(key_col, lane_col, start_col, plan_col)
    )


def replicate_selected_docs(selected: DataFrame) -> DataFrame:
    """Emit each document once per time it was sampled, rounding each source's partial document."""
    (copy_col,) = make_temp_column_names(selected, "copy")
    n_copies = coalesce(F.round(try_divide("taken", "size")), lit(0)).cast("int")
    return selected.withColumn(copy_col, explode(array_repeat(lit(0), n_copies))).drop(
        copy_col
    )


def _build_lane_plans(lane_sizes: DataFrame, targets: DataFrame, mix: Mix) -> DataFrame:
    """Return each lane's offset in its source's token stream and the quota spans overlapping it."""
    quotas = (
        allocate_block_quotas(targets, mix)
        .groupBy(null_safe_key("source").alias("key"))
        .agg(
            expr(
                "sort_array(collect_list(struct(shard, first_block, blocks))) AS quotas"
            )
        )
    )
    source_window = Window.partitionBy("key")
    lane_offsets = (
        lane_sizes.withColumn("source_size", F.sum("lane_size").over(source_window))
        .withColumn("lane_end", F.sum("lane_size").over(source_window.orderBy("lane")))
        .withColumn("lane_start", col("lane_end") - col("lane_size"))
        .join(
            targets.select(null_safe_key("source").alias("key"), "target"),
            "key",
            "left",
        )
        .join(quotas, "key", "left")
        .fillna({"target": 0.0})
    )

    def get_epoch_spans(epoch: Column) -> Column:
        def build_span(quota: Column) -> Column:
            start = quota.first_block * mix.block_tokens - epoch * col("source_size")
            return struct(
                quota.shard.alias("shard"),
                epoch.alias("epoch"),
                start.alias("start"),
                (start + quota.blocks * mix.block_tokens).alias("end"),
            )

        return F.filter(
            transform(coalesce("quotas", array()), build_span),
            lambda span: (span.start < col("lane_end"))
            & (span.end > col("lane_start")),
        )

    spans = flatten(transform(lit(list(range(mix.max_epochs))), get_epoch_spans))
    plan = struct("source_size", "target", "lane_start", spans.alias("stretches"))
    return lane_offsets.select("key", "lane", plan)


def _size_or_zero() -> Column:
    return coalesce(col("size").cast("long"), lit(0))
