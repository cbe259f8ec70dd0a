"""Hilbert curve sharding for data skipping on multiple columns.

Each dimension is quantized by its exact quantiles, which spreads skewed and categorical columns
evenly along their axis. Rows are sorted by the Hilbert index of their cell and split into
contiguous ranges of equal size. The curve preserves locality, so each shard and file covers a
narrow range of every dimension, and a filter on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from clickglow.llm.columns import make_temp_column_names
from clickglow.plans.workspace import materialize_as_parquet


def stored_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one byte for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a consecutive zero-based row number per shard.

    ``dimensions`` are columns of any orderable scalar type. Each is quantized into ``2 ** bits``
    cells, with nulls in the lowest. ``ties`` lists the tie-breaker columns within a cell, and a hot
    cell can be split across tasks and shards. Each shard's total ``size`` differs from the mean by
    less than the largest row's size, so shards can only be empty if a row exceeds that mean.
    Sizes that are null or below 1 count as 1, and duplicate rows get distinct slots.
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError("the curve index needs 1 to 63 bits")
    position_col, offset_col, start_col = make_temp_column_names(
        df, "position", "offset", "first"
    )

    @arrow_udf("long")
    def curve_index(cells: pa.Array) -> pa.Array:
        points = cells.flatten().to_numpy().reshape(-1, len(dimensions))
        return pa.array(hilbert_index(points, bits))

    cells = array(
        *(_quantize_dimension(df, dimension, 2**bits) for dimension in dimensions)
    )
    size = greatest(col("size").cast("long"), lit(1))
    indexed_df = df.withColumn("curve_index", curve_index(cells))
    numbered_df, total_size = _with_position_and_offset(
        indexed_df, ["curve_index", *ties, "size"], size, position_col, offset_col
    )
    sharded_df = numbered_df.withColumn(
        "shard", _midpoint_bucket(col(offset_col), size, total_size, n_shards)
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min(position_col).alias(start_col))
    return (
        sharded_df.join(
            broadcast(shard_starts), "shard"
        )  # Broadcasts at most n_shards rows.
        .withColumn("slot", col(position_col) - col(start_col))
        .drop(position_col, offset_col, start_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted in Hilbert order.

    Each file covers a contiguous range of the curve, so any reader can use Parquet min/max
    statistics to prune on every dimension.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a shard pruning manifest: row count, total size and ``low``/``high`` per dimension."""
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(
        count("*").alias("n_rows"), F.sum("size").alias("total_size"), *bounds
    )


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``. Coordinates must be below ``2 ** bits``.

    This is a vectorized form of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(points.T, dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _quantize_dimension(df: DataFrame, dimension: str, n_cells: int) -> Column:
    """Map each value of ``dimension`` to one of ``n_cells`` quantile cells by its midrank."""
    counts = df.select(col(dimension).alias("value")).filter("value IS NOT NULL")
    counts, weight = counts.groupBy("value").count(), col("count")
    numbered_df, total_count = _with_position_and_offset(
        counts, ["value"], weight, "position", "offset"
    )
    cell = _midpoint_bucket(col("offset"), weight, total_count, n_cells).alias("cell")
    cell_bounds = sorted(numbered_df.groupBy(cell).agg(F.min("value")).collect())
    if not cell_bounds:
        return lit(0)
    cells, lower_bounds = zip(*cell_bounds)
    edges = array(
        *(lit(value).cast(counts.schema["value"].dataType) for value in lower_bounds)
    )
    return lit([0, *cells])[
        F.size(F.filter(edges, lambda edge: edge <= col(dimension)))
    ]


def _midpoint_bucket(
    offset: Column, weight: Column, total_weight: int, n_buckets: int
) -> Column:
    doubled_midpoint = (2 * offset + weight).cast("decimal(20)")
    return call_function(
        "div", doubled_midpoint * n_buckets, lit(2 * max(total_weight, 1))
    ).cast("int")


def _with_position_and_offset(
    df: DataFrame,
    sort_cols: Sequence[str],
    weight: Column,
    position_col: str,
    offset_col: str,
) -> tuple[DataFrame, int]:
    """Add a global row number and an exclusive prefix sum of ``weight``, ordered by ``sort_cols``.

    Each task numbers its own range partition. The partitions are materialized so that
    recomputation after executor loss cannot change their boundaries. Only one summary row per
    partition is collected to the driver.

    Returns the DataFrame and the total weight.
    """
    (partition_col,) = make_temp_column_names(df, "run")

    @arrow_udf("long")
    def exclusive_cumsum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            weights = batch.to_numpy()
            yield pa.array(running_total + np.cumsum(weights) - weights)
            running_total += weights.sum()

    local_cols = {
        partition_col: spark_partition_id(),
        position_col: monotonically_increasing_id(),
        offset_col: exclusive_cumsum.asNondeterministic()(weight),
    }
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    materialized_df = materialize_as_parquet(sorted_df.withColumns(local_cols))
    partition_stats = (
        materialized_df.groupBy(partition_col)
        .agg(F.min(position_col), count("*"), F.sum(weight))
        .collect()
    )
    if not partition_stats:
        return materialized_df.drop(partition_col), 0
    partition_ids, first_ids, row_counts, weights = zip(*sorted(partition_stats))

    def lookup_by_partition(values: Iterator[int]) -> Column:
        by_partition = dict(zip(partition_ids, values))
        literals = ", ".join(
            f"{by_partition.get(i, 0)}L" for i in range(partition_ids[-1] + 1)
        )
        return expr(f"array({literals})")[col(partition_col)]

    shifts = (
        start - first_id
        for start, first_id in zip(accumulate(row_counts, initial=0), first_ids)
    )
    global_cols = {
        position_col: col(position_col) + lookup_by_partition(shifts),
        offset_col: col(offset_col)
        + lookup_by_partition(accumulate(weights, initial=0)),
    }
    return materialized_df.withColumns(global_cols).drop(partition_col), sum(weights)
