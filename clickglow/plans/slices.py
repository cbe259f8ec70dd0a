"""Hot key detection and range partitioning of each hot key into evenly sized slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SLICE = "_slice"

# The row count below which splitting a key costs more than it saves and, above that, the target
# number of slices per average shuffle partition.
MIN_SLICE_ROWS_SETTING = "spark.clickglow.minSliceRows"
SLICES_PER_PARTITION_SETTING = "spark.clickglow.slicesPerPartition"

# These cap the sample size and the number of boundaries, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

# An input that fits in this many minimum-size slices is not worth a sampling pass.
MIN_SLICES = 8


@dataclass(frozen=True, eq=False)
class SliceBoundaries:
    """Range boundaries that split a table's hot keys into slices.

    Attributes:
        is_hot: Predicate that is true for rows with a hot key.
        point: A row's sort key: a struct of its key hash followed by its order columns.
        points: The JSON-encoded sort keys at which a new slice starts, in ascending order.
    """

    is_hot: Column
    point: Column
    points: list[str]

    def number(self, df: DataFrame) -> DataFrame:
        """Add the slice ID: positive and increasing in sort order for hot keys, otherwise 0.

        This is a binary search with one projection per level of the search tree. Unlike a
        higher-order function, it supports whole-stage code generation.
        """
        search_df = df.withColumns(
            {"_point": when(self.is_hot, self.point), "_node": lit(0)}
        )
        level_type = ArrayType(search_df.schema["_point"].dataType)
        sort_key, node = col("_point"), col("_node")
        for step in (
            1 << bit for bit in reversed(range(len(self.points).bit_length()))
        ):
            level_json = ",".join(self.points[step - 1 :: 2 * step])
            level_boundaries = from_json(lit(f"[{level_json}]"), level_type)
            branch = when(get(level_boundaries, node) <= sort_key, 1).otherwise(0)
            search_df = search_df.withColumn("_node", 2 * node + branch)
        # The generator stops predicate pushdown from inlining the search into slice ID filters.
        slice_id = explode(array(when(sort_key.isNull(), 0).otherwise(node + 1)))
        return search_df.select(*df.columns, slice_id.alias(SLICE))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the configured row count above which a key may be worth splitting."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, "50000"))


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], scale: float = 1
) -> SliceBoundaries | None:
    """Return boundaries for keys that exceed the target slice size, or ``None`` if no key does.

    Boundaries are estimated from a sample, which affects only slice balance, never results.
    """
    conf = df.sparkSession.conf
    min_rows = math.ceil(scale * min_slice_rows(df.sparkSession))
    total_rows = df.count()
    if total_rows <= MIN_SLICES * min_rows:
        return None

    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        MAX_SLICES, num_partitions * int(conf.get(SLICES_PER_PARTITION_SETTING, "4"))
    )
    rows_per_slice = max(min_rows, total_rows // num_slices)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)

    key_hash = xxhash64(lit(0), *keys)
    sort_key = struct(key_hash.alias("_key"), *order_cols)
    row_number = F.row_number().over(Window.partitionBy("point._key").orderBy("point"))
    hot_hashes, boundaries = (
        df.sample(stride / rows_per_slice, seed=0)
        .select(sort_key.alias("point"))
        .withColumn("place", row_number)
        .filter(f"place % {stride} = 0")
        .selectExpr(
            "collect_set(point._key)",
            "transform(sort_array(collect_list(point)), p -> to_json(p))",
        )
        .first()
    )
    return (
        SliceBoundaries(key_hash.isin(hot_hashes), sort_key, boundaries)
        if boundaries
        else None
    )
