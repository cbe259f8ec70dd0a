"""Running scores at every click. No cap is applied, so each user-product pair is independent."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from clickglow.functions.clock import floor_to
from clickglow.functions.decay import apply_decay, decay_factor
from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    RECEIPT_ORDER,
    filter_scorable,
    with_weight,
)
from clickglow.plans.scan import sorted_by_key
from clickglow.plans.slices import SLICE
from clickglow.plans.timeline import Timeline
from clickglow.settings import Scoring

# Clicks this many half-lives apart can still be summed in a double without overflow.
_BLOCK_HALF_LIVES = 256


class DecayedSumSpec(NamedTuple):
    """The input column (``gain``) and half-life of an exponentially decayed running sum."""

    gain: str
    half_life_ms: float


def with_score_before(
    clicks: DataFrame,
    specs: Mapping[str, DecayedSumSpec],
    order: Sequence[str] = RECEIPT_ORDER,
    forgetting: Scoring | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a column per spec with the decayed sum of preceding rows for the same user and product.

    Args:
        clicks: Rows with ``user_id``, ``product_id``, ``received_ms`` and the gain columns.
        specs: Sums to compute, keyed by output column name.
        order: Sort columns within each user and product; must start with ``received_ms``.
        forgetting: If given, a sum that decays below this config's floor resets to zero.
        like: A DataFrame that is cheaper to compute, used for hot key detection.
    """
    floor = forgetting.floor if forgetting else 0.0
    timeline = Timeline.of(clicks, USER_PRODUCT_KEYS, order, like=like)
    df = timeline.rows
    if timeline.is_split:
        initial_sums = (
            block_scores(timeline.hot_rows, specs, forgetting)
            .groupBy(*timeline.groups)
            .agg(*(min_by(name, "received_ms").alias(name) for name in specs))
        )
        df = df.join(
            broadcast(initial_sums), timeline.groups, "left"
        )  # One row per hot slice.
    # Sort by a hash first: Spark's fast prefix comparison uses only the first eight bytes, which ids
    # share. The new column also stops Spark from reusing a join's shuffle, which it may later drop.
    hashed = df.withColumn("_key_hash", F.hash(*timeline.groups))
    summed = with_running_sums(
        hashed, ["_key_hash", *timeline.groups], order, specs, floor
    )
    return summed.select(*clicks.columns, *specs)


def block_scores(
    sliced_clicks: DataFrame,
    specs: Mapping[str, DecayedSumSpec],
    forgetting: Scoring | None = None,
) -> DataFrame:
    """Compute running sums over sliced clicks, with one row per user, product, slice and time block.

    For each spec, ``<name>`` holds the sum before the block and ``<name>_gain`` the block's gain.
    """
    blocks = _aggregate_time_blocks(
        sliced_clicks, [*USER_PRODUCT_KEYS, SLICE], specs, forgetting
    )
    block_specs = {
        name: spec._replace(gain=f"{name}_gain") for name, spec in specs.items()
    }
    floor = forgetting.floor if forgetting else 0.0
    return with_running_sums(
        blocks, USER_PRODUCT_KEYS, [SLICE, "received_ms"], block_specs, floor
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Mapping[str, DecayedSumSpec],
    floor: float = 0.0,
) -> DataFrame:
    """Add the same sums as ``with_score_before``, for groups known to fit in a single task.

    If ``df`` already has a spec's output column, its value in a group's first row initializes the sum.
    A window sum would not work here: inverting the decay overflows, and resets are not additive.
    """
    zero = lit(0.0)
    initial_sums = {
        name: coalesce(name, zero) if name in df.columns else zero for name in specs
    }
    specs, keys = dict(specs), list(keys)

    def compute_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = dict.fromkeys(specs, 0.0)
        for batch, gaps in _with_time_gaps(batches, keys):
            for name, (gain_column, half_life_ms) in specs.items():
                gains = batch[gain_column].to_numpy().astype(float)
                decay = 0.5 ** (gaps / half_life_ms)
                initial = np.where(np.isinf(gaps), batch[name].to_numpy(), 0.0)
                prior_sums = _solve_recurrence(
                    decay, np.append(carry[name], gains[:-1]), initial, floor
                )
                carry[name] = prior_sums[-1] + gains[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(prior_sums)
                )
            yield batch

    sorted_df = sorted_by_key(df, keys, order).withColumns(initial_sums)
    return sorted_df.mapInArrow(compute_sums, sorted_df.schema)


def running_affinity(events: DataFrame, scoring: Scoring) -> DataFrame:
    """Return the clicked product's ``score_before`` and ``score_after`` for every scorable click."""
    clicks = with_weight(filter_scorable(events), scoring).select(
        *USER_PRODUCT_KEYS, *RECEIPT_ORDER, "weight"
    )
    specs = {"score_before": DecayedSumSpec("weight", scoring.half_life_ms)}
    return with_score_before(clicks, specs, forgetting=scoring).selectExpr(
        "receipt_id",
        *USER_PRODUCT_KEYS,
        "score_before",
        "score_before + weight AS score_after",
    )


def final_affinity(events: DataFrame, scoring: Scoring) -> DataFrame:
    """Return the ``score`` at ``last_ms`` and the reset count (``restarts``) per user and product.

    The collected array has one element per time block, regardless of how many clicks it contains.
    """
    clicks = with_weight(filter_scorable(events), scoring)
    specs = {"block": DecayedSumSpec("weight", scoring.half_life_ms)}
    blocks = _aggregate_time_blocks(clicks, USER_PRODUCT_KEYS, specs, scoring)

    def make_state(score: Column, at_ms: Column, num_starts: Column) -> Column:
        return struct(
            score.alias("score"), at_ms.alias("at_ms"), num_starts.alias("starts")
        )

    def add_block(acc: Column, block: Column) -> Column:
        decayed_score = apply_decay(acc.score, block.received_ms - acc.at_ms, scoring)
        reset_state = make_state(block.block_gain, block.received_ms, acc.starts + 1)
        updated_state = make_state(
            decayed_score + block.block_gain, block.received_ms, acc.starts
        )
        return when(decayed_score < scoring.floor, reset_state).otherwise(updated_state)

    sorted_blocks = array_sort(collect_list(struct("received_ms", "block_gain")))
    initial_state = expr("struct(0D AS score, 0L AS at_ms, 0L AS starts)")
    aggregated = blocks.groupBy(*USER_PRODUCT_KEYS).agg(
        aggregate(sorted_blocks, initial_state, add_block).alias("held"),
        F.max("last_ms").alias("last_ms"),
    )
    score = apply_decay(col("held.score"), expr("last_ms - held.at_ms"), scoring)
    restarts = col("held.starts") - 1
    return aggregated.select(
        *USER_PRODUCT_KEYS, score.alias("score"), "last_ms", restarts.alias("restarts")
    )


def _aggregate_time_blocks(
    clicks: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, DecayedSumSpec],
    forgetting: Scoring | None,
) -> DataFrame:
    """Aggregate each key's clicks per time block into one equivalent click at the earliest timestamp.

    This is also exact with ``forgetting``: blocks are no longer than the smallest click weight takes
    to decay to the floor, so no score can expire within one. Each spec's gain is returned as
    ``<name>_gain``.
    """
    block_ms = _BLOCK_HALF_LIVES * min(spec.half_life_ms for spec in specs.values())
    if forgetting:
        block_ms = min(block_ms, forgetting.shortest_memory_ms)
    block_start = floor_to(col("received_ms"), max(1, int(block_ms)))
    offset_ms = col("received_ms") - col("block_start")
    gains_at_block_start = [
        F.sum(col(spec.gain) * decay_factor(-offset_ms, spec.half_life_ms)).alias(name)
        for name, spec in specs.items()
    ]
    gains_at_first_click = [
        (col(name) * decay_factor(offset_ms, spec.half_life_ms)).alias(f"{name}_gain")
        for name, spec in specs.items()
    ]
    return (
        clicks.withColumn("block_start", block_start)
        .groupBy(*keys, "block_start")
        .agg(
            *gains_at_block_start,
            F.max("received_ms").alias("last_ms"),
            F.min("received_ms").alias("received_ms"),
        )
        .select(*keys, "received_ms", "last_ms", *gains_at_first_click)
    )


def _with_time_gaps(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each sorted batch with each row's time since the previous row, or infinity for a new key."""
    last_key, last_ms = None, 0
    for batch in filter(len, batches):
        timestamps = batch["received_ms"].to_numpy()
        gaps = np.diff(timestamps, prepend=last_ms).astype(float)
        for name in keys:
            gaps[pc.run_end_encode(batch[name]).run_ends.to_numpy()[:-1]] = np.inf
        if [batch[name][0].as_py() for name in keys] != last_key:
            gaps[0] = np.inf
        last_key = [batch[name][-1].as_py() for name in keys]
        last_ms = timestamps[-1]
        yield batch, gaps


def _solve_recurrence(
    decay: np.ndarray, gains: np.ndarray, initial: np.ndarray, floor: float
) -> np.ndarray:
    """Solve ``x[i] = decay[i] * (x[i-1] + gains[i]) + initial[i]``, zeroing values below ``floor``.

    Uses a prefix scan with doubling strides. Zeroing a value lowers subsequent values, so the
    scan is repeated until no further value falls below the floor.
    """
    while True:
        values = decay * gains + initial
        factors = decay.copy()
        stride = 1
        while factors[stride:].any():
            values[stride:] += factors[stride:] * values[:-stride]
            factors[stride:] = factors[stride:] * factors[:-stride]
            stride *= 2
        needs_reset = (values < floor) & (decay > 0)
        if not needs_reset.any():
            return values
        decay = np.where(needs_reset, 0.0, decay)
