"""Replay click history in order to reconstruct the exact state of the live scorer.

The floor and cap make each step depend on the previous one, so a user's clicks cannot simply be
summed. Non-skewed users are replayed in one sorted pass. A hot user's history is split into slices
that are replayed speculatively in parallel, each from an estimated start state. These trials are
then validated in order: a slice is resolved if its start state matches the resolved end state of
the previous slice, or if the mismatch provably has no effect. The rest are retried with revised
start states. Every pass resolves at least one more slice, so the result is exact regardless of the
estimates.

The first slice runs alone. One more pass is then enough when traffic is so dense that the tracked
products cannot be evicted, and two when the state quickly becomes independent of its start, as it
does for a crawler. Between these extremes, each change to the tracked set costs a pass. Later passes
then use a limited lookahead, and the replay behaves much like a sequential one that is checkpointed
every few slices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_sort,
    asc,
    broadcast,
    col,
    get,
    lit,
    struct,
    transform,
    when,
)

from clickglow.functions.decay import apply_decay, weakness
from clickglow.operators.interests import Interests
from clickglow.operators.ranking import top_products
from clickglow.operators.scoring import RECEIPT_ORDER, live_scores, with_weight
from clickglow.plans.groups import latest, ordered_list, top_k
from clickglow.plans.scan import scan_groups
from clickglow.plans.slices import SLICE
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import TIE_DECIMALS, TIE_WIDTH, Scoring

_STATE_TYPE = "struct<anchor_ms: long, products: array<string>, scores: array<double>>"

# A trial is one replay of a slice. ``unbroken`` lists the products tracked throughout the slice.
_TRIAL_SCHEMA = f"start {_STATE_TYPE}, end {_STATE_TYPE}, unbroken array<string>"
_CHAINED_TRIAL_SCHEMA = (
    f"outcome {_STATE_TYPE}, is_settled boolean, better_start {_STATE_TYPE}"
)

# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING_ERROR = 1e-11

# Slices are replayed several times, so splitting pays off only with larger slices than window functions use.
_SLICE_SCALE = 20
_PASSES_OVER_ALL_SLICES = 3
_LOOKAHEAD_PER_RESOLVED_SLICE = 4


class _State(NamedTuple):
    """A user's tracked products in rank order, and their scores at ``anchor_ms``."""

    anchor_ms: int
    products: list[str]
    scores: list[float]

    def by_product(self) -> dict[str, float]:
        return dict(zip(self.products, self.scores))

    def equals(self, other: _State) -> bool:
        is_close = partial(math.isclose, rel_tol=_ROUNDING_ERROR)
        return self.products == other.products and all(
            map(is_close, self.scores, other.scores)
        )


_EMPTY_STATE = _State(0, [], [])


def replay_clicks(events: DataFrame, scoring: Scoring) -> DataFrame:
    """Return each user's ``products`` and ``scores`` after their last click, as of ``anchor_ms``."""
    clicks = with_weight(events.filter("user_id IS NOT NULL"), scoring).select(
        "user_id", *RECEIPT_ORDER, "product_id", "weight", lit(True).alias("is_click")
    )
    timeline = Timeline.of(clicks, ["user_id"], RECEIPT_ORDER, slice_scale=_SLICE_SCALE)
    end_states = _replay_slices(timeline.ordinary_rows, scoring).select(
        "user_id", "end.*"
    )
    if timeline.is_split:
        resolved = _resolve_slices(timeline.hot_rows, scoring)
        end_states = end_states.union(
            latest(resolved, ["user_id"], [SLICE]).select("user_id", "outcome.*")
        )
    return end_states


def compare_with_plain_sum(
    events: DataFrame, as_of_ms: int, scoring: Scoring
) -> DataFrame:
    """Compare each user's top N from the plain decayed sum with the top N from the replay."""
    baseline = (
        top_products(live_scores(events, as_of_ms, scoring), scoring.top_n)
        .groupBy("user_id")
        .agg(ordered_list("rank", col("product_id")).alias("plain"))
    )

    def to_sortable_entry(score: Column, index: Column) -> Column:
        decayed_score = apply_decay(score, as_of_ms - col("anchor_ms"), scoring)
        entry = struct(
            weakness(decayed_score), index, get("products", index).alias("product_id")
        )
        return when(decayed_score >= scoring.floor, entry)

    ranked = array_sort(array_compact(transform("scores", to_sortable_entry))).getField(
        "product_id"
    )
    replayed = replay_clicks(
        events.filter(col("received_ms") <= as_of_ms), scoring
    ).select("user_id", F.slice(ranked, 1, scoring.top_n).alias("replayed"))
    return baseline.join(replayed, "user_id").selectExpr(
        "user_id",
        "size(plain) AS plain_size",
        "size(replayed) AS replay_size",
        "size(array_intersect(plain, replayed)) AS shared",
        "plain = replayed AS same_order",
    )


def _replay_slices(rows: DataFrame, scoring: Scoring) -> DataFrame:
    order = ["is_click", *RECEIPT_ORDER]
    values = ["is_click", "received_ms", "product_id", "weight"]
    return scan_groups(
        rows,
        ["user_id", SLICE],
        order,
        values,
        partial(_replay_slice, scoring),
        _TRIAL_SCHEMA,
    )


def _resolve_slices(hot_clicks: DataFrame, scoring: Scoring) -> DataFrame:
    """Replay slices until the exact end state (``outcome``) of each one is known."""
    trials = _initial_trials(hot_clicks, scoring)
    num_unresolved = 0
    for pass_num in count(1):
        chained = checkpoint_rows(
            scan_groups(
                trials,
                ["user_id"],
                [SLICE],
                [SLICE, "start", "end", "unbroken"],
                partial(_chain_trials, scoring),
                f"{SLICE} int, {_TRIAL_SCHEMA}, {_CHAINED_TRIAL_SCHEMA}",
            )
        )
        prev_num_unresolved = num_unresolved
        num_unresolved = chained.filter("NOT is_settled").count()
        if num_unresolved == 0:
            return chained
        retry_slices = chained.filter("better_start IS NOT NULL")
        if pass_num >= _PASSES_OVER_ALL_SLICES:
            lookahead = _LOOKAHEAD_PER_RESOLVED_SLICE * (
                prev_num_unresolved - num_unresolved
            )
            retry_slices = top_k(retry_slices, ["user_id"], [asc(SLICE)], lookahead)
        reused_trials = chained.join(
            retry_slices, ["user_id", SLICE], "left_anti"
        ).select(*trials.columns)
        trials = reused_trials.union(
            _replay_slices(_with_revised_starts(hot_clicks, retry_slices), scoring)
        )


def _initial_trials(hot_clicks: DataFrame, scoring: Scoring) -> DataFrame:
    """Replay each user's first slice and add placeholders with a null start state for the rest."""
    is_first = col(SLICE) == F.min(SLICE).over(Window.partitionBy("user_id"))
    end_times = hot_clicks.groupBy("user_id", SLICE).agg(
        F.max("received_ms").alias("end_ms")
    )
    slices = checkpoint_rows(end_times.withColumn("is_first", is_first))
    first_slice_clicks = _clicks_in_slices(hot_clicks, slices.filter("is_first"))
    placeholders = slices.filter("NOT is_first").selectExpr(
        "user_id",
        SLICE,
        "NULL",
        f"cast(struct(end_ms, array(), array()) AS {_STATE_TYPE})",
        "array()",
    )
    return _replay_slices(first_slice_clicks, scoring).union(placeholders)


def _with_revised_starts(hot_clicks: DataFrame, retry_slices: DataFrame) -> DataFrame:
    """Return the clicks in ``retry_slices``, plus seed rows holding their revised start states."""
    seed_rows = retry_slices.selectExpr(
        "user_id",
        SLICE,
        "false AS is_click",
        "better_start.anchor_ms AS received_ms",
        "inline(transform(better_start.products, (product, place) -> struct("
        "place AS receipt_id, product AS product_id, better_start.scores[place] AS weight)))",
    )
    # The time filter is pushed down to the scan, which can then skip already resolved history.
    time_range = retry_slices.selectExpr(
        "min(better_start.anchor_ms)", "max(end.anchor_ms)"
    ).first()
    clicks = hot_clicks.filter(col("received_ms").between(*time_range))
    return _clicks_in_slices(clicks, retry_slices).unionByName(seed_rows)


def _clicks_in_slices(hot_clicks: DataFrame, slices: DataFrame) -> DataFrame:
    """Filter clicks to the given slices, which ``MAX_SLICES`` keeps few enough to broadcast."""
    join_keys = ["user_id", SLICE]
    return hot_clicks.join(broadcast(slices.select(join_keys)), join_keys, "left_semi")


def _replay_slice(scoring: Scoring, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Replay one slice: load its estimated start state from the seed rows, then apply its clicks."""
    start = _EMPTY_STATE
    for row in rows:
        is_click, at_ms, product, score = row
        if is_click:
            break
        start = _State(at_ms, [*start.products, product], [*start.scores, score])

    interests = (
        Interests(scoring, *start) if start.products else Interests(scoring, at_ms)
    )
    never_evicted = set(start.products)
    for _, at_ms, product, weight in chain([row], rows):
        if interests.step(at_ms, product, weight) and never_evicted:
            never_evicted.discard(product)
    end = _State(interests.now_ms, interests.products, interests.scores())
    yield start, end, sorted(never_evicted.intersection(end.products))


def _chain_trials(scoring: Scoring, trials: Iterator[tuple]) -> Iterator[tuple]:
    """Validate one user's trials in order, emitting a revised start state for each that needs a retry."""
    expected_start, is_resolved = _EMPTY_STATE, True
    for trial in trials:
        _, start, end, never_evicted = trial
        start = start and _State(**start)
        end = _State(**end)
        if start and expected_start.equals(start):
            outcome, is_exact = end, True
        else:
            outcome = _estimate_end(
                scoring, expected_start, start or _EMPTY_STATE, end, never_evicted
            )
            is_exact = _is_estimate_exact(
                scoring, expected_start, outcome, never_evicted
            )
        is_resolved &= is_exact
        yield *trial, outcome, is_resolved, None if is_exact else expected_start
        expected_start = outcome


def _is_estimate_exact(
    scoring: Scoring, start: _State, estimate: _State, never_evicted: list[str]
) -> bool:
    """Return whether an estimated end state is provably exact.

    This holds if the list stayed full with scores too high for a new product to enter, the trial
    counted every click on those products, and no tie makes their order depend on earlier history.
    """
    if len(set(start.products) & set(never_evicted)) < scoring.max_tracked:
        return False
    min_score = min(start.scores) * _decay_factor_between(scoring, start, estimate)
    gaps = [higher - lower for higher, lower in pairwise(estimate.scores)]
    return min_score > max(scoring.all_weights) and all(gap > TIE_WIDTH for gap in gaps)


def _decay_factor_between(scoring: Scoring, start: _State, end: _State) -> float:
    return 0.5 ** (max(0, end.anchor_ms - start.anchor_ms) / scoring.half_life_ms)


def _estimate_end(
    scoring: Scoring,
    expected_start: _State,
    start: _State,
    end: _State,
    never_evicted: list[str],
) -> _State:
    """Estimate a slice's end state had it been replayed from ``expected_start`` instead of ``start``."""
    decay = _decay_factor_between(scoring, expected_start, end)
    expected = expected_start.by_product()
    actual = start.by_product()
    scores = end.by_product()
    for product in never_evicted:
        if product in expected:
            scores[product] += (expected[product] - actual[product]) * decay
        else:
            del scores[product]

    # A product scoring at least the maximum click weight cannot be evicted; assume it keeps its score.
    protected = {
        product_id
        for product_id, score in expected.items()
        if score >= max(scoring.all_weights)
    }
    for product in sorted(protected - actual.keys()):
        gain = scores.get(product)
        scores[product] = (
            expected[product] if gain is None else expected[product] * decay + gain
        )

    ranked = sorted(scores, key=lambda product: -round(scores[product], TIE_DECIMALS))
    tracked = set(
        sorted(ranked, key=lambda product: product not in protected)[
            : scoring.max_tracked
        ]
    )
    products = [product for product in ranked if product in tracked]
    return _State(end.anchor_ms, products, [scores[product] for product in products])
