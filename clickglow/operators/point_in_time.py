"""Point-in-time top-N rankings for audits and backtests.

Joining each query (a user and an as-of timestamp) to all of that user's earlier clicks would be
quadratic. All products decay at the same rate, however, so a product can enter the top N only when
it is clicked. A single sorted scan over clicks and queries therefore only needs to rank the
previous top N and the products clicked since. Clicks between consecutive queries are
pre-aggregated per product in the JVM, and clicks with no later query are dropped.

A hot user's timeline is split into slices. Each slice is seeded with the state it needs from
earlier slices: their top products, and the running scores of the products clicked in this slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    last,
    lead,
    lit,
    nth_value,
    struct,
    when,
)

from clickglow.functions.decay import decay_factor
from clickglow.operators.ranking import explode_ranked_lists
from clickglow.operators.running import DecayedSumSpec, block_scores
from clickglow.operators.scoring import USER_PRODUCT_KEYS, filter_scorable, with_weight
from clickglow.plans.scan import scan_groups
from clickglow.plans.slices import SLICE
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import checkpoint_rows
from clickglow.settings import TIE_DECIMALS, TIE_WIDTH, Scoring

BACKTEST_HALF_LIVES_S = (30, 120, 600, 1800)

# Sort order within a millisecond: seed scores, strict queries, clicks, inclusive queries.
_HANDED_OVER, _JUST_BEFORE, _CLICK, _JUST_AFTER = range(4)
_ORDER = ("received_ms", "turn", "id")

# A seed row stores a cumulative score in ``weight``; ``board_no`` is the index of its half-life.
_ROW_SCHEMA = "received_ms long, turn int, id long, product_id string, weight double, board_no int"
_VALUES = (*_ORDER, "product_id", "weight", "board_no", "gains")


class _DecayedScores:
    """One user's product scores for a single half-life, each stored as ``(at_ms, score)``."""

    def __init__(self, scoring: Scoring, half_life_s: float) -> None:
        self.half_life_s = half_life_s
        self.scores: dict[str, tuple[int, float]] = {}
        self.contenders: set[str] = set()
        self._scoring = scoring
        self._half_life_ms = half_life_s * 1000.0
        self._tie_ratio = _tie_ratio(scoring)

    def put(self, product: str, at_ms: int, score: float) -> None:
        self.scores[product] = (at_ms, score)
        self.contenders.add(product)

    def score(self, product: str, now_ms: int) -> float:
        at_ms, score = self.scores.get(product, (now_ms, 0.0))
        return score * 0.5 ** ((now_ms - at_ms) / self._half_life_ms)

    def rank(self, now_ms: int) -> list[tuple[float, str]]:
        """Return the top N ``(score, product)`` pairs; prune ``contenders`` to these and potential ties."""
        threshold, top_n = self._scoring.floor, self._scoring.top_n
        scored = sorted(
            (self.score(product, now_ms), product) for product in self.contenders
        )
        if len(scored) > top_n:
            threshold = max(threshold, scored[-top_n][0] * self._tie_ratio)
        scored = [entry for entry in scored if entry[0] >= threshold]
        self.contenders = {product for _, product in scored}
        return sorted(
            scored, key=lambda entry: (-round(entry[0], TIE_DECIMALS), entry[1])
        )[:top_n]


def top_n_at(
    events: DataFrame,
    queries: DataFrame,
    scoring: Scoring,
    half_lives_s: Sequence[float],
    strict: bool = False,
) -> DataFrame:
    """Return the user's top ``products`` and ``scores`` as of each query, per ``half_life_s``.

    Args:
        events: Click events.
        queries: Rows of ``id``, ``user_id``, ``at_ms`` and a pass-through ``product_id``.
        scoring: Event weights, score floor and list length.
        half_lives_s: Half-lives to rank by. All share a single shuffle of the clicks.
        strict: Exclude clicks received in the same millisecond as the query.
    """
    clicks = with_weight(filter_scorable(events), scoring).selectExpr(
        *USER_PRODUCT_KEYS,
        "received_ms",
        f"{_CLICK} AS turn",
        "receipt_id AS id",
        "weight",
        "0 AS board_no",
    )
    row_type = _JUST_BEFORE if strict else _JUST_AFTER
    query_rows = queries.filter("user_id IS NOT NULL").selectExpr(
        *USER_PRODUCT_KEYS,
        "at_ms",
        f"{row_type} AS turn",
        "id",
        "0 AS weight",
        "0 AS board_no",
    )
    interleaved = clicks.join(query_rows, "user_id", "left_semi").union(
        query_rows.distinct()
    )
    timeline = Timeline.of(
        interleaved, ["user_id"], _ORDER, like=clicks.union(query_rows)
    )
    rows = _aggregate_between_moments(timeline, half_lives_s)
    if timeline.is_split:
        seed_rows = _initial_slice_rows(timeline, scoring, half_lives_s)
        rows = rows.unionByName(
            seed_rows.selectExpr("*", "array() AS gains", "false AS asks")
        )
    rank_fn = partial(_rank_at_moments, scoring, half_lives_s)
    ranking_schema = "half_life_s double, products array<string>, scores array<double>"
    schema = f"id long, product_id string, {ranking_schema}"
    order = [*_ORDER, "asks"]
    return scan_groups(rows, timeline.groups, order, _VALUES, rank_fn, schema).drop(
        SLICE
    )


def lists_at_requests(
    requests: DataFrame, events: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return the ranked products that should have been served for each page request."""
    queries = requests.selectExpr(
        "request_id AS id",
        "user_id",
        "requested_ms AS at_ms",
        "string(NULL) AS product_id",
    )
    ranked_lists = top_n_at(events, queries, scoring, [scoring.half_life_s])
    return explode_ranked_lists(ranked_lists, col("id").alias("request_id"))


def backtest_half_lives(
    events: DataFrame,
    scoring: Scoring,
    half_lives_s: Sequence[int] = BACKTEST_HALF_LIVES_S,
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank per half-life, ranking just before each purchase."""
    purchases = filter_scorable(events).filter("event_type = 'purchase'")
    queries = purchases.selectExpr(
        "receipt_id AS id", *USER_PRODUCT_KEYS, "received_ms AS at_ms"
    )
    metrics = (
        top_n_at(events, queries, scoring, half_lives_s, strict=True)
        .withColumn("rank", expr("nullif(array_position(products, product_id), 0)"))
        .groupBy(col("half_life_s").cast("int").alias("half_life_s"))
        .agg(
            count("*").alias("purchases"),
            count("rank").alias("hits"),
            expr("coalesce(sum(1 / rank), 0) AS reciprocal_ranks"),
        )
    )
    all_half_lives = events.sparkSession.tvf.explode(lit(list(half_lives_s))).toDF(
        "half_life_s"
    )
    return all_half_lives.join(metrics, "half_life_s", "left").selectExpr(
        "half_life_s",
        "coalesce(purchases, 0) AS purchases",
        "coalesce(hits, 0) AS hits",
        "hits / purchases AS hit_rate",
        "reciprocal_ranks / purchases AS mean_reciprocal_rank",
    )


def _aggregate_between_moments(
    timeline: Timeline, half_lives_s: Sequence[float]
) -> DataFrame:
    """Return the queries, each preceded by one row per clicked product with ``gains`` per half-life."""
    desc_window = Window.partitionBy(*timeline.groups).orderBy(*map(desc, _ORDER))
    is_query = col("turn") != _CLICK
    next_query = last(when(is_query, struct(*_ORDER)), ignorenulls=True)
    age_ms = col("moment.received_ms") - col("received_ms")
    gains = array(
        *(F.sum(col("weight") * decay_factor(age_ms, 1000.0 * s)) for s in half_lives_s)
    )
    return (
        timeline.rows.withColumn(
            "moment",
            next_query.over(desc_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter("moment IS NOT NULL")
        .groupBy(*timeline.groups, "moment", is_query.alias("asks"), "product_id")
        .agg(gains.alias("gains"))
        .selectExpr(
            *timeline.groups,
            "moment.*",
            "asks",
            "product_id",
            "0D AS weight",
            "0 AS board_no",
            "IF(asks, array(), gains) AS gains",
        )
    )


def _rank_at_moments(
    scoring: Scoring, half_lives_s: Sequence[float], rows: Iterator[tuple]
) -> Iterator[tuple]:
    states = [_DecayedScores(scoring, half_life_s) for half_life_s in half_lives_s]
    for at_ms, row_type, row_id, product, weight, half_life_idx, gains in rows:
        if gains:
            for state, gain in zip(states, gains):
                state.put(product, at_ms, state.score(product, at_ms) + gain)
        elif row_type == _HANDED_OVER:
            states[half_life_idx].put(product, at_ms, weight)
        else:
            for state in states:
                ranked = state.rank(at_ms)
                products = [product_id for _, product_id in ranked]
                scores = [score for score, _ in ranked]
                yield row_id, product, state.half_life_s, products, scores


def _initial_slice_rows(
    timeline: Timeline, scoring: Scoring, half_lives_s: Sequence[float]
) -> DataFrame:
    """Build the seed rows for each slice of a hot user from partial sums."""
    half_lives_ms = [1000.0 * seconds for seconds in half_lives_s]
    specs = {
        f"board_{i}": DecayedSumSpec("weight", ms) for i, ms in enumerate(half_lives_ms)
    }
    totals_sql = ", ".join(f"{name} + {name}_gain" for name in specs)
    # Each product's score after its clicks in a slice. The slice number is also used as the row id,
    # so when two scores share a millisecond, the one from the later slice is applied last.
    scores = checkpoint_rows(
        block_scores(timeline.hot_rows.filter(col("turn") == _CLICK), specs).selectExpr(
            *USER_PRODUCT_KEYS,
            SLICE,
            "received_ms",
            f"{_HANDED_OVER} AS turn",
            f"bigint({SLICE}) AS id",
            f"posexplode(array({totals_sql})) AS (board_no, weight)",
        )
    )

    next_click_slice = lead(SLICE).over(
        Window.partitionBy(*USER_PRODUCT_KEYS, "board_no").orderBy(*_ORDER)
    )
    carryover_scores = scores.withColumn(SLICE, next_click_slice).filter(
        f"{SLICE} > id"
    )

    # Slices without clicks also need the earlier top scores, so add a placeholder row per slice.
    slices = timeline.hot_rows.select(*timeline.groups).distinct()
    candidates = _top_scores_within_slices(scores, scoring, half_lives_ms)
    top_scores = scan_groups(
        candidates.unionByName(slices, allowMissingColumns=True),
        ["user_id"],
        [SLICE, "received_ms"],
        [SLICE, "received_ms", "product_id", "weight", "board_no"],
        partial(_top_scores_before_slices, scoring, half_lives_s),
        f"{SLICE} int, {_ROW_SCHEMA}",
    )
    return carryover_scores.unionByName(top_scores)


def _top_scores_within_slices(
    scores: DataFrame, scoring: Scoring, half_lives_ms: list[float]
) -> DataFrame:
    """Keep each slice's top N and potential ties; no other score can reach the cumulative top N."""
    window = Window.partitionBy("user_id", SLICE, "board_no")
    age_ms = F.max("received_ms").over(window) - col("received_ms")
    end_score = col("weight") * decay_factor(
        age_ms, get(lit(half_lives_ms), "board_no")
    )
    nth_score = nth_value("at_end", scoring.top_n).over(window.orderBy(desc("at_end")))
    threshold = greatest(nth_score * _tie_ratio(scoring), lit(scoring.floor))
    with_threshold = scores.withColumn("at_end", end_score).withColumn(
        "least", threshold
    )
    return with_threshold.filter("at_end >= least").select(*scores.columns)


def _top_scores_before_slices(
    scoring: Scoring, half_lives_s: Sequence[float], rows: Iterator[tuple]
) -> Iterator[tuple]:
    states = [_DecayedScores(scoring, half_life_s) for half_life_s in half_lives_s]
    now_ms = 0
    for slice_id, scores in groupby(rows, itemgetter(0)):
        for half_life_idx, state in enumerate(states):
            state.rank(now_ms)
            for product in state.contenders:
                at_ms, score = state.scores[product]
                yield slice_id, at_ms, _HANDED_OVER, 0, product, score, half_life_idx
        for _, at_ms, product, score, half_life_idx in scores:
            if product is not None:
                states[half_life_idx].put(product, at_ms, score)
                now_ms = at_ms


def _tie_ratio(scoring: Scoring) -> float:
    """Return the ratio below which two scores cannot tie before both decay below the floor."""
    return 1 - TIE_WIDTH / scoring.floor
