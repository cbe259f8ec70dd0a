"""The stateful scorer, which transforms a click stream into a changelog of ranked lists.

Each shopper has one value and one timer in Spark's state store. In processing time all clicks in a
batch share a timestamp, so they are summed per product before the shuffle, and the cost of a hot
shopper is bounded by their product count. In event time the click order determines what is evicted,
so a single task processes a shopper's clicks in each batch, bounded by the source's rate limit.
For large playback batches, ``ScorerOptions.shards`` groups shoppers into shared state rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    transform,
    when,
)

from clickglow.functions.decay import apply_decay
from clickglow.operators.saved_state import (
    build_entry,
    encode_payload,
    decode,
    filter_valid_payloads,
)
from clickglow.operators.scoring import with_weight
from clickglow.plans.scan import chunks
from clickglow.settings import Scoring
from clickglow.streaming import keyed
from clickglow.streaming.keyed import (
    KeyedRule,
    StateTransition,
    apply_rule,
    read_checkpoint_state,
)
from clickglow.streaming.runner import Runner
from clickglow.streaming.shopper import (
    LIST_SCHEMA,
    STATE_SCHEMA,
    EmitMode,
    RankedList,
    ScorerOptions,
    ShopperState,
    TimingMode,
)
from clickglow.streaming.watermarks import filter_with_watermark

# The scorer's step name within a job, which is also its checkpoint subdirectory.
SCORER_STEP = "scorer"

_KEY_SCHEMA = "user_id string, lane int"
_OUTPUT_BATCH_SIZE = 2000

_TIME_MODES = {
    TimingMode.CLICKS_ONLY: keyed.NO_TIMERS,
    TimingMode.EVENT_CLOCK: keyed.EVENT_TIME,
    TimingMode.WALL_CLOCK: keyed.PROCESSING_TIME,
}


def score_stream(
    events: DataFrame,
    scoring: Scoring,
    options: ScorerOptions,
    click_id_cols: Sequence[str] = ("receipt_id",),
    saved: DataFrame | None = None,
    rejects_as: Column | None = None,
) -> DataFrame:
    """Emit shoppers' lists after new input and after sweeps, one ``RankedList`` per row.

    Args:
        events: A stream with ``user_id``, ``product_id``, ``event_type`` and ``received_ms``. Rows
            without a shopper only advance the watermark. Late clicks are never dropped: they are
            applied with full weight at the scorer's current time.
        scoring: Weights, decay and limits.
        options: Timing, sweep and output settings.
        click_id_cols: Integer columns that break ties within a millisecond. The last is reported.
        saved: Decoded saved state, used to initialize a new checkpoint.
        rejects_as: A string expression for rows without a shopper. Its values are emitted in the
            ``rejects`` array of rows with a null ``user_id``, so one query can both serve and
            quarantine.
    """
    has_shopper = col("user_id").isNotNull()
    row_filter = has_shopper if rejects_as is None else lit(True)
    if options.timing is TimingMode.EVENT_CLOCK:
        filtered_df = filter_with_watermark(
            events, col("received_ms"), row_filter, options.disorder_ms
        )
    else:
        filtered_df = events.filter(row_filter)
    # Rejected rows all have a null user_id, so salt their key with the partition ID to avoid skew.
    clicks_df = with_weight(filtered_df, scoring).withColumns(
        {
            "lane": when(has_shopper, 0).otherwise(spark_partition_id()),
            "subject": when(has_shopper, col("product_id")).otherwise(rejects_as),
            "times": lit(1),
        }
    )
    lists_df = apply_rule(
        clicks_df,
        ["user_id", "lane"],
        ["subject", "weight", "times", "received_ms", *click_id_cols],
        ScorerRule(scoring, options),
        saved
        and filter_valid_payloads(saved).selectExpr(
            "user_id", "0 AS lane", "entries", "expiry_ms"
        ),
        options.shards,
    )
    return lists_df.drop("rejects") if rejects_as is None else lists_df


def checkpointed_state(
    spark: SparkSession, runner: Runner, scoring: Scoring
) -> DataFrame:
    """Export a stopped scorer's state as saved state, with the columns of ``affinity_state``.

    This preserves shoppers' scores and pending sweeps when a logic change needs a new checkpoint.
    ``scoring`` must be the configuration that the scorer ran with.
    """

    def build_decayed_entry(product: Column, index: Column) -> Column:
        score = apply_decay(col("scores")[index], expr("now_ms - origin_ms"), scoring)
        return build_entry(product, score, coalesce(col("anchors")[index], "now_ms"))

    return read_checkpoint_state(
        spark, runner, SCORER_STEP, _KEY_SCHEMA, STATE_SCHEMA
    ).select(
        "user_id",
        encode_payload(transform("products", build_decayed_entry)).alias("payload"),
        col("due_ms").cast("double").alias("expiry_ms"),
    )


def resume_from_checkpoint(
    events: DataFrame,
    old_runner: Runner,
    old_scoring: Scoring,
    scoring: Scoring,
    options: ScorerOptions,
    click_id_cols: Sequence[str] = ("receipt_id",),
) -> DataFrame:
    """Build a ``score_stream`` that resumes a stopped event-time scorer on a new checkpoint.

    Scores, pending sweeps and the resume position are read from the checkpoint of ``old_runner``,
    which is not modified. The position is the old scorer's watermark, so it must have stopped at a
    heartbeat, having processed all earlier clicks and no others.
    """
    spark = events.sparkSession
    saved_state_df = decode(checkpointed_state(spark, old_runner, old_scoring))
    unprocessed_df = events.filter(
        col("received_ms") >= old_runner.watermark_of(spark, SCORER_STEP)
    )
    return score_stream(unprocessed_df, scoring, options, click_id_cols, saved_state_df)


class ScorerRule(KeyedRule):
    """Scores a shopper's clicks in a batch. Rows hold product, weight, count, time and click ID."""

    state_schema = STATE_SCHEMA
    output_schema = f"{LIST_SCHEMA}, rejects array<string>"
    order = slice(3, None)

    def __init__(self, scoring: Scoring, options: ScorerOptions) -> None:
        self.time_mode = _TIME_MODES[options.timing]
        self._scoring = scoring
        self._options = options
        self.combines = (
            options.timing is TimingMode.WALL_CLOCK
            and options.emit is EmitMode.LATEST_ONLY
        )

    def combine(self, rows: list[tuple]) -> list[tuple]:
        if not self.combines:
            return rows
        totals: dict[str | None, tuple] = {}
        for row in rows:
            if acc := totals.get(row[0]):
                row = (row[0], row[1] + acc[1], row[2] + acc[2], *max(row[3:], acc[3:]))
            totals[row[0]] = row
        return list(totals.values())

    def portions(self, rows: Iterable[tuple]) -> Iterable[Iterable[tuple]]:
        if (self._options.timing, self._options.emit) != (
            TimingMode.CLICKS_ONLY,
            EmitMode.EVERY_CLICK,
        ):
            return [rows]
        return chunks(sorted(rows, key=lambda row: row[3:]), _OUTPUT_BATCH_SIZE)

    def begin(self, key: tuple, initial_state: Row) -> StateTransition:
        shopper = ShopperState(self._scoring, self._options, key[0], None)
        due_ms = (
            None if initial_state.expiry_ms is None else int(initial_state.expiry_ms)
        )
        shopper.load_saved(
            [tuple(entry.values()) for entry in initial_state.entries], due_ms
        )
        return self._step([], shopper, now_ms=0)

    def advance(
        self, key: tuple, state: tuple | None, rows: list[tuple], now_ms: int
    ) -> StateTransition:
        if key[0] is None:
            rejects = [text for text, _, count, *_ in rows for _ in range(count)]
            return StateTransition([(*[None] * len(RankedList._fields), rejects)], None)

        shopper = ShopperState(self._scoring, self._options, key[0], state)
        rows = sorted(self.combine(rows), key=lambda row: row[3:])
        if self.combines:
            # Update already tracked products first, so the cap behaves as if it were applied once.
            tracked_products = set(shopper.products)
            rows.sort(key=lambda row: row[0] not in tracked_products)
        return self._score(shopper, rows, now_ms)

    def advance_in_order(
        self, key: tuple, state: tuple | None, rows: Iterable[tuple], now_ms: int
    ) -> StateTransition:
        if key[0] is None or self.combines:
            return super().advance_in_order(key, state, rows, now_ms)
        return self._score(
            ShopperState(self._scoring, self._options, key[0], state), rows, now_ms
        )

    def _score(
        self, shopper: ShopperState, rows: Iterable[tuple], now_ms: int
    ) -> StateTransition:
        use_event_time = self._options.timing is not TimingMode.WALL_CLOCK
        clicks = (
            (
                row[3] if use_event_time and row[3] > now_ms else now_ms,
                row[-1],
                row[0],
                row[1],
                row[2],
            )
            for row in rows
        )

        ranked_lists = [*shopper.apply_clicks(clicks), *shopper.sweep_before(now_ms)]
        final_sweep_ms = self._options.final_sweep_ms
        reached_final_sweep = final_sweep_ms is not None and now_ms >= final_sweep_ms
        ranked_lists += (
            shopper.list_at(final_sweep_ms)
            if reached_final_sweep
            else shopper.changed_list()
        )
        return self._step(ranked_lists, shopper, now_ms)

    def _step(
        self, ranked_lists: list[RankedList], shopper: ShopperState, now_ms: int
    ) -> StateTransition:
        output = [(*ranked_list, None) for ranked_list in ranked_lists]
        state = shopper.stored()
        if state is None or self._options.timing is TimingMode.CLICKS_ONLY:
            return StateTransition(output, state)
        # A sweep runs after the clicks in the same millisecond, so set its timer 1 ms later.
        timer_ms = (shopper.due_ms or 0) + 1
        final_sweep_ms = self._options.final_sweep_ms
        if final_sweep_ms is not None and now_ms < final_sweep_ms:
            timer_ms = min(timer_ms, final_sweep_ms)
        return StateTransition(output, state, timer_ms)
