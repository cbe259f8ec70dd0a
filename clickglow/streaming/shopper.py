"""Per-shopper state for the streaming scorer, updated by clicks and periodic decay sweeps."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from clickglow.operators.interests import Interests
from clickglow.settings import Scoring

# Scores are as of ``origin_ms``. Saved scores that are not yet active use ``anchors`` instead.
STATE_SCHEMA = (
    "products array<string>, scores array<double>, anchors array<long>, origin_ms long, "
    "now_ms long, started_ms long, due_ms long, clicks long, sweeps long, click_id long"
)

LIST_SCHEMA = (
    "user_id string, updated_ms long, update_id long, cause string, products array<string>, "
    "scores array<double>, tracked int, total_score double, started_ms long, clicks long, "
    "sweeps long, click_id long"
)


class RankedList(NamedTuple):
    """One row of the scorer's output, with the columns of ``LIST_SCHEMA``.

    Attributes:
        user_id: The shopper's id.
        updated_ms: The as-of time of the scores.
        update_id: Tiebreaker for a shopper's lists within the same millisecond.
        cause: ``click``, ``sweep``, or ``cleared`` for the empty list that ends an activity period.
        products: The top products, in descending score order.
        scores: Their unrounded scores.
        tracked: The number of products in the shopper's state, including unlisted ones.
        total_score: The sum of the scores of all tracked products.
        started_ms: The start time of the shopper's current activity period.
        clicks: The number of clicks in that period so far.
        sweeps: The number of sweeps in that period so far.
        click_id: The id of the latest click.
    """

    user_id: str
    updated_ms: int
    update_id: int
    cause: str
    products: list[str]
    scores: list[float]
    tracked: int
    total_score: float
    started_ms: int
    clicks: int
    sweeps: int
    click_id: int


class TimingMode(Enum):
    """Whether the scorer uses event or processing time, and whether idle shoppers are swept."""

    # Score clicks at ``received_ms``. Lists change only on a click, and state never expires.
    CLICKS_ONLY = "clicks_only"
    # Score clicks at ``received_ms`` and sweep as event time advances. Results are deterministic.
    EVENT_CLOCK = "event_clock"
    # Score clicks and fire sweeps in processing time. Sweeps fire even without input.
    WALL_CLOCK = "wall_clock"


class EmitMode(Enum):
    """Which clicks emit a list, in addition to each shopper's latest list per batch."""

    # Each value is the number of clicks at the start of an activity period that emit a list.
    LATEST_ONLY = 0
    FIRST_CLICK = 1
    EVERY_CLICK = math.inf


@dataclass(frozen=True)
class ScorerOptions:
    """Configuration for the streaming scorer.

    Attributes:
        timing: Time semantics and sweep behavior.
        emit: Which clicks emit their own list.
        list_size: Products per emitted list. Defaults to ``Scoring.top_n``.
        disorder_ms: Watermark delay, or how long event-time sweeps wait for late clicks.
        final_sweep_ms: In event-time mode, a time at which every shopper's list is emitted again.
        shards: Number of state rows to shard shoppers across, instead of one row each. Suits
            batches that update a large share of shoppers. Fixed for the life of a checkpoint.
    """

    timing: TimingMode = TimingMode.WALL_CLOCK
    emit: EmitMode = EmitMode.LATEST_ONLY
    list_size: int | None = None
    disorder_ms: int = 0
    final_sweep_ms: int | None = None
    shards: int | None = None


class ShopperState:
    """State for a shopper's current activity period, from the first click until it is cleared.

    Each period has a single pending sweep, scheduled at ``due_ms``.
    """

    def __init__(
        self,
        scoring: Scoring,
        options: ScorerOptions,
        user_id: str,
        state_row: tuple | None,
    ) -> None:
        self._scoring = scoring
        self._options = options
        self._user_id = user_id
        self._clear()
        if state_row is None:
            return
        products, scores, anchors, origin_ms, now_ms, *progress = state_row
        self._started_ms, self.due_ms, self._clicks, self._sweeps, self._click_id = (
            progress
        )
        if origin_ms is None:
            self._saved = list(zip(products, scores, anchors))
        else:
            self._interests = Interests(scoring, origin_ms, products, scores)
            self._interests.step(now_ms)

    @property
    def products(self) -> list[str]:
        """The tracked products, in descending score order."""
        return self._interests.products if self._interests else []

    def stored(self) -> tuple | None:
        """Return the row for the state store, or ``None`` if there is no state to persist."""
        progress = (
            self._started_ms,
            self.due_ms,
            self._clicks,
            self._sweeps,
            self._click_id,
        )
        if state := self._interests:
            return (
                state.products,
                state.origin_scores(),
                None,
                state.origin_ms,
                state.now_ms,
                *progress,
            )
        if self._saved or self.due_ms is not None:
            columns = ([entry[field] for entry in self._saved] for field in range(3))
            return *columns, None, None, *progress
        return None

    def load_saved(self, entries: Iterable[tuple], due_ms: int | None) -> None:
        """Load ``(product_id, score, anchor_ms)`` entries to apply on the next click or sweep.

        If ``due_ms`` is ``None``, sweeps start as soon as time advances.
        """
        self._saved, self.due_ms = list(entries), due_ms

    def apply_clicks(self, clicks: Iterable[tuple]) -> Iterator[RankedList]:
        """Score ordered ``(at_ms, click_id, product_id, weight, count)`` and yield lists to emit."""
        uses_event_time = self._options.timing is TimingMode.EVENT_CLOCK
        emit_limit = self._options.emit.value
        sweep_ms = self._scoring.sweep_ms
        for at_ms, click_id, product, weight, count in clicks:
            if uses_event_time and self.due_ms is not None and self.due_ms < at_ms:
                yield from self.sweep_before(at_ms)
            interests = self._interests or self._begin(at_ms)
            interests.step(at_ms, product, weight)
            self._clicks += count
            self._click_id = click_id
            # A click never postpones a sweep already scheduled for the future.
            if self.due_ms is None or self.due_ms <= at_ms:
                self.due_ms = at_ms + sweep_ms
            self._unreported = "click"
            if self._clicks <= emit_limit:
                yield from self.changed_list()

    def sweep_before(self, now_ms: int) -> Iterator[RankedList]:
        """Run the sweeps due before ``now_ms``, yielding an empty list if one clears the state.

        A processing-time timer fires once, at ``now_ms``. In event time every overdue sweep is
        counted, but those that would only decay scores are not executed individually.
        """
        uses_processing_time = self._options.timing is TimingMode.WALL_CLOCK
        sweep_ms = self._scoring.sweep_ms
        if self._saved and self.due_ms is None:
            self.due_ms = now_ms
        while self.due_ms is not None and self.due_ms < now_ms:
            skipped_sweeps = 0
            at_ms = now_ms if uses_processing_time else self.due_ms
            interests = self._interests or self._begin(at_ms)
            if not uses_processing_time:
                skippable_ms = min(now_ms - 1, interests.quiet_until_ms()) - at_ms
                skipped_sweeps = max(0, int(skippable_ms // sweep_ms))
                at_ms += skipped_sweeps * sweep_ms
            interests.step(at_ms)
            self._sweeps += skipped_sweeps + 1
            self.due_ms, self._unreported = at_ms + sweep_ms, "sweep"
            if not interests.products:
                yield self._list(interests, "cleared")
                self._clear()

    def changed_list(self) -> Iterator[RankedList]:
        """Yield the current list if its latest change has not been emitted yet."""
        cause, self._unreported = self._unreported, None
        if cause:
            yield self._list(self._interests, cause)

    def list_at(self, at_ms: int) -> Iterator[RankedList]:
        """Yield the list that a sweep at ``at_ms`` would produce, without mutating state."""
        if state := self._interests:
            snapshot = Interests(
                self._scoring, state.now_ms, state.products, state.scores()
            )
            snapshot.step(at_ms)
            yield self._list(snapshot, "sweep")

    def _clear(self) -> None:
        self._interests: Interests | None = None
        self._saved: list[tuple] = []
        self._unreported: str | None = None
        self._started_ms = self.due_ms = None
        self._clicks = self._sweeps = self._click_id = 0

    def _begin(self, at_ms: int) -> Interests:
        products = [product for product, _, _ in self._saved]
        scores = [
            score * 0.5 ** (max(0, at_ms - anchor_ms) / self._scoring.half_life_ms)
            for _, score, anchor_ms in self._saved
        ]
        self._interests = Interests(self._scoring, at_ms, products, scores)
        self._saved, self._started_ms = [], at_ms
        return self._interests

    def _list(self, interests: Interests, cause: str) -> RankedList:
        size = (
            self._scoring.top_n
            if self._options.list_size is None
            else self._options.list_size
        )
        return RankedList(
            self._user_id,
            interests.now_ms,
            self._clicks + self._sweeps,
            cause,
            interests.products[:size],
            interests.scores(size),
            len(interests.products),
            interests.total(),
            self._started_ms,
            self._clicks,
            self._sweeps,
            self._click_id,
        )
