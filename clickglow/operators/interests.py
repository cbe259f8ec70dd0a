"""Per-user scoring logic shared by batch replay and streaming."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable

from clickglow.settings import TIE_DECIMALS, TIE_WIDTH, Scoring

# Scores are rebased to a new origin when the shared decay factor falls below this value.
_MIN_DECAY_FACTOR = 2.0**-40


class Interests:
    """A user's tracked products, ordered by descending score.

    Each step decays all scores, adds weight to the clicked product, and evicts products below the
    score floor or ranked beyond the cap. Ties keep their existing order, with new products last.

    Decay is uniform, so it is stored as a single factor instead of being applied to each score:
    ``_levels`` holds the scores as of ``origin_ms``, negated to sort ascending. A click then
    costs one binary search rather than a pass over the list and a sort.
    """

    def __init__(
        self,
        scoring: Scoring,
        origin_ms: int,
        products: Iterable[str] = (),
        scores: Iterable[float] = (),
    ) -> None:
        self.products = list(products)
        self.origin_ms = self.now_ms = origin_ms
        self._levels = [-score for score in scores]
        self._fade = 1.0
        self._half_life_ms = scoring.half_life_ms
        self._floor = scoring.floor
        self._cap = scoring.max_tracked
        # False for unsorted input, or while a tie keeps a product behind one with a lower score.
        self._sorted = self._levels == sorted(self._levels)

    def scores(self, limit: int | None = None) -> list[float]:
        """Return the first ``limit`` scores (all by default) as of ``now_ms``."""
        factor = -self._fade
        return [neg_score * factor for neg_score in self._levels[:limit]]

    def origin_scores(self) -> list[float]:
        """Return all scores as of ``origin_ms``, for restoring state through the constructor."""
        return [-neg_score for neg_score in self._levels]

    def total(self) -> float:
        """Return the sum of all scores as of ``now_ms``."""
        return abs(sum(self._levels)) * self._fade

    def quiet_until_ms(self) -> float:
        """Return the time until which sweeps only truncate the list, so only the last is needed."""
        if not (self._sorted and self._levels and self._levels[0] < 0):
            return self.now_ms
        return self.origin_ms + self._half_life_ms * math.log2(
            -self._levels[0] / self._floor
        )

    def step(self, at_ms: int, product: str | None = None, weight: float = 0.0) -> bool:
        """Apply a click, or a decay sweep if ``product`` is None. Return True for a new product.

        Time is monotonic: an earlier ``at_ms`` is treated as ``now_ms``.
        """
        if at_ms > self.now_ms:
            self._advance(at_ms)
        is_new = product is not None and self._gain(product, weight)
        if not self._sorted:
            self._sort_keeping_ties()
        neg_scores = self._levels
        while neg_scores and (
            len(neg_scores) > self._cap or -neg_scores[-1] * self._fade < self._floor
        ):
            neg_scores.pop()
            self.products.pop()
        return is_new

    def _advance(self, at_ms: int) -> None:
        self.now_ms = at_ms
        self._fade = 0.5 ** ((at_ms - self.origin_ms) / self._half_life_ms)
        if self._fade < _MIN_DECAY_FACTOR:
            self._levels = [neg_score * self._fade for neg_score in self._levels]
            self.origin_ms, self._fade = at_ms, 1.0

    def _gain(self, product: str, weight: float) -> bool:
        products, neg_scores = self.products, self._levels
        neg_score = -weight / self._fade
        is_new = product not in products
        index = len(products) if is_new else products.index(product)
        if not is_new:
            del products[index]
            neg_score += neg_scores.pop(index)
        if self._sorted:
            new_index = bisect_right(neg_scores, neg_score, 0, index)
            if (
                new_index < index
                and (neg_scores[new_index] - neg_score) * self._fade < TIE_WIDTH
            ):
                self._sorted = False
            else:
                index = new_index
        products.insert(index, product)
        neg_scores.insert(index, neg_score)
        return is_new

    def _sort_keeping_ties(self) -> None:
        decay = self._fade
        entries = [
            pair
            for pair in zip(self._levels, self.products)
            if -pair[0] * decay >= self._floor
        ]
        entries.sort(key=lambda pair: round(pair[0] * decay, TIE_DECIMALS))
        self._levels = [neg_score for neg_score, _ in entries]
        self.products = [product for _, product in entries]
        self._sorted = self._levels == sorted(self._levels)
