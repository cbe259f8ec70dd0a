"""Scoring and serving configuration, validated on construction."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

# Purchase intent weight for each event type.
INTENT_WEIGHTS = {"view": 1.0, "search": 1.5, "cart": 4.0, "purchase": 8.0}

# Scores that agree to this many decimals are tied, so summation order cannot change a ranking.
TIE_DECIMALS = 9

# Scores that differ by more than this are never tied.
TIE_WIDTH = 2 * 10.0**-TIE_DECIMALS

# Output scores are rounded to this many decimals; state always keeps full precision.
SERVED_DECIMALS = 4

WRITE_MODES = ("batched", "per_row")


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` naming the first value that is not a finite positive number."""
    for name, value in values.items():
        if not (math.isfinite(value) and value > 0):
            raise ValueError(f"{name} must be a finite number above 0, got {value!r}")


@dataclass(frozen=True)
class Scoring:
    """Settings for computing time-decayed interest scores from clicks.

    Attributes:
        weights: Score added per click, by event type. Types must match exactly.
        default_weight: Score added per click with an unlisted or null event type.
        half_life_s: Half-life of the exponential score decay, in seconds.
        floor: Threshold below which scores are dropped.
        max_tracked: Maximum number of products tracked per user.
        top_n: Number of products recommended per user.
        sweep_ms: Interval at which an idle user's list is refreshed.
    """

    weights: Mapping[str, float] = field(
        default_factory=INTENT_WEIGHTS.copy, hash=False
    )
    default_weight: float = 1.0
    half_life_s: float = 120.0
    floor: float = 0.05
    max_tracked: int = 50
    top_n: int = 10
    sweep_ms: int = 2000

    def __post_init__(self) -> None:
        require_positive(
            half_life_s=self.half_life_s,
            floor=self.floor,
            max_tracked=self.max_tracked,
            top_n=self.top_n,
            sweep_ms=self.sweep_ms,
        )
        if not all(
            math.isfinite(weight) and weight > self.floor for weight in self.all_weights
        ):
            raise ValueError("every weight must be finite and above the floor")
        if self.top_n > self.max_tracked:
            raise ValueError("top_n cannot exceed max_tracked")

    @property
    def half_life_ms(self) -> float:
        return self.half_life_s * 1000.0

    @property
    def all_weights(self) -> tuple[float, ...]:
        return (*self.weights.values(), self.default_weight)

    @property
    def shortest_memory_ms(self) -> int:
        """The time it takes the lowest-weight click to decay to the floor."""
        return max(
            1, int(self.half_life_ms * math.log2(min(self.all_weights) / self.floor))
        )


@dataclass(frozen=True)
class Serving:
    """Settings for writing ranked lists to the serving store.

    Attributes:
        ttl_s: TTL of a list in seconds, reset on each write.
        write_mode: ``batched`` sends many users per request without atomicity;
            ``per_row`` sends every update as its own transaction.
        flush_users: Number of users per request in ``batched`` mode.
    """

    ttl_s: int = 30
    write_mode: str = "batched"
    flush_users: int = 1000

    def __post_init__(self) -> None:
        require_positive(ttl_s=self.ttl_s, flush_users=self.flush_users)
        if self.write_mode not in WRITE_MODES:
            raise ValueError(
                f"write_mode must be one of {WRITE_MODES}, got {self.write_mode!r}"
            )

    @property
    def ttl_ms(self) -> int:
        return self.ttl_s * 1000
