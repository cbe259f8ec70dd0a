"""Affinity score expressions: event weights, half-life decay and ranking order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log2, rint, when

from clickglow.settings import SERVED_DECIMALS, TIE_DECIMALS, Scoring


def event_weight(event_type: Column, scoring: Scoring) -> Column:
    """Return the configured weight for the event type, falling back to the default weight."""
    matches = [
        when(event_type == name, float(value))
        for name, value in scoring.weights.items()
    ]
    return coalesce(*matches, lit(float(scoring.default_weight)))


def decay_factor(age_ms: Column, half_life_ms: Column | float) -> Column:
    """Return the exponential decay factor for ``age_ms``, which exceeds 1 for a negative age."""
    return F.pow(0.5, age_ms / half_life_ms)


def apply_decay(score: Column, age_ms: Column, scoring: Scoring) -> Column:
    """Decay ``score`` over ``age_ms``. Negative ages are clamped to zero so scores never grow."""
    return score * decay_factor(greatest(age_ms, lit(0)), scoring.half_life_ms)


def count_steps_above_floor(score: Column, step_ms: int, scoring: Scoring) -> Column:
    """Count the steps (now, then every ``step_ms``) before ``score`` decays below the floor."""
    lifetime_ms = log2(score / scoring.floor) * scoring.half_life_ms
    # The logarithm may be slightly off at a step boundary, so test the nearest step directly.
    nearest_step = rint(lifetime_ms / step_ms).cast("long")
    meets_floor = apply_decay(score, nearest_step * step_ms, scoring) >= scoring.floor
    return when(
        score >= scoring.floor, nearest_step + meets_floor.cast("long")
    ).otherwise(0)


def weakness(score: Column) -> Column:
    """Return a sort key that puts the highest score first, rounding to ``TIE_DECIMALS`` places."""
    return rint(score * -(10.0**TIE_DECIMALS))


def ranking_order(score: str = "score", tiebreaker: str = "product_id") -> list[Column]:
    """Return the sort order for all rankings: score descending, then ``tiebreaker`` ascending."""
    return [weakness(col(score)), col(tiebreaker)]


def served_score(score: Column | str) -> Column:
    """Round ``score`` to the precision served to applications."""
    return F.round(score, SERVED_DECIMALS)
