"""As-of join: match each left row to the nearest preceding or following right row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, struct

from clickglow.plans.timeline import Timeline


class JoinSide(NamedTuple):
    """One input of an as-of join.

    Attributes:
        rows: The input DataFrame, pruned to the columns that the result needs.
        time: Name of a non-null timestamp column, in whole epoch milliseconds.
        id: Name of a non-null integer column that identifies a row.
        has_copies: Whether the input may contain duplicate rows, which are dropped before the join.
    """

    rows: DataFrame
    time: str
    id: str
    has_copies: bool = False


def as_of_join(
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each left row: the as-of right row for its key, or null.

    Both sides are unioned and sorted by time, then the right rows are forward-filled. The work is
    linear, whereas a range join would compare every pair of rows for a key.

    Args:
        left: The rows to find matches for. Rows with a null key are kept and match nothing.
        right: The candidate matches.
        keys: The equi-join key columns.
        forward: Match the first row at or after the left row, by time and id, instead of the
            last row at or before it.
        strict: Exclude matches with the same millisecond timestamp.
    """
    direction = -1 if forward else 1

    def project_side(side: JoinSide, payload_col: str, tie_breaker: int) -> DataFrame:
        return side.rows.select(
            *keys,
            (col(side.time).cast("long") * direction).alias("_time"),
            lit(tie_breaker).alias("_turn"),
            (bitwise_not(side.id) if forward else col(side.id)).alias("_id"),
            struct(*(name for name in side.rows.columns if name not in keys)).alias(
                payload_col
            ),
        )

    def union_sides(left_side: JoinSide, right_side: JoinSide) -> DataFrame:
        return project_side(left_side, "_left", 0 if strict else 2).unionByName(
            project_side(right_side, "_right", 1).dropna(subset=list(keys)),
            allowMissingColumns=True,
        )

    timeline = Timeline.of(
        union_sides(_deduplicate_side(left), _deduplicate_side(right)),
        keys,
        ["_time", "_turn", "_id"],
        like=union_sides(left, right),
    )
    matched_df = timeline.last_known("match", col("_right")).rows
    return matched_df.filter(col("_left").isNotNull()).select(*keys, "_left.*", "match")


def _deduplicate_side(side: JoinSide) -> JoinSide:
    return side._replace(rows=side.rows.distinct()) if side.has_copies else side
