"""Match streaming page requests to their first subsequent conversion (cart or purchase event).

A stream-stream join would pair each of a user's requests with all their conversions in the next few
minutes, which is quadratic for the shared guest account. Instead, each request is matched by binary
search. State is keyed by user and time block, so per-key state stays small even for guests, and an
event-time timer finalizes unmatched requests.
"""

from __future__ import annotations

from bisect import bisect_right
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from clickglow.sinks.tables import VersionedTable
from clickglow.streaming.keyed import KeyedRule, StateTransition, apply_rule
from clickglow.streaming.runner import Runner
from clickglow.streaming.watermarks import WATERMARK_COLUMN, filter_with_watermark

_IS_RESPONSE = "event_type IN ('cart', 'purchase') AND product_id IS NOT NULL AND user_id IS NOT NULL"
_HORIZONS_PER_BLOCK = 5


class ConversionLog:
    """Write one row per request once it converts or ``horizon_ms`` elapses.

    Each stream must be time-ordered across batches, but either may run ahead of the other: an
    outcome is written once both watermarks have passed it. If ``shards`` is set, the keys share
    that many state rows, and the value is fixed for the lifetime of the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizon_ms: int = 120_000,
        shards: int | None = None,
    ) -> None:
        self._outcomes = VersionedTable(spark, path)
        self._shards = shards
        self._horizon_ms = horizon_ms

    def start(
        self, requests: DataFrame, events: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start a query that matches the two streams using a single checkpoint."""
        block_ms = _HORIZONS_PER_BLOCK * self._horizon_ms
        request_stream = filter_with_watermark(
            requests, col("requested_ms"), isnotnull("request_id")
        ).selectExpr(
            WATERMARK_COLUMN,
            "user_id",
            f"requested_ms div {block_ms} AS block",
            "requested_ms AS at_ms",
            "request_id AS id",
            "surface AS label",
            "string(NULL) AS product_id",
        )
        # A conversion early in a block can also match requests from the previous block.
        block_bounds = f"(received_ms - {self._horizon_ms}) div {block_ms}, received_ms div {block_ms}"
        conversion_stream = filter_with_watermark(
            events, col("received_ms"), expr(_IS_RESPONSE)
        ).selectExpr(
            WATERMARK_COLUMN,
            "user_id",
            f"explode(sequence({block_bounds}))",
            "received_ms",
            "receipt_id",
            "event_type",
            "product_id",
        )
        outcomes = apply_rule(
            request_stream.union(conversion_stream),
            ["user_id", "block"],
            ["at_ms", "id", "label", "product_id"],
            _PendingRequests(self._horizon_ms),
            shards=self._shards,
        )
        return runner.for_each_batch(outcomes, self._outcomes.append, "conversion")

    def read(self) -> DataFrame:
        """Read the finalized request outcomes."""
        return self._outcomes.read()


class _PendingRequests(KeyedRule):
    """Match requests (rows with a null ``product_id``) to conversions (all other rows)."""

    state_schema = "times array<long>, ids array<long>, labels array<string>, products array<string>"
    output_schema = (
        "request_id long, surface string, receipt_id long, event_type string, product_id string, "
        "delay_ms long"
    )

    def __init__(self, horizon_ms: int) -> None:
        self._horizon_ms = horizon_ms

    def advance(
        self, key: tuple, state: tuple | None, rows: list[tuple], now_ms: int
    ) -> StateTransition:
        all_rows = sorted({*zip(*state or ()), *rows}, key=itemgetter(0, 1))
        conversions = [row for row in all_rows if row[3] is not None]
        outcomes = []
        pending = []
        pending_outcome_times = []
        for request in (row for row in all_rows if row[3] is None):
            requested_ms, request_id, surface, _ = request
            outcome_ms = requested_ms + self._horizon_ms
            conversion_fields = (None,) * 4
            conversion_idx = bisect_right(conversions, requested_ms, key=itemgetter(0))
            if (
                conversion_idx < len(conversions)
                and conversions[conversion_idx][0] <= outcome_ms
            ):
                outcome_ms = conversions[conversion_idx][0]
                conversion_fields = (
                    *conversions[conversion_idx][1:],
                    outcome_ms - requested_ms,
                )
            if outcome_ms < now_ms:
                outcomes.append((request_id, surface, *conversion_fields))
            else:
                pending.append(request)
                pending_outcome_times.append(outcome_ms)

        # Retain conversions that could still match a pending request or one that has yet to arrive.
        cutoff_ms = min(now_ms, pending[0][0]) if pending else now_ms
        state_rows = pending + [
            conversion for conversion in conversions if conversion[0] > cutoff_ms
        ]
        if not state_rows:
            return StateTransition(outcomes, None)
        return StateTransition(
            outcomes,
            tuple(map(list, zip(*state_rows))),
            min(pending_outcome_times, default=state_rows[-1][0]) + 1,
        )
