"""Abandoned cart detection.

State is keyed by user and product, so a high-volume user is distributed across tasks. Each key
tracks only its open carts, matched to purchases by binary search, and has one event-time timer for
the earliest deadline.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline
from pyspark.sql.streaming import StreamingQuery

from clickglow.operators.catalog import with_catalog
from clickglow.operators.scoring import USER_PRODUCT_KEYS, RECEIPT_ORDER
from clickglow.sinks.tables import VersionedTable
from clickglow.streaming.keyed import (
    KeyedRule,
    StateTransition,
    apply_rule,
    read_checkpoint_state,
)
from clickglow.streaming.runner import Runner
from clickglow.streaming.watermarks import filter_with_watermark

_STEP = "carts"
_IS_CART_OR_PURCHASE = "user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase')"


class CartAlerts:
    """Emit one alert per cart event whose product the user has not purchased by ``deadline_ms``.

    Args:
        catalog: Product catalog used to enrich each alert with a price.
        path: Output directory for the alerts.
        timeout_ms: Time from a cart event to its deadline.
        disorder_ms: Watermark delay: how far a click may lag the latest one in an earlier batch.
        shards: Number of state rows shared by the keys (default: one each); fixed per checkpoint.
    """

    def __init__(
        self,
        catalog: DataFrame,
        path: str,
        timeout_ms: int = 600_000,
        disorder_ms: int = 0,
        shards: int | None = None,
    ) -> None:
        self._alerts = VersionedTable(catalog.sparkSession, path)
        self._catalog = catalog
        self._rule = _OpenCarts(timeout_ms)
        self._disorder_ms = disorder_ms
        self._shards = shards

    def start(self, events: DataFrame, runner: Runner) -> StreamingQuery:
        """Start the alert query on a clickstream. Events of every type advance the watermark."""
        clicks = filter_with_watermark(
            events, col("received_ms"), expr(_IS_CART_OR_PURCHASE), self._disorder_ms
        )
        value_cols = [*RECEIPT_ORDER, "event_type"]
        abandoned_carts = apply_rule(
            clicks, USER_PRODUCT_KEYS, value_cols, self._rule, shards=self._shards
        )
        return runner.for_each_batch(abandoned_carts, self._report, _STEP)

    def read(self) -> DataFrame:
        """Read the alerts written so far."""
        return self._alerts.read()

    def open_carts(self, runner: Runner) -> DataFrame:
        """Read carts with no purchase or alert yet from the stopped query's checkpoint."""
        schemas = ("user_id string, product_id string", self._rule.state_schema)
        state = read_checkpoint_state(
            self._catalog.sparkSession, runner, _STEP, *schemas
        )
        return state.select(
            *USER_PRODUCT_KEYS, inline(arrays_zip("received_ms", "receipt_id"))
        )

    def _report(self, abandoned_carts: DataFrame, batch_id: int) -> None:
        self._alerts.append(
            with_catalog(abandoned_carts, self._catalog, "price"), batch_id
        )


class _OpenCarts(KeyedRule):
    state_schema = (
        "received_ms array<long>, receipt_id array<long>, purchases array<long>"
    )
    output_schema = (
        "receipt_id long, user_id string, product_id string, deadline_ms long"
    )

    def __init__(self, timeout_ms: int) -> None:
        self._patience_ms = timeout_ms

    def advance(
        self, key: tuple, state: tuple | None, rows: list[tuple], now_ms: int
    ) -> StateTransition:
        cart_times, receipt_ids, purchase_times = state or ((), (), ())
        carts = [
            *zip(cart_times, receipt_ids),
            *(row[:2] for row in rows if row[2] == "cart"),
        ]
        purchase_times = sorted(
            {*purchase_times, *(row[0] for row in rows if row[2] == "purchase")}
        )

        alerts, cart_times, receipt_ids = [], [], []
        for cart_ms, receipt_id in carts:
            deadline_ms = cart_ms + self._patience_ms
            purchase_idx = bisect_left(purchase_times, cart_ms)
            if (
                purchase_idx < len(purchase_times)
                and purchase_times[purchase_idx] <= deadline_ms
            ):
                continue
            if deadline_ms < now_ms:
                alerts.append((receipt_id, *key, deadline_ms))
            else:
                cart_times.append(cart_ms)
                receipt_ids.append(receipt_id)

        # Retain recent purchases, since they may match cart events that arrive out of order.
        recent_purchases = purchase_times[bisect_left(purchase_times, now_ms) :]
        if not cart_times and not recent_purchases:
            return StateTransition(alerts, None)
        timer_ms = (
            min(cart_times) + self._patience_ms if cart_times else recent_purchases[-1]
        )
        return StateTransition(
            alerts, (cart_times, receipt_ids, recent_purchases), timer_ms + 1
        )
