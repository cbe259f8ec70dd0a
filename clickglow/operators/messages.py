"""JSON serialization, parsing and routing of click messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, unix_millis, when

from clickglow.functions.clock import utc_date, utc_hour
from clickglow.functions.json_text import with_json_fields

# The fields of a click message, in serialization order.
CLICK_FIELDS = ("user_id", "event_type", "category", "product_id", "event_ts")

# Uniquely identifies a message and breaks ties between those received in the same millisecond.
MESSAGE_ID = ("partition_no", "msg_offset")

_TIME_FORMAT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def encode_clicks(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Serialize each click as a JSON message, keyed by user to preserve per-user order in a topic."""
    return events.select(
        col("user_id").cast("string").alias("msg_key"),
        to_json(struct(*CLICK_FIELDS), _TIME_FORMAT).alias("msg_value"),
        *passthrough_columns,
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the five click fields as strings, and a ``status``. Invalid input gives nulls, not errors.

    ``status`` is ``malformed``, ``no_user``, ``no_product`` or ``ok``, whichever applies first.
    """
    parsed = with_json_fields(
        messages, "click", col("msg_value").cast("string"), CLICK_FIELDS
    )
    status = expr(
        "CASE WHEN click IS NULL THEN 'malformed' WHEN click.user_id IS NULL THEN 'no_user' "
        "WHEN click.product_id IS NULL THEN 'no_product' ELSE 'ok' END"
    )
    return parsed.select(*messages.columns, "click.*", status.alias("status"))


def with_arrival_time(parsed: DataFrame) -> DataFrame:
    """Add the broker timestamp as ``received_ms``, and its UTC date and hour for partitioning."""
    received_ms = unix_millis("arrived_at")
    return parsed.withColumns(
        {
            "received_ms": received_ms,
            "arrival_date": utc_date(received_ms),
            "arrival_hour": utc_hour(received_ms),
        }
    )


def route_messages(parsed: DataFrame) -> DataFrame:
    """Add each message's ``destination``: ``events``, or ``quarantine`` if ``user_id`` is null.

    Only quarantined rows keep the raw bytes. Using one table for both avoids parsing twice.
    """
    is_rejected = col("user_id").isNull()
    raw_columns = {
        name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")
    }
    destination = when(is_rejected, "quarantine").otherwise("events")
    return parsed.withColumns({**raw_columns, "destination": destination})


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their raw bytes and the reason in ``status``."""
    return parsed.filter(col("user_id").isNull())
