"""Reconstruct conversations from event logs and render them for training.

A log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. The events
of each turn are replayed in ``seq`` order:

============== ==================================================================
``message``    starts a message with a role and its initial text
``regenerate`` discards the current text and restarts; later deltas are appended
``edit``       replaces the text of the current message
``delta``      appends streamed text to the current message
``delete``     soft-deletes the message until an edit or regeneration restores it
============== ==================================================================

Consecutive identical events are treated as redeliveries and deduplicated. Other ties in ``seq``
are ordered by kind as above, then role and text. Events of unknown or null kind are ignored, and
if the opening event is missing the next one starts the message. A null role or text is treated as
empty, a null ``turn`` or ``seq`` sorts first, and a null ``conv_id`` is a valid key. Other columns
are ignored.

Logs are partitioned by conversation and by page of turns, so a very long conversation is spread
across tasks, and each task holds one message or segment in memory at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickglow.plans.scan import chunks

EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE = re.compile(r"\\(.)")
_SEGMENT_CHARS = 1 << 20
_ROWS_PER_BATCH = 128


class Message(NamedTuple):
    """A message in its final state."""

    conv_id: object
    page: int | None
    turn: int | None
    role: str
    text: str


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Every row becomes a message, including duplicates. Rows of one turn sort by role, then text.
    """
    seq = row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    )
    kind = lit("message").alias("kind")
    return turns.select(
        "conv_id", "turn", seq.cast("long").alias("seq"), kind, "role", "text"
    )


def get_final_messages(events: DataFrame, turns_per_page: int = 64) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and the final ``text`` of each non-deleted message."""
    columns_ddl = "page long, turn long, role string, text string"
    return _map_partitions(
        _partition_and_sort_events(events, turns_per_page), _replay_events, columns_ddl
    ).drop("page")


def format_conversations(events: DataFrame, turns_per_page: int = 64) -> DataFrame:
    """Replay and render the log as ``conv_id``, ``page``, ``part``, ``formatted``, ``loss_spans``.

    A conversation consists of segments ordered by ``page`` and ``part``; most have just one. A
    segment ends with its page of ``turns_per_page`` turns, or after the message that takes it past
    a million characters. Each message is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``, with
    role and text escaped. ``loss_spans`` has the ``start`` and exclusive ``end``, in code points,
    of each assistant text. A conversation with no remaining messages produces no rows.
    """
    spans_type = "array<struct<start: long, end: long>>"
    columns_ddl = f"page long, part int, formatted string, loss_spans {spans_type}"
    return _map_partitions(
        _partition_and_sort_events(events, turns_per_page),
        lambda log: _render_segments(_replay_events(log)),
        columns_ddl,
    )


def compute_conversation_checksums(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and compute checksums of the content a trainer would receive.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of role, newline, text and newline per turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; ``formatted_chars``.
    SHA-256 is sequential, so a conversation's segments stream through one task, one at a time.
    """
    sorted_segments = (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "page", "part")
        .select("conv_id", "formatted", "loss_spans")
    )
    columns_ddl = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return _map_partitions(sorted_segments, _iter_checksums, columns_ddl)


def escape(text: str) -> str:
    """Escape backslashes and ``<|`` so that text cannot be mistaken for a control token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse ``escape``, and restore escaped newlines in roles."""
    return _ESCAPE.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and text of each message in a formatted segment."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _partition_and_sort_events(events: DataFrame, turns_per_page: int) -> DataFrame:
    log = events.where(col("kind").isin(*EVENT_KINDS)).selectExpr(
        "conv_id",
        f"turn div {turns_per_page} AS page",
        "bigint(turn) AS turn",
        "seq",
        "kind",
        "coalesce(make_valid_utf8(role), '') AS role",
        "coalesce(make_valid_utf8(text), '') AS text",
    )
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind"))
    return log.repartition("conv_id", "page").sortWithinPartitions(
        "conv_id", "turn", "seq", precedence, "role", "text"
    )


def _replay_events(log: Iterable[tuple]) -> Iterator[Message]:
    deduplicated = (event for event, _ in groupby(log))
    for turn_key, events in groupby(deduplicated, key=itemgetter(0, 1, 2)):
        role, texts, is_deleted = "", [], False
        for *_, kind, event_role, text in events:
            if kind == "message" and texts and not is_deleted:
                yield Message(*turn_key, role, "".join(texts))
            role = event_role if kind == "message" else role or event_role
            if kind == "delta":
                texts.append(text)
            else:
                texts, is_deleted = [text], kind == "delete"
        if not is_deleted:
            yield Message(*turn_key, role, "".join(texts))


def _render_segments(messages: Iterable[Message]) -> Iterator[tuple]:
    for page_key, page_messages in groupby(messages, key=attrgetter("conv_id", "page")):
        part, rendered, spans, length = 0, [], [], 0
        for message in page_messages:
            if length > _SEGMENT_CHARS:
                yield *page_key, part, "".join(rendered), spans
                part = part + 1
                rendered = []
                spans = []
                length = 0
            header = TURN_START + escape(message.role).replace("\n", "\\n") + "\n"
            body = escape(message.text)
            if message.role == TRAINED_ROLE:
                spans.append((length + len(header), length + len(header) + len(body)))
            rendered.append(f"{header}{body}{TURN_END}\n")
            length += len(rendered[-1])
        yield *page_key, part, "".join(rendered), spans


def _iter_checksums(segments: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_segments in groupby(segments, key=itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in conv_segments:
            formatted_chars += len(formatted)
            for role, text in parse_turns(formatted):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in spans:
                loss_text = unescape(formatted[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterator[tuple]], columns_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition; it yields ``conv_id``, then the ``columns_ddl`` fields."""
    id_type = df.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {id_type}, {columns_ddl}")
    record_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for chunk in chunks(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(map(tuple, chunk)), record_type)
            )

    return df.mapInArrow(process_batches, schema)
