"""Keyed stateful streaming, with one Spark-managed state value and one timer per key.

A micro-batch reads and writes only the keys that have input or an expired timer, so its cost scales
with its input rather than with the state size. Each task bundles its rows by key before the
shuffle and can pre-aggregate them, so a hot key is shuffled as only a few rows per task.

Every key costs several calls from Python to the state store, which take far longer than its rule.
Streams whose batches touch a large share of all keys can group them into shards instead. A shard
has one state value and one timer, the earliest among its keys, and only keys with input or an
expired timer are deserialized. Its rows are bundled and sorted as Arrow columns, and are converted
to Python values lazily as the rule reads them.
"""

from __future__ import annotations

import json
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import ArrayType, StructType

from clickglow.plans.scan import chunks, row_tuples, scan_partitions
from clickglow.streaming.runner import Runner
from clickglow.streaming.watermarks import with_timer_watermark

NO_TIMERS = "None"
EVENT_TIME = "EventTime"
PROCESSING_TIME = "ProcessingTime"

MIN_SHARDS = 64
_ROWS_PER_SHARD = 16_384

_STATE_VARIABLE = "value"
_BUNDLE_BATCH_ROWS = 200_000
_UNPACK_BATCH_ROWS = 5000

# A task buffers just enough bytes to amortize the header of each shard's bundle, within bounds.
_BUNDLE_BYTES = 2048
_MIN_RUN_BYTES, _MAX_RUN_BYTES = 2 << 20, 16 << 20

# Spark serializes each key's state and output separately, with per-column overhead. A single JSON
# column, which the JVM parses with the declared schema, is several times faster to transfer.
_JsonRow = Row("rows")
_ROWS_PER_JSON = 1000
_ROWS_PER_FRAME = 5000
_SHARD_BUNDLE_SCHEMA = "shard long, bundle binary"


class StateTransition(NamedTuple):
    """A key's output rows, new state (``None`` clears it) and next timer timestamp."""

    output: Iterable[tuple]
    state: tuple | None
    timer_ms: int | None = None


class KeyedRule:
    """Per-key state update logic. Subclasses set the attributes and implement ``advance``."""

    state_schema: str
    output_schema: str
    time_mode: str = EVENT_TIME
    # The value columns by which a shard sorts each key's rows for ``advance_in_order``.
    order: slice = slice(0)
    # Whether ``combine`` saves enough to justify deserializing sharded rows before the shuffle.
    combines: bool = False

    def advance(
        self, key: tuple, state: tuple | None, rows: list[tuple], now_ms: int
    ) -> StateTransition:
        """Process a key's unordered rows from one batch. ``rows`` is empty when its timer fires.

        ``now_ms`` is the watermark or the batch's processing time, or 0 if there is neither.
        """
        raise NotImplementedError

    def advance_in_order(
        self, key: tuple, state: tuple | None, rows: Iterable[tuple], now_ms: int
    ) -> StateTransition:
        """Like ``advance``, for a single-pass iterable of rows sorted by ``order``."""
        return self.advance(key, state, list(rows), now_ms)

    def combine(self, rows: list[tuple]) -> list[tuple]:
        """Pre-aggregate a subset of a key's rows before the shuffle."""
        return rows

    def portions(self, rows: Iterable[tuple]) -> Iterable[Iterable[tuple]]:
        """Split a key's rows into chunks that a shard can process sequentially to save memory."""
        return [rows]

    def begin(self, key: tuple, initial_state: Row) -> StateTransition:
        """Return a key's initial state and timer for a new checkpoint."""
        raise NotImplementedError


def estimate_state_shards(*tables: DataFrame) -> int:
    """Estimate the shard count that keeps shard size bounded when replaying ``tables``."""
    return max(MIN_SHARDS, sum(table.count() for table in tables) // _ROWS_PER_SHARD)


def apply_rule(
    rows: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    rule: KeyedRule,
    initial_state_df: DataFrame | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Apply ``rule`` to the ``value_cols`` of each key. Late rows are never dropped.

    In event-time mode, ``rows`` must come from ``filter_with_watermark``. ``initial_state_df`` has
    at most one row per key. If ``shards`` is set, keys are hashed into that many state rows, and
    the count is fixed for the lifetime of the checkpoint.
    """
    if shards is not None:
        return _apply_in_shards(
            rows, key_cols, value_cols, rule, initial_state_df, shards
        )
    bundles_df = scan_partitions(
        rows.select(*key_cols, *value_cols),
        partial(_serialize_bundles, rule, len(key_cols)),
        f"{rows.select(*key_cols).schema.toNullable().toDDL()}, bundle binary",
    )
    if rule.time_mode == EVENT_TIME:
        bundles_df = with_timer_watermark(bundles_df, rows)
    output_schema = StructType.fromDDL(rule.output_schema)
    output_df = bundles_df.groupBy(*key_cols).transformWithState(
        _Processor(
            rule, StructType.fromDDL(rule.state_schema).names, output_schema.names
        ),
        "rows string",
        "Append",
        rule.time_mode,
        None if initial_state_df is None else initial_state_df.groupBy(*key_cols),
    )
    return output_df.select(inline(from_json("rows", ArrayType(output_schema))))


def read_checkpoint_state(
    spark: SparkSession, runner: Runner, step: str, key_schema: str, state_schema: str
) -> DataFrame:
    """Read the keys and state from a stopped query's checkpoint, using the given schemas."""
    # Listing the active queries also starts the coordinator that the state reader needs.
    if any(query.name == runner.query_name(step) for query in spark.streams.active):
        raise RuntimeError("stop the query first, or its later input would be missing")
    state_df = spark.read.format("statestore").load(
        runner.checkpoint_of(step), stateVarName=_STATE_VARIABLE
    )
    if state_df.select("value.*").columns == ["packed"]:
        return scan_partitions(
            state_df.select("value.packed"),
            _deserialize_shards,
            f"{key_schema}, {state_schema}",
        )
    return state_df.select(
        "key.*", inline(array(from_json("value.json", state_schema)))
    )


def _combine_by_key(
    rule: KeyedRule, width: int, rows: Iterator[tuple]
) -> Iterator[tuple[tuple, list]]:
    for chunk in chunks(rows, _BUNDLE_BATCH_ROWS):
        rows_by_key = defaultdict(list)
        for row in chunk:
            rows_by_key[row[:width]].append(row[width:])
        yield from ((key, rule.combine(values)) for key, values in rows_by_key.items())


def _serialize_bundles(
    rule: KeyedRule, width: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    return (
        (*key, pickle.dumps(values))
        for key, values in _combine_by_key(rule, width, rows)
    )


def _combine_rows(
    rule: KeyedRule, width: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    return (
        key + row
        for key, values in _combine_by_key(rule, width, rows)
        for row in values
    )


class _Processor(StatefulProcessor):
    def __init__(
        self, rule: KeyedRule, state_names: list[str], output_names: list[str]
    ) -> None:
        self._rule = rule
        self._stored_names = ["timer_ms", *state_names]
        self._output_names = output_names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._value = handle.getValueState(_STATE_VARIABLE, "json string")

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        self._keep(self._rule.begin(key, initialState), pending_ms=None)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        values = [value for row in rows for value in pickle.loads(row.bundle)]
        return self._advance(key, values, timerValues) if values else iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._advance(key, [], timerValues)

    def _advance(
        self, key: tuple, values: list[tuple], timer_values: TimerValues
    ) -> Iterator[Row]:
        now_ms = _now_ms(self._rule, timer_values)
        stored = self._value.get()
        timer_ms, *state = json.loads(stored[0]).values() if stored else [None]
        transition = self._rule.advance(key, tuple(state) or None, values, now_ms)
        # Spark deletes expired timers automatically.
        self._keep(transition, pending_ms=timer_ms if values else None)
        records = (dict(zip(self._output_names, row)) for row in transition.output)
        return (_JsonRow(json.dumps(rows)) for rows in chunks(records, _ROWS_PER_JSON))

    def _keep(self, transition: StateTransition, pending_ms: int | None) -> None:
        if transition.state is None:
            self._value.clear()
        else:
            stored = dict(
                zip(self._stored_names, (transition.timer_ms, *transition.state))
            )
            self._value.update((json.dumps(stored),))
        _reschedule_timer(self._handle, pending_ms, transition.timer_ms)


def _apply_in_shards(
    rows: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    rule: KeyedRule,
    initial_state_df: DataFrame | None,
    shards: int,
) -> DataFrame:
    shard = pmod(xxhash64(*key_cols), lit(shards)).alias("shard")
    sharded_df = rows.select(shard, *key_cols, *value_cols)
    if rule.combines:
        combine = partial(_combine_rows, rule, 1 + len(key_cols))
        sharded_df = scan_partitions(
            sharded_df, combine, sharded_df.schema.toNullable().toDDL()
        )
    layout = _BundleLayout(
        to_arrow_schema(sharded_df.schema[1:].toNullable()), len(key_cols), rule.order
    )
    bundles_df = sharded_df.mapInArrow(
        partial(layout.pack, shards), _SHARD_BUNDLE_SCHEMA
    )
    if rule.time_mode == EVENT_TIME:
        bundles_df = with_timer_watermark(bundles_df, rows)
    initial_shards_df = None
    if initial_state_df is not None:
        names = [*key_cols, *initial_state_df.drop(*key_cols).columns]
        init_shards = partial(_initial_shard_states, rule, len(key_cols), names)
        initial_shards_df = scan_partitions(
            initial_state_df.select(shard, *names), init_shards, _SHARD_BUNDLE_SCHEMA
        )
    return bundles_df.groupBy("shard").transformWithStateInPandas(
        _ShardProcessor(rule, layout, StructType.fromDDL(rule.output_schema).names),
        rule.output_schema,
        "Append",
        rule.time_mode,
        None if initial_shards_df is None else initial_shards_df.groupBy("shard"),
    )


class _BundleLayout(NamedTuple):
    """The Arrow layout of rows shuffled to a shard. The first ``width`` columns are the key."""

    schema: pa.Schema
    width: int
    order: slice

    def pack(
        self, n_shards: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Serialize each coalesced batch into one bundle per shard. Column 0 is the shard ID."""
        target_bytes = min(
            max(n_shards * _BUNDLE_BYTES, _MIN_RUN_BYTES), _MAX_RUN_BYTES
        )
        for batch in _coalesce_batches(batches, target_bytes):
            batch = batch.take(pc.sort_indices(batch.column(0)))
            shards, offsets, sizes = np.unique(
                batch.column(0), return_index=True, return_counts=True
            )
            rows = pa.record_batch(batch.columns[1:], schema=self.schema)
            bundles = [
                rows.slice(*span).serialize().to_pybytes()
                for span in zip(offsets, sizes)
            ]
            yield pa.record_batch([shards, bundles], names=["shard", "bundle"])

    def unpack(
        self, bundles: Iterable[bytes]
    ) -> Iterator[tuple[tuple, Iterator[tuple]]]:
        """Deserialize the bundles and yield each key with its sorted values."""
        rows = _joined(
            [pa.ipc.read_record_batch(bundle, self.schema) for bundle in bundles]
        )
        names, width = self.schema.names, self.width
        sort_keys = [
            (name, "ascending") for name in names[:width] + names[width:][self.order]
        ]
        indices = pc.sort_indices(rows, sort_keys)

        def read_key_value_pairs(start: int) -> Iterator[tuple]:
            columns = rows.take(indices.slice(start, _UNPACK_BATCH_ROWS)).columns
            return zip(row_tuples(columns[:width]), row_tuples(columns[width:]))

        sorted_pairs = chain.from_iterable(
            map(read_key_value_pairs, range(0, len(indices), _UNPACK_BATCH_ROWS))
        )
        return (
            (key, map(itemgetter(1), group))
            for key, group in groupby(sorted_pairs, itemgetter(0))
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            yield _joined(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _joined(buffer)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined


def _initial_shard_states(
    rule: KeyedRule, width: int, names: list[str], rows: Iterator[tuple]
) -> Iterator[tuple]:
    make_row = Row(*names)
    keyed_rows = ((row[0], row[1 : 1 + width], make_row(*row[1:])) for row in rows)
    serialized = (
        (shard, key, _serialize_state(rule.begin(key, row)))
        for shard, key, row in keyed_rows
    )
    for chunk in chunks(serialized, _BUNDLE_BATCH_ROWS):
        state_by_shard = defaultdict(dict)
        for shard, key, entry in chunk:
            if entry is not None:
                state_by_shard[shard][key] = entry
        yield from (
            (shard, pickle.dumps(shard_state))
            for shard, shard_state in state_by_shard.items()
        )


def _serialize_state(transition: StateTransition) -> tuple[int | None, bytes] | None:
    """Return a key's shard entry (timer and pickled state), or ``None`` if it has no state."""
    return (
        None
        if transition.state is None
        else (transition.timer_ms, pickle.dumps(transition.state))
    )


def _deserialize_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
    for (shard,) in shards:
        yield from (
            (*key, *pickle.loads(state))
            for key, (_, state) in pickle.loads(shard).items()
        )


def _earliest_timer_ms(shard_state: dict) -> int | None:
    return min(
        (timer_ms for timer_ms, _ in shard_state.values() if timer_ms is not None),
        default=None,
    )


def _now_ms(rule: KeyedRule, timer_values: TimerValues) -> int:
    if rule.time_mode == PROCESSING_TIME:
        return timer_values.getCurrentProcessingTimeInMs()
    return max(0, timer_values.getCurrentWatermarkInMs())


class _ShardProcessor(StatefulProcessor):
    def __init__(
        self, rule: KeyedRule, layout: _BundleLayout, output_names: list[str]
    ) -> None:
        self._rule = rule
        self._layout = layout
        self._output_names = output_names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._value = handle.getValueState(_STATE_VARIABLE, "packed binary")

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        shard_state = self._held()
        pending_ms = _earliest_timer_ms(shard_state)
        for bundle in initialState["bundle"]:
            shard_state.update(pickle.loads(bundle))
        self._keep(shard_state, pending_ms)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        bundles = [bundle for pdf in rows for bundle in pdf["bundle"]]
        if not bundles:
            return iter(())
        return self._frames(self._advance(self._layout.unpack(bundles), timerValues))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        return self._frames(self._advance(None, timerValues))

    def _frames(self, output: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        # Use the object dtype so that integer columns with nulls are not cast to float.
        for rows in chunks(output, _ROWS_PER_FRAME):
            yield pd.DataFrame(rows, columns=self._output_names, dtype=object)

    def _advance(
        self, rows_by_key: Iterator[tuple] | None, timer_values: TimerValues
    ) -> Iterator[tuple]:
        now_ms = _now_ms(self._rule, timer_values)
        shard_state = self._held()
        # Spark deletes expired timers automatically.
        pending_ms = _earliest_timer_ms(shard_state) if rows_by_key else None

        def advance_key(key: tuple, values: Iterable[tuple]) -> Iterable[tuple]:
            entry = shard_state.pop(key, None)
            state = entry and pickle.loads(entry[1])
            transition = self._rule.advance_in_order(key, state, values, now_ms)
            if transition.state is not None:
                shard_state[key] = _serialize_state(transition)
            return transition.output

        for key, values in rows_by_key or ():
            for chunk in self._rule.portions(values):
                yield from advance_key(key, chunk)
        due_keys = [
            key
            for key, (timer_ms, _) in shard_state.items()
            if timer_ms is not None and timer_ms <= now_ms
        ]
        for key in due_keys:
            yield from advance_key(key, [])
        self._keep(shard_state, pending_ms)

    def _held(self) -> dict:
        stored = self._value.get()
        return pickle.loads(stored[0]) if stored else {}

    def _keep(self, shard_state: dict, pending_ms: int | None) -> None:
        if shard_state:
            self._value.update((pickle.dumps(shard_state),))
        else:
            self._value.clear()
        _reschedule_timer(self._handle, pending_ms, _earliest_timer_ms(shard_state))


def _reschedule_timer(
    handle: StatefulProcessorHandle, from_ms: int | None, to_ms: int | None
) -> None:
    if from_ms not in (None, to_ms):
        handle.deleteTimer(from_ms)
    if to_ms not in (None, from_ms):
        handle.registerTimer(to_ms)
