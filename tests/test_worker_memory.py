"""Tests that Python worker memory stays bounded when routing large batches to a state shard."""

import tracemalloc

import numpy as np
import pyarrow as pa

from clickglow import Scoring
from clickglow.streaming.keyed import MIN_SHARDS, _BundleLayout
from clickglow.streaming.scorer import ScorerRule
from clickglow.streaming.shopper import ScorerOptions, TimingMode

RULE = ScorerRule(Scoring(), ScorerOptions(TimingMode.EVENT_CLOCK))
COLUMN_NAMES = [
    "shard",
    "user_id",
    "lane",
    "subject",
    "weight",
    "times",
    "received_ms",
    "receipt_id",
]


def make_single_shopper_clicks(subjects):
    """Return an Arrow batch with one click per subject, newest first, and its bundle layout."""
    size = len(subjects)
    ids = np.arange(size, 0, -1)
    columns = [[0] * size, ["u"] * size, [0] * size, subjects, [1.0] * size, [1] * size]
    batch = pa.record_batch([*columns, ids // 3, ids], names=COLUMN_NAMES)
    return batch, _BundleLayout(batch.schema.remove(0), 2, RULE.order)


def test_large_rows_are_packed_into_size_limited_bundles():
    batch, layout = make_single_shopper_clicks(["x" * 10_000] * 100)
    bundles = [
        out["bundle"][0].as_py() for out in layout.pack(MIN_SHARDS, iter([batch] * 20))
    ]
    assert max(map(len, bundles)) < 4 << 20
    assert [(key, len(list(rows))) for key, rows in layout.unpack(bundles)] == [
        (("u", 0), 2000)
    ]


def test_hot_key_clicks_are_not_fully_materialized_as_python_objects():
    batch, layout = make_single_shopper_clicks(
        [f"p{n * n % 97}" for n in range(100_000)]
    )
    bundles = [
        out["bundle"][0].as_py() for out in layout.pack(MIN_SHARDS, iter([batch]))
    ]
    clicks = list(zip(*(column.to_pylist() for column in batch.columns[3:])))
    tracemalloc.start()
    try:
        steps = [
            RULE.advance_in_order(key, None, rows, 0)
            for key, rows in layout.unpack(bundles)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 << 20
    assert steps == [RULE.advance(("u", 0), None, clicks, 0)]
