"""Apply Python functions to text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from clickglow.llm.columns import whole_text

# Small enough that the arrays derived from one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# Spark buffers several off-heap copies of each batch, which is costly for full documents.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(4 << 20)


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to slices of each Arrow batch, returning one ``return_type`` value per text.

    A slice contains whole, non-null texts totalling at most 512 KiB plus one text, so task memory
    scales with the longest text rather than Spark's batch size. If the session has no byte limit
    for Arrow batches, a small one is set.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _iter_slices(batch):
                yield pa.array(func(texts), return_type)

    return _apply_arrow_udf(process_batches, return_type, whole_text(text_col))


def map_several_texts(
    text_cols: Sequence[Column | str],
    func: Callable[[pa.Array], pa.Array | list],
    return_type: pa.DataType,
) -> Column:
    """Return an array column with the ``map_texts`` result for each of ``text_cols``.

    This uses one Python worker per task, whereas separate calls would each need their own.
    """
    n_cols = len(text_cols)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            results = [
                pa.array(func(texts), return_type)
                for texts in _iter_slices(batch.flatten())
            ]
            offsets = n_cols * np.arange(len(batch) + 1, dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.concat_arrays(results))

    return _apply_arrow_udf(
        process_batches, pa.list_(return_type), array(*map(whole_text, text_cols))
    )


def _apply_arrow_udf(
    func: Callable, return_type: pa.DataType, input_col: Column
) -> Column:
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    # The UDF is deterministic, but marking it nondeterministic stops Spark from evaluating it
    # twice when pushing down a filter on its result.
    return arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()(input_col)


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))
