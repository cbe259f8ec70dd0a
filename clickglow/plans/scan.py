"""Ordered per-key row iteration, for logic that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 5000

RowFunction = Callable[[Iterator[tuple]], Iterable[tuple]]


def sorted_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Repartition by key and sort within partitions, using Spark's sort so it can spill to disk."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)


def scan_partitions(df: DataFrame, func: RowFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition as a lazy iterator of tuples, transferred via Arrow."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(row_tuples(batch.columns) for batch in batches)
        for chunk in chunks(func(rows), OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, spark_schema)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    func: RowFunction,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the ``value_cols`` of each key, sorted by ``order_cols``.

    Unlike ``applyInPandas``, this never holds a group in memory: rows are streamed, and only the
    state that ``func`` retains is kept. The result has the key columns followed by ``schema``.
    """
    num_keys = len(keys)

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(slice(num_keys))):
            for output_row in func(map(itemgetter(slice(num_keys, None)), group)):
                yield key + output_row

    sorted_df = sorted_by_key(df, keys, order_cols).select(*keys, *value_cols)
    return scan_partitions(
        sorted_df, process_groups, f"{df.select(*keys).schema.toDDL()}, {schema}"
    )


def chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive lists of ``size`` items; the last may be shorter."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def row_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Convert Arrow columns to row tuples of Python values."""
    return zip(*map(_to_python_values, columns))


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path where it is lossless."""
    if pa.types.is_list(column.type) and not column.null_count:
        elements = _to_python_values(column.values)
        return [
            elements[start:end]
            for start, end in pairwise(_to_python_values(column.offsets))
        ]
    is_non_null_primitive = pa.types.is_primitive(column.type) and not column.null_count
    if is_non_null_primitive or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
