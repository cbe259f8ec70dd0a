"""Helpers for reading test datasets without Spark and comparing results."""

import math
import uuid
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickglow.plans.slices import MIN_SLICE_ROWS_SETTING, SLICES_PER_PARTITION_SETTING
from clickglow.session import conf_overrides
from clickglow.sources.playback import MIN_BATCHES_SETTING
from clickglow.sources.tables import SCHEMAS

# Split hot keys into small slices, disable auto-broadcast joins, and run more micro-batches.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS_SETTING: "2",
    SLICES_PER_PARTITION_SETTING: "5",
    MIN_BATCHES_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}

settings = conf_overrides


class ShopDataset:
    """A directory of Parquet tables, registered as DuckDB views."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def table(self, sql):
        return self._database.sql(sql).to_arrow_table()

    def rows(self, sql):
        return as_tuples(self.table(sql))

    def value(self, sql):
        return self.rows(sql)[0][0]


def as_tuples(result):
    """Convert a DataFrame, Arrow table or iterable of rows to tuples with naive UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_normalize_value(row) for row in result]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def make_clicks_df(spark, clicks):
    """Build a DataFrame from ``(user_id, event_type, product_id, seconds)``, numbered in order."""
    rows = [
        (receipt_id, user_id, event_type, None, product_id, None, round(seconds * 1000))
        for receipt_id, (user_id, event_type, product_id, seconds) in enumerate(clicks)
    ]
    return spark.createDataFrame(rows, SCHEMAS["shop_events"])


def write_tables(data_dir, **tables):
    """Append rows to each named table as a new Parquet file and return the data directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def _normalize_value(value):
    if isinstance(value, dict):
        value = value.values()
    elif isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_normalize_value, value))


def _sort_key(row):
    exact_values = [value for value in row if not isinstance(value, float | tuple)]
    return repr(exact_values), repr(row)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        # Served scores are rounded to four decimals, and a halfway value may round either way.
        both_rounded = actual == round(actual, 4) and expected == round(expected, 4)
        abs_tolerance = 1.0001e-4 if both_rounded else 0.0
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=abs_tolerance)
    return actual == expected
