"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    floor,
    least,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column) -> Column:
    """Split the text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in the text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas. A column expression used
    there is re-evaluated for every element, making the cost quadratic in the text length.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or max of non-negative longs by recursive doubling in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = least(F.pow(2, level).cast("int"), size(acc))
        zeros = array_repeat(lit(0).cast("long"), offset)
        shifted = concat(zeros, F.slice(acc, 1, size(acc) - offset))
        return zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(array) + 1)))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def id_fold(n_folds: int) -> Column:
    """Assign a fold using the CRC-32 of ``doc_id`` as a decimal string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def null_safe_key(column: str) -> Column:
    """Wrap a column in a struct for use as a null-safe grouping or join key."""
    return struct(col(column).alias("value"))


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    (name,) = make_temp_column_names(df, "record")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )
