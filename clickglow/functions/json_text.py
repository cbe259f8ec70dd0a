"""Strict JSON parsing for untrusted input.

``from_json`` ignores trailing content after the first value and cannot distinguish malformed JSON
from ``{}``. The input is therefore wrapped in an array, followed by a sentinel element holding the
input's checksum. An input cannot in practice contain its own checksum, so the sentinel is the
second element only if the entire input was parsed as exactly one value.

Parser setup costs more than parsing a short message. As a fast path, objects with exactly the
expected fields, in order and as strings without escapes, are split on quotes instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_keys,
    regexp_replace,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*[,\]}])"
_NUMBER_PREFILTER = rf"[:,\[]\s*{_NUMBER}"
# Matches from the end of the previous match through the next number outside a string literal.
_NEXT_NUMBER = rf'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'


def with_json_fields(
    df: DataFrame, name: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct column ``name`` containing a JSON object's top-level ``fields`` as strings.

    The struct is null unless ``text`` is valid UTF-8 and exactly one JSON object. Numbers keep
    their original formatting at any depth. The parser would convert them to doubles, so they are
    masked as strings between two markers, which include the checksum to avoid matching the input.
    """
    opener = concat(lit("<"), _checksum(text))
    closer = concat(_checksum(text), lit(">"))
    quote = lit('"')
    replacement = concat(lit("$1"), quote, opener, lit(":$2:"), closer, quote)
    masked = when(
        text.rlike(_NUMBER_PREFILTER), regexp_replace(text, _NEXT_NUMBER, replacement)
    )

    def unmask_numbers(value: Column) -> Column:
        prefix = concat(opener, lit(":"))
        suffix = concat(lit(":"), closer)
        markers = (concat(quote, prefix), concat(suffix, quote), prefix, suffix)
        return when(value.contains("<"), reduce(replace, markers, value)).otherwise(
            value
        )

    tokens_col = f"{name}_pieces"
    tokenized_df = _with_column_evaluated_once(
        df, tokens_col, _split_simple_json(text, fields)
    )
    is_simple = col(tokens_col).isNotNull()
    simple_values = struct(
        *(get(tokens_col, 4 * i + 3).alias(field) for i, field in enumerate(fields))
    )

    schema = ", ".join(f"`{field}`: string" for field in (*fields, "_seal"))
    body = when(~is_simple, coalesce(masked, text))
    sentinel = '{"_seal":"CHECKSUM"}'
    parsed_df = _parse_with_checksum(
        tokenized_df, name, body, text, f"struct<{schema}>", sentinel
    )
    values = struct(
        *(unmask_numbers(get(name, 0)[field]).alias(field) for field in fields)
    )
    is_valid = get(name, 0).isNotNull() & _verify_checksum(get(name, 1)["_seal"], text)
    return parsed_df.withColumn(
        name, when(is_simple, simple_values).when(is_valid, values)
    ).drop(tokens_col)


def with_json_map(df: DataFrame, name: str, text: Column, value_type: str) -> DataFrame:
    """Add a map column ``name`` containing a JSON object's entries in their original order.

    The map is null unless ``text`` is exactly one JSON object whose values all match ``value_type``.
    """
    schema = f"map<string, {value_type}>"
    parsed_df = _parse_with_checksum(df, name, text, text, schema, '{"CHECKSUM":null}')
    is_valid = _verify_checksum(get(map_keys(get(name, 1)), 0), text)
    return parsed_df.withColumn(name, when(is_valid, get(name, 0)))


def _split_simple_json(text: Column, fields: Sequence[str]) -> Column:
    """Split on quotes into four tokens per field, or return null if the full parser is needed."""
    members = ", ?".join(f'"{re.escape(field)}": ?{_PLAIN_STRING}' for field in fields)
    is_simple = text.rlike(rf"\A\{{{members}\}}\z") & is_valid_utf8(text)
    return when(is_simple, split(text, '"'))


def _parse_with_checksum(
    df: DataFrame, name: str, body: Column, text: Column, schema: str, sentinel: str
) -> DataFrame:
    prefix, suffix = f",{sentinel}]".split("CHECKSUM")
    wrapped = concat(lit("["), body, lit(prefix), _checksum(text), lit(suffix))
    return _with_column_evaluated_once(
        df, name, from_json(wrapped, f"array<{schema}>", _STANDARD_JSON)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # Generator output is evaluated once, whereas a projection would be inlined into each filter.
    return df.select("*", explode(array(value)).alias(name))


def _verify_checksum(parsed_checksum: Column, text: Column) -> Column:
    return (parsed_checksum == _checksum(text)) & is_valid_utf8(text)


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")
