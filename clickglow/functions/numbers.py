"""Validation and formatting of floating-point numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    when,
)


def is_finite(number: Column) -> Column:
    """Return true unless the number is null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(number) < math.inf, lit(False))


def is_positive(number: Column) -> Column:
    """Return true if the number is finite and greater than zero. Never returns null."""
    return is_finite(number) & (number > 0)


def decimal_text(number: Column) -> Column:
    """Format a double as its shortest fixed-point string with at least one decimal place."""
    text = number.cast("string")
    sign = regexp_extract(text, "^-?", 0)
    digits = regexp_replace(regexp_replace(text, r"^-|\.|E.*", ""), "0+$", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    zero = lit("0")
    negative_exp_text = concat(sign, lit("0."), repeat(zero, -exponent - 1), digits)
    padded = concat(digits, repeat(zero, exponent + 2 - length(digits)))
    positive_exp_text = concat(sign, overlay(padded, lit("."), exponent + 2, 0))
    return (
        when(~is_finite(number), replace(lower(text), lit("infinity"), lit("inf")))
        .when(~text.contains("E"), text)
        .when(exponent < 0, negative_exp_text)
        .otherwise(positive_exp_text)
    )
