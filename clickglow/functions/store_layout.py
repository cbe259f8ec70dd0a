"""Serving store layout: two keys per user and the packed ``title|price`` metadata value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    nullif,
    substr,
    substring_index,
    when,
)

from clickglow.functions.numbers import decimal_text

# Keys have the form ``recs:{USER}`` and ``recs:{USER}:meta``. A clustered store shards by the hash
# tag in braces, so a user's keys are colocated on one node and can be updated in one transaction.
KEY_PREFIX = "recs:{"
KEY_SUFFIX = "}"
META_SUFFIX = ":meta"

# Metadata values have the form ``title|price``, with ``None`` for a missing field.
SEPARATOR = "|"
MISSING = "None"

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def ranking_key(user_id: Column | str) -> Column:
    """Build the key that stores a user's product scores."""
    return concat(lit(KEY_PREFIX), user_id, lit(KEY_SUFFIX))


def meta_key(key: Column | str) -> Column:
    """Build the metadata key for a ranking key."""
    return concat(key, lit(META_SUFFIX))


def extract_user_id(key: Column) -> Column:
    """Extract the user ID from between the outermost braces of a ranking or metadata key."""
    return substr(_substring_before_last(key, KEY_SUFFIX), lit(len(KEY_PREFIX) + 1))


def pack_meta(title: Column, price: Column) -> Column:
    """Serialize a product's title and price as ``title|price``."""
    missing = lit(MISSING)
    return concat_ws(
        SEPARATOR, coalesce(title, missing), coalesce(decimal_text(price), missing)
    )


def unpack_title(packed: Column) -> Column:
    """Extract the title, splitting on the last separator because titles may contain separators."""
    title = nullif(_substring_before_last(packed, SEPARATOR), lit(MISSING))
    return when(packed.contains(SEPARATOR), title)


def unpack_price(packed: Column) -> Column:
    """Extract the price, or return null if it is not in plain decimal notation."""
    text = substring_index(packed, SEPARATOR, -1)
    return when(
        packed.contains(SEPARATOR) & text.rlike(_PLAIN_DECIMAL), text.try_cast("double")
    )


def _substring_before_last(text: Column, delimiter: str) -> Column:
    suffix = substring_index(text, delimiter, -1)
    return left(text, length(text) - length(suffix) - len(delimiter))
