"""Repeatable buckets: the same key and salt give the same bucket in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lit, md5, pmod, substring


def salted_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """A Murmur3 bucket from 0 to ``buckets - 1``. Different salts give unrelated buckets."""
    return pmod(F.hash(key, lit(salt)), lit(buckets))


def portable_bucket(key: Column, salt: str, buckets: int) -> Column:
    """A bucket that any system can recompute: the first 32 bits of ``MD5("key:salt")``."""
    digest = md5(concat(key.cast("string"), lit(f":{salt}")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")
