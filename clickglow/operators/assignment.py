"""Deterministic hash-based assignment for traffic splits, cohorts and sampling.

A row's assignment depends only on its key, so it is reproducible across runs and clusters.
All operators support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from clickglow.functions.hashing import salted_bucket
from clickglow.operators.catalog import number_categories, number_category_products
from clickglow.plans.groups import join_summary


class BucketSpec(NamedTuple):
    """A salted hash into ``sides`` buckets. Different salts give independent assignments."""

    salt: str
    sides: int

    def of(self, key: Column | str) -> Column:
        return salted_bucket(key, self.salt, self.sides)


# Default bucket specs for choosing the user, event type, category reassignment and product.
USER_BUCKETS = BucketSpec("u", 10_000)
LABEL_BUCKETS = BucketSpec("a", 100)
REDRAW_BUCKETS = BucketSpec("b", 100)
PRODUCT_BUCKETS = BucketSpec("c", 1_000_003)
DEFAULT_BUCKET_SPECS = (USER_BUCKETS, LABEL_BUCKETS, REDRAW_BUCKETS, PRODUCT_BUCKETS)

# Event type distribution for a typical online store, in percent.
FUNNEL_SHARES = {"view": 70, "search": 15, "cart": 12, "purchase": 3}


def with_buckets(
    df: DataFrame, key: str, specs: tuple[BucketSpec, ...] = DEFAULT_BUCKET_SPECS
) -> DataFrame:
    """Add a ``bucket_<salt>`` column for each bucket spec."""
    return df.withColumns({f"bucket_{spec.salt}": spec.of(key) for spec in specs})


def with_user(
    df: DataFrame, key: str, spec: BucketSpec = USER_BUCKETS, prefix: str = "user-"
) -> DataFrame:
    """Add a ``user_id`` by hashing ``key`` uniformly across ``spec.sides`` users."""
    return df.withColumn("user_id", concat(lit(prefix), spec.of(key).cast("string")))


def with_label(
    df: DataFrame,
    key: str,
    shares: Mapping[str, int] = FUNNEL_SHARES,
    salt: str = LABEL_BUCKETS.salt,
) -> DataFrame:
    """Add a hash bucket (``roll``) and its ``label``, weighted by the integer ``shares``."""
    if not shares or min(shares.values()) < 0 or sum(shares.values()) == 0:
        raise ValueError(
            "shares must not be negative, and at least one must be above 0"
        )
    bucket = BucketSpec(salt, sum(shares.values())).of(key)
    upper_bounds = zip(shares, accumulate(shares.values()))
    label_cases = [
        when(bucket < upper_bound, label) for label, upper_bound in upper_bounds
    ]
    return df.withColumns({"roll": bucket, "label": coalesce(*label_cases)})


def with_sticky_category(
    df: DataFrame, catalog: DataFrame, key: str, stay_percent: int = 80
) -> DataFrame:
    """Assign about ``stay_percent``% of rows to the user's stable home category; resample the rest.

    Adds ``home_category``, ``redrawn`` and ``assigned_category``. Resampling may select the home
    category again.
    """
    categories = number_categories(catalog)
    n_categories = max(1, categories.count())

    def alias_categories(prefix: str) -> DataFrame:
        return categories.selectExpr(
            f"category_no AS {prefix}_no", f"category AS {prefix}_category"
        )

    is_resampled = REDRAW_BUCKETS.of(key) >= stay_percent
    home_no = USER_BUCKETS.of("user_id") % n_categories
    assigned_no = when(is_resampled, PRODUCT_BUCKETS.of(key) % n_categories).otherwise(
        home_no
    )
    return (
        df.withColumns(
            {"redrawn": is_resampled, "home_no": home_no, "assigned_no": assigned_no}
        )
        .join(alias_categories("home"), "home_no", "left")
        .join(alias_categories("assigned"), "assigned_no", "left")
        .select(*df.columns, "home_category", "redrawn", "assigned_category")
    )


def with_sampled_product(
    df: DataFrame, catalog: DataFrame, key: str, spec: BucketSpec = PRODUCT_BUCKETS
) -> DataFrame:
    """Add ``group_size`` and a ``product_id`` sampled uniformly from the row's ``category``."""
    category_sizes = catalog.groupBy("category").agg(count("*").alias("group_size"))
    return (
        join_summary(df, category_sizes, ["category"], "left")
        .withColumn("member_no", spec.of(key) % col("group_size"))
        .join(number_category_products(catalog), ["category", "member_no"], "left")
        .select(
            *df.columns,
            coalesce("group_size", lit(0)).alias("group_size"),
            "product_id",
        )
    )
