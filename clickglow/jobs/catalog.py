"""Catalog jobs, and jobs that assign page requests to buckets, labels, categories and products."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickglow.jobs.common import read_catalog
from clickglow.operators import assignment, catalog
from clickglow.sources.tables import read_table


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    table: str = "product_catalog",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a product table, fail on invalid IDs and flag data quality issues."""
    products_df = catalog.normalize_catalog(read_table(spark, data_dir, table), columns)
    catalog.require_unique_ids(products_df)
    return catalog.flag_quality_issues(products_df).drop("catalog_pos")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category's products in catalog order."""
    return catalog.category_index(read_catalog(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicked product IDs missing from the catalog and suggest likely matches."""
    events_df = read_table(spark, data_dir, "shop_events")
    return catalog.find_unknown_products(events_df, read_catalog(spark, data_dir))


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request four deterministic, independent hash buckets."""
    return assignment.with_buckets(_read_requests(spark, data_dir), "request_id")


def weighted_assign(
    spark: SparkSession,
    data_dir: str,
    shares: Mapping[str, int] = assignment.FUNNEL_SHARES,
    key: str = "request_id",
    salt: str = assignment.LABEL_BUCKETS.salt,
) -> DataFrame:
    """Assign labels to requests deterministically in fixed proportions."""
    keys_df = read_table(spark, data_dir, "page_requests").select(key).distinct()
    return assignment.with_label(keys_df, key, shares, salt)


def sticky_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request its user's sticky category, resampling for 20% of requests."""
    requests_df = _read_requests(spark, data_dir, "user_id").filter(
        "user_id IS NOT NULL"
    )
    return assignment.with_sticky_category(
        requests_df, read_catalog(spark, data_dir), "request_id"
    )


def pick_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one product per request from the page's category, uniformly and deterministically."""
    requests_df = _read_requests(spark, data_dir, "category")
    return assignment.with_sampled_product(
        requests_df, read_catalog(spark, data_dir), "request_id"
    )


def _read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "page_requests")
        .select("request_id", *columns)
        .distinct()
    )
