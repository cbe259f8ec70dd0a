"""Jobs that derive store, page request and purchase metrics from the recommendation changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickglow.jobs.common import read_catalog
from clickglow.operators import changelog, served
from clickglow.settings import Scoring, Serving
from clickglow.sources.tables import read_table


def served_list_as_of(
    spark: SparkSession, data_dir: str, serving: Serving = Serving()
) -> DataFrame:
    """Reconstruct the list the store would have served for each page request."""
    return served.served_lists(
        _read_requests(spark, data_dir), _read_updates(spark, data_dir), serving
    )


def serving_hit_rate(
    spark: SparkSession,
    data_dir: str,
    serving: Serving = Serving(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Compute the store hit rate and list freshness for page requests."""
    requests_df = _read_requests(spark, data_dir)
    updates_df = _read_updates(spark, data_dir)
    return served.hit_rate(requests_df, updates_df, serving, scoring.top_n)


def ttl_outages(
    spark: SparkSession, data_dir: str, serving: Serving = Serving()
) -> DataFrame:
    """Find outages where a list's TTL expired before its next write, and the affected requests."""
    return served.find_outages(
        _read_updates(spark, data_dir), _read_requests(spark, data_dir), serving
    )


def purchase_attribution(
    spark: SparkSession, data_dir: str, serving: Serving = Serving()
) -> DataFrame:
    """Determine whether each purchased product was recommended to the buyer at purchase time."""
    events_df = read_table(spark, data_dir, "shop_events")
    catalog_df = read_catalog(spark, data_dir)
    return served.attribute_purchases(
        events_df, _read_updates(spark, data_dir), catalog_df, serving
    )


def store_write_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store commands per second and the potential savings from coalescing writes."""
    return changelog.write_load(_read_updates(spark, data_dir))


def suppress_unchanged_updates(
    spark: SparkSession, data_dir: str, serving: Serving = Serving()
) -> DataFrame:
    """Filter the changelog to updates that change a list's ranking or prevent TTL expiry."""
    return changelog.drop_redundant_updates(_read_updates(spark, data_dir), serving)


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each user's recommendations change between consecutive updates."""
    return changelog.churn(_read_updates(spark, data_dir))


def product_exposure(
    spark: SparkSession, data_dir: str, serving: Serving = Serving()
) -> DataFrame:
    """Measure how long and to how many users each product was recommended."""
    return changelog.exposure(
        _read_updates(spark, data_dir), read_catalog(spark, data_dir), serving
    )


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_updates")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_requests")
