"""Loading, validation, indexing and lookups for the product dimension.

No join here uses a broadcast hint. Spark broadcasts the catalog while its measured size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    translate,
    trim,
)
from pyspark.sql.types import StructType

from clickglow.functions.numbers import is_positive
from clickglow.functions.store_layout import SEPARATOR
from clickglow.plans.groups import ordered_list
from clickglow.plans.timeline import Timeline
from clickglow.sources.tables import SCHEMAS

CATALOG_ORDER = ("catalog_pos", "product_id")


def normalize_catalog(
    products: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast the columns of a product table to match the catalog schema.

    Args:
        products: The source product table.
        column_map: Catalog column name to source column name, for names that differ.
    """
    column_map = column_map or {}
    columns = [
        col(column_map.get(field.name, field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(SCHEMAS["product_catalog"])
    ]
    return products.select(columns)


def require_unique_ids(catalog: DataFrame) -> None:
    """Raise ``ValueError`` for null or repeated product ids, which would multiply joined rows."""
    invalid_ids = (
        catalog.groupBy("product_id").count().filter("product_id IS NULL OR count > 1")
    )
    examples = [row.product_id for row in invalid_ids.take(5)]
    if examples:
        raise ValueError(
            f"the catalog has null or repeated product ids, such as {examples}"
        )


def flag_quality_issues(catalog: DataFrame) -> DataFrame:
    """Add ``no_title``, ``no_price`` and ``has_separator`` flags for issues that affect serving."""
    title = coalesce("title", lit(""))
    return catalog.withColumns(
        {
            "no_title": trim(title) == "",
            "no_price": ~is_positive(col("price")),
            "has_separator": title.contains(SEPARATOR),
        }
    )


def with_catalog(df: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Left join the given catalog columns on ``product_id``. Unmatched products get nulls."""
    joined = df.join(catalog.select("product_id", *columns), "product_id", "left")
    return joined.select(*df.columns, *columns)


def enrich_clicks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each click with its product's catalog attributes. ``events`` may be a stream."""
    product_dim = catalog.withColumnRenamed("category", "catalog_category")
    enriched = with_catalog(
        events,
        product_dim.withColumn("listed", lit(True)),
        "listed",
        "title",
        "price",
        "catalog_category",
    )
    return enriched.withColumns(
        {
            "listed": col("listed").isNotNull(),
            "category_differs": expr("coalesce(category <> catalog_category, false)"),
        }
    )


def number_categories(catalog: DataFrame) -> DataFrame:
    """Return each category's ``product_count`` and 0-based ``category_no`` by first appearance."""
    categories = (
        _filter_categorized(catalog)
        .groupBy("category")
        .agg(
            F.min(struct(*CATALOG_ORDER)).alias("first"),
            count("*").alias("product_count"),
        )
        .select("category", "product_count", "first.*")
    )
    numbered = Timeline.of(categories, [], CATALOG_ORDER).position("category_no").result
    return numbered.select("category", col("category_no").cast("int"), "product_count")


def number_category_products(catalog: DataFrame) -> DataFrame:
    """Return each categorized product with ``member_no``, its 0-based index in the category."""
    products = _filter_categorized(catalog).select("category", *CATALOG_ORDER)
    numbered = (
        Timeline.of(products, ["category"], CATALOG_ORDER).position("member_no").result
    )
    return numbered.drop("catalog_pos")


def category_index(catalog: DataFrame) -> DataFrame:
    """Return one row per category with an array of its products in catalog order.

    Intended for export. Operators use ``number_category_products``, which avoids collecting a
    whole category into one row.
    """
    product_lists = (
        _filter_categorized(catalog)
        .groupBy("category")
        .agg(ordered_list("catalog_pos", col("product_id")).alias("products"))
    )
    category_count = catalog.agg(count_distinct("category").cast("int")).scalar()
    return (
        number_categories(catalog)
        .join(product_lists, "category")
        .select(
            "category",
            "category_no",
            "products",
            "product_count",
            category_count.alias("category_count"),
        )
    )


def find_unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return clicked ids missing from the catalog, with any match after trimming and lowercasing."""
    normalized_id = translate(trim("product_id"), ascii_uppercase, ascii_lowercase)
    id_lookup = catalog.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("product_id").alias("likely_product_id")
    )
    unknown_products = (
        events.filter(col("product_id").isNotNull())
        .join(catalog, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.min("received_ms").alias("first_ms"),
            F.max("received_ms").alias("last_ms"),
        )
    )
    joined = unknown_products.withColumn("loose_id", normalized_id).join(
        id_lookup, "loose_id", "left"
    )
    return joined.drop("loose_id")


def _filter_categorized(catalog: DataFrame) -> DataFrame:
    return catalog.filter(col("category").isNotNull())
