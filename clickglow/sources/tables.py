"""Readers for the shop's tables, with explicit schemas so no job relies on schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickglow.sources.files import to_glob_pattern

_STREAM_BYTES_PER_CORE = 32 << 20

SCHEMAS = {
    "shop_events": (
        "receipt_id long, user_id string, event_type string, category string, "
        "product_id string, event_ts timestamp, received_ms long"
    ),
    "topic_messages": (
        "partition_no long, msg_offset long, arrived_at timestamp, msg_key binary, msg_value binary"
    ),
    "product_catalog": (
        "product_id string, title string, category string, price double, catalog_pos long"
    ),
    "product_vectors": "product_id string, embedding array<float>",
    "affinity_state": "user_id string, payload string, expiry_ms double",
    "rec_updates": (
        "update_id long, user_id string, "
        "recs array<struct<product_id: string, title: string, price: double, score: double>>, "
        "updated_ms double"
    ),
    "serving_ranks": "store_key string, product_id string, score double, expires_ms long",
    "serving_meta": "store_key string, product_id string, packed string, expires_ms long",
    "page_requests": (
        "request_id long, user_id string, requested_ms long, surface string, category string"
    ),
    "latency_samples": (
        "sample_id long, measured_at timestamp, offered_rate int, stage string, "
        "partition_no long, latency_ms double"
    ),
    "events": "event_id long, ts timestamp, user_id long, event_type string, props string",
    "part": "p_partkey long, p_name string, p_type string, p_retailprice double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet file or directory ``data_dir/name.parquet``.

    Timestamps stored without a time zone are interpreted as UTC.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_options(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Return options for streaming a table in place, with micro-batches sized by core count."""
    return {
        "path": to_glob_pattern(f"{data_dir}/{name}.parquet"),
        "maxBytesPerTrigger": str(
            _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        "maxFileAge": "36500d",
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as an unordered stream. A resumed query reads only newly added files."""
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    return reader.load(**stream_options(spark, data_dir, name) | options)
