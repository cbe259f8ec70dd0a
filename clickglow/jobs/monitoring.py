"""Jobs that monitor pipeline capacity and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickglow.operators import latency, traffic
from clickglow.operators.messages import parse_messages
from clickglow.plans.groups import time_span
from clickglow.settings import Scoring
from clickglow.sources.tables import read_table


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact p50, p90, p95 and p99 latency per load level and stage."""
    samples = read_table(spark, data_dir, "latency_samples")
    return latency.exact_percentiles(samples, ["offered_rate", "stage"])


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sustained and peak message rates, and partition skew."""
    return traffic.topic_throughput(read_table(spark, data_dir, "topic_messages"))


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot message keys that could overload a single scorer task."""
    return traffic.find_hot_keys(read_table(spark, data_dir, "topic_messages"))


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose messages are not keyed by ``user_id`` or span multiple partitions."""
    return traffic.audit_message_keys(
        parse_messages(read_table(spark, data_dir, "topic_messages"))
    )


def event_lateness(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Report click arrival delays and the total scoring weight in each lateness bucket."""
    return traffic.lateness_report(read_table(spark, data_dir, "shop_events"), scoring)


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per minute, over a rolling ten-minute window and cumulatively."""
    estimates = traffic.active_users(
        read_table(spark, data_dir, "shop_events"), recent_minutes=10
    )
    return estimates.withColumnRenamed("users_recent", "users_ten_minutes")


def state_size_timeline(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute scorer state and serving store sizes per minute for capacity planning."""
    events = read_table(spark, data_dir, "shop_events")
    return traffic.state_size(events, time_span(events), scoring)
