"""Streaming jobs that complement the scorer: click cleaning, enrichment and user analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickglow.jobs.common import (
    PlaybackOutput,
    StreamOutput,
    read_catalog,
    read_clicks,
)
from clickglow.operators.catalog import enrich_clicks
from clickglow.settings import Scoring
from clickglow.sinks.tables import UpsertTable
from clickglow.sources.playback import END_OF_TIME_MS, Playback
from clickglow.sources.tables import read_table, stream_table
from clickglow.streaming import windows
from clickglow.streaming.carts import CartAlerts
from clickglow.streaming.conversion import ConversionLog
from clickglow.streaming.keyed import estimate_state_shards
from clickglow.streaming.resends import drop_resends, estimate_dedup_shards
from clickglow.streaming.runner import await_all, run_playbacks
from clickglow.streaming.visits import VisitLog


def stream_enrich_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the click stream with title, price and category from the catalog."""
    out = StreamOutput(spark, "enrich_clicks", output)
    clicks = stream_table(spark, data_dir, "shop_events")
    enriched_stream = enrich_clicks(clicks, read_catalog(spark, data_dir))
    await_all([out.runner.append_to(enriched_stream, out.path("events"), "events")])
    enriched = spark.read.schema(enriched_stream.schema).parquet(out.path("events"))
    return enriched.drop("event_type", "category", "event_ts", "received_ms")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the click stream so that re-sent clicks are not scored twice."""
    out = PlaybackOutput(spark, "drop_resends", output)
    events = read_table(spark, data_dir, "shop_events")
    clicks = Playback(events, heartbeat_ms=END_OF_TIME_MS)
    shards = estimate_dedup_shards(events)

    def start_queries():
        deduplicated = drop_resends(clicks.read_stream(), shards=shards)
        return [out.runner.append_to(deduplicated, out.path("events"), "events")]

    run_playbacks(start_queries, clicks)
    return spark.read.schema(events.schema).parquet(out.path("events"))


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a product added to a cart is not purchased within ten minutes."""
    out = PlaybackOutput(spark, "abandoned_carts", output)
    events, end_ms = read_clicks(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    alerts = CartAlerts(
        catalog, out.path("alerts"), shards=estimate_state_shards(events)
    )
    # The final heartbeat is just after the last click, so carts with a later deadline stay open.
    clicks = Playback(events, heartbeat_ms=end_ms + 1)
    run_playbacks(lambda: [alerts.start(clicks.read_stream(), out.runner)], clicks)
    return alerts.read()


def stream_trending_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Rank the top N trending products in sliding event-time windows."""
    out = PlaybackOutput(spark, "trending_windows", output)
    clicks = _build_click_playback(spark, data_dir)
    rankings = out.table("rankings")

    def write_rankings(closed_windows: DataFrame, batch_id: int) -> None:
        rankings.append(
            windows.get_top_products(closed_windows, scoring.top_n), batch_id
        )

    def start_queries():
        weights = windows.aggregate_product_windows(clicks.read_stream(), scoring)
        return [out.runner.for_each_batch(weights, write_rankings, "windows")]

    run_playbacks(start_queries, clicks)
    return rankings.read()


def stream_browse_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's clicks, and report the main category's share of each session."""
    out = PlaybackOutput(spark, "browse_sessions", output)
    clicks = _build_click_playback(spark, data_dir)
    sessions = VisitLog(spark, out.path("sessions"))
    run_playbacks(lambda: sessions.start(clicks.read_stream(), out.runner), clicks)
    return sessions.read()


def stream_request_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the request and click streams to attribute cart and purchase events to page requests."""
    out = PlaybackOutput(spark, "request_conversion", output)
    page_requests = read_table(spark, data_dir, "page_requests")
    shards = estimate_state_shards(
        page_requests, read_table(spark, data_dir, "shop_events")
    )
    conversions = ConversionLog(spark, out.path("conversion"), shards=shards)
    clicks = _build_click_playback(spark, data_dir)
    requests = Playback(
        page_requests, "requested_ms", heartbeat_ms=END_OF_TIME_MS, cuts=clicks.cuts
    )
    run_playbacks(
        lambda: [
            conversions.start(requests.read_stream(), clicks.read_stream(), out.runner)
        ],
        requests,
        clicks,
    )
    return conversions.read()


def stream_latency_percentiles_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute approximate latency percentiles per five-minute window, including all late data."""
    out = StreamOutput(spark, "latency_windows", output)
    table = UpsertTable(
        spark, out.path("percentiles"), ["interval_start", "stage"], ["samples"]
    )
    updates = windows.latency_windows(stream_table(spark, data_dir, "latency_samples"))
    await_all(
        [out.runner.for_each_batch(updates, table.upsert, "percentiles", mode="update")]
    )
    return table.read()


def _build_click_playback(spark: SparkSession, data_dir: str) -> Playback:
    return Playback(
        read_table(spark, data_dir, "shop_events"), heartbeat_ms=END_OF_TIME_MS
    )
