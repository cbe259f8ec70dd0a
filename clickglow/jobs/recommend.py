"""End-to-end recommender jobs: streaming variants and a batch backfill."""

from __future__ import annotations

import time
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    posexplode,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from clickglow.functions import store_layout as layout
from clickglow.functions.clock import MINUTE_MS
from clickglow.functions.decay import served_score
from clickglow.jobs.common import (
    Output,
    PlaybackOutput,
    StreamOutput,
    read_catalog,
    read_saved_state,
)
from clickglow.learning import purchases
from clickglow.operators import embeddings, saved_state
from clickglow.operators.catalog import with_catalog
from clickglow.operators.changelog import UPDATE_ORDER
from clickglow.operators.messages import (
    MESSAGE_ID,
    parse_messages,
    rejected,
    route_messages,
    with_arrival_time,
)
from clickglow.operators.ranking import recommendations
from clickglow.operators.scoring import USER_PRODUCT_KEYS, RECEIPT_ORDER, live_scores
from clickglow.operators.store import Store
from clickglow.plans.groups import time_span
from clickglow.plans.workspace import checkpoint_rows, scratch_table
from clickglow.settings import WRITE_MODES, Scoring, Serving
from clickglow.sinks.folder_client import JournalClient, read_journal_keys
from clickglow.sinks.key_value import KeyValueStore
from clickglow.sinks.recording import DRY_RUN
from clickglow.sinks.table_store import TableStore
from clickglow.sinks.tables import UpsertTable
from clickglow.sources.playback import END_OF_TIME_MS, Playback
from clickglow.sources.tables import read_table
from clickglow.sources.topic import Topic
from clickglow.streaming.keyed import estimate_state_shards
from clickglow.streaming.recommender import ServingStore, start_recommender
from clickglow.streaming.rerank import (
    RerankedLists,
    Reranker,
    broadcast_if_small,
    model_reranker,
)
from clickglow.streaming.runner import run_playbacks, stop_when_idle
from clickglow.streaming.scorer import (
    SCORER_STEP,
    checkpointed_state,
    score_stream,
    resume_from_checkpoint,
)
from clickglow.streaming.shopper import LIST_SCHEMA, EmitMode, ScorerOptions, TimingMode


def recommend_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    serving: Serving = Serving(),
) -> DataFrame:
    """Replay archived messages in event time, maintaining each user's top ten in the store.

    Returns the store contents after a final sweep at the last message's timestamp.
    """
    archive = read_table(spark, data_dir, "topic_messages")
    out = PlaybackOutput(spark, "recommend", output)
    return _recommend_into_tables(
        out, archive, read_catalog(spark, data_dir), scoring, serving
    )


def recommend_stream_kv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    serving: Serving = Serving(),
) -> DataFrame:
    """Dry-run the full pipeline, from topic to key-value client, in each write mode.

    Returns each mode's recorded store contents after a final sweep at the last message's
    timestamp. Use ``start_recommender`` to run the same stream against a real client.
    """
    out = PlaybackOutput(spark, "recommend_kv", output)
    store_dirs = {mode: out.path(f"{mode}/store") for mode in WRITE_MODES}
    stores = {
        mode: KeyValueStore(
            partial(JournalClient, store_dir),
            DRY_RUN,
            replace(serving, write_mode=mode),
        )
        for mode, store_dir in store_dirs.items()
    }
    archive = read_table(spark, data_dir, "topic_messages")
    _run_recommenders(out, archive, read_catalog(spark, data_dir), stores, scoring)

    def read_store_entries(mode: str) -> DataFrame:
        keys = checkpoint_rows(read_journal_keys(spark, store_dirs[mode]))
        ranks = keys.select(
            "store_key", explode("scores").alias("product_id", "score"), "ttl_s"
        )
        meta = keys.select(col("store_key").alias("meta_key"), explode("texts"))
        return (
            ranks.withColumns(
                {"meta_key": layout.meta_key("store_key"), "write_mode": lit(mode)}
            )
            .join(
                meta.toDF("meta_key", "product_id", "packed"),
                ["meta_key", "product_id"],
                "left",
            )
            .select("write_mode", "store_key", "product_id", "score", "packed", "ttl_s")
        )

    return reduce(DataFrame.union, map(read_store_entries, WRITE_MODES))


def recommend_stream_late_partition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    serving: Serving = Serving(),
    partition_no: int | None = None,
    lag_ms: int = 3 * MINUTE_MS,
) -> DataFrame:
    """Compute recommendations with simulated consumer lag on one partition, by default the largest.

    The lagging partition does not block the others, and its clicks get full weight when consumed.
    """
    archive = read_table(spark, data_dir, "topic_messages")
    if partition_no is None:
        (partition_no,) = archive.agg(
            F.mode("partition_no", deterministic=True)
        ).first()
    lag = when(col("partition_no") == partition_no, lag_ms).otherwise(0)
    consumed_at = timestamp_millis(unix_millis("arrived_at") + lag)
    delayed = archive.withColumn("arrived_at", consumed_at)
    out = PlaybackOutput(spark, "recommend_late", output)
    return _recommend_into_tables(
        out, delayed, read_catalog(spark, data_dir), scoring, serving
    )


def recommend_stream_wall_clock(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    serving: Serving = Serving(),
    idle_ms: int | None = None,
) -> DataFrame:
    """Run the scorer in processing time until the idle timeout elapses.

    Sweeps and evictions continue for ``idle_ms`` (default: one sweep interval) after the last
    message. Returns the recommendations still live at shutdown, with their update and expiry times.
    """
    out = StreamOutput(spark, "recommend_live", output)
    runner = replace(
        out.runner, trigger_interval=f"{scoring.sweep_ms // 4} milliseconds"
    )
    store = TableStore(spark, out.path("store"), serving)
    topic = Topic.archived(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    query = start_recommender(
        topic, catalog, store, out.path("quarantine"), runner, scoring
    )
    stop_when_idle(query, scoring.sweep_ms if idle_ms is None else idle_ms)
    return store.entries(now_ms=int(time.time() * 1000))


def recommend_stream_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Stop the scoring stream midway, resume from its checkpoint and return a summary per user."""
    out = PlaybackOutput(spark, "recommend_restart", output)
    archive = read_table(spark, data_dir, "topic_messages")
    options = ScorerOptions(
        TimingMode.CLICKS_ONLY, shards=estimate_state_shards(archive)
    )
    recs_table = UpsertTable(spark, out.path("lists"), ["user_id"], UPDATE_ORDER)
    arrived_ms = unix_millis("arrived_at")
    messages = Playback(archive, arrived_ms, "msg_key", min_batches=2, keeps_keys=True)

    def start_queries():
        clicks = with_arrival_time(
            parse_messages(messages.as_topic().read_stream(spark))
        )
        scored = score_stream(clicks, scoring, options, MESSAGE_ID)
        return [out.runner.for_each_batch(scored, recs_table.upsert, SCORER_STEP)]

    run_playbacks(start_queries, messages, stop_midway=True)
    return recs_table.read().selectExpr(
        "user_id",
        "clicks AS messages",
        "updated_ms AS last_ms",
        "tracked",
        "products AS top_products",
        "total_score",
    )


def recommend_stream_warm_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Warm-start the scorer from a state snapshot with a new checkpoint, e.g. after a logic change.

    Returns a summary of each user's state after their first and last clicks.
    """
    out = PlaybackOutput(spark, "recommend_warm", output)
    initial_state = read_saved_state(spark, data_dir)
    out.save("quarantine", saved_state.filter_invalid_payloads(initial_state))

    events = _read_scorer_input(spark, data_dir)
    num_shards = estimate_state_shards(events, initial_state)
    options = ScorerOptions(
        TimingMode.CLICKS_ONLY, EmitMode.FIRST_CLICK, list_size=0, shards=num_shards
    )
    clicks = Playback(events, keeps_keys=True)
    summaries = out.table("summaries")

    def summarize_batch(df: DataFrame, batch_id: int) -> None:
        stats = struct("clicks", "tracked", "total_score")
        first_last = df.groupBy("user_id").agg(
            F.min(stats).alias("first"), F.max(stats).alias("last")
        )
        summaries.append(first_last, batch_id)

    def start_queries():
        scored = score_stream(
            clicks.read_stream(), scoring, options, saved=initial_state
        )
        return [out.runner.for_each_batch(scored, summarize_batch, SCORER_STEP)]

    run_playbacks(start_queries, clicks)
    by_user = summaries.read().groupBy("user_id")
    first_last = by_user.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return first_last.selectExpr(
        "user_id",
        "last.clicks AS events",
        "first.tracked AS first_tracked",
        "first.total_score AS first_total",
        "last.tracked AS last_tracked",
        "last.total_score AS last_total",
    )


def scorer_handover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    new_scoring: Scoring = Scoring(half_life_s=600),
    at_ms: int | None = None,
) -> DataFrame:
    """Change the scoring settings mid-stream by migrating checkpointed state to a new scorer.

    The old scorer stops after ``at_ms``, by default the midpoint of the archive's time range.
    Returns the scores and pending sweep timers in each scorer's final state.
    """
    out = PlaybackOutput(spark, "scorer_handover", output)
    events = _read_scorer_input(spark, data_dir)
    span = time_span(events)
    options = ScorerOptions(
        TimingMode.EVENT_CLOCK, shards=estimate_state_shards(events)
    )
    at_ms = sum(span) // 2 if at_ms is None else at_ms
    old_runner = out.runner.part("old")
    new_runner = out.runner.part("new")

    def start_old_scorer():
        scored = score_stream(old_input.read_stream(), scoring, options)
        return [old_runner.append_to(scored, out.path("old/changelog"), SCORER_STEP)]

    def start_new_scorer():
        scored = resume_from_checkpoint(
            new_input.read_stream(), old_runner, scoring, new_scoring, options
        )
        return [new_runner.append_to(scored, out.path("new/changelog"), SCORER_STEP)]

    def export_state(name: str, run_scoring: Scoring) -> DataFrame:
        runner = out.runner.part(name)
        state = out.save(
            f"{name}/affinity_state", checkpointed_state(spark, runner, run_scoring)
        )
        entries = saved_state.decode(state).select("*", posexplode("entries"))
        return entries.selectExpr(
            f"'{name}' AS scorer",
            "user_id",
            "col.product_id",
            "pos + 1 AS rank",
            "col.score",
            "col.anchor_ms",
            "bigint(expiry_ms) AS expiry_ms",
        )

    old_input = Playback(
        events.filter(col("received_ms") <= at_ms), heartbeat_ms=at_ms + 1
    )
    run_playbacks(start_old_scorer, old_input)
    new_input = Playback(events, heartbeat_ms=span.last_ms + 1)
    run_playbacks(start_new_scorer, new_input)
    return export_state("old", scoring).union(export_state("new", new_scoring))


def stream_affinity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Score the stream and export its checkpointed state for a warm start after a logic change.

    Returns the saved scores as of each user's last click.
    """
    out = PlaybackOutput(spark, "stream_affinity", output)
    events = _read_scorer_input(spark, data_dir)
    options = ScorerOptions(
        TimingMode.CLICKS_ONLY, shards=estimate_state_shards(events)
    )
    _score_to_changelog(spark, out, Playback(events, keeps_keys=True), scoring, options)
    snapshot = out.save(
        "affinity_state", checkpointed_state(spark, out.runner, scoring)
    )
    return saved_state.explode_scores(saved_state.decode(snapshot)).selectExpr(
        "user_id", "product_id", "place + 1 AS rank", "score", "anchor_ms"
    )


def stream_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Append the user's updated top ten to a changelog after every click."""
    out = PlaybackOutput(spark, "stream_updates", output)
    events = _read_scorer_input(spark, data_dir)
    options = ScorerOptions(
        TimingMode.CLICKS_ONLY,
        EmitMode.EVERY_CLICK,
        shards=estimate_state_shards(events),
    )
    return _score_to_changelog(spark, out, Playback(events), scoring, options).select(
        col("click_id").alias("receipt_id"),
        "user_id",
        "updated_ms",
        "products",
        "tracked",
        served_score(get("scores", 0)).alias("top_score"),
    )


def stream_sweep_timers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Run one sweep timer per user and report each session from first click to state eviction."""
    out = PlaybackOutput(spark, "sweep_timers", output)
    events = _read_scorer_input(spark, data_dir)
    options = ScorerOptions(
        TimingMode.EVENT_CLOCK, shards=estimate_state_shards(events)
    )
    clicks = Playback(events, heartbeat_ms=END_OF_TIME_MS)
    evictions = _score_to_changelog(spark, out, clicks, scoring, options).filter(
        "cause = 'cleared'"
    )
    return evictions.selectExpr(
        "user_id",
        "started_ms",
        "updated_ms AS cleared_ms",
        "clicks AS events",
        "sweeps",
    )


def stream_vector_rerank(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Re-rank each user's tracked products in the stream with precomputed item embeddings."""
    out = PlaybackOutput(spark, "vector_rerank", output)
    vectors = embeddings.unit_vectors(
        read_table(spark, data_dir, "product_vectors"), "embedding"
    )
    item_vectors = broadcast_if_small(out.save("unit_vectors", vectors))
    reranker = partial(embeddings.with_profile_boost, items=item_vectors)
    return _rerank(spark, out, _read_scorer_input(spark, data_dir), reranker, scoring)


def stream_model_rerank(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    model: PipelineModel | str | None = None,
) -> DataFrame:
    """Re-rank each user's tracked products in the stream, given a model or a saved model's path.

    If ``model`` is None, fits a purchase model on all archived clicks with a known outcome.
    """
    out = PlaybackOutput(spark, "model_rerank", output)
    events = _read_scorer_input(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    if model is None:
        examples = checkpoint_rows(
            purchases.build_listing_examples(events, catalog, scoring)
        )
        cutoff_ms = time_span(events).last_ms + 1
        model = purchases.fit_propensity(
            examples, purchases.LISTING_FEATURES, cutoff_ms
        )
    return _rerank(spark, out, events, model_reranker(model, catalog), scoring)


def recommend_stream_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    model: str | None = None,
) -> DataFrame:
    """Select each user's top ten with a saved model and enrich them with titles and prices.

    If no path is given, saves and uses a model that adds 2% of a product's price to its score.
    """
    if model is None:
        model = Output(spark, "saved_model", output).save_model(
            purchases.build_price_boost_model(0.02)
        )
    ranked = stream_model_rerank(spark, data_dir, output, scoring, model)
    return with_catalog(ranked, read_catalog(spark, data_dir), "title", "price").select(
        "user_id", "rank", "product_id", "title", "price", "score", "model_score"
    )


def recommend_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    serving: Serving = Serving(),
) -> DataFrame:
    """Rebuild the whole serving store in one batch run from archived raw messages."""
    out = Output(spark, "recommend_backfill", output)
    archive = read_table(spark, data_dir, "topic_messages")
    now_ms = time_span(archive, unix_millis("arrived_at")).last_ms
    parsed = route_messages(with_arrival_time(parse_messages(archive)))
    with scratch_table(parsed.drop("category", "event_ts")) as messages:
        out.save("quarantine", rejected(messages))
        scores = live_scores(messages, now_ms, scoring)
        entries = checkpoint_rows(
            recommendations(scores, read_catalog(spark, data_dir), scoring)
        )
    expires_ms = lit(now_ms + serving.ttl_ms).cast("long")
    out.save_store(Store.of_entries(entries.withColumn("expires_ms", expires_ms)))
    return entries


def _run_recommenders(
    out: PlaybackOutput,
    archive: DataFrame,
    catalog: DataFrame,
    stores: dict[str, ServingStore],
    scoring: Scoring,
) -> int:
    """Replay the archive through one recommender per store and return the last arrival time."""
    arrived_ms = unix_millis("arrived_at")
    end_ms = time_span(archive, arrived_ms).last_ms
    options = ScorerOptions(
        TimingMode.EVENT_CLOCK,
        final_sweep_ms=end_ms,
        shards=estimate_state_shards(archive),
    )
    messages = Playback(archive, arrived_ms, "msg_key")

    def start_query(name: str):
        args = (
            messages.as_topic(),
            catalog,
            stores[name],
            out.path(f"{name}/quarantine"),
        )
        return start_recommender(*args, out.runner.part(name), scoring, options)

    run_playbacks(lambda: [start_query(name) for name in stores], messages)
    return end_ms


def _recommend_into_tables(
    out: PlaybackOutput,
    archive: DataFrame,
    catalog: DataFrame,
    scoring: Scoring,
    serving: Serving,
) -> DataFrame:
    store = TableStore(archive.sparkSession, out.path("store"), serving)
    end_ms = _run_recommenders(out, archive, catalog, {"store": store}, scoring)
    return store.entries(end_ms).drop("updated_ms", "expires_ms")


def _read_scorer_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the click columns the scorer needs, since a replay copies its input."""
    return read_table(spark, data_dir, "shop_events").select(
        *USER_PRODUCT_KEYS, *RECEIPT_ORDER, "event_type"
    )


def _score_to_changelog(
    spark: SparkSession,
    out: PlaybackOutput,
    clicks: Playback,
    scoring: Scoring,
    options: ScorerOptions,
) -> DataFrame:
    """Replay clicks through the scorer into a changelog table and return its contents."""

    def start_queries():
        scored = score_stream(clicks.read_stream(), scoring, options)
        return [out.runner.append_to(scored, out.path("changelog"), SCORER_STEP)]

    run_playbacks(start_queries, clicks)
    return spark.read.schema(LIST_SCHEMA).parquet(out.path("changelog"))


def _rerank(
    spark: SparkSession,
    out: PlaybackOutput,
    events: DataFrame,
    reranker: Reranker,
    scoring: Scoring,
) -> DataFrame:
    reranked = RerankedLists(spark, out.path("lists"), reranker, scoring)
    options = ScorerOptions(
        TimingMode.CLICKS_ONLY, shards=estimate_state_shards(events)
    )
    clicks = Playback(events, keeps_keys=True)
    run_playbacks(
        lambda: [reranked.start(clicks.read_stream(), out.runner, options)], clicks
    )
    return reranked.read()
