"""Operational reports: throughput, lateness, hot keys and state size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from clickglow.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS, ceil_to, floor_to
from clickglow.functions.decay import count_steps_above_floor
from clickglow.operators.messages import MESSAGE_ID
from clickglow.operators.running import DecayedSumSpec, with_running_sums
from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    decayed_sum,
    filter_scorable,
    with_weight,
)
from clickglow.plans.groups import TimeSpan
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import materialize_as_parquet, checkpoint_rows
from clickglow.settings import Scoring

# 2**14 registers give distinct counts a standard error below 1%.
_SKETCH_BITS = 14


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Report volume, peak rate and skew (load relative to the mean) per minute and partition."""
    size_bytes = expr(
        "coalesce(bigint(length(msg_key)), 0) + coalesce(length(msg_value), 0)"
    )
    second_ms = floor_to(unix_millis("arrived_at"), SECOND_MS).alias("second_ms")
    minute_start = timestamp_millis(floor_to(col("second_ms"), MINUTE_MS)).alias(
        "minute_start"
    )
    minute_stats = (
        messages.groupBy(second_ms, "partition_no")
        .agg(count("*").alias("per_second"), F.sum(size_bytes).alias("size"))
        .groupBy(minute_start, "partition_no")
        .agg(
            F.sum("per_second").alias("messages"),
            F.sum("size").alias("total_bytes"),
            F.max("per_second").alias("peak_per_second"),
        )
    )
    partition_count = messages.agg(count_distinct("partition_no")).scalar()
    minute_total = F.sum("messages").over(Window.partitionBy("minute_start"))
    shares = minute_stats.withColumn("skew", col("messages") / minute_total)
    return shares.withColumn("skew", col("skew") * partition_count)


def audit_message_keys(parsed: DataFrame) -> DataFrame:
    """Find users whose messages have missing or wrong keys or span partitions, risking reordering.

    ``home_partition`` is the partition with the most messages for the user, and ``crossings``
    counts partition changes between consecutive messages.
    """
    messages = materialize_as_parquet(
        parsed.filter("user_id IS NOT NULL").selectExpr(
            "user_id",
            "unix_millis(arrived_at) AS arrived_ms",
            *MESSAGE_ID,
            "msg_key <> binary(user_id) AS is_wrong",
        )
    )
    timeline = Timeline.of(messages, ["user_id"], ["arrived_ms", *MESSAGE_ID])
    return (
        timeline.previous("before", col("partition_no"))
        .result.groupBy("user_id", "partition_no")
        .agg(
            count("*").alias("held"),
            expr("count_if(is_wrong IS NULL) AS missing"),
            count_if("is_wrong").alias("wrong"),
            expr("count_if(before <> partition_no) AS entered"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("held").alias("messages"),
            F.sum("missing").alias("missing_keys"),
            F.sum("wrong").alias("wrong_keys"),
            count("*").alias("partitions"),
            expr("min(struct(-held, partition_no)).partition_no AS home_partition"),
            F.sum("entered").alias("crossings"),
        )
        .filter("missing_keys > 0 OR wrong_keys > 0 OR partitions > 1")
    )


def lateness_report(events: DataFrame, scoring: Scoring) -> DataFrame:
    """Count clicks per minute by delay: within a sweep or half-life, later, negative or unknown."""
    band = expr(
        "CASE WHEN delay_ms IS NULL THEN 'unknown' WHEN delay_ms < 0 THEN 'ahead' "
        f"WHEN delay_ms < {scoring.sweep_ms} THEN 'prompt' "
        f"WHEN delay_ms < {scoring.half_life_ms}D THEN 'late' ELSE 'stale' END"
    )
    return (
        with_weight(events, scoring)
        .withColumn("delay_ms", expr("received_ms - unix_millis(event_ts)"))
        .groupBy(
            floor_to(col("received_ms"), MINUTE_MS).alias("minute_ms"),
            band.alias("band"),
        )
        .agg(
            count("*").alias("events"),
            F.max("delay_ms").alias("max_delay_ms"),
            expr("sum(IF(user_id IS NULL OR product_id IS NULL, 0, weight)) AS weight"),
        )
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least ``min_share`` of all keyed messages, without shuffling other keys.

    A frequent-items sketch of ``2 / min_share`` entries selects candidate keys, and a second scan
    computes exact counts for only those keys.
    """
    keys = messages.filter("msg_key IS NOT NULL").select(
        F.hex("msg_key").alias("key_hex")
    )
    (candidates,) = keys.freqItems(["key_hex"], min_share / 2).first()
    candidate_key = when(col("key_hex").isin(candidates), col("key_hex"))
    counts = keys.groupBy(candidate_key.alias("key_hex")).agg(
        count("*").alias("messages")
    )
    summary = counts.agg(
        collect_list(struct("key_hex", "messages")).alias("suspects"),
        F.sum("messages").alias("keyed_messages"),
    )
    return summary.selectExpr("inline(suspects)", "keyed_messages").filter(
        f"key_hex IS NOT NULL AND messages >= keyed_messages * {min_share:.10f}"
    )


def active_users(events: DataFrame, recent_minutes: int = 10) -> DataFrame:
    """Estimate distinct users per minute, over a rolling window, and cumulatively.

    The clicks are read once into one HyperLogLog sketch per minute. Longer periods are unions of
    those sketches, partitioned by day, with one extra sketch per day covering all earlier days.
    """
    minute_sketches = checkpoint_rows(
        events.filter("user_id IS NOT NULL")
        .groupBy(floor_to(col("received_ms"), MINUTE_MS).alias("minute_ms"))
        .agg(
            count("*").alias("events"),
            # Hash the id first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    lookback_ms = (recent_minutes - 1) * MINUTE_MS
    day_start_ms = floor_to(col("minute_ms"), DAY_MS)
    # Replicate each day's last minutes into the next day, whose first windows look back at them.
    days = sequence(
        day_start_ms, floor_to(col("minute_ms") + lookback_ms, DAY_MS), lit(DAY_MS)
    )
    prior_days_window = Window.orderBy("day_ms").rowsBetween(
        Window.unboundedPreceding, -1
    )
    history = (
        minute_sketches.groupBy(day_start_ms.alias("day_ms"))
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "day_ms", hll_union_agg("sketch").over(prior_days_window).alias("earlier")
        )
    )

    day_window = Window.partitionBy("day_ms").orderBy("minute_ms")
    rolling_sketch = hll_union_agg("sketch").over(
        day_window.rangeBetween(-lookback_ms, 0)
    )
    cumulative_sketch = hll_union_agg("sketch").over(day_window)
    has_history = hll_sketch_estimate("earlier") > 0
    return (
        minute_sketches.withColumn("day_ms", explode(days))
        .withColumns({"recent": rolling_sketch, "so_far": cumulative_sketch})
        .filter(col("day_ms") == day_start_ms)
        .join(history, "day_ms")
        .select(
            "minute_ms",
            "events",
            hll_sketch_estimate("sketch").alias("users_minute"),
            hll_sketch_estimate("recent").alias("users_recent"),
            hll_sketch_estimate(
                when(has_history, hll_union("earlier", "so_far")).otherwise(
                    col("so_far")
                )
            ).alias("users_so_far"),
        )
    )


def state_size(events: DataFrame, span: TimeSpan, scoring: Scoring) -> DataFrame:
    """Count live users, tracked entries and served entries at each whole minute within ``span``.

    A product's live interval runs from a minute in which it was clicked until it decays below the
    floor or is clicked again. Only interval endpoints are shuffled, not every minute in between.
    """
    minute_ms = ceil_to(col("received_ms"), MINUTE_MS)
    score_increments = (
        with_weight(filter_scorable(events), scoring)
        .groupBy(*USER_PRODUCT_KEYS, minute_ms.alias("at_ms"))
        .agg(decayed_sum(minute_ms, scoring).alias("gain"))
        .withColumnRenamed("at_ms", "received_ms")
    )
    next_click_ms = lead("received_ms").over(
        Window.partitionBy(*USER_PRODUCT_KEYS).orderBy("received_ms")
    )
    scores = with_running_sums(
        score_increments.withColumn("next_click_ms", next_click_ms),
        USER_PRODUCT_KEYS,
        ["received_ms"],
        {"before": DecayedSumSpec("gain", scoring.half_life_ms)},
    )
    lifetime_ms = (
        count_steps_above_floor(expr("before + gain"), MINUTE_MS, scoring) * MINUTE_MS
    )
    deltas = (
        scores.withColumn(
            "until_ms", least("next_click_ms", col("received_ms") + lifetime_ms)
        )
        .selectExpr(
            "user_id", "stack(2, received_ms, 1, until_ms, -1) AS (from_ms, change)"
        )
        .groupBy("user_id", "from_ms")
        .agg(F.sum("change").alias("change"))
    )
    user_window = Window.partitionBy("user_id").orderBy("from_ms")
    live_counts = deltas.select(
        "from_ms",
        lead("from_ms").over(user_window).alias("until_ms"),
        F.sum("change").over(user_window).alias("live"),
    )
    totals = (
        live_counts.filter("live > 0")
        .selectExpr(
            "live", f"explode(sequence(from_ms, until_ms - 1, {MINUTE_MS})) AS at_ms"
        )
        .groupBy("at_ms")
        .agg(
            count("*").alias("live_users"),
            expr(f"sum(least(live, {scoring.max_tracked})) AS tracked_entries"),
            expr(f"sum(least(live, {scoring.top_n})) AS served_entries"),
            expr(f"count_if(live > {scoring.max_tracked}) AS capped_users"),
        )
    )
    first_minute_ms = (span.first_ms // MINUTE_MS + 1) * MINUTE_MS
    minutes = events.sparkSession.range(
        first_minute_ms, span.last_ms + 1, MINUTE_MS
    ).toDF("at_ms")
    return minutes.join(totals, "at_ms", "left").fillna(0)
