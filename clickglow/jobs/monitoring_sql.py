"""DuckDB reference queries for the expected output of the ``monitoring`` jobs."""

from clickglow.jobs.common_sql import CLICKS, PARSED, WEIGHT

LATENCY_PERCENTILES = """
WITH samples AS (
    SELECT DISTINCT sample_id, offered_rate, stage,
           CASE WHEN isfinite(latency_ms) AND latency_ms >= 0 THEN latency_ms END AS value
    FROM latency_samples
)
SELECT offered_rate, stage, count(value) AS samples, count(*) - count(value) AS rejected,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM samples GROUP BY ALL"""

TOPIC_THROUGHPUT = """
WITH sized AS (
    SELECT partition_no, epoch_ms(epoch_ms(arrived_at) // 60000 * 60000) AS minute_start,
           coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size,
           count(*) OVER (PARTITION BY partition_no, epoch_ms(arrived_at) // 1000) AS in_second
    FROM topic_messages
)
SELECT minute_start, partition_no, count(*) AS messages, sum(size)::BIGINT AS total_bytes,
       max(in_second) AS peak_per_second,
       count(*) * (SELECT count(DISTINCT partition_no) FROM topic_messages)
           / sum(count(*)) OVER (PARTITION BY minute_start) AS skew
FROM sized GROUP BY minute_start, partition_no"""

HOT_KEYS = """
SELECT hex(msg_key) AS key_hex, count(*) AS messages,
       (sum(count(*)) OVER ())::BIGINT AS keyed_messages
FROM topic_messages WHERE msg_key IS NOT NULL
GROUP BY msg_key QUALIFY messages * 100 >= keyed_messages"""

EVENT_LATENESS = f"""
WITH delayed AS (SELECT *, received_ms - epoch_us(event_ts) // 1000 AS delay_ms FROM shop_events)
SELECT received_ms // 60000 * 60000 AS minute_ms,
       CASE WHEN delay_ms IS NULL THEN 'unknown' WHEN delay_ms < 0 THEN 'ahead'
            WHEN delay_ms < 2000 THEN 'prompt' WHEN delay_ms < 120000 THEN 'late'
            ELSE 'stale' END AS band,
       count(*) AS events, max(delay_ms) AS max_delay_ms,
       coalesce(sum({WEIGHT}) FILTER (user_id IS NOT NULL AND product_id IS NOT NULL), 0) AS weight
FROM delayed GROUP BY ALL"""

STATE_SIZES = f"""
WITH {CLICKS},
minutes AS (
    SELECT unnest(generate_series((min(received_ms) // 60000 + 1) * 60000, max(received_ms), 60000))
        AS at_ms
    FROM shop_events
),
live AS (
    SELECT at_ms, user_id, product_id FROM minutes JOIN clicks ON received_ms <= at_ms
    GROUP BY ALL HAVING sum(weight * pow(0.5, (at_ms - received_ms) / 120000)) >= 0.05
),
shoppers AS (SELECT at_ms, user_id, count(*) AS products FROM live GROUP BY ALL)
SELECT at_ms, count(user_id) AS live_users,
       sum(least(coalesce(products, 0), 50))::BIGINT AS tracked_entries,
       sum(least(coalesce(products, 0), 10))::BIGINT AS served_entries,
       count(*) FILTER (products > 50) AS capped_users
FROM minutes LEFT JOIN shoppers USING (at_ms) GROUP BY ALL"""

MISKEYED_SHOPPERS = f"""
WITH {PARSED},
ordered AS (
    SELECT user_id, partition_no, msg_key,
           lag(partition_no) OVER (
               PARTITION BY user_id ORDER BY received_ms, partition_no, msg_offset) AS previous,
           count(*) OVER (PARTITION BY user_id, partition_no) AS held
    FROM parsed JOIN topic_messages USING (partition_no, msg_offset) WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS messages, count(*) - count(msg_key) AS missing_keys,
       count(*) FILTER (msg_key <> encode(user_id)) AS wrong_keys,
       count(DISTINCT partition_no) AS partitions,
       first(partition_no ORDER BY held DESC, partition_no) AS home_partition,
       count(*) FILTER (previous <> partition_no) AS crossings
FROM ordered GROUP BY user_id HAVING missing_keys > 0 OR wrong_keys > 0 OR partitions > 1
"""
