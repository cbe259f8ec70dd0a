"""DuckDB reference queries for the expected output of the ``messages`` jobs."""

from clickglow.jobs.common_sql import PARSED

PARSED_CLICKS = f"""
WITH {PARSED}
SELECT partition_no, msg_offset, user_id, event_type, category, product_id, event_ts FROM parsed"""

ENCODED_CLICKS = """
WITH texts AS (
    SELECT user_id, [
        '"user_id":' || to_json(user_id), '"event_type":' || to_json(event_type),
        '"category":' || to_json(category), '"product_id":' || to_json(product_id),
        strftime(make_timestamp(epoch_us(event_ts)), '"event_ts":"%Y-%m-%dT%H:%M:%S.%gZ"')
    ] AS fields
    FROM shop_events
)
SELECT user_id AS msg_key,
       concat('{', list_aggregate(fields, 'string_agg', ','), '}') AS msg_value
FROM texts"""

PACED_CLICKS = """
WITH numbered AS (
    SELECT receipt_id, row_number() OVER (ORDER BY received_ms, receipt_id) - 1 AS counter,
           min(received_ms) OVER () AS start_ms
    FROM shop_events
)
SELECT receipt_id, counter, make_timestamp(start_ms * 1000 + counter * 10) AS due_at,
       (counter % 16)::INT AS partition_no
FROM numbered"""

INGESTED_MESSAGES = f"""
WITH {PARSED}
SELECT partition_no, msg_offset,
       CASE WHEN object IS NULL THEN 'malformed' WHEN user_id IS NULL THEN 'no_user'
            WHEN product_id IS NULL THEN 'no_product' ELSE 'ok' END AS status,
       user_id, product_id, epoch_ms(received_ms)::DATE AS arrival_date,
       hour(epoch_ms(received_ms))::INT AS arrival_hour
FROM parsed"""

CONSUMED_OFFSETS = """
WITH backlog AS (
    SELECT partition_no, max(msg_offset) AS backlog_end FROM topic_messages
    WHERE epoch_ms(arrived_at) < (SELECT min(epoch_ms(arrived_at)) + 600000 FROM topic_messages)
    GROUP BY ALL
)
SELECT partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_messages LEFT JOIN backlog USING (partition_no)
WHERE backlog_end IS NULL OR msg_offset > backlog_end
GROUP BY ALL"""
