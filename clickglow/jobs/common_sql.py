"""SQL fragments shared by the DuckDB reference queries. All assume the default settings."""

WEIGHT = """CASE event_type WHEN 'search' THEN 1.5 WHEN 'cart' THEN 4 WHEN 'purchase' THEN 8
    ELSE 1 END::DOUBLE"""

CLICKS = f"""
clicks AS (
    SELECT *, {WEIGHT} AS weight, (SELECT max(received_ms) FROM shop_events) AS now_ms
    FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)"""

DECAYED_SUM = "sum(weight * pow(0.5, (now_ms - received_ms) / 120000))"

SCORES = f"""
scores AS (SELECT user_id, product_id, {DECAYED_SUM} AS score FROM clicks GROUP BY ALL)"""

RANKED = """
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id)::INT AS rank
    FROM scores WHERE score >= 0.05
)"""

RANKED_CLICKS = f"{CLICKS}, {SCORES}, {RANKED}"

SERVED_TOP_TEN = """
SELECT user_id, rank, product_id, title, price, round(score, 4) AS score
FROM ranked LEFT JOIN product_catalog USING (product_id) WHERE rank <= 10"""

PARSED = """
texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts
),
parsed AS (
    SELECT partition_no, msg_offset, epoch_ms(arrived_at) AS received_ms, object,
           object ->> '$.user_id' AS user_id, object ->> '$.event_type' AS event_type,
           object ->> '$.category' AS category, object ->> '$.product_id' AS product_id,
           object ->> '$.event_ts' AS event_ts
    FROM objects
)"""

SAVED = """
payloads AS (SELECT * FROM affinity_state WHERE try(json_type(payload)) = 'OBJECT'),
items AS (
    SELECT user_id, item.key AS product_id, item.id AS place, item.value,
           coalesce(json_array_length(item.value) = 2
               AND json_type(item.value, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               AND json_type(item.value, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS sound
    FROM payloads, json_each(try_cast(payload AS JSON)) AS item
),
usable AS (FROM payloads WHERE user_id NOT IN (SELECT user_id FROM items WHERE NOT sound)),
saved AS (
    SELECT user_id, product_id, place, try_cast(value ->> 0 AS DOUBLE) AS score,
           try_cast(value ->> 1 AS DOUBLE)::BIGINT AS anchor_ms
    FROM items SEMI JOIN usable USING (user_id)
)"""

UPDATES = """
updates AS (
    SELECT DISTINCT update_id, user_id, updated_ms::BIGINT AS updated_ms, recs,
           [rec.product_id FOR rec IN recs] AS products
    FROM rec_updates
)"""

LAST_UPDATES = f"""{UPDATES},
last_updates AS (
    FROM updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_ms DESC, update_id DESC) = 1
)"""

UPDATE_HISTORY_WINDOW = (
    "WINDOW history AS (PARTITION BY user_id ORDER BY updated_ms, update_id)"
)

PACKED = "coalesce(title, 'None') || '|' || coalesce(price::VARCHAR, 'None')"
