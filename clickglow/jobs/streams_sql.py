"""DuckDB SQL equivalents of the jobs in ``streams``."""

from clickglow.jobs.common_sql import CLICKS, WEIGHT

ENRICHED_CLICKS = """
SELECT receipt_id, user_id, product_id, catalog_pos IS NOT NULL AS listed, title, price,
       p.category AS catalog_category, coalesce(e.category <> p.category, false) AS category_differs
FROM shop_events e LEFT JOIN product_catalog p USING (product_id)"""

DEDUPLICATED_CLICKS = """
SELECT receipt_id, user_id, event_type, category, product_id,
       make_timestamp(epoch_us(e.event_ts)) AS event_ts, received_ms
FROM shop_events e
QUALIFY e.event_ts IS NULL OR coalesce(received_ms - lag(received_ms) OVER (
    PARTITION BY user_id, event_type, category, product_id, e.event_ts
    ORDER BY received_ms, receipt_id) > 60000, true)"""

ABANDONED_CARTS = f"""
WITH {CLICKS}
SELECT receipt_id, user_id, product_id, received_ms + 600000 AS deadline_ms, price
FROM clicks c LEFT JOIN product_catalog USING (product_id)
WHERE event_type = 'cart' AND deadline_ms <= now_ms AND NOT EXISTS (
    FROM clicks p
    WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
      AND p.received_ms BETWEEN c.received_ms AND c.received_ms + 600000
)"""

TRENDING_WINDOWS = f"""
WITH timed AS (
    SELECT product_id, {WEIGHT} AS gain, epoch_us(event_ts) // 1000 AS clicked_ms,
           unnest(range(5)) AS back
    FROM shop_events
    WHERE product_id IS NOT NULL AND abs(epoch_us(event_ts) // 1000 - received_ms) <= 120000
),
totals AS (
    SELECT epoch_ms((clicked_ms // 60000 - back) * 60000) AS window_start, product_id,
           sum(gain) AS weight, count(*) AS events
    FROM timed GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY weight DESC, product_id)::INT AS rank,
       product_id, weight, events
FROM totals QUALIFY rank <= 10"""

BROWSE_SESSIONS = """
WITH openings AS (
    SELECT *, coalesce(received_ms - lag(received_ms) OVER (
        PARTITION BY user_id ORDER BY received_ms) > 300000, true) AS is_first
    FROM shop_events WHERE user_id IS NOT NULL
),
visited AS (
    SELECT *, max(received_ms) FILTER (is_first) OVER (
        PARTITION BY user_id ORDER BY received_ms) AS start_ms
    FROM openings
),
main AS (
    SELECT user_id, start_ms, category AS main_category, count(*) AS main_clicks
    FROM visited WHERE category IS NOT NULL GROUP BY user_id, start_ms, category
    QUALIFY row_number() OVER (PARTITION BY user_id, start_ms ORDER BY count(*) DESC, category) = 1
)
SELECT user_id, start_ms, max(received_ms) AS end_ms, count(*) AS events,
       count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       main_category, any_value(main_clicks) / count(category) AS main_share
FROM visited LEFT JOIN main USING (user_id, start_ms) GROUP BY ALL"""

REQUEST_RESPONSES = f"""
WITH {CLICKS}
SELECT request_id, surface, receipt_id, event_type, product_id,
       received_ms - requested_ms AS delay_ms
FROM page_requests r LEFT JOIN (FROM clicks WHERE event_type IN ('cart', 'purchase')) c
  ON c.user_id = r.user_id AND received_ms > requested_ms AND received_ms <= requested_ms + 120000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_ms, receipt_id) = 1"""
