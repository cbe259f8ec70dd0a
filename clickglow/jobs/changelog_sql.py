"""DuckDB reference queries for the expected output of the ``changelog`` jobs."""

from clickglow.jobs.common_sql import CLICKS, UPDATE_HISTORY_WINDOW, UPDATES

_LOOKUPS = f"""{UPDATES},
lookups AS (
    SELECT request_id, requested_ms, surface, update_id, recs, requested_ms - updated_ms AS age_ms,
           CASE WHEN r.user_id IS NULL THEN 'anonymous' WHEN update_id IS NULL THEN 'unknown'
                WHEN len(recs) = 0 THEN 'deleted' WHEN age_ms >= 30000 THEN 'expired'
                ELSE 'hit' END AS status
    FROM page_requests r LEFT JOIN updates u ON u.user_id = r.user_id AND updated_ms <= requested_ms
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_ms DESC, update_id DESC) = 1
)"""

SERVED_LISTS = f"""
WITH {_LOOKUPS}
SELECT request_id, status, update_id, age_ms,
       CASE WHEN status = 'hit'
            THEN [e.id FOR e IN list_reverse_sort([{{s: r.score, id: r.product_id}} FOR r IN recs])]
            ELSE [] END AS products
FROM lookups"""

HIT_RATES = f"""
WITH {_LOOKUPS}
SELECT requested_ms // 60000 * 60000 AS minute_ms, surface, count(*) AS requests,
       count(*) FILTER (status = 'hit') AS hits,
       count(*) FILTER (status = 'hit' AND len(recs) = 10) AS full_lists,
       avg((status = 'hit')::INT) AS hit_rate, avg(age_ms) FILTER (status = 'hit') AS mean_age_ms
FROM lookups GROUP BY ALL"""

EXPIRY_OUTAGES = f"""
WITH {UPDATES},
outages AS (
    SELECT user_id, lag(updated_ms) OVER history + 30000 AS start_ms, updated_ms AS end_ms
    FROM updates {UPDATE_HISTORY_WINDOW}
    QUALIFY start_ms < end_ms AND len(recs) > 0 AND lag(len(recs)) OVER history > 0
)
SELECT o.user_id, start_ms, end_ms, count(DISTINCT request_id) AS missed_requests
FROM outages o LEFT JOIN page_requests r
  ON r.user_id = o.user_id AND requested_ms >= start_ms AND requested_ms < end_ms
GROUP BY ALL"""

ATTRIBUTED_PURCHASES = f"""
WITH {CLICKS}, {UPDATES},
matched AS (
    SELECT receipt_id, c.user_id, product_id, update_id, products,
           len(recs) > 0 AND received_ms - updated_ms < 30000 AS is_served
    FROM clicks c LEFT JOIN updates u ON u.user_id = c.user_id AND updated_ms < received_ms
    WHERE event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY updated_ms DESC, update_id DESC) = 1
)
SELECT receipt_id, user_id, product_id, CASE WHEN is_served THEN update_id END AS update_id,
       CASE WHEN is_served THEN list_position(products, product_id) END AS served_rank, price
FROM matched LEFT JOIN product_catalog USING (product_id)"""

WRITE_LOAD = f"""
WITH {UPDATES},
costed AS (
    SELECT *, updated_ms // 1000 * 1000 AS second_ms,
           CASE WHEN len(recs) = 0 THEN 1 ELSE 5 END AS cost,
           lead(updated_ms // 1000) OVER history IS DISTINCT FROM updated_ms // 1000 AS is_last
    FROM updates {UPDATE_HISTORY_WINDOW}
)
SELECT second_ms, count(*) AS updates, count(*) FILTER (len(recs) = 0) AS deletes,
       count(DISTINCT user_id) AS users, sum(len(recs))::BIGINT AS entries,
       sum(cost)::BIGINT AS commands, (sum(cost) FILTER (is_last))::BIGINT AS coalesced_commands
FROM costed GROUP BY ALL"""

NECESSARY_UPDATES = f"""
WITH RECURSIVE {UPDATES},
numbered AS MATERIALIZED (
    SELECT user_id, update_id, updated_ms, len(recs) > 0 AS is_filled,
           row_number() OVER history AS step, products <> lag(products) OVER history AS is_changed
    FROM updates {UPDATE_HISTORY_WINDOW}
),
decided AS (
    SELECT user_id, update_id, updated_ms, step, 'first' AS reason, updated_ms AS kept_ms
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.user_id, n.update_id, n.updated_ms, n.step,
           CASE WHEN is_changed THEN 'changed'
                WHEN is_filled AND n.updated_ms - kept_ms >= 15000 THEN 'keepalive' END AS why,
           CASE WHEN why IS NULL THEN kept_ms ELSE n.updated_ms END
    FROM decided j JOIN numbered n ON n.user_id = j.user_id AND n.step = j.step + 1
)
SELECT update_id, user_id, updated_ms, reason,
       step - 1 - coalesce(lag(step) OVER history, 0) AS skipped
FROM decided WHERE reason IS NOT NULL {UPDATE_HISTORY_WINDOW}"""

LIST_CHURN = f"""
WITH {UPDATES},
steps AS (
    SELECT user_id, products, coalesce(lag(products) OVER history, []) AS earlier
    FROM updates {UPDATE_HISTORY_WINDOW}
)
SELECT user_id, count(*) AS updates,
       sum(len([p FOR p IN products IF NOT list_contains(earlier, p)]))::BIGINT AS entered,
       sum(len([p FOR p IN earlier IF NOT list_contains(products, p)]))::BIGINT AS departed,
       count(*) FILTER (products <> earlier AND list_sort(products) = list_sort(earlier))
           AS reorders,
       count(*) FILTER (products[1] <> earlier[1]) AS leader_changes
FROM steps GROUP BY user_id"""

PRODUCT_EXPOSURE = f"""
WITH {UPDATES},
standing AS (
    SELECT user_id, products, least(lead(updated_ms) OVER history - updated_ms, 30000) AS stood_ms
    FROM updates {UPDATE_HISTORY_WINDOW} QUALIFY stood_ms > 0
),
offers AS (SELECT *, unnest(products) AS product_id FROM standing)
SELECT product_id, count(catalog_pos) > 0 AS listed, count(DISTINCT user_id) AS users,
       coalesce(sum(stood_ms), 0)::BIGINT AS exposure_ms,
       coalesce(sum(stood_ms) FILTER (products[1] = product_id), 0)::BIGINT AS leading_ms
FROM offers FULL JOIN product_catalog USING (product_id) GROUP BY product_id"""
